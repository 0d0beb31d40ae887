"""Runnable jobs: one function per output, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the input tables (``<name>.parquet``).
Jobs that keep state or publish files (served tables, stream checkpoints,
feed partitions, the snapshot archive) work in a fresh folder under the
shared root named by ``spark.checkpoint.dir``.  Every job returns a lazy
DataFrame over whole tables.

Each 311 job collapses case revisions itself (one shuffle of the full rows).
When many outputs run together, collapse once and pass the result to the
functions in ``civiclens.plans`` (``nightly_refresh`` does this), or read a
served table kept by the ingest or streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.plans import (backlog, feeds, follow_up, housing, ingest, labels, neighborhoods, refresh, revisions,
                             state, summaries, trends)
from civiclens.plans.inputs import load, load_current_requests
from civiclens.session import run_folder
from civiclens.sources.sinks import parquet_sink, publish_partitions, published, snapshot_archive
from civiclens.sources.tables import table_path
from civiclens.streaming import anchors as anchor_stream
from civiclens.streaming import requests as request_stream
from civiclens.streaming import snapshots as snapshot_stream

EVENT_TABLES = ["service_requests", "incidents", "permits", "businesses"]
INPUT_TABLES = EVENT_TABLES + ["metro_inventory", "county_inventory"]
HOUSING_SOURCES = ["metro_inventory", "county_inventory"]


def _cur(spark: SparkSession, d: str, through: str | None = None) -> DataFrame:
    """Current 311 cases; jobs name the last column they need to keep the shuffle narrow."""
    return load_current_requests(spark, d, through)


def _published(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` published per ``key`` value in a fresh folder, as read back from there."""
    return published(df, run_folder(df.sparkSession, name), key)


# --- trends ---------------------------------------------------------------------------------

def service_request_trends(spark: SparkSession, d: str) -> DataFrame:
    """The matrices, one written per category."""
    return _published(trends.service_request_trends(_cur(spark, d, "service_subtype")), "service_request_trends", "category")


def service_name_trends(spark: SparkSession, d: str) -> DataFrame:
    return trends.service_name_trends(_cur(spark, d, "service_name"))


def incident_trends(spark: SparkSession, d: str) -> DataFrame:
    return trends.incident_trends(load(spark, d, "incidents"))


def permit_trends(spark: SparkSession, d: str) -> DataFrame:
    return trends.permit_trends(load(spark, d, "permits"))


def business_opening_trends(spark: SparkSession, d: str) -> DataFrame:
    return trends.business_opening_trends(load(spark, d, "businesses"))


def trend_windows(spark: SparkSession, d: str) -> DataFrame:
    return trends.trend_windows(_cur(spark, d, "requested_datetime"), load(spark, d, "incidents"),
                                load(spark, d, "permits"), load(spark, d, "businesses"))


def series_recency_rank(spark: SparkSession, d: str) -> DataFrame:
    return trends.series_recency_rank(_cur(spark, d, "service_subtype"))


def trend_revisions(spark: SparkSession, d: str) -> DataFrame:
    return trends.trend_revisions(load(spark, d, "service_requests"))


# --- feeds ----------------------------------------------------------------------------------

def service_request_feed_rows(spark: SparkSession, d: str) -> DataFrame:
    return feeds.service_request_feed_rows(_cur(spark, d))


def service_request_feed(spark: SparkSession, d: str) -> DataFrame:
    """The feeds, one written per category, newest first."""
    return _published(feeds.service_request_feed(_cur(spark, d), ordered=True), "service_request_feed", "category")


def incident_feed_rows(spark: SparkSession, d: str) -> DataFrame:
    return feeds.incident_feed_rows(load(spark, d, "incidents"))


def incident_feed(spark: SparkSession, d: str) -> DataFrame:
    """The feeds, one written per crime group, newest first."""
    return _published(feeds.incident_feed(load(spark, d, "incidents"), ordered=True), "incident_feed", "category")


def permit_feed_rows(spark: SparkSession, d: str) -> DataFrame:
    return feeds.permit_feed_rows(load(spark, d, "permits"))


def permit_feed(spark: SparkSession, d: str) -> DataFrame:
    """The feeds, one written per milestone, newest first."""
    return _published(feeds.permit_feed(load(spark, d, "permits"), ordered=True), "permit_feed", "category")


def business_feed_rows(spark: SparkSession, d: str) -> DataFrame:
    return feeds.business_feed_rows(load(spark, d, "businesses"))


def business_activity_feed(spark: SparkSession, d: str) -> DataFrame:
    """The feed, written newest first."""
    feed = feeds.business_activity_feed(load(spark, d, "businesses"), ordered=True)
    folder = run_folder(spark, "business_activity_feed")
    parquet_sink(feed, folder)
    return spark.read.schema(feed.schema).parquet(folder)


def feed_coverage_counts(spark: SparkSession, d: str) -> DataFrame:
    return feeds.feed_coverage_counts(_cur(spark, d, "service_details"), load(spark, d, "incidents"))


def location_feed_coverage(spark: SparkSession, d: str) -> DataFrame:
    return feeds.location_feed_coverage(load(spark, d, "permits"), load(spark, d, "businesses"))


def feed_captions(spark: SparkSession, d: str) -> DataFrame:
    return feeds.feed_captions(_cur(spark, d), load(spark, d, "incidents"),
                               load(spark, d, "permits"), load(spark, d, "businesses"))


def ap_date_ranges(spark: SparkSession, d: str) -> DataFrame:
    return feeds.ap_date_ranges(load(spark, d, "incidents"))


def feed_tooltips(spark: SparkSession, d: str) -> DataFrame:
    return labels.feed_tooltips(_cur(spark, d), load(spark, d, "incidents"),
                                load(spark, d, "permits"), load(spark, d, "businesses"))


def feed_publish(spark: SparkSession, d: str) -> DataFrame:
    """Publish each request category's feed rows as its own partition.

    The rows are checkpointed first (reliable checkpoint in the shared
    folder), so the write and the returned counts read one computation.
    """
    out = run_folder(spark, "feed_publish")
    rows = feeds.service_request_feed_rows(_cur(spark, d)).checkpoint()
    written = publish_partitions(rows, f"{out}/feeds", "category")
    cats = spark.createDataFrame([(c,) for c in presets.REQUEST_FEED_CATEGORIES], "category string")
    return cats.join(written, "category", "left").select(
        "category", F.col("rows").isNotNull().alias("published"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


# --- labels ---------------------------------------------------------------------------------

def request_address_labels(spark: SparkSession, d: str) -> DataFrame:
    return labels.request_address_labels(_cur(spark, d, "address"))


def request_time_labels(spark: SparkSession, d: str) -> DataFrame:
    return labels.request_time_labels(_cur(spark, d, "requested_datetime"))


def request_text_labels(spark: SparkSession, d: str) -> DataFrame:
    return labels.request_text_labels(_cur(spark, d, "neighborhoods_sffind_boundaries"))


def permit_address_labels(spark: SparkSession, d: str) -> DataFrame:
    return labels.permit_address_labels(load(spark, d, "permits"))


def permit_cost_labels(spark: SparkSession, d: str) -> DataFrame:
    return labels.permit_cost_labels(load(spark, d, "permits"))


def point_coordinates(spark: SparkSession, d: str) -> DataFrame:
    return labels.point_coordinates(load(spark, d, "permits"), load(spark, d, "businesses"))


def incident_display_datetimes(spark: SparkSession, d: str) -> DataFrame:
    return labels.incident_display_datetimes(load(spark, d, "incidents"))


# --- summaries ------------------------------------------------------------------------------

def service_request_current(spark: SparkSession, d: str) -> DataFrame:
    """The current version of every 311 case: revisions and repeated reads collapse to one row."""
    return _cur(spark, d)


def request_category_tags(spark: SparkSession, d: str) -> DataFrame:
    return summaries.request_category_tags(_cur(spark, d, "service_details"))


def service_monthly_counts(spark: SparkSession, d: str) -> DataFrame:
    return summaries.service_monthly_counts(_cur(spark, d, "service_name"))


def incident_district_monthly_counts(spark: SparkSession, d: str) -> DataFrame:
    return summaries.incident_district_monthly_counts(load(spark, d, "incidents"))


def period_counts(spark: SparkSession, d: str) -> DataFrame:
    return summaries.period_counts(_cur(spark, d, "requested_datetime"))


def category_breakdown(spark: SparkSession, d: str) -> DataFrame:
    return summaries.category_breakdown(_cur(spark, d))


def neighborhood_category_monthly(spark: SparkSession, d: str) -> DataFrame:
    return summaries.neighborhood_category_monthly(_cur(spark, d, "neighborhoods_sffind_boundaries"))


def neighborhood_scorecard(spark: SparkSession, d: str) -> DataFrame:
    return summaries.neighborhood_scorecard(_cur(spark, d, "neighborhoods_sffind_boundaries"), load(spark, d, "incidents"),
                                            load(spark, d, "permits"), load(spark, d, "businesses"))


def business_openings_by_neighborhood(spark: SparkSession, d: str) -> DataFrame:
    return summaries.business_openings_by_neighborhood(load(spark, d, "businesses"))


def permit_cost_summary(spark: SparkSession, d: str) -> DataFrame:
    return summaries.permit_cost_summary(load(spark, d, "permits"))


def permit_processing_times(spark: SparkSession, d: str) -> DataFrame:
    return summaries.permit_processing_times(load(spark, d, "permits"))


def incident_report_delays(spark: SparkSession, d: str) -> DataFrame:
    return summaries.incident_report_delays(load(spark, d, "incidents"))


def service_conditional_summary(spark: SparkSession, d: str) -> DataFrame:
    return summaries.service_conditional_summary(_cur(spark, d, "service_name"))


def clock_window_counts(spark: SparkSession, d: str) -> DataFrame:
    return summaries.clock_window_counts(_cur(spark, d, "service_name"))


def newest_requests_page(spark: SparkSession, d: str) -> DataFrame:
    return summaries.newest_requests_page(_cur(spark, d, "service_name"))


def request_hotspots(spark: SparkSession, d: str) -> DataFrame:
    return summaries.request_hotspots(_cur(spark, d, "address"))


def response_time_promises(spark: SparkSession, d: str) -> DataFrame:
    return follow_up.response_time_promises(_cur(spark, d, "service_subtype"))


def repeat_problem_episodes(spark: SparkSession, d: str) -> DataFrame:
    return follow_up.repeat_problem_episodes(_cur(spark, d, "address"))


def neighborhood_surprises(spark: SparkSession, d: str) -> DataFrame:
    return neighborhoods.neighborhood_surprises(_cur(spark, d, "neighborhoods_sffind_boundaries"), load(spark, d, "incidents"))


def permit_site_complaints(spark: SparkSession, d: str) -> DataFrame:
    return neighborhoods.permit_site_complaints(load(spark, d, "permits"), _cur(spark, d))


def business_survival(spark: SparkSession, d: str) -> DataFrame:
    return summaries.business_survival(load(spark, d, "businesses"))


def open_case_backlog(spark: SparkSession, d: str) -> DataFrame:
    return backlog.open_case_backlog(_cur(spark, d, "service_name"))


def invalid_coordinates(spark: SparkSession, d: str) -> DataFrame:
    return summaries.invalid_coordinates(_cur(spark, d), load(spark, d, "incidents"))


def validation_report(spark: SparkSession, d: str) -> DataFrame:
    """Every column as stored, so that missing and additional columns show."""
    return summaries.validation_report({t: spark.read.parquet(table_path(d, t)) for t in INPUT_TABLES})


def quality_report(spark: SparkSession, d: str) -> DataFrame:
    return summaries.quality_report({t: load(spark, d, t) for t in EVENT_TABLES})


# --- housing --------------------------------------------------------------------------------

def metro_metric_series(spark: SparkSession, d: str) -> DataFrame:
    """The series, one written per metric."""
    return _published(housing.metro_metric_series(load(spark, d, "metro_inventory")), "metro_metric_series", "metric")


def metro_year_matrices(spark: SparkSession, d: str) -> DataFrame:
    return housing.metro_year_matrices(load(spark, d, "metro_inventory"))


def metro_series_recency_rank(spark: SparkSession, d: str) -> DataFrame:
    return housing.metro_series_recency_rank(load(spark, d, "metro_inventory"))


def metro_all_regions_rolling(spark: SparkSession, d: str) -> DataFrame:
    return housing.metro_all_regions_rolling(load(spark, d, "metro_inventory"))


def metro_year_matrices_all_regions(spark: SparkSession, d: str) -> DataFrame:
    return housing.metro_year_matrices_all_regions(load(spark, d, "metro_inventory"))


def county_panel(spark: SparkSession, d: str) -> DataFrame:
    """The panel, written as Parquet and as CSV."""
    return refresh.write_county_panel(load(spark, d, "county_inventory"), run_folder(spark, "county_panel"))


def county_panel_all_counties(spark: SparkSession, d: str) -> DataFrame:
    return housing.county_panel_all_counties(load(spark, d, "county_inventory"))


def county_matrices(spark: SparkSession, d: str) -> DataFrame:
    return housing.county_matrices(housing.county_panel(load(spark, d, "county_inventory")))


def county_value_coercion_report(spark: SparkSession, d: str) -> DataFrame:
    return housing.county_value_coercion_report(load(spark, d, "county_inventory"))


def housing_revisions(spark: SparkSession, d: str) -> DataFrame:
    return revisions.housing_revisions(load(spark, d, "metro_inventory"), load(spark, d, "county_inventory"))


def changed_sources(spark: SparkSession, d: str) -> DataFrame:
    return state.changed_sources(load(spark, d, "source_versions"), load(spark, d, "source_state"))


def source_state_update(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild the outputs of changed housing files; the new state is written only after them."""
    root = run_folder(spark, "source_state_update")
    versions, previous = load(spark, d, "source_versions"), load(spark, d, "source_state")
    refresh.refresh_housing(load(spark, d, "metro_inventory"), load(spark, d, "county_inventory"), versions, previous, root)
    updated = state.source_state_update(versions, previous)
    parquet_sink(updated, f"{root}/source_state")
    return spark.read.schema(updated.schema).parquet(f"{root}/source_state")


def housing_snapshot_archive(spark: SparkSession, d: str) -> DataFrame:
    """Archive every housing version under its stamp, then report what each holds."""
    root = run_folder(spark, "housing_snapshot_archive")
    out = None
    for source in HOUSING_SOURCES:
        snapshot_archive(load(spark, d, source), f"{root}/{source}")
        archived = spark.read.schema(load(spark, d, source).schema).parquet(f"{root}/{source}")
        part = housing.snapshot_summary(archived, source)
        out = part if out is None else out.unionByName(part)
    return out


def _land_and_stream(spark: SparkSession, d: str, name: str) -> str:
    root = run_folder(spark, name)
    for source in HOUSING_SOURCES:
        landing = f"{root}/landing/{source}"
        snapshot_archive(load(spark, d, source), landing)
        query = snapshot_stream.start_snapshot_stream(spark, source, landing, root,
                                                      f"{root}/checkpoints/{source}")
        query.awaitTermination()
    return root


def housing_incremental_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Land every housing version, then rebuild outputs from the newest one only."""
    root = _land_and_stream(spark, d, "housing_incremental_refresh")
    return snapshot_stream.refresh_progress(spark, root, HOUSING_SOURCES)


def housing_snapshot_stream(spark: SparkSession, d: str) -> DataFrame:
    """Process housing versions as a stream; report each version and whether it was superseded."""
    root = _land_and_stream(spark, d, "housing_snapshot_stream")
    return snapshot_stream.processed_versions(spark, root, HOUSING_SOURCES)


# --- ingest and streams ---------------------------------------------------------------------

def service_request_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Upsert 311 rows into a new served table, quarantining rows without a request time."""
    return ingest.ingest_service_requests(load(spark, d, "service_requests"),
                                          run_folder(spark, "service_request_ingest"))


def incident_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Merge incident rows into a new served table keyed by row id."""
    return ingest.ingest_incidents(load(spark, d, "incidents"), run_folder(spark, "incident_ingest"))


def permit_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Merge permits, with parsed point and numeric cost, into a new served table."""
    return ingest.ingest_permits(load(spark, d, "permits"), run_folder(spark, "permit_ingest"))


def business_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Merge business locations, with parsed point, into a new served table."""
    return ingest.ingest_businesses(load(spark, d, "businesses"),
                                    run_folder(spark, "business_ingest"))


def _request_stream(spark: SparkSession, d: str, name: str) -> str:
    root = run_folder(spark, name)
    request_stream.start_request_stream(spark, d, f"{root}/tables",
                                        f"{root}/checkpoint").awaitTermination()
    return f"{root}/tables"


def service_request_stream_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Stream 311 rows into the current-state table."""
    return request_stream.current_state(spark, _request_stream(spark, d,
                                                               "service_request_stream_upsert"))


def service_request_stream_monthly_counts(spark: SparkSession, d: str) -> DataFrame:
    """Stream 311 rows into monthly counts per service name that follow revisions."""
    return request_stream.monthly_counts(
        spark, _request_stream(spark, d, "service_request_stream_monthly_counts"))


def incident_stream_group_anchors(spark: SparkSession, d: str) -> DataFrame:
    """Stream incident rows into each crime group's newest date and distinct row count."""
    root = run_folder(spark, "incident_stream_group_anchors")
    anchor_stream.start_anchor_stream(spark, d, f"{root}/tables",
                                      f"{root}/checkpoint").awaitTermination()
    return anchor_stream.group_anchors(spark, f"{root}/tables")


# --- the daily run --------------------------------------------------------------------------

def nightly_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Every trend, feed and housing output written once, state last."""
    return refresh.nightly_refresh(spark, d, run_folder(spark, "nightly_refresh"))
