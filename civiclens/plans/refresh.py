"""The daily refresh: every trend, feed and housing output in one run.

The current 311 versions are computed once and written to the output folder,
so every request output reads that table instead of re-collapsing the raw
versions.  Each output is checkpointed (computed once), then written; outputs
are published per category, so a category with no rows keeps its last output.

Housing outputs are rebuilt only if their file changed since the last run, by
the source state kept beside the published outputs.  Any failure raises.  The
state is written last, only after every output succeeded, so a failed run is
redone next time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from civiclens import presets
from civiclens.plans import feeds, housing, state, trends
from civiclens.plans.inputs import load, load_current_requests
from civiclens.schemas import SERVICE_REQUESTS, SOURCE_STATE
from civiclens.session import shared_root
from civiclens.sources import fs
from civiclens.sources.files import csv_scan
from civiclens.sources.served import commit_parts, latest_version, read_part
from civiclens.sources.sinks import csv_sink, parquet_sink, publish_partitions, published

PANEL_SCHEMA = StructType([StructField("date", DateType()), StructField("county", StringType()),
                           StructField("price_per_sqft", DoubleType()),
                           StructField("median_price", DoubleType())])


def write_county_panel(county: DataFrame, folder: str) -> DataFrame:
    """The county panel as Parquet, a part per county, and as one CSV file; returned as written."""
    panel = published(housing.county_panel(county), f"{folder}/county_panel", "county")
    csv_sink(panel, f"{folder}/county_panel_csv", order=["date", "county"], single_file=True, mode="overwrite")
    return panel


def refresh_housing(metro: DataFrame, county: DataFrame, versions: DataFrame, previous: DataFrame, root: str,
                    as_of: dt.date = presets.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Rebuild the housing outputs under ``root`` whose file changed since ``previous`` (the source
    state) or that were never built; return those rebuilt."""
    spark = metro.sparkSession
    changed = {row.source for row in state.changed_sources(versions, previous).where("changed").collect()}
    built: dict[str, DataFrame] = {}
    if "metro_inventory" in changed or not fs.exists(spark, f"{root}/housing/metro_year_matrices"):
        for name, df in (("metro_metric_series", housing.metro_metric_series(metro)),
                         ("metro_year_matrices", housing.metro_year_matrices(metro, as_of=as_of))):
            built[f"housing/{name}"] = published(df, f"{root}/housing/{name}", "metric")
    if "county_inventory" in changed or not fs.exists(spark, f"{root}/housing/county_matrices"):
        built["housing/county_panel"] = write_county_panel(county, f"{root}/housing")
        # the county chart reads the published panel back, as the charts do
        panel = csv_scan(spark, f"{root}/housing/county_panel_csv", PANEL_SCHEMA)
        built["housing/county_matrices"] = published(housing.county_matrices(panel), f"{root}/housing/county_matrices",
                                                     "measure")
    return built


def nightly_refresh(spark: SparkSession, base_dir: str, out_root: str,
                    as_of: dt.date = presets.DEFAULT_AS_OF, publish_root: str | None = None,
                    caption_templates: Mapping[str, str] | None = None) -> DataFrame:
    """Write every output that is due; return ``output, rows`` for each one written.

    Per-category outputs (trend matrices, feeds, housing) go to ``publish_root``
    (default ``out_root``), a folder kept from day to day: each run replaces the
    categories that have rows and leaves the last output of an empty one.  With
    it the run also keeps its source state there, and a housing file that hasn't
    changed since rebuilds nothing.  Everything else is written under
    ``out_root``, which must not exist yet.  ``caption_templates`` replace the
    captions of single categories.
    """
    shared_root(spark)  # checkpoints below need the shared folder
    kept = publish_root or out_root
    current_path = f"{out_root}/current_requests"
    parquet_sink(load_current_requests(spark, base_dir), current_path)
    cur = spark.read.schema(SERVICE_REQUESTS).parquet(current_path)
    inc, per, bus = (load(spark, base_dir, t) for t in ("incidents", "permits", "businesses"))

    outputs: dict[str, DataFrame] = {
        "trends/service_requests": trends.service_request_trends(cur, as_of),
        "trends/incidents": trends.incident_trends(inc, as_of),
        "trends/permits": trends.permit_trends(per, as_of),
        "trends/businesses": trends.business_opening_trends(bus, as_of),
        "feeds/requests": feeds.service_request_feed(cur, as_of, ordered=True),
        "feeds/incidents": feeds.incident_feed(inc, as_of, ordered=True),
        "feeds/permits": feeds.permit_feed(per, as_of, ordered=True),
        "feeds/businesses": feeds.business_activity_feed(bus, as_of, ordered=True),
    }
    summary, done = [], {}
    for name, df in outputs.items():
        done[name] = df.checkpoint()
        if "category" in df.columns:
            publish_partitions(done[name], f"{kept}/{name}", "category")
        else:
            parquet_sink(done[name], f"{out_root}/{name}")
        summary.append((name, done[name].count()))
    captions = feeds.captions_of({name[6:]: df for name, df in done.items() if name.startswith("feeds/")},
                                 cur, inc, per, bus, as_of, caption_templates).checkpoint()
    parquet_sink(captions, f"{out_root}/feeds/captions")
    summary.append(("feeds/captions", captions.count()))

    versions, state_log = load(spark, base_dir, "source_versions"), f"{kept}/source_state_log"
    previous = (load(spark, base_dir, "source_state") if latest_version(spark, state_log) is None
                else read_part(spark, state_log, "data", SOURCE_STATE))
    housing_built = refresh_housing(load(spark, base_dir, "metro_inventory"), load(spark, base_dir, "county_inventory"),
                                    versions, previous, kept, as_of)
    summary += [(name, df.count()) for name, df in housing_built.items()]

    new_state = state.source_state_update(versions, previous, as_of).checkpoint()
    parquet_sink(new_state, f"{out_root}/source_state")
    commit_parts(spark, state_log, {"data": new_state})
    summary.append(("source_state", new_state.count()))
    return spark.createDataFrame(summary, "output string, rows bigint")
