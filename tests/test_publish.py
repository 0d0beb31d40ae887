"""Published outputs: files in order, and housing rebuilt only when its file changed."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from builders import table

from civiclens.plans import feeds, housing
from civiclens.plans.refresh import refresh_housing
from civiclens.sources.sinks import parquet_sink, published

DAY = dt.datetime(2025, 6, 1)


def in_file_order(folder: str, column: str) -> list:
    """Values of ``column`` from all files of ``folder``, by file name."""
    return [value for path in sorted(glob.glob(f"{folder}/*.parquet")) for value in pq.ParquetFile(path).read()[column].to_pylist()]


@pytest.fixture()
def many_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_feed_files_are_newest_first(spark, scratch, many_files):
    times = [DAY + dt.timedelta(minutes=7 * i % 1440) for i in range(400)]
    incidents = table(spark, "incidents", [
        {"row_id": i, "incident_datetime": time, "incident_date": DAY, "incident_category": "Motor Vehicle Theft",
         "latitude": "37.7", "longitude": "-122.4"} for i, time in enumerate(times)]).repartition(5)
    out = published(feeds.incident_feed(incidents, ordered=True), f"{scratch}/incidents", "category")
    assert out.count() == 800
    for group in ("property_crimes", "vehicle_related"):
        folder = f"{scratch}/incidents/category={group}"
        assert len(glob.glob(f"{folder}/*.parquet")) > 1
        assert in_file_order(folder, "row_id") == sorted(range(400), key=lambda i: (-times[i].timestamp(), i))
    openings = table(spark, "businesses", [
        {"ttxid": f"{i:03}", "city": "SF", "location_start_date": DAY - dt.timedelta(days=i % 7), "location": ("Point", [-122.4, 37.7])}
        for i in range(200)]).repartition(5)
    parquet_sink(feeds.business_activity_feed(openings, ordered=True), f"{scratch}/openings")
    assert in_file_order(f"{scratch}/openings", "ttxid") == [f"{i:03}" for i in sorted(range(200), key=lambda i: (i % 7, i))]


def test_captions_of_computed_feeds_equal_the_others(spark, data_root):
    from civiclens.plans.inputs import load, load_current_requests
    base = os.path.join(data_root, "sf0.01")
    events = [load_current_requests(spark, base), *(load(spark, base, name) for name in ("incidents", "permits", "businesses"))]
    builders = {"requests": feeds.service_request_feed, "incidents": feeds.incident_feed, "permits": feeds.permit_feed,
                "businesses": feeds.business_activity_feed}
    done = {name: build(rows) for (name, build), rows in zip(builders.items(), events)}
    mine = {"graffiti": "{count} on {date}"}
    assert (sorted(feeds.captions_of(done, *events, templates=mine).collect())
            == sorted(feeds.feed_captions(*events, templates=mine).collect()))


def test_unchanged_housing_files_rebuild_nothing(spark, scratch):
    metro = table(spark, "metro_inventory", [{"month_date_yyyymm": "202001", "cbsa_code": 41860, "median_listing_price": 1.0, "snapshot": "a"}])
    county = table(spark, "county_inventory", [{"month_date_yyyymm": "202001", "county_name": "Marin, CA", "median_listing_price": "5", "snapshot": "a"}])
    probes = [{"source": source, "etag": "1", "fetched_at": DAY} for source in ("metro_inventory", "county_inventory")]
    versions, state = table(spark, "source_versions", probes), table(spark, "source_state", [
        {"source": row["source"], "etag": "1"} for row in probes])
    changed = table(spark, "source_versions", [*probes, {"source": "county_inventory", "etag": "2", "fetched_at": DAY + dt.timedelta(1)}])
    every = {"housing/metro_metric_series", "housing/metro_year_matrices", "housing/county_panel", "housing/county_matrices"}
    assert set(refresh_housing(metro, county, versions, state, scratch)) == every  # nothing there yet
    files = set(glob.glob(f"{scratch}/housing/**", recursive=True))
    assert refresh_housing(metro, county, versions, state, scratch) == {}
    assert set(glob.glob(f"{scratch}/housing/**", recursive=True)) == files
    rebuilt = refresh_housing(metro, county, changed, state, scratch)
    assert set(rebuilt) == {"housing/county_panel", "housing/county_matrices"}
    assert [tuple(row)[1:] for row in rebuilt["housing/county_panel"].collect()] == [
        tuple(row)[1:] for row in housing.county_panel(county).collect()]
    assert glob.glob(f"{scratch}/housing/county_panel_csv/*.csv")
