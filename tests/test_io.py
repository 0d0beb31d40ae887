"""Writers and served tables: reruns, empty categories, archive versions, refresh."""

# Records built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import table
from pyspark.sql import functions as F

from civiclens.plans import housing
from civiclens.schemas import SERVICE_REQUESTS
from civiclens.sources.sinks import csv_sink, publish_partitions, snapshot_archive
from civiclens.streaming import snapshots

T = dt.datetime


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_publish_keeps_last_output_of_empty_category(spark, scratch):
    out = os.path.join(scratch, "feeds")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "category string, v int")
    publish_partitions(first, out, "category")
    second = spark.createDataFrame([("a", 3)], "category string, v int")
    counts = {r.category: r.rows for r in publish_partitions(second, out, "category").collect()}
    assert counts == {"a": 1}
    got = rows_of(spark.read.parquet(out).select("category", "v"))
    assert got == [("a", 3), ("b", 2)]


def test_archive_never_overwrites_a_snapshot(spark, scratch):
    path = os.path.join(scratch, "archive")
    v1 = table(spark, "metro_inventory", [{"month_date_yyyymm": "202001", "cbsa_code": 1,
                                          "median_listing_price": 1.0, "snapshot": "20250101T000000Z"}])
    assert snapshot_archive(v1, path) == ["20250101T000000Z"]
    changed = v1.withColumn("median_listing_price", F.lit(9.0))
    v2 = table(spark, "metro_inventory", [{"month_date_yyyymm": "202002", "cbsa_code": 1,
                                          "median_listing_price": 2.0, "snapshot": "20250201T000000Z"}])
    assert snapshot_archive(changed.unionByName(v2), path) == ["20250201T000000Z"]
    back = spark.read.schema(v1.schema).parquet(path)
    assert rows_of(back.select("snapshot", "median_listing_price")) == [
        ("20250101T000000Z", 1.0), ("20250201T000000Z", 2.0)]


def test_archive_write_stopped_half_way_is_finished(spark, scratch):
    path = os.path.join(scratch, "archive")
    whole = table(spark, "metro_inventory", [{"cbsa_code": i, "snapshot": stamp} for i in range(4) for stamp in ("v1", "v2")])
    assert snapshot_archive(whole.where("snapshot = 'v1'"), path) == ["v1"]
    # rows of v2 that a stopped write left behind, without its mark
    whole.where("snapshot = 'v2' and cbsa_code < 2").write.mode("append").partitionBy("snapshot").parquet(path)
    assert snapshot_archive(whole, path) == ["v2"]
    assert snapshot_archive(whole, path) == []
    assert rows_of(spark.read.schema(whole.schema).parquet(path)) == rows_of(whole)


def _metro_version(spark, stamp, price):
    return table(spark, "metro_inventory", [
        {"month_date_yyyymm": m, "cbsa_code": 41860, "median_listing_price": price,
         "snapshot": stamp} for m in ("202001", "202002")] + [
        {"month_date_yyyymm": "Note: prose", "snapshot": stamp}])


def test_csv_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), "San Mateo County", 800.5, None),
                                (dt.date(2020, 2, 1), ' "Quoted", County ', None, 1250000.0)],
                               "date date, county string, price_per_sqft double, median_price double")
    path = os.path.join(scratch, "panel")
    csv_sink(df, path, order=["date", "county"], single_file=True)
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
    assert rows_of(back) == rows_of(df)


def test_json_records_round_trip_with_absent_keys(spark, scratch):
    from civiclens.schemas import SERVICE_REQUESTS
    from civiclens.sources.files import json_records_scan
    rows = table(spark, "service_requests", [
        {"service_request_id": 7, "requested_datetime": T(2025, 1, 2, 13, 38), "lat": "37.77",
         "service_name": "Noise"},
        {"service_request_id": 8, "updated_datetime": T(2025, 1, 3, 0, 0, 0, 500000)}])
    path = os.path.join(scratch, "records")
    # records as the portal sends them: every value as text, null fields left out
    rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns]).write.json(path)
    assert rows_of(json_records_scan(spark, path, SERVICE_REQUESTS)) == rows_of(rows)


def test_csv_scan_binds_by_name_and_coerces(spark, scratch):
    from civiclens.plans.refresh import PANEL_SCHEMA
    from civiclens.sources.files import csv_scan, union_batches
    path = os.path.join(scratch, "panel.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("county,extra,median_price,date,price_per_sqft\n"
                     "Marin County,x,1250000.0,2020-01-01,\n"
                     "Napa County,y,NA,2020-02-01,801.5\n")
    got = rows_of(csv_scan(spark, path, PANEL_SCHEMA))
    assert got == [(dt.date(2020, 1, 1), "Marin County", None, 1250000.0),
                   (dt.date(2020, 2, 1), "Napa County", 801.5, None)]
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(1, 2.0)], "k int, b double")
    assert rows_of(union_batches(a, b, a)) == sorted([(1, "x", None), (1, "x", None), (1, None, 2.0)],
                                                     key=repr)


def _copy_tables(spark, src: str, dst: str, replace: dict | None = None) -> None:
    from civiclens.jobs import INPUT_TABLES
    from civiclens.plans.inputs import load
    for name in INPUT_TABLES + ["source_versions", "source_state"]:
        df = (replace or {}).get(name) or load(spark, src, name)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_nightly_refresh_writes_every_output_then_state(spark, data_root, scratch):
    from civiclens.plans.refresh import nightly_refresh
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "out")
    summary = {r.output: r.rows for r in nightly_refresh(spark, base, out).collect()}
    assert summary["trends/service_requests"] == 60 and summary["source_state"] >= 1
    published = {p for p in os.listdir(os.path.join(out, "feeds", "requests")) if p.startswith("category=")}
    assert published and published <= {f"category={c}" for c in
                                        ("street_cleaning", "graffiti", "encampments", "tree_maintenance",
                                         "abandoned_vehicles", "sewage_backups", "street_sidewalk_defects",
                                         "human_waste", "noise_complaints")}
    assert any(f.endswith(".csv") for f in os.listdir(os.path.join(out, "housing", "county_panel_csv")))


def test_nightly_refresh_fails_loudly_and_keeps_state(spark, data_root, scratch):
    from civiclens.plans.inputs import load
    from civiclens.plans.refresh import nightly_refresh
    base = os.path.join(data_root, "sf0.001")
    broken = os.path.join(scratch, "tables")
    # a county file without any home-region county makes the county panel fail
    county = load(spark, base, "county_inventory").where(~F.lower(F.col("county_name")).contains(", ca"))
    _copy_tables(spark, base, broken, {"county_inventory": county})
    out = os.path.join(scratch, "out")
    with pytest.raises(ValueError):
        nightly_refresh(spark, broken, out)
    assert not os.path.exists(os.path.join(out, "source_state"))


def test_portal_reader_plans_one_partition_per_page_and_plugs_transports():
    from civiclens.sources.paged_api import PortalReader, _FileTransport, _transport
    from pyspark.sql.types import StringType, StructField, StructType

    class Pages:
        """A made-up portal of 2,501 rows served in pages."""

        def __init__(self, options):
            self.rows = [{"service_request_id": str(i), "service_name": "Noise"} for i in range(2501)]

        def count(self):
            return len(self.rows)

        def page(self, columns, offset, limit):
            return self.rows[offset:offset + limit]

    import sys
    import types
    module = types.ModuleType("portal_fixture")
    module.Pages = Pages
    sys.modules["portal_fixture"] = module
    options = {"transport": "portal_fixture:Pages", "page_size": "1000", "endpoint": "x"}
    schema = StructType([StructField("service_request_id", StringType()),
                         StructField("service_name", StringType())])
    reader = PortalReader(options, schema)
    parts = reader.partitions()
    assert [p.page for p in parts] == [0, 1, 2]
    rows = [r for p in parts for r in reader.read(p)]
    assert len(rows) == 2501 and rows[-1] == ("2500", "Noise")
    assert isinstance(_transport({"transport": "files", "endpoint": "/tmp"}), _FileTransport)


def test_daily_runs_keep_last_feed_of_an_empty_category(spark, data_root, scratch):
    from civiclens.plans.inputs import load
    from civiclens.plans.refresh import nightly_refresh
    base = os.path.join(data_root, "sf0.001")
    publish = os.path.join(scratch, "published")
    feeds_dir = os.path.join(publish, "feeds", "requests")

    def files():
        return {p: sorted(os.listdir(os.path.join(feeds_dir, p))) for p in os.listdir(feeds_dir)
                if p.startswith("category=")}

    nightly_refresh(spark, base, os.path.join(scratch, "day1"), publish_root=publish)
    first = files()
    assert "category=noise_complaints" in first and "category=street_cleaning" in first
    # the next day's tables have no noise cases, so that category has no rows
    day2 = os.path.join(scratch, "tables2")
    requests = load(spark, base, "service_requests").where(F.col("service_name") != "Noise")
    _copy_tables(spark, base, day2, {"service_requests": requests})
    written = nightly_refresh(spark, day2, os.path.join(scratch, "day2"), publish_root=publish).collect()
    assert not [row.output for row in written if row.output.startswith("housing/")]  # the same probes as before
    second = files()
    assert second["category=noise_complaints"] == first["category=noise_complaints"]
    assert second["category=street_cleaning"] != first["category=street_cleaning"]


def test_command_line_refresh(spark, data_root, scratch, capsys):
    from civiclens.__main__ import main
    out = os.path.join(scratch, "out")
    main([os.path.join(data_root, "sf0.001"), out, "2025-12-01",
          "--publish", os.path.join(scratch, "kept")])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["trends/service_requests"] == "60" and "source_state" in printed
    assert os.path.isdir(os.path.join(scratch, "kept", "feeds", "requests"))
    assert os.path.isdir(os.path.join(out, "source_state"))


def test_points_survive_json_records(spark, scratch):
    from civiclens.schemas import PERMITS
    from civiclens.sources.files import json_records_scan
    rows = table(spark, "permits", [{"record_id": 1, "location": ("Point", [-122.4, 37.7])}, {"record_id": 2, "location": None}])
    path = os.path.join(scratch, "records")
    rows.select(F.col("record_id").cast("string"), "location").write.json(path)
    assert rows_of(json_records_scan(spark, path, PERMITS)) == rows_of(rows)


def test_portal_pages_keep_points_and_must_be_whole(monkeypatch):
    import json

    from civiclens.schemas import PERMITS
    from civiclens.sources import paged_api

    class Pages:
        """A made-up portal that promises three rows and serves two."""

        def count(self):
            return 3

        def page(self, columns, offset, limit):
            return [{"record_id": 1, "location": {"type": "Point", "coordinates": [-122.4, 37.7]}}, {"record_id": 2}][offset:offset + limit]

    monkeypatch.setattr(paged_api, "_transport", lambda options: Pages())
    reader = paged_api.PortalReader({"page_size": "2"}, PERMITS)
    whole, short = reader.partitions()
    first, second = reader.read(whole)
    assert json.loads(first[-1]) == {"type": "Point", "coordinates": [-122.4, 37.7]} and second[-1] is None
    with pytest.raises(ValueError, match="promised 1"):
        list(reader.read(short))


def test_version_that_lands_in_parts_ends_complete(spark, scratch):
    landing, root, ckpt = (os.path.join(scratch, name) for name in ("landing", "state", "ckpt"))
    version = _metro_version(spark, "20250201T000000Z", 2.0)
    for month in ("202001", "202002"):
        version.where(F.col("month_date_yyyymm") == month).write.mode("append").partitionBy("snapshot").parquet(landing)
        snapshots.start_snapshot_stream(spark, "metro_inventory", landing, root, ckpt).awaitTermination()
    assert [r.rows_written for r in snapshots.refresh_progress(spark, root, ["metro_inventory"]).collect()] == [8]
