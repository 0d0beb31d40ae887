"""Merging successive reads of tables that have no update time."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from civiclens.plans.locations import sync_locations, synced_locations

SCHEMA = StructType([StructField("id", LongType()), StructField("status", StringType()), StructField("cost", DoubleType())])


@pytest.fixture()
def reads(scratch) -> str:
    """Two made-up portal reads: text values, absent keys for nulls, nested points."""
    point = {"type": "Point", "coordinates": [-122.4, 37.7]}
    pages = {
        "a/permits": [{"record_id": "1", "issued_date": "2025-01-02T00:00:00.000", "location": point}, {"record_id": "2"}],
        "b/permits": [{"record_id": "1", "issued_date": "2025-01-02T00:00:00.000", "completed_date": "2025-08-01T10:30:00.000", "location": point},
                      {"record_id": "2"}, {"record_id": "3", "location": {"type": "Point", "coordinates": [-122.4]}}],
        "a/businesses": [{"ttxid": "x-1", "location_start_date": "2020-01-01T00:00:00.000"}],
        "b/businesses": [{"ttxid": "x-1", "location_start_date": "2020-01-01T00:00:00.000", "location": point}, {"status": "no id"}],
    }
    for name, records in pages.items():
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/page.json", "w", encoding="utf-8") as handle:
            handle.writelines(json.dumps(record) + "\n" for record in records)
    return scratch


def test_two_json_reads_merge_and_a_rerun_changes_nothing(spark, reads):
    root, want = f"{reads}/served", {
        ("permits", "1", "2025-01-02 00:00:00", "2025-08-01 10:30:00", "-122.4", "37.7", "updated"),
        ("permits", "2", "None", "None", "None", "None", "unchanged"),
        ("permits", "3", "None", "None", "None", "None", "new"),
        ("businesses", "x-1", "2020-01-01 00:00:00", "None", "-122.4", "37.7", "unchanged"),
    }
    for _ in range(2):
        sync_locations(spark, f"{reads}/a", root, "2025-07-01")
        sync_locations(spark, f"{reads}/b", root, "2025-07-02")
        assert {tuple(map(str, row)) for row in synced_locations(spark, root).collect()} == want
