"""Operators and job rules on small hand-built tables (edge cases included)."""

# Records built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt

import pytest
from builders import table
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civiclens.operators import (current_versions, drop_empty_measures, recency_rank,
                                 rolling_mean, tag_categories, year_value_matrix)
from civiclens.plans import feeds, housing, state, trends
from civiclens.presets import INCIDENT_GROUPS, REQUEST_FEED_CATEGORIES

T = dt.datetime


def test_current_version_is_latest_then_greatest_row(spark):
    rows = table(spark, "service_requests", [
        {"service_request_id": 1, "updated_datetime": T(2025, 1, 1), "status_description": "Open"},
        {"service_request_id": 1, "updated_datetime": T(2025, 1, 2), "status_description": "Open"},
        {"service_request_id": 1, "updated_datetime": T(2025, 1, 2), "status_description": "Closed"},
        {"service_request_id": 1, "updated_datetime": T(2025, 1, 2), "status_description": None},
        {"service_request_id": 2, "updated_datetime": T(2025, 1, 1), "service_name": "Noise"},
        {"service_request_id": 2, "updated_datetime": T(2025, 1, 1), "service_name": "Noise"},
    ])
    got = {r.service_request_id: r for r in
           current_versions(rows.repartition(3), "service_request_id", "updated_datetime").collect()}
    assert len(got) == 2
    assert got[1].status_description == "Open"  # "Open" > "Closed" > NULL at the tie
    assert got[2].service_name == "Noise"


def test_tags_overlap_and_like_underscore(spark):
    rows = table(spark, "service_requests", [
        {"service_request_id": 1, "service_name": "Street and Sidewalk Cleaning",
         "service_details": "human_waste_or_urine"},
        {"service_request_id": 2, "service_name": "Other", "service_subtype": "abandoned vehicle"},
        {"service_request_id": 3, "service_name": "street and sidewalk cleaning "},
        {"service_request_id": 4, "service_name": None},
    ])
    got = sorted(tuple(r) for r in tag_categories(rows, REQUEST_FEED_CATEGORIES)
                 .select("service_request_id", "category").collect())
    assert got == [(1, "human_waste"), (1, "street_cleaning"), (2, "abandoned_vehicles")]


def test_vehicle_theft_is_in_two_groups(spark):
    rows = table(spark, "incidents", [{"row_id": 1, "incident_category": "Motor Vehicle Theft"}])
    got = sorted(r.category for r in tag_categories(rows, INCIDENT_GROUPS).collect())
    assert got == ["property_crimes", "vehicle_related"]


def test_rolling_mean_matches_published_vector(spark):
    values = [5636, 5514, 5646, 5463, 4579, 2987, 2736, 3012, 3378, 3833, 4300, 4532, 4418]
    df = spark.createDataFrame([("m", i, float(v)) for i, v in enumerate(values)],
                               "metric string, i int, value double")
    got = [r.r for r in rolling_mean(df, "value", "i", ["metric"], 12, "r").orderBy("i").collect()]
    assert got[0] == 5636.0 and got[1] == 5575.0
    assert got[11] == pytest.approx(4301.333333333333)
    assert got[12] == pytest.approx(4199.833333333333)


def test_rolling_mean_skips_nulls_and_all_null_is_null(spark):
    df = spark.createDataFrame([("m", 1, None), ("m", 2, 4.0), ("n", 1, None)],
                               "metric string, i int, value double")
    got = {(r.metric, r.i): r.r for r in rolling_mean(df, "value", "i", ["metric"], 12, "r").collect()}
    assert got == {("m", 1): None, ("m", 2): 4.0, ("n", 1): None}


def test_matrix_duplicate_cell_fails(spark):
    df = spark.createDataFrame([("m", dt.date(2021, 1, 1), 1.0), ("m", dt.date(2021, 1, 1), 2.0)],
                               "metric string, date date, value double")
    spine = spark.createDataFrame([("m",)], "metric string")
    with pytest.raises(PySparkException):
        year_value_matrix(df, ["metric"], "date", "value", [2021], spine).collect()


def test_recency_rank_slots(spark):
    df = spark.createDataFrame([("a", y) for y in range(2015, 2024)], "category string, year int")
    got = {r.year: (r.rank, r.is_newest, r.slot) for r in recency_rank(df, "year", ["category"]).collect()}
    assert got[2023] == (0, True, 0) and got[2022] == (1, False, 1) and got[2015] == (8, False, 5)


def test_empty_measures_dropped_only_when_all_null(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, None, None)], "k int, a double, b double")
    assert [r.k for r in drop_empty_measures(df, ["a", "b"]).collect()] == [1]


def test_trend_excludes_anchor_month_and_later_times_on_last_day(spark):
    rows = table(spark, "service_requests", [
        {"service_request_id": 1, "updated_datetime": T(2025, 3, 31), "requested_datetime": T(2025, 3, 31),
         "service_name": "Tree Maintenance"},
        {"service_request_id": 2, "updated_datetime": T(2025, 3, 1), "requested_datetime": T(2025, 2, 28, 10),
         "service_name": "Tree Maintenance"},
        {"service_request_id": 3, "updated_datetime": T(2025, 3, 1), "requested_datetime": T(2025, 2, 28),
         "service_name": "Tree Maintenance"},
    ])
    out = trends.service_request_trends(rows, as_of=dt.date(2025, 6, 10))
    got = {(r.category, r.month_num): r["2025"] for r in out.collect()}
    assert got[("tree_maintenance", 2)] == 1  # only the midnight row of the last day
    assert got[("tree_maintenance", 3)] is None
    assert got[("graffiti", 1)] is None  # categories without rows keep 12 NULL months
    assert out.count() == 60


def test_business_trend_counts_whole_last_day_and_clamps_future_anchor(spark):
    rows = table(spark, "businesses", [
        {"ttxid": "a", "city": "SF", "dba_start_date": T(2030, 1, 1)},
        {"ttxid": "b", "city": "San Fran", "dba_start_date": T(2025, 5, 31, 10)},
        {"ttxid": "c", "city": "san francisco", "dba_start_date": T(2025, 5, 3)},
    ])
    out = trends.business_opening_trends(rows, as_of=dt.date(2025, 6, 10))
    got = {r.month_num: r["2025"] for r in out.collect()}
    assert got[5] == 1 and got[6] is None


def test_request_feed_fallback_window_without_rows(spark):
    rows = table(spark, "service_requests", [
        {"service_request_id": 1, "updated_datetime": T(2025, 1, 1), "requested_datetime": T(2025, 1, 9, 8),
         "service_name": "Other", "lat": "37.7", "long": "-122.4"}])
    tagged = feeds.request_tags(rows)
    w = {r.category: r for r in feeds.request_windows(tagged, dt.date(2025, 1, 10)).collect()}
    assert w["graffiti"].win_start == T(2025, 1, 8) and w["graffiti"].first_day == dt.date(2025, 1, 8)
    assert w["graffiti"].end_point == T(2025, 1, 9, 23, 59, 59)


def test_incident_week_window_keeps_eight_dates(spark):
    rows = table(spark, "incidents", [
        {"row_id": i, "incident_date": T(2025, 1, d), "incident_datetime": T(2025, 1, d, 18),
         "incident_category": "Drug Offense", "latitude": "37.7", "longitude": "-122.4"}
        for i, d in enumerate([2, 3, 10, 10])] + [
        {"row_id": 1, "incident_date": T(2025, 1, 3), "incident_datetime": T(2025, 1, 3, 18),
         "incident_category": "Drug Offense", "latitude": "37.7", "longitude": "-122.4"}])
    got = sorted((r.row_id, r.days_ago) for r in feeds.incident_feed_rows(rows, dt.date(2025, 2, 1)).collect())
    assert got == [(1, 6.2), (2, -0.8), (3, -0.8)]


def test_business_activity_types(spark):
    rows = table(spark, "businesses", [
        {"ttxid": "same", "city": "SF", "dba_start_date": T(2025, 1, 9, 17), "location_start_date": T(2025, 1, 9),
         "location": ("Point", [-122.4, 37.7])},
        {"ttxid": "moved", "city": "SF", "dba_start_date": T(2020, 1, 1), "location_start_date": T(2025, 1, 9),
         "location": ("Point", [-122.4, 37.7])},
        {"ttxid": "odd", "city": "SF", "dba_start_date": None, "location_start_date": T(2025, 1, 9),
         "location": ("Point", [-122.4, 37.7])},
        {"ttxid": "nopoint", "city": "SF", "location_start_date": T(2025, 1, 9), "location": ("Point", [])},
    ])
    got = {r.ttxid: r.activity_type for r in feeds.business_feed_rows(rows, dt.date(2025, 1, 10)).collect()}
    assert got == {"same": "New Business", "moved": "Business Relocation", "odd": "Unknown"}


def test_county_panel_normalises_names_and_fails_without_counties(spark):
    rows = table(spark, "county_inventory", [
        {"month_date_yyyymm": "202001", "county_fips": "1", "county_name": "\tSan Mateo, CA ",
         "median_listing_price": "1,250", "median_listing_price_per_square_foot": " 800 ",
         "snapshot": "20250101T000000Z"},
        {"month_date_yyyymm": "Note: prose", "county_fips": "1", "county_name": "San Mateo, CA",
         "snapshot": "20250101T000000Z"},
    ])
    got = [tuple(r) for r in housing.county_panel(rows).collect()]
    assert got == [(dt.date(2020, 1, 1), "San Mateo County", 800.0, None)]
    other = table(spark, "county_inventory", [
        {"month_date_yyyymm": "202001", "county_fips": "2", "county_name": "Kern, CA",
         "median_listing_price": "1", "snapshot": "20250101T000000Z"}])
    with pytest.raises(ValueError):
        housing.county_panel(other)


def test_metro_series_uses_newest_version_and_nan_is_null(spark):
    rows = table(spark, "metro_inventory", [
        {"month_date_yyyymm": "202001", "cbsa_code": 41860, "median_listing_price": 1.0, "snapshot": "20250101T000000Z"},
        {"month_date_yyyymm": "202001", "cbsa_code": 41860, "median_listing_price": float("nan"),
         "snapshot": "20250201T000000Z"},
        {"month_date_yyyymm": "202002", "cbsa_code": 41860, "median_listing_price": 3.0, "snapshot": "20250201T000000Z"},
    ])
    got = {r.date: (r.value, r.value_rolling_12m) for r in
           housing.metro_metric_series(rows).where(F.col("metric") == "median_listing_price").collect()}
    assert got == {dt.date(2020, 1, 1): (None, None), dt.date(2020, 2, 1): (3.0, 3.0)}


def test_new_etag_with_same_last_modified_is_skipped(spark):
    versions = table(spark, "source_versions", [
        {"source": "a", "etag": "new", "last_modified": "Mon", "fetched_at": T(2025, 1, 2)},
        {"source": "a", "etag": "old", "last_modified": "Sun", "fetched_at": T(2025, 1, 1)},
        {"source": "b", "etag": "", "last_modified": "", "fetched_at": T(2025, 1, 1)},
        {"source": "c", "etag": "x", "last_modified": None, "fetched_at": T(2025, 1, 1)}])
    st = table(spark, "source_state", [{"source": "a", "etag": "old", "last_modified": "Mon"},
                                       {"source": "b", "etag": "", "last_modified": ""},
                                       {"source": "d", "etag": "k", "last_modified": "Tue"}])
    got = {r.source: r.changed for r in state.changed_sources(versions, st).collect()}
    assert got == {"a": False, "b": True, "c": True}
    upd = {r.source: tuple(r)[1:] for r in state.source_state_update(versions, st, dt.datetime(2025, 12, 1)).collect()}
    assert upd["a"] == ("old", "Mon", None)
    assert upd["c"] == ("x", None, "2025-12-01T00:00:00")
    assert upd["d"] == ("k", "Tue", None)


def test_lookup_label_with_title_case_fallback(spark):
    from civiclens.functions import title_case
    from civiclens.operators import lookup_label
    df = spark.createDataFrame([("san mateo, ca",), ("kern, ca",), (None,)], "k string")
    out = lookup_label(df, "k", {"san mateo, ca": "San Mateo County"}, "label",
                       default=title_case(F.col("k")))
    assert sorted((r.k or "", r.label) for r in out.collect()) == [
        ("", None), ("kern, ca", "Kern, Ca"), ("san mateo, ca", "San Mateo County")]


def test_parse_timestamp(spark):
    from civiclens.functions import parse_timestamp
    df = spark.createDataFrame([("2025-01-02T13:38:00.000",), ("not a time",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_timestamp(F.col("v"))).collect()] == [T(2025, 1, 2, 13, 38), None, None]


@pytest.mark.parametrize("offset", [0, 20, 95, 1000])
def test_pages_match_a_full_sort_at_every_depth(spark, offset):
    from civiclens.plans.summaries import newest_requests_page
    rows = [{"service_request_id": i, "service_name": "Noise",
             "requested_datetime": None if i % 9 == 0 else T(2025, 1, 1 + i % 3, i % 5, i % 2)} for i in range(120)]
    wanted = sorted(rows, key=lambda r: (r["requested_datetime"] is None, -(r["requested_datetime"] or T(1970, 1, 2)).timestamp(),
                                         r["service_request_id"]))
    page = newest_requests_page(table(spark, "service_requests", rows), limit=50, offset=offset)
    assert [(r.position, r.service_request_id) for r in page.orderBy("position").collect()] == [
        (at + 1, r["service_request_id"]) for at, r in enumerate(wanted)][offset:offset + 50]


def test_narrow_versions_equal_full_ones(spark):
    # equal update times: the rows themselves settle which version counts
    rows = table(spark, "service_requests", [
        {"service_request_id": i % 7, "updated_datetime": T(2025, 1, 1), "service_name": f"Name {i % 3}",
         "status_notes": [None, "a", "b"][i % 3], "lat": str(i)} for i in range(60)])
    full = current_versions(rows, "service_request_id", "updated_datetime")
    narrow = current_versions(rows, "service_request_id", "updated_datetime", through="service_name")
    assert narrow.columns[-1] == "service_name"
    assert sorted(narrow.collect(), key=repr) == sorted(full.select(*narrow.columns).collect(), key=repr)


def test_validation_reports_missing_and_additional_columns(spark):
    from civiclens.operators import validation_report
    report = validation_report(spark.createDataFrame([(1, None), (2, "x")], "row_id long, extra string"), "incidents", ["incident_date"])
    assert {r.column_name: (r.required, r.rows, r.nulls) for r in report.collect()} == {
        "row_id": (False, 2, 0), "extra": (False, 2, 1), "incident_date": (True, 2, None)}


def test_long_datetime_in_a_daylight_saving_gap(spark):
    from civiclens.functions import long_datetime
    df = spark.createDataFrame([(T(2025, 3, 9, 2, 30),), (T(2025, 3, 9, 12, 5),), (None,)], "v timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [r[0] for r in df.select(long_datetime(F.col("v"))).collect()] == [
            "March 09, 2025 02:30 AM", "March 09, 2025 12:05 PM", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trend_revisions_follow_moved_and_late_cases(spark):
    from civiclens.plans.trends import trend_revisions
    def case(i, updated, requested, name):
        return {"service_request_id": i, "updated_datetime": updated, "requested_datetime": requested, "service_name": name}
    rows = [case(1, T(2025, 5, 2), T(2025, 5, 1), "Graffiti"), case(1, T(2025, 11, 1), T(2025, 5, 1), "Tree Maintenance"),
            case(2, T(2025, 11, 2), T(2025, 4, 1), "Graffiti"), case(3, T(2025, 4, 2), T(2025, 4, 2), "Encampment")]
    found = {(r.category, r.month.month): (r.count_then, r.count_now, r.change)
             for r in trend_revisions(table(spark, "service_requests", rows + rows[:1])).collect()}
    assert found == {("graffiti", 5): (1, 0, -1), ("tree_maintenance", 5): (0, 1, 1), ("graffiti", 4): (0, 1, 1)}


def test_hotspots_rank_addresses_of_complete_months(spark):
    from civiclens.plans.summaries import request_hotspots
    places = ["1 A ST, X", "1 a st", "2 B ST", None, ", CA"]
    rows = [{"service_request_id": i, "service_name": "Tree Maintenance", "requested_datetime": T(2025, 3, 1 + i),
             "address": place} for i, place in enumerate(places)]
    rows.append({"service_request_id": 9, "service_name": "Tree Maintenance", "requested_datetime": T(2025, 4, 2), "address": "2 B ST"})
    found = [tuple(r)[:5] for r in request_hotspots(table(spark, "service_requests", rows)).orderBy("rank").collect()]
    assert found == [("tree_maintenance", 1, "1 A ST", 2, 2), ("tree_maintenance", 2, "2 B ST", 1, 1)]


def test_location_coverage_counts_only_located_rows(spark):
    from civiclens.plans.feeds import location_feed_coverage
    spot = ("Point", [-122.4, 37.7])
    permits = table(spark, "permits", [{"record_id": 1, "issued_date": T(2025, 6, 9), "location": spot}] * 2 + [
        {"record_id": 2, "issued_date": T(2025, 6, 10), "location": None}, {"record_id": 3, "issued_date": T(2020, 1, 1), "location": spot}])
    businesses = table(spark, "businesses", [{"ttxid": "a", "city": "SF", "location_start_date": T(2027, 1, 1), "location": spot}])
    found = {r.category: (r.in_window, r.all_time) for r in location_feed_coverage(permits, businesses).collect()}
    assert found == {"issued": (1, 2), "completed": (0, 0), "openings": (0, 1)}


def test_numbers_and_periods_end_with_their_last_digit(spark):
    from civiclens.functions.dates import parse_period
    from civiclens.functions.numbers import cost_label, plain_decimal
    df = spark.createDataFrame([("100\n", "202001\n"), ("9007199254740993", "202001")], "cost string, period string")
    first, second = df.select(cost_label(F.col("cost")), parse_period(F.col("period")).isNull()).collect()
    assert tuple(first) == ("Unknown", True)
    assert tuple(second) == ("9,007,199,254,740,993", False)


def test_range_filter_bounds(spark):
    from civiclens.operators import date_range_filter
    rows = spark.createDataFrame([(i,) for i in (1, 2, 3, None)], "v int")
    assert [r.v for r in date_range_filter(rows, "v", F.lit(1), F.lit(3)).collect()] == [1, 2]
    assert [r.v for r in date_range_filter(rows, "v", end=F.lit(3), end_inclusive=True).collect()] == [1, 2, 3]
    assert date_range_filter(rows, "v").count() == 4


def test_shaping_to_an_output_contract(spark):
    from civiclens.operators import category_filter, conform_columns, project_columns
    rows = spark.createDataFrame([(1, None), (2, "x")], "id int, label string")
    full = conform_columns(rows, {"label": "unused", "city": "SF"})
    out = project_columns(full, {"place": "city", "name": "label", "twice": F.col("id") * 2})
    assert out.columns == ["place", "name", "twice"] and [tuple(r) for r in out.collect()] == [("SF", None, 2), ("SF", "x", 4)]
    with pytest.raises(ValueError, match="absent"):
        project_columns(rows, {"a": "absent"})
    assert [r.id for r in category_filter(rows, "label = 'x'").collect()] == [2]
