"""Open-case backlog against a count by definition, and revisions of housing figures."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from civiclens.plans.backlog import open_case_backlog
from civiclens.plans.revisions import housing_revisions
from civiclens.schemas import COUNTY_INVENTORY, METRO_INVENTORY

CASES = "service_name string, requested_datetime timestamp_ntz, closed_date timestamp_ntz"


def plain_backlog(cases: list[tuple]) -> dict:
    """Ages of the open cases by service and month, month after month."""
    newest = max(asked for _, asked, _ in cases if asked)
    month, ages = dt.datetime(2020, 1, 1), defaultdict(list)
    while (month.year, month.month) < (newest.year, newest.month):
        end = (month + dt.timedelta(days=31)).replace(day=1)
        for service, asked, closed in cases:
            if asked and asked < end and (closed is None or closed >= end) and not (closed and closed < asked):
                ages[service, month.date()].append((end - asked) / dt.timedelta(days=1))
        month = end
    return {key: (len(values), pytest.approx(sum(values) / len(values))) for key, values in ages.items()}


def test_backlog_matches_a_count_by_definition(spark):
    draw = random.Random(2)

    def moment(year: int) -> dt.datetime:
        return dt.datetime(year, draw.randrange(1, 13), draw.choice([1, 1, 15, 28]), draw.choice([0, 0, 13]), 0, 0, draw.choice([0, 123456]))

    cases = [(draw.choice("ab "), moment(draw.randrange(2018, 2023)), draw.choice([None, moment(draw.randrange(2018, 2025))]))
             for _ in range(300)]
    cases += [("a", None, None), ("a", None, dt.datetime(2021, 1, 1)), ("only", dt.datetime(2019, 5, 1), dt.datetime(2021, 3, 1))]
    found = open_case_backlog(spark.createDataFrame(cases, CASES).repartition(3)).collect()
    assert {(row.service_name, row.month): (row.open_cases, row.mean_age_days) for row in found} == plain_backlog(cases)
    assert len(found) == len({(row.service_name, row.month) for row in found})
    assert open_case_backlog(spark.createDataFrame([], CASES)).count() == 0


def test_revisions_compare_with_the_version_before(spark):
    nan = float("nan")

    def metro(code, month, snapshot, price):
        row = dict.fromkeys(METRO_INVENTORY.fieldNames()) | {
            "cbsa_code": code, "month_date_yyyymm": month, "snapshot": snapshot, "median_listing_price": price}
        return tuple(row.values())

    def county(fips, month, snapshot, price):
        row = dict.fromkeys(COUNTY_INVENTORY.fieldNames()) | {
            "county_fips": fips, "month_date_yyyymm": month, "snapshot": snapshot, "median_listing_price": price}
        return tuple(row.values())

    metros = [metro(1, "202001", "v1", 100.0), metro(1, "202001", "v2", 110.0), metro(1, "202001", "v3", 110.0),
              metro(2, "202001", "v1", 5.0), metro(2, "202001", "v3", 6.0),  # not in v2: no change to report
              metro(3, "202001", "v1", nan), metro(3, "202001", "v2", None), metro(3, "202001", "v3", 7.0),
              metro(4, "202001", "v2", 0.0), metro(4, "202001", "v3", 1.0),
              metro(None, "202001", "v2", 1.0), metro(None, "202001", "v3", 2.0), metro(1, "a note", "v3", None)]
    counties = [county("06", "202001", "v1", " 1000 "), county("06", "202001", "v9", "1,250"), county("07", "202001", "v1", "NA"),
                county("07", "202001", "v9", "")]
    found = housing_revisions(spark.createDataFrame(metros, METRO_INVENTORY), spark.createDataFrame(counties, COUNTY_INVENTORY)).collect()
    assert {(row.source[:5], row.region, row.snapshot, row.old_value, row.new_value, row.change_share) for row in found} == {
        ("metro", "1", "v2", 100.0, 110.0, 0.1), ("metro", "3", "v3", None, 7.0, None), ("metro", "4", "v3", 0.0, 1.0, None),
        ("count", "06", "v9", 1000.0, None, None)}
    assert {(row.metric, row.month) for row in found} == {("median_listing_price", dt.date(2020, 1, 1))}
