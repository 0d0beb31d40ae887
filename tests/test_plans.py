"""Physical plans: no Python UDFs, filters reach the scan, windows are partitioned."""

from __future__ import annotations

import pytest

from civiclens import jobs
from civiclens.plans import feeds, housing, trends
from civiclens.plans.inputs import load, load_current_requests

PLAN_JOBS = ["incident_trends", "permit_trends", "business_opening_trends", "feed_captions", "metro_all_regions_rolling",
             "request_address_labels", "quality_report", "validation_report", "open_case_backlog", "housing_revisions",
             "neighborhood_scorecard"]

# These jobs return what they have written, so the plan that counts is the one they write from.
WRITTEN = {
    "service_request_trends": lambda spark, d: trends.service_request_trends(load_current_requests(spark, d)),
    "service_request_feed": lambda spark, d: feeds.service_request_feed(load_current_requests(spark, d), ordered=True),
    "incident_feed": lambda spark, d: feeds.incident_feed(load(spark, d, "incidents"), ordered=True),
    "permit_feed": lambda spark, d: feeds.permit_feed(load(spark, d, "permits"), ordered=True),
    "business_activity_feed": lambda spark, d: feeds.business_activity_feed(load(spark, d, "businesses"), ordered=True),
    "metro_metric_series": lambda spark, d: housing.metro_metric_series(load(spark, d, "metro_inventory")),
    "county_panel": lambda spark, d: housing.county_panel(load(spark, d, "county_inventory")),
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [*PLAN_JOBS, *WRITTEN])
def test_no_python_evaluation(spark, sf001, name):
    text = plan((WRITTEN.get(name) or getattr(jobs, name))(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_trend_window_start_reaches_the_scan(spark, sf001):
    text = plan(jobs.incident_trends(spark, sf001))
    assert "PushedFilters: [IsNotNull(incident_date), GreaterThanOrEqual(incident_date" in text


def test_projection_is_pruned_at_the_scan(spark, sf001):
    text = plan(jobs.permit_cost_labels(spark, sf001))
    assert "ReadSchema: struct<record_id:bigint,estimated_cost:string>" in text


def test_rolling_window_is_partitioned_by_series(spark, sf001):
    text = plan(jobs.metro_all_regions_rolling(spark, sf001))
    assert "Window [" in text and "[cbsa_code#" in text.split("Window [", 1)[1].split("\n", 1)[0]


def test_permit_window_start_reaches_the_scan(spark, sf001):
    text = plan(jobs.permit_trends(spark, sf001))
    assert "Or(GreaterThanOrEqual(issued_date" in text and "GreaterThanOrEqual(completed_date" in text


def test_year_matrix_prunes_the_unused_rolling_window(spark, sf001):
    text = plan(jobs.metro_year_matrices(spark, sf001))
    assert "Window [" not in text


def test_feed_rows_scan_only_from_the_earliest_window(spark, sf001):
    text = plan(WRITTEN["incident_feed"](spark, sf001))
    assert "GreaterThanOrEqual(incident_date,ScalarSubquery" in text
