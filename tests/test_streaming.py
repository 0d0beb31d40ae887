"""Streaming jobs over files that land in several batches, with restarts."""

# Records built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from builders import table

from civiclens.operators import current_versions
from civiclens.plans.summaries import service_monthly_counts
from civiclens.schemas import INCIDENTS, SERVICE_REQUESTS
from civiclens.streaming import anchors, requests

T = dt.datetime


def _arrow_schema(schema):
    kinds = {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])


def land(folder: str, name: str, part: int, schema, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    pq.write_table(pa.table(cols, schema=_arrow_schema(schema)),
                   os.path.join(folder, f"{name}-{part:03d}.parquet"))


def case(i, updated, requested, name, status="Open"):
    return {"service_request_id": i, "updated_datetime": updated, "requested_datetime": requested,
            "service_name": name, "status_description": status}


BATCHES = [
    [case(1, T(2025, 3, 2), T(2025, 3, 1), "Noise", "Closed"), case(2, T(2024, 1, 5), T(2024, 1, 5), "Graffiti"),
     case(2, T(2024, 1, 5), T(2024, 1, 5), "Graffiti")],
    # a revision moves case 2 to another service and month; case 3 has no request time
    [case(2, T(2024, 2, 9), T(2024, 2, 1), "Graffiti Public"), case(3, T(2024, 6, 1), None, "Noise")],
    # an older version of case 1 arrives late and must not replace the newer one
    [case(1, T(2025, 3, 1), T(2025, 2, 1), "Noise", "Open"), case(4, T(2019, 5, 1), T(2019, 5, 1), "Tree")],
]


def expected(spark):
    rows = table(spark, "service_requests", [r for b in BATCHES for r in b])
    return current_versions(rows, "service_request_id", "updated_datetime")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_group_anchors_ignore_repeated_rows(spark, scratch):
    src = os.path.join(scratch, "landing")
    def inc(i, day, cat):
        return {"row_id": i, "incident_date": T(2025, 1, day), "incident_datetime": T(2025, 1, day, 5),
                "incident_category": cat}
    land(src, "incidents", 0, INCIDENTS, [inc(1, 3, "Assault"), inc(2, 4, "Motor Vehicle Theft")])
    land(src, "incidents", 1, INCIDENTS, [inc(1, 3, "Assault"), inc(3, 9, "Assault"), inc(4, 8, "Fraud")])
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    anchors.start_anchor_stream(spark, src, root, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r.category: (r.anchor_date, r.group_rows) for r in anchors.group_anchors(spark, root).collect()}
    assert got == {"violent_crimes": (dt.date(2025, 1, 9), 2),
                   "property_crimes": (dt.date(2025, 1, 4), 1),
                   "vehicle_related": (dt.date(2025, 1, 4), 1)}


def test_hot_case_with_ties_matches_batch_current_versions(spark, scratch):
    src = os.path.join(scratch, "landing")
    hot = [case(1, T(2025, 1, 1 + i % 5), T(2025, 1, 1), f"Name {i % 7}", ["Open", "Closed", None][i % 3])
           for i in range(600)]
    land(src, "service_requests", 0, SERVICE_REQUESTS, hot[:300] + [case(2, T(2024, 5, 1), T(2024, 5, 1), "Tree")])
    land(src, "service_requests", 1, SERVICE_REQUESTS, hot[300:])
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    requests.start_request_stream(spark, src, root, ckpt, max_files_per_trigger=1).awaitTermination()
    rows = table(spark, "service_requests", hot + [case(2, T(2024, 5, 1), T(2024, 5, 1), "Tree")])
    cur = current_versions(rows.repartition(7), "service_request_id", "updated_datetime")
    assert sorted_rows(requests.current_state(spark, root)) == sorted_rows(cur.select(*requests.UPSERT_COLUMNS))
    assert sorted_rows(requests.monthly_counts(spark, root)) == sorted_rows(service_monthly_counts(cur))


def test_batch_that_runs_again_is_counted_once(spark, scratch):
    changes = table(spark, "service_requests", BATCHES[0][:1]).selectExpr("*", "1L as change")
    for _ in range(2):
        requests.apply_changes(changes, 0, scratch)
    assert [row.cases for row in requests.monthly_counts(spark, scratch).collect()] == [1]


def test_stream_reads_a_table_that_is_a_folder(spark, scratch):
    land(f"{scratch}/in/service_requests.parquet", "part", 0, SERVICE_REQUESTS, BATCHES[0])
    requests.start_request_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert requests.current_state(spark, f"{scratch}/out").count() == 2


def test_batch_changes_hold_new_and_replaced_versions_and_need_no_python(spark):
    moved, same, late = (case(i, T(2025, 1, 5), T(2025, 1, 1), "Tree") for i in (1, 2, 3))
    logged = table(spark, "service_requests", [moved, same, late, case(4, T(2025, 1, 5), T(2025, 1, 1), "Tree")])
    batch = table(spark, "service_requests", [{**moved, "updated_datetime": T(2025, 2, 1)}, same,
                                              {**late, "updated_datetime": T(2024, 2, 1)}, case(5, T(2025, 3, 1), None, "Noise")])
    changes = requests.case_changes(batch, logged)
    assert {(r.service_request_id, r.updated_datetime, r.change) for r in changes.collect()} == {
        (1, T(2025, 2, 1), 1), (1, T(2025, 1, 5), -1), (5, T(2025, 3, 1), 1)}
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan.replace("Scan ExistingRDD", "")


def test_current_state_reads_only_the_columns_it_needs(spark, scratch):
    requests.apply_changes(table(spark, "service_requests", BATCHES[0][:1]).selectExpr("*", "1L as change"), 0, scratch)
    plan = requests.current_state(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "service_name" in plan and "address" not in plan
