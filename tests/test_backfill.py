"""Filtered paged reads, and the month-by-month backfill with its proof of completeness.

The portal answers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import types

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, IsNotNull, StringContains
from pyspark.sql.types import StringType, StructField, StructType

from civiclens.plans import backfill
from civiclens.plans.backfill import backfill_requests, month_filter, stored_requests
from civiclens.schemas import SERVICE_REQUESTS
from civiclens.sources.paged_api import PortalReader, _HttpTransport, paged_api_scan, recorded_query

TIME = "requested_datetime"


def record(folder: str, where: str, rows: list[dict], page_size: int = 1000) -> None:
    """Save the pages that a portal answers to ``where``."""
    query = f"{folder}/query={recorded_query(where)}"
    os.makedirs(query)
    with open(f"{query}/count.json", "w", encoding="utf-8") as handle:
        json.dump({"n": len(rows)}, handle)
    for first in range(0, len(rows), page_size):
        os.makedirs(f"{query}/page={first // page_size}")
        with open(f"{query}/page={first // page_size}/rows.json", "w", encoding="utf-8") as handle:
            handle.writelines(json.dumps({**row, "__position": first + i}) + "\n"
                              for i, row in enumerate(rows[first:first + page_size]))


@pytest.fixture()
def portal(monkeypatch):
    """A portal in memory that notes every page it is asked for; even ids are noise cases."""
    asked = []

    class Pages:
        def __init__(self, options):
            self.where = options["where"]
            self.rows = [{"id": i, "name": "Noise"} for i in range(0, 2501, 2 if "Noise" in self.where else 1)]

        def count(self):
            return len(self.rows)

        def page(self, columns, offset, limit):
            asked.append((self.where, offset))
            return self.rows[offset:offset + limit]

    module = types.ModuleType("noting_portal")
    module.Pages = Pages
    monkeypatch.setitem(sys.modules, "noting_portal", module)
    return asked


def test_filters_reach_the_portal_and_save_pages(portal):
    schema = StructType([StructField("id", StringType()), StructField("name", StringType())])
    options = {"transport": "noting_portal:Pages", "endpoint": "x", "page_size": "500", "pages_per_task": "2"}
    reader = PortalReader(options, schema)
    assert len([row for part in reader.partitions() for row in reader.read(part)]) == 2501
    assert len(portal) == 6 and len(reader.partitions()) == 3
    portal.clear()
    filters = [IsNotNull(("name",)), EqualTo(("name",), "Noise"), StringContains(("name",), "oi"), GreaterThan(("id",), 3)]
    reader = PortalReader(options | {"where": "id < '9'"}, schema)
    assert list(reader.pushFilters(filters)) == filters
    where = "(id < '9') AND name IS NOT NULL AND name = 'Noise'"
    assert len([row for part in reader.partitions() for row in reader.read(part)]) == 1251
    assert portal == [(where, 0), (where, 500), (where, 1000)]
    portal.clear()
    several = PortalReader(options | {"where": json.dumps(["a = 'Noise'", "b = '2'"])}, schema)
    assert len([row for part in several.partitions() for row in several.read(part)]) == 1251 + 2501


def test_filter_is_part_of_the_request(monkeypatch):
    sent = []
    monkeypatch.setattr(_HttpTransport, "_get", lambda self, query: sent.append(query) or [{"n": "2", "month": "2024-05-01T00:00:00.000"}, {"n": 1}])
    http = _HttpTransport({"endpoint": "https://portal.example/rows.json", "where": "name = 'Noise'"})
    assert http.count() == 2 and http.month_counts(TIME) == {"2024-05": 2, None: 1}
    http.page(["id"], 1000, 500)
    assert [query.get("$where") for query in sent] == ["name = 'Noise'", None, "name = 'Noise'"]


def test_spark_pushes_text_comparisons_down(spark, scratch):
    wanted = [{"service_request_id": 1, "service_name": "O'Farrell"}]
    record(scratch, "service_name IS NOT NULL AND service_name = 'O''Farrell'", [*wanted, {"service_request_id": 2, "service_name": "other"}])
    found = paged_api_scan(spark, scratch, SERVICE_REQUESTS, transport="files").where("service_name = \"O'Farrell\"")
    assert [row.service_request_id for row in found.collect()] == [1]


def case(i: int, asked: str | None, updated: str = "2025-01-01T00:00:00.000") -> dict:
    row = {"service_request_id": str(i), "service_name": "Noise", "updated_datetime": updated}
    return row | ({TIME: asked} if asked else {})


def test_backfill_resumes_and_reads_no_stored_month_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(backfill, "PAGES_PER_STEP", 1)
    months = {"2024-01": [case(i, "2024-01-31T23:59:59.000") for i in (1, 1, 2)],
              "2024-02": [case(i, "2024-02-01T00:00:00.000", f"2025-01-0{i % 9 + 1}T00:00:00.000") for i in range(5)], None: [case(9, None)]}
    first, second, third = (f"{scratch}/portal{i}" for i in range(3))
    counts = json.dumps([{"month": month, "n": len(rows)} for month, rows in months.items()])
    for folder, known in ((first, ["2024-01"]), (second, ["2024-02", None]), (third, [])):
        os.makedirs(folder)
        with open(f"{folder}/months-{TIME}.json", "w", encoding="utf-8") as handle:
            handle.write(counts)
        for month in known:
            record(folder, month_filter(TIME, month), months[month], 2)
    root = f"{scratch}/stored"
    with pytest.raises(Exception, match="No such file"):
        backfill_requests(spark, first, root, "files", 2)
    want = {(dt.date(2024, 1, 1), 3, 2, 2, dt.datetime(2025, 1, 1)), (dt.date(2024, 2, 1), 5, 5, 3, dt.datetime(2025, 1, 5)),
            (None, 1, 1, 1, dt.datetime(2025, 1, 1))}
    for folder in (second, third):  # the first month's pages are gone, then all of them
        assert {tuple(row) for row in backfill_requests(spark, folder, root, "files", 2).collect()} == want
    assert sorted(row.service_request_id for row in stored_requests(spark, root).collect()) == [0, 1, 1, 1, 2, 2, 3, 4, 9]


def test_backfill_fails_on_a_month_that_is_not_whole(spark, scratch):
    with open(f"{scratch}/months-{TIME}.json", "w", encoding="utf-8") as handle:
        json.dump([{"month": "2024-01", "n": 2}], handle)
    record(scratch, month_filter(TIME, "2024-01"), [case(1, "2024-01-05T00:00:00.000")])
    with pytest.raises(ValueError, match="2024-01"):
        backfill_requests(spark, scratch, f"{scratch}/stored", "files")
    assert stored_requests(spark, f"{scratch}/stored").count() == 0


def test_many_small_pages_are_stored_in_few_files(spark, scratch):
    with open(f"{scratch}/months-{TIME}.json", "w", encoding="utf-8") as handle:
        json.dump([{"month": "2024-01", "n": 60}], handle)
    record(scratch, month_filter(TIME, "2024-01"), [case(i, "2024-01-05T00:00:00.000") for i in range(60)], 2)
    (month,) = backfill_requests(spark, scratch, f"{scratch}/stored", "files", 2).collect()
    assert (month.records, month.cases, month.pages) == (60, 60, 30)
    assert len(stored_requests(spark, f"{scratch}/stored").inputFiles()) == 2
