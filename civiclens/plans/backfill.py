"""Load a portal dataset's whole history month by month, and prove that it is whole.

The portal's own count of records per month says which months there are and how
many records each must bring.  Months not stored yet are read with one filter
each, so a month's pages hold no other records, a few months at a time: the
records are written by month, counted and compared with the portal's counts, and
only then marked as stored.  A stopped run goes on with the next unstored month.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from civiclens.schemas import SERVICE_REQUESTS
from civiclens.sources.paged_api import month_counts, paged_api_scan
from civiclens.sources.served import commit_parts, committed_notes, read_partitioned

#: Months are stored in steps of about this many pages.
PAGES_PER_STEP = 5000
#: Pages of one month that a task reads in turn and stores in one file.
PAGES_PER_TASK = 20
STORED = StructType([*SERVICE_REQUESTS.fields, StructField("month", DateType())])
NEWEST_FIRST = "requested_datetime DESC, service_request_id"


def month_filter(column: str, month: str | None) -> str:
    """The portal's filter for one ``yyyy-MM`` month of ``column``, or for records without it."""
    if month is None:
        return f"{column} IS NULL"
    first = dt.date.fromisoformat(f"{month}-01")
    after = (first + dt.timedelta(days=31)).replace(day=1)
    return f"{column} >= '{first}T00:00:00' AND {column} < '{after}T00:00:00'"


def _steps(counts: dict[str | None, int], page_size: int) -> list[list[str | None]]:
    """Months in order, those without a time last, in steps of ``PAGES_PER_STEP`` pages or one month."""
    steps, pages = [], PAGES_PER_STEP
    for month in sorted(counts, key=lambda month: (month is None, month)):
        needed = -(-counts[month] // page_size)
        if pages + needed > PAGES_PER_STEP:
            steps.append([])
            pages = 0
        steps[-1].append(month)
        pages += needed
    return steps


def backfill_requests(spark: SparkSession, endpoint: str, root: str, transport: str = "http",
                      page_size: int = 1000) -> DataFrame:
    """Store every month of 311 records that ``root`` lacks; report all stored months.

    Per month (NULL for records without a request time): ``records``, exact repeats included, distinct
    ``cases``, the ``pages`` they came in and ``last_updated``.  Fails if a month brings more or fewer
    records than the portal counts.
    """
    stored = {month for note in committed_notes(spark, root) for month in json.loads(note)}
    source = month_counts(endpoint, "requested_datetime", transport)
    for step in _steps({month: n for month, n in source.items() if n and month not in stored}, page_size):
        records = paged_api_scan(spark, endpoint, SERVICE_REQUESTS, [month_filter("requested_datetime", m) for m in step],
                                 NEWEST_FIRST, page_size, transport, PAGES_PER_TASK)

        def whole(folder: str) -> None:
            written = spark.read.schema(STORED).parquet(f"{folder}/data").groupBy("month").count().collect()
            found = {row[0] and f"{row[0]:%Y-%m}": row[1] for row in written}
            wrong = {m: (found.get(m, 0), source.get(m, 0)) for m in {*found, *step} if found.get(m, 0) != source.get(m, 0)}
            if wrong:
                raise ValueError(f"months with records read and counted by the portal that differ: {wrong}")

        month = F.trunc("requested_datetime", "month").alias("month")
        commit_parts(spark, root, {"data": records.select("*", month)}, json.dumps(step), ["month"], whole)
    return read_partitioned(spark, root, "data", STORED).groupBy("month").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("service_request_id").alias("cases"),
        F.ceil(F.count(F.lit(1)) / page_size).alias("pages"), F.max("updated_datetime").alias("last_updated"))


def stored_requests(spark: SparkSession, root: str) -> DataFrame:
    """The stored records themselves."""
    return read_partitioned(spark, root, "data", STORED).select(*SERVICE_REQUESTS.fieldNames())
