"""Input validation and data-quality reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.functions import ts_literal


def validation_report(table: DataFrame, table_name: str, required: list[str]) -> DataFrame:
    """One row per column of ``table``: required flag, row count, NULL count and
    share.  Empty strings and NaN are values, not NULLs.  One pass, one row of
    partial counts per task.

    ``table`` should have its stored schema.  A required column that it lacks
    gets a row too, with NULL for the NULL count and share."""
    cols = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    nulls = {c: F.col(f"__n{i}") for i, c in enumerate(cols)}
    nulls |= {c: F.lit(None).cast("bigint") for c in required if c not in cols}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(c in required).alias("required"),
                                 n.alias("nulls")) for c, n in nulls.items()])
    out = counts.select(F.col("__rows").alias("rows"), F.inline(entries))
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "required",
                      F.col("rows").cast("bigint").alias("rows"),
                      F.col("nulls").cast("bigint").alias("nulls"),
                      F.when((F.col("rows") == 0) & F.col("nulls").isNotNull(), 0.0)
                      .otherwise(F.col("nulls") / F.col("rows")).alias("null_share"))


def quality_report(table: DataFrame, table_name: str, ts: str, as_of: dt.datetime,
                   min_rows: int = 10, max_age_hours: int = 48) -> DataFrame:
    """Row count, newest time and fully repeated rows of one event table, with
    flags for too few rows, stale data and repeats.

    Rows are told apart by a 128-bit digest of all columns (NULLs equal), so the
    rows themselves are not shuffled: only digests, with the copies combined in
    each task first.  Two different rows of a trillion share one with a chance of
    about 1e-15.
    """
    columns = [F.col(c) for c in table.columns]
    digest = [F.xxhash64(*columns).alias("__low"), F.xxhash64(F.lit(1), *columns).alias("__high")]
    groups = (table.select(*digest, F.col(ts).alias("__ts")).groupBy("__low", "__high")
              .agg(F.count(F.lit(1)).alias("__n"), F.max("__ts").alias("__ts")))
    stats = groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.max("__ts").alias("newest"),
                       F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
                       .alias("repeated_rows"))
    limit = F.timestamp_add("HOUR", F.lit(-max_age_hours), ts_literal(as_of))
    return stats.select(F.lit(table_name).alias("table_name"), "rows", "newest", "repeated_rows",
                        (F.col("rows") < min_rows).alias("too_few"),
                        (F.col("newest").isNull() | (F.col("newest") < limit)).alias("stale"),
                        (F.col("repeated_rows") > 0).alias("has_repeats"))


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Stack per-table reports (same columns) into one table."""
    out = None
    for df in reports.values():
        out = df if out is None else out.unionByName(df)
    return out
