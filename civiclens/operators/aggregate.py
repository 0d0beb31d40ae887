"""Grouped counts and summaries.  All use partial (map-side) aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def monthly_counts(df: DataFrame, ts: str, by: list[str], name: str = "cases") -> DataFrame:
    """Rows per group, calendar year and month of ``ts`` (NULL times left out)."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(*by, F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias(name)))


def daily_counts(df: DataFrame, ts: str, keys: list[str], name: str = "cases") -> DataFrame:
    """Rows per ``keys``, day of ``ts`` and whether ``ts`` is exactly midnight
    (``at_midnight``); NULL times form a NULL day.

    Jobs whose predicates read only a few columns aggregate the fact rows once
    into this small table and run their windows and matrices on it.
    """
    t = F.col(ts)
    day = F.to_date(t)
    return df.groupBy(*keys, day.alias("day"), (t == day.cast("timestamp_ntz")).alias("at_midnight")
                      ).agg(F.count(F.lit(1)).alias(name))


def period_counts(df: DataFrame, ts: str, fmt: str = "yyyy-MM", name: str = "cases") -> DataFrame:
    """Rows per period label of ``ts``; NULL times form one NULL-period row."""
    return (df.groupBy(F.date_format(ts, fmt).alias("period"))
            .agg(F.count(F.lit(1)).alias(name)))


def category_breakdown(df: DataFrame, dims: list[str], name: str = "cases") -> DataFrame:
    """Row counts per dimension and stored value (NULL is its own value)."""
    long = df.select(*[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        [], dims, "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias(name))


def grouped_summary(df: DataFrame, keys: list[str | Column], sums: list[str],
                    means: list[str]) -> DataFrame:
    """Sums (0 when every value is NULL) and means per group."""
    aggs = [F.coalesce(F.sum(c), F.lit(0)).alias(f"total_{c}") for c in sums]
    aggs += [F.avg(c).alias(f"mean_{c}") for c in means]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *aggs)


def conditional_summary(df: DataFrame, keys: list[str | Column], value: Column,
                        cond: Column) -> DataFrame:
    """Row count, non-null count and mean of ``value``, and rows meeting ``cond``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 F.count(value).alias("with_value"),
                                 F.avg(value).alias("mean_value"),
                                 F.count_if(F.coalesce(cond, F.lit(False))).alias("matching"))
