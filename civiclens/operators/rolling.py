"""Window operators: trailing row means and recency ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(df: DataFrame, value: str, order: str, by: list[str], window: int = 12,
                 name: str | None = None) -> DataFrame:
    """Mean of the non-null values among this row and the ``window - 1`` rows
    before it (rows, not calendar months); NULL when all are NULL.

    Always partitioned by ``by`` so the sort is per series, never global.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(window - 1), 0)
    return df.withColumn(name or f"{value}_rolling_{window}m", F.avg(F.col(value)).over(w))


def recency_rank(df: DataFrame, year: str, by: list[str], cap: int = 5) -> DataFrame:
    """Rank years newest first from 0 (no gaps), flag the newest and give a
    style slot ``least(rank, cap)``.  ``df`` holds one row per key and year."""
    w = Window.partitionBy(*by).orderBy(F.col(year).desc())
    return (df.withColumn("rank", (F.dense_rank().over(w) - 1).cast("int"))
            .withColumn("is_newest", F.col("rank") == 0)
            .withColumn("slot", F.least(F.col("rank"), F.lit(cap)).cast("int")))
