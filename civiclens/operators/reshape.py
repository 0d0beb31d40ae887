"""Reshaping: month spines, month-by-year matrices, entity matrices and unpivots.

Data stays long and keyed (``category``, ``region``, ``metric``) until the
last step, so a thousand regions run in the same plan as one.  Matrices are
written as conditional aggregation over a fixed, parameter-given column list,
which keeps the output schema independent of the data and needs no extra job
to discover pivot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions import month_label


def month_spine(keys: DataFrame) -> DataFrame:
    """Every key row times months 1..12 (``month_num``, ``month`` = Jan..Dec)."""
    return (keys.withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .withColumn("month", month_label(F.col("month_num"))))


def year_count_matrix(rows: DataFrame, keys: list[str], ts: str | Column, years: list[int],
                      spine_keys: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows per key and calendar month, one column per year.

    ``weight`` names a count column when ``rows`` are already aggregated (for
    example cases per day).  A month with no rows is NULL (never 0), and every
    key gets all 12 months from ``spine_keys`` even when it has no rows at all.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    w = F.col(weight) if weight else F.lit(1)
    counts = (rows.groupBy(*keys, F.month(t).alias("month_num"))
              .agg(*[F.sum(F.when(F.year(t) == y, w)).cast("bigint").alias(str(y))
                     for y in years]))
    return (month_spine(spine_keys).join(counts, [*keys, "month_num"], "left")
            .select(*keys, "month_num", "month", *[str(y) for y in years]))


def year_value_matrix(df: DataFrame, keys: list[str], date: str, value: str, years: list[int],
                      spine_keys: DataFrame) -> DataFrame:
    """A measure per key and calendar month, one column per year.

    Two rows for one cell are an error, raised inside the value expression so
    that no column pruning can skip the check.
    """
    cells = (df.groupBy(*keys, F.year(date).alias("__year"), F.month(date).alias("month_num"))
             .agg(F.count(F.lit(1)).alias("__n"), F.max(value).alias("__v"))
             .withColumn("__v", F.when(F.col("__n") > 1,
                                       F.raise_error(F.lit(f"duplicate {value} cell in matrix")))
                         .otherwise(F.col("__v")).cast("double")))
    wide = (cells.groupBy(*keys, "month_num")
            .agg(*[F.max(F.when(F.col("__year") == y, F.col("__v"))).alias(str(y))
                   for y in years]))
    return (month_spine(spine_keys).join(wide, [*keys, "month_num"], "left")
            .select(*keys, "month_num", "month", *[str(y) for y in years]))


def entity_matrix(df: DataFrame, keys: str | list[str], entity: str, value: str,
                  entities: list[str]) -> DataFrame:
    """One row per observed ``keys`` value (such as a month), one column per
    entity in the given order.  Two rows for one cell are an error.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cells = (df.groupBy(*keys, entity).agg(F.count(F.lit(1)).alias("__n"),
                                           F.max(value).alias("__v"))
             .withColumn("__v", F.when(F.col("__n") > 1,
                                       F.raise_error(F.lit(f"duplicate {value} cell in matrix")))
                         .otherwise(F.col("__v"))))
    return (cells.groupBy(*keys)
            .agg(*[F.max(F.when(F.col(entity) == e, F.col("__v"))).alias(e) for e in entities]))


def unpivot_metrics(df: DataFrame, ids: list[str], metrics: list[str],
                    metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Split a wide panel into ``(ids, metric, value)``; absent metrics are
    skipped, NULL values kept, and NaN turned into NULL."""
    present = [m for m in metrics if m in df.columns]
    cast = df.select(*ids, *[F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")).alias(m)
                             for m in present])
    return cast.unpivot(ids, present, metric_col, value_col)
