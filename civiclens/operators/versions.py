"""Collapse repeated reads and revisions to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER = "__version_order"
_BEST = "__best"


def current_versions(df: DataFrame, key: str, order_col: str, through: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Ties are broken by comparing whole rows column by column in table order,
    NULLs lowest, so exact repeats collapse to one row and the result does
    not depend on arrival order or partitioning.

    ``through`` names the last column that the caller needs: later columns
    are left out.  They could only settle ties between rows that agree in
    every column before them, so the values kept are the same.

    Written as ``max(struct)`` in a grouped aggregate rather than a ranking
    window: every map task reduces its rows per key before the shuffle, so a
    key holding a large share of the rows never lands whole in one task.
    """
    cols = df.columns if through is None else df.columns[:df.columns.index(through) + 1]
    best = F.max(F.struct(F.col(order_col).alias(_ORDER), *[F.col(c) for c in cols]))
    return (df.groupBy(key).agg(best.alias(_BEST))
            .select(*[F.col(f"{_BEST}.{c}").alias(c) for c in cols]))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are identical copies.

    Copies are identical, so any row is the row; filters may run before this
    step (and reach the scan) without changing the result.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else key)
