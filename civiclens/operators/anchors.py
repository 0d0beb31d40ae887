"""Data-anchored time windows.

Windows hang off the newest row of the data (the anchor date ``A``) and use
the report date ``as_of`` only when no row anchors them.  Per-category
anchors are a tiny table (one row per category), joined back by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions import fallback_month_end, prev_month_end


def latest_anchor(df: DataFrame, ts: str, by: list[str] | None = None,
                  name: str = "anchor_date") -> DataFrame:
    """Date of the newest non-null ``ts``, per ``by`` group (or overall)."""
    agg = F.max(F.col(ts)).cast("date").alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def scalar_anchor(df: DataFrame, ts: str) -> Column:
    """The newest ``ts`` date of the whole table, as a scalar subquery column."""
    return df.agg(F.max(F.col(ts)).cast("date")).scalar()


def clamp_future_anchor(anchor: Column, as_of: Column) -> Column:
    """An anchor after ``as_of`` moves back to ``as_of``; NULL stays NULL."""
    return F.when(anchor > as_of, as_of).otherwise(anchor)


def complete_month_end(anchor: Column, as_of: Column) -> Column:
    """Last day of the last complete month before the anchor's month; with no
    anchor, the fallback month end of ``as_of``."""
    return F.coalesce(prev_month_end(anchor), fallback_month_end(as_of))


def trailing_years_start(as_of: dt.date, years: int = 5) -> dt.date:
    """January 1 of ``as_of``'s year minus ``years``."""
    return dt.date(as_of.year - years, 1, 1)
