"""Source-version decisions for the housing files.

A source needs a new ingest unless its stored state matches the latest probe
on a non-empty ETag or on a non-empty Last-Modified value.  Both tables hold
one row per source, so these are small joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens import presets


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def latest_probes(versions: DataFrame) -> DataFrame:
    """The newest probe (greatest ``fetched_at``) of every source."""
    best = F.max(F.struct("fetched_at", "etag", "last_modified", "snapshot"))
    return versions.groupBy("source").agg(best.alias("p")).select(
        "source", "p.fetched_at", "p.etag", "p.last_modified", "p.snapshot")


def changed_sources(versions: DataFrame, state: DataFrame) -> DataFrame:
    """One row per probed source with its latest ETag and Last-Modified, and
    whether it changed since the stored state (no stored row: changed)."""
    p = latest_probes(versions).alias("p")
    s = state.alias("s")
    same_etag = _filled(F.col("p.etag")) & _filled(F.col("s.etag")) & (F.col("p.etag") == F.col("s.etag"))
    same_lm = (_filled(F.col("p.last_modified")) & _filled(F.col("s.last_modified"))
               & (F.col("p.last_modified") == F.col("s.last_modified")))
    unchanged = F.col("s.source").isNotNull() & (same_etag | same_lm)
    return p.join(s, F.col("p.source") == F.col("s.source"), "left").select(
        F.col("p.source").alias("source"), F.col("p.etag").alias("etag"),
        F.col("p.last_modified").alias("last_modified"),
        (~F.coalesce(unchanged, F.lit(False))).alias("changed"))


def source_state_update(versions: DataFrame, state: DataFrame,
                        as_of: dt.datetime | dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """The stored state after a refresh: changed sources take their latest
    probe and ``last_ingested = as_of``; all other sources keep their row."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    stamp = as_of.strftime("%Y-%m-%dT%H:%M:%S")
    c = changed_sources(versions, state).alias("c")
    s = state.alias("s")
    joined = c.join(s, F.col("c.source") == F.col("s.source"), "full")
    take = F.coalesce(F.col("c.changed"), F.lit(False))
    return joined.select(
        F.coalesce(F.col("c.source"), F.col("s.source")).alias("source"),
        F.when(take, F.col("c.etag")).otherwise(F.col("s.etag")).alias("etag"),
        F.when(take, F.col("c.last_modified")).otherwise(F.col("s.last_modified"))
        .alias("last_modified"),
        F.when(take, F.lit(stamp)).otherwise(F.col("s.last_ingested")).alias("last_ingested"))
