"""Row selection and column shaping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions import plain_decimal, point_latitude, point_longitude


def category_filter(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows matching one category predicate (SQL text or a Column)."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def tag_categories(df: DataFrame, categories: Mapping[str, str | Column],
                   name: str = "category") -> DataFrame:
    """One row per input row and matching category; rows matching none drop out.

    Categories may overlap, so this is an explode of all matching labels, not
    a ``CASE`` that would keep the first.  All categories share one scan.
    A NULL predicate result never matches.
    """
    labels = [F.when(F.expr(p) if isinstance(p, str) else p, F.lit(label))
              for label, p in categories.items()]
    return df.withColumn(name, F.explode(F.array_compact(F.array(*labels))))


def category_frame(spark: SparkSession, categories: list[str], name: str = "category") -> DataFrame:
    """The category list as a one-column table (the left side of joins that
    must keep categories with no rows)."""
    return spark.createDataFrame([(c,) for c in categories], f"{name} string")


def alias_filter(df: DataFrame, col: str, spellings: list[str]) -> DataFrame:
    """Rows whose ``col`` is exactly one of ``spellings`` (no trimming or case folding)."""
    return df.where(F.col(col).isin(spellings))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (a filter that matched nothing is an error)."""
    if df.isEmpty():
        raise ValueError(f"no rows for {what}")
    return df


def date_range_filter(df: DataFrame, ts: str, start: Column | None = None,
                      end: Column | None = None, end_inclusive: bool = False) -> DataFrame:
    """Rows with ``start <= ts`` and ``ts < end`` (or ``<=`` when inclusive)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= start)
    if end is not None:
        cond = cond & ((F.col(ts) <= end) if end_inclusive else (F.col(ts) < end))
    return df.where(cond)


def with_text_coordinates(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Parse text coordinates into ``latitude`` / ``longitude`` doubles and keep
    rows where both are plain decimal numbers (0 is kept; no range check)."""
    return (df.withColumn("latitude", plain_decimal(F.col(lat)))
            .withColumn("longitude", plain_decimal(F.col(lon)))
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def with_point_coordinates(df: DataFrame, location: str = "location") -> DataFrame:
    """Pull latitude and longitude out of a point and keep rows that have both."""
    return (df.withColumn("latitude", point_latitude(F.col(location)))
            .withColumn("longitude", point_longitude(F.col(location)))
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def drop_empty_measures(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row only when every measure in ``cols`` is NULL."""
    return df.dropna(how="all", subset=cols)


def project_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and order output columns; a missing input column fails."""
    missing = [src for src in mapping.values() if isinstance(src, str) and src not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out)
                       for out, src in mapping.items()])


def conform_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add absent columns as constants (absence is a property of the schema)."""
    absent = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(absent) if absent else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a value per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def conditional_default(c: Column, when: Column, value: str) -> Column:
    """``value`` where ``when`` holds and ``c`` is blank, else ``c``."""
    return F.when(when & (F.coalesce(c, F.lit("")) == ""), F.lit(value)).otherwise(c)


def lookup_label(df: DataFrame, col: str, lookup: Mapping[str, str], name: str,
                 default: str | Column | None = None) -> DataFrame:
    """Map ``col`` to a label through a small lookup table; keys without a label
    take ``default`` (a constant or a Column, such as the title-cased key).

    The lookup is a literal table of ``len(lookup)`` rows, so broadcasting it
    is bounded by the lookup, never by the data.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(list(lookup.items()), f"__key string, {name} string")
    out = df.join(F.broadcast(table), F.col(col) == F.col("__key"), "left").drop("__key")
    if default is not None:
        fallback = F.lit(default) if isinstance(default, str) else default
        out = out.withColumn(name, F.coalesce(F.col(name), fallback))
    return out
