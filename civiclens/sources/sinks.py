"""Output writers: ordered CSV, Parquet, per-key publishing and the snapshot archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.sources import fs

#: Folder of the marks of archived versions; Spark's readers pass over it.
ARCHIVED = "_archived"


def csv_sink(df: DataFrame, path: str, order: list[str | Column] | None = None,
             single_file: bool = False, mode: str = "errorifexists") -> None:
    """UTF-8 CSV with a header, ISO dates, quotes doubled and padding kept.

    ``single_file`` is for small chart tables only; large outputs keep one
    file per partition.  ``order`` sorts across files (range partitioning).
    An existing ``path`` is an error unless ``mode="overwrite"`` is asked for.
    """
    out = df.orderBy(*order) if order else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode(mode)
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .csv(path))


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; an existing ``path`` is an error unless
    ``mode="overwrite"`` is asked for."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_partitions(df: DataFrame, path: str, key: str) -> DataFrame:
    """Replace the output of every ``key`` value that has rows; keep the last
    output of a value with none.

    Dynamic partition overwrite rewrites only the partitions present in
    ``df``, so an empty category never erases its previous output.  Rows that
    are sorted by ``key`` and more keep their order in the files.  Returns the
    per-key row counts that were written.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def published(df: DataFrame, path: str, key: str) -> DataFrame:
    """``publish_partitions``, and what is published now: these rows and the kept output of other keys."""
    publish_partitions(df, path, key)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def snapshot_archive(df: DataFrame, path: str, stamp_col: str = "snapshot") -> list[str]:
    """Archive every version of ``df`` not yet archived under ``path``,
    partitioned by its snapshot stamp.  Returns the stamps that were added.

    A version counts as archived once its mark is written, after its rows, and
    is never overwritten from then on.  One without a mark was stopped half-way
    and is written again, whole.
    """
    spark = df.sparkSession
    marks = f"{path}/{ARCHIVED}"
    stamps = [r[0] for r in df.select(stamp_col).distinct().collect()]
    new = sorted(s for s in stamps if s is not None and not fs.exists(spark, f"{marks}/{s}"))
    if new:
        (df.where(F.col(stamp_col).isin(new)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(stamp_col).parquet(path))
        for stamp in new:
            fs.write_text(spark, f"{marks}/{stamp}", "")
    return new
