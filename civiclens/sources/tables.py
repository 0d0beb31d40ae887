"""Declared-schema scans of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its declared schema.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema``).
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the files that land under ``base_dir``
    (``<name>.parquet``, or more files named ``<name>*.parquet``).

    A table may be a file or a folder of files; one landing folder may hold several tables.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
