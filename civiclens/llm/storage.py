"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civiclens.session import run_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the cluster's shared folder and read back."""
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
