"""Input tables as the jobs see them: declared schemas, and one row per entity.

311 cases arrive once per revision and page read, so the current version of
each case is computed once here; the other event tables only repeat exact
copies, which are dropped by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclens.operators import current_versions
from civiclens.sources.tables import read_table


def current_requests(requests: DataFrame, through: str | None = None) -> DataFrame:
    """The current version of every 311 case (latest ``updated_datetime``), with
    its columns up to ``through``."""
    return current_versions(requests, "service_request_id", "updated_datetime", through)


def load_current_requests(spark: SparkSession, base_dir: str, through: str | None = None) -> DataFrame:
    return current_requests(read_table(spark, base_dir, "service_requests"), through)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
