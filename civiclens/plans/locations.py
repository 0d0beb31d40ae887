"""Permits and businesses as places with a start and an end, kept current by
merging each read of the portal.

A permit is issued first and completed months later; a business closes years
after it opened.  Each read is merged into a served table per dataset, so a
completion or closure that a later read brings replaces the open record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from civiclens.functions import point_latitude, point_longitude
from civiclens.schemas import BUSINESSES, PERMITS
from civiclens.sources.files import json_records_scan
from civiclens.sources.merged import latest_changes, merge_read

LOCATION = StructType([StructField("id", StringType()), StructField("started", TimestampNTZType()),
                       StructField("ended", TimestampNTZType()), StructField("longitude", DoubleType()),
                       StructField("latitude", DoubleType())])


@dataclass(frozen=True)
class LocationDataset:
    """Where a dataset keeps a location's id, start and end."""

    schema: StructType
    key: str
    started: str
    ended: str


LOCATION_DATASETS = {
    "permits": LocationDataset(PERMITS, "record_id", "issued_date", "completed_date"),
    "businesses": LocationDataset(BUSINESSES, "ttxid", "location_start_date", "location_end_date"),
}


def location_rows(records: DataFrame, dataset: LocationDataset) -> DataFrame:
    """``records`` as locations; a point with fewer than two coordinates has neither."""
    point = F.col("location")
    whole = F.size(point.getField("coordinates")) >= 2
    return records.where(F.col(dataset.key).isNotNull()).select(
        F.col(dataset.key).cast("string").alias("id"), F.col(dataset.started).alias("started"),
        F.col(dataset.ended).alias("ended"), F.when(whole, point_longitude(point)).alias("longitude"),
        F.when(whole, point_latitude(point)).alias("latitude"))


def sync_locations(spark: SparkSession, folder: str, root: str, read: str) -> None:
    """Merge one read of the portal, JSON records in ``folder``/<dataset>, into the tables under ``root``.

    ``read`` labels it, later reads with greater labels; an old or repeated one is skipped.
    """
    for name, dataset in LOCATION_DATASETS.items():
        records = json_records_scan(spark, f"{folder}/{name}", dataset.schema)
        merge_read(location_rows(records, dataset), f"{root}/{name}", "id", LOCATION, read)


def synced_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every current location of each ``dataset``, with what the last read changed about its dates."""
    parts = [latest_changes(spark, f"{root}/{name}", "id", LOCATION, ["started", "ended"])
             .select(F.lit(name).alias("dataset"), "*") for name in LOCATION_DATASETS]
    return parts[0].unionByName(parts[1])
