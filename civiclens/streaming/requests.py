"""Streaming merge of arriving 311 case versions.

Each micro-batch is collapsed to the newest version per case and compared with
the versions logged before it.  A case changes only when its version moves
forward: the new version counts with ``change = +1`` and the version it
replaces with ``change = -1``.  A late, older version changes nothing.

Each batch's changes are written to a log partition named by batch id
(rewriting that partition on replay is idempotent), and the monthly counts
take the batch's +1/-1 deltas per service name and month, guarded by a
per-batch marker so a replayed batch is applied once.  A batch shuffles its own
cases and their earlier versions only; of the other cases it reads the log.  The
current-state table is the newest logged version per case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType)

from civiclens.operators import current_versions
from civiclens.schemas import SERVICE_REQUESTS
from civiclens.sources import fs
from civiclens.sources.served import commit_parts, latest_note, read_part
from civiclens.sources.tables import stream_table

COUNTS_SCHEMA = StructType([StructField("service_name", StringType()),
                            StructField("year", IntegerType()), StructField("month", IntegerType()),
                            StructField("cases", LongType())])

CHANGE_SCHEMA = StructType(SERVICE_REQUESTS.fields + [StructField("change", LongType())])
LOG_SCHEMA = StructType(CHANGE_SCHEMA.fields + [StructField("batch_id", LongType())])

UPSERT_COLUMNS = ["service_request_id", "updated_datetime", "status_description",
                  "requested_datetime", "service_name"]

_COLS = SERVICE_REQUESTS.fieldNames()


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The changes of every batch so far, with their batch ids."""
    if not fs.exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/changes")


def case_changes(batch: DataFrame, logged: DataFrame) -> DataFrame:
    """+1/-1 version changes that ``batch`` brings to the cases in ``logged``.

    Versions are ordered as in ``current_versions``, and each map task reduces its
    rows per case before the shuffle in the same way.
    """
    arrived = batch.select(F.col("service_request_id").alias("arrived"))
    earlier = logged.join(arrived, F.col("service_request_id").eqNullSafe(F.col("arrived")), "left_semi")
    version = F.struct(F.col("updated_datetime").alias("order"), F.struct(*_COLS).alias("row"))
    newest = (batch.select(*_COLS, F.lit(False).alias("known"))
              .unionByName(earlier.select(*_COLS, F.lit(True).alias("known")))
              .groupBy("service_request_id")
              .agg(F.max(version).alias("new"), F.max(F.when(F.col("known"), version)).alias("old")))
    moved = newest.where(~F.col("new").eqNullSafe(F.col("old")))
    changes = F.array(F.struct(F.col("new.row").alias("row"), F.lit(1).cast("long").alias("change")),
                      F.struct(F.col("old.row").alias("row"), F.lit(-1).cast("long").alias("change")))
    return moved.select(F.inline(changes)).where(F.col("row").isNotNull()).select("row.*", "change")


def apply_changes(changes: DataFrame, batch_id: int, root: str) -> None:
    """Write one batch of changes to the log and its deltas to the counts."""
    spark = changes.sparkSession
    (changes.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{root}/changes"))
    # The counts carry the id of their last batch: a batch that runs again isn't counted twice.
    counted = latest_note(spark, f"{root}/counts")
    if counted and int(counted) >= batch_id:
        return
    ts = F.col("requested_datetime")
    deltas = (read_log(spark, root).where((F.col("batch_id") == batch_id) & ts.isNotNull())
              .select("service_name", F.year(ts).cast("int").alias("year"),
                      F.month(ts).cast("int").alias("month"), F.col("change").alias("cases")))
    counts = read_part(spark, f"{root}/counts", "data", COUNTS_SCHEMA)
    keys = ["service_name", "year", "month"]
    merged = (counts.unionByName(deltas).groupBy(*keys)
              .agg(F.sum("cases").cast("long").alias("cases")).where(F.col("cases") != 0))
    commit_parts(spark, f"{root}/counts", {"data": merged}, note=str(batch_id))


def start_request_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the case files landing in ``source_dir`` into the tables at
    ``root`` until every available file is processed."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        earlier = read_log(batch.sparkSession, root).where(F.col("batch_id") < batch_id)
        apply_changes(case_changes(batch, earlier), batch_id, root)

    return (stream_table(spark, source_dir, "service_requests", max_files_per_trigger).writeStream
            .foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every case merged so far (newest logged version)."""
    log = read_log(spark, root).select(*_COLS)
    return current_versions(log, "service_request_id", "updated_datetime", UPSERT_COLUMNS[-1]).select(*UPSERT_COLUMNS)


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cases per service name and month of the merged current versions."""
    return read_part(spark, f"{root}/counts", "data", COUNTS_SCHEMA)
