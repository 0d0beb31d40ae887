"""Housing file versions processed as they land.

Versions land in an archive folder partitioned by snapshot stamp.  A file
stream over that folder tells which versions arrived; each batch records
them in a log and, when a newer version than the last one used arrived,
rebuilds the source's output from that version alone (read back whole from
the archive) and only then records the progress.  A batch stopped before
its commit is replayed on restart; a version arriving after a newer one is
logged but changes no output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from civiclens.plans.housing import county_panel, metro_metric_series
from civiclens.schemas import COUNTY_INVENTORY, METRO_INVENTORY
from civiclens.sources.served import commit_parts, read_part

LOG_SCHEMA = StructType([StructField("source", StringType()), StructField("snapshot", StringType())])
PROGRESS_SCHEMA = StructType([StructField("source", StringType()),
                              StructField("snapshot", StringType()),
                              StructField("rows_written", LongType())])

# What each housing source rebuilds from one version.
HOUSING_OUTPUTS: dict[str, tuple[StructType, Callable[[DataFrame], DataFrame]]] = {
    "metro_inventory": (METRO_INVENTORY, metro_metric_series),
    "county_inventory": (COUNTY_INVENTORY, county_panel),
}


def _process(batch: DataFrame, source: str, landing: str, root: str) -> None:
    spark = batch.sparkSession
    schema, build = HOUSING_OUTPUTS[source]
    stamps = sorted(r[0] for r in batch.select("snapshot").distinct().collect() if r[0])
    if not stamps:
        return
    state_root = f"{root}/state/{source}"
    log = read_part(spark, state_root, "log", LOG_SCHEMA)
    progress = read_part(spark, state_root, "progress", PROGRESS_SCHEMA)
    done = progress.collect()
    newest = stamps[-1]
    new_log = log.unionByName(spark.createDataFrame([(source, s) for s in stamps],
                                                    LOG_SCHEMA)).distinct()
    # More rows of the version last used mean that it landed in parts: build from it again.
    if done and done[0]["snapshot"] > newest:
        commit_parts(spark, state_root, {"log": new_log, "progress": progress})
        return
    version = (spark.read.schema(schema).option("basePath", landing)
               .parquet(f"{landing}/snapshot={newest}"))
    out_root = f"{root}/outputs/{source}"
    output = build(version)
    commit_parts(spark, out_root, {"data": output})
    written = read_part(spark, out_root, "data", output.schema).count()
    new_progress = spark.createDataFrame([(source, newest, written)], PROGRESS_SCHEMA)
    commit_parts(spark, state_root, {"log": new_log, "progress": new_progress})


def start_snapshot_stream(spark: SparkSession, source: str, landing: str, root: str,
                          checkpoint: str, max_files_per_trigger: int | None = None
                          ) -> StreamingQuery:
    """Process the versions of ``source`` that landed under ``landing``."""
    schema = HOUSING_OUTPUTS[source][0]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.parquet(landing).writeStream
            .foreachBatch(lambda df, _: _process(df, source, landing, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def processed_versions(spark: SparkSession, root: str, sources: list[str]) -> DataFrame:
    """Every version seen per source; ``superseded`` when a newer one exists."""
    log = None
    for source in sources:
        part = read_part(spark, f"{root}/state/{source}", "log", LOG_SCHEMA)
        log = part if log is None else log.unionByName(part)
    w = Window.partitionBy("source")
    return log.withColumn("superseded", F.col("snapshot") < F.max("snapshot").over(w))


def refresh_progress(spark: SparkSession, root: str, sources: list[str]) -> DataFrame:
    """The version each source's outputs were built from, and their row count."""
    out = None
    for source in sources:
        part = read_part(spark, f"{root}/state/{source}", "progress", PROGRESS_SCHEMA)
        out = part if out is None else out.unionByName(part)
    return out


def housing_output(spark: SparkSession, root: str, source: str, schema: StructType) -> DataFrame:
    return read_part(spark, f"{root}/outputs/{source}", "data", schema)
