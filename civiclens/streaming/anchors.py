"""Streaming crime-group anchors: the newest incident date and distinct row
count of each crime group, kept current as reports arrive.

Repeated reads are dropped by streaming deduplication on ``row_id`` before
tagging (state keeps one key per incident row), then a keyed aggregate per
group is updated each batch.  The result table is tiny (one row per group)
and is committed whole every batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from civiclens import presets
from civiclens.operators import tag_categories
from civiclens.sources.served import commit_parts, read_part
from civiclens.sources.tables import stream_table

# The functions below run in Python workers; ship them with the job by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_COLUMNS = ["row_id", "incident_date", "incident_category", "incident_subcategory"]

ANCHOR_SCHEMA = StructType([StructField("category", StringType()),
                            StructField("anchor_date", DateType()),
                            StructField("group_rows", LongType())])


def first_copy_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop repeated row ids within one Arrow batch (rows sharing an id are
    copies), a map-side combine before the shuffle into the de-duplication state."""
    for pdf in batches:
        yield pdf.drop_duplicates(subset=["row_id"])


def group_anchor_stream(incidents: DataFrame) -> DataFrame:
    """Streaming aggregate of newest date and distinct rows per crime group."""
    rows = incidents.select(*_ROW_COLUMNS)
    rows = rows.mapInPandas(first_copy_per_batch, rows.schema).dropDuplicates(["row_id"])
    return (tag_categories(rows, presets.INCIDENT_GROUPS).groupBy("category")
            .agg(F.max("incident_date").cast("date").alias("anchor_date"),
                 F.count(F.lit(1)).alias("group_rows")))


def start_anchor_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = stream_table(spark, source_dir, "incidents", max_files_per_trigger)
    return (group_anchor_stream(stream).writeStream.outputMode("complete")
            .foreachBatch(lambda df, _: commit_parts(spark, root, {"data": df}))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def group_anchors(spark: SparkSession, root: str) -> DataFrame:
    return read_part(spark, root, "data", ANCHOR_SCHEMA)
