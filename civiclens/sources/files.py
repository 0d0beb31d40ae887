"""Text-file readers with declared schemas: JSON records and headed CSV.

Portal JSON is string-valued and leaves null fields out, and CSV columns are
bound by header name rather than position, so both read every column as text
first and then cast to the declared type inside Spark (``try_cast``: a bad
value becomes NULL instead of failing the job).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def cast_text(name: str, kind) -> Column:
    """Cast a text column to ``kind`` (ISO text for dates and wall-clock times,
    JSON text for nested values such as points)."""
    text = F.col(name)
    if isinstance(kind, StringType):
        return text.alias(name)
    if isinstance(kind, (ArrayType, StructType)):
        return F.from_json(text, kind).alias(name)
    return text.try_cast(kind).alias(name)


def json_records_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON records (one per line) with every value as text, cast to ``schema``;
    absent keys become NULL."""
    raw = spark.read.schema(_text_schema(schema)).option("primitivesAsString", True).json(path)
    return raw.select(*[cast_text(f.name, f.dataType) for f in schema.fields])


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV read as text and bound by column name, cast to ``schema``.

    Columns of ``schema`` missing from the file fail the read; extra file
    columns are ignored.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[cast_text(f.name, f.dataType) for f in schema.fields])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates; a column missing from
    a batch is NULL there."""
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out
