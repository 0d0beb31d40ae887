"""Build small input tables with the declared schemas; unspecified columns are NULL."""

from __future__ import annotations

from civiclens.schemas import TABLES


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
