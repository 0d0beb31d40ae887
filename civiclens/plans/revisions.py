"""What later versions of the housing files changed about months already published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import plain_decimal
from civiclens.plans.housing import dated


def _revised(df: DataFrame, source: str, region: str, measures: dict[str, Column]) -> DataFrame:
    """Changed figures of one history table, each version held against the one before it.

    The version before is looked up in the list of all versions, not taken from the region's previous
    row, so a region that skips a version isn't compared across the gap.
    """
    in_order = Window.orderBy("version")
    versions = (df.select(F.col("snapshot").alias("version")).distinct()
                .select("version", F.lag("version").over(in_order).alias("expected")))
    figures = F.struct(*[value.alias(name) for name, value in measures.items()])
    history = Window.partitionBy("region", "date").orderBy("snapshot")
    rows = (dated(df).where(F.col(region).isNotNull())
            .select(F.col(region).cast("string").alias("region"), "date", "snapshot", figures.alias("new"))
            .withColumn("before", F.lag(F.struct("snapshot", "new")).over(history)))
    pairs = rows.join(versions, F.col("snapshot") == F.col("version")).where(F.col("before.snapshot") == F.col("expected"))
    cells = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(f"before.new.{name}").alias("old_value"),
                               F.col(f"new.{name}").alias("new_value")) for name in measures])
    old, new = F.col("old_value"), F.col("new_value")
    return (pairs.select("region", F.col("date").alias("month"), "snapshot", F.inline(cells)).where(~old.eqNullSafe(new))
            .select(F.lit(source).alias("source"), "region", "metric", "month", "snapshot", "old_value", "new_value",
                    F.when(old != 0, (new - old) / old).alias("change_share")))


def housing_revisions(metro: DataFrame, county: DataFrame) -> DataFrame:
    """Every figure of the metro and county histories that a file version changed from the version
    before it, with the relative change.

    NULL, NaN and text that is no number count as no value; a month that one of the two versions
    lacks isn't a change.
    """
    numbers = {name: F.nanvl(F.col(name), F.lit(None).cast("double")) for name in presets.COUNTY_MEASURES}
    texts = {name: plain_decimal(F.col(name)) for name in presets.COUNTY_MEASURES}
    return _revised(metro, "metro_inventory", "cbsa_code", numbers).unionByName(
        _revised(county, "county_inventory", "county_fips", texts))
