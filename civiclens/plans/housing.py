"""Housing-inventory outputs: metro metric series with rolling means, month by
year matrices, and the county price panel.

Each history file version holds the full history, so only the newest
version (greatest snapshot stamp) counts.  Note rows, whose period is prose,
are dropped by the period parser.  Series are keyed by region and metric and
windowed per series, so every region runs in the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import parse_period, plain_decimal, strip_space, title_case
from civiclens.functions.numbers import PLAIN_DECIMAL
from civiclens.operators import (drop_empty_measures, entity_matrix, recency_rank,
                                 require_rows, rolling_mean, unpivot_metrics,
                                 year_value_matrix)
from civiclens.schemas import METRO_MEASURES


def newest_snapshot(df: DataFrame, stamp_col: str = "snapshot") -> DataFrame:
    """Rows of the newest version (stamps sort as text: ``yyyyMMddTHHmmssZ``)."""
    return df.where(F.col(stamp_col) == df.agg(F.max(stamp_col)).scalar())


def dated(df: DataFrame, period_col: str = "month_date_yyyymm") -> DataFrame:
    """Add ``date`` (first of the month) and drop rows whose period is not ``yyyyMM``."""
    return df.withColumn("date", parse_period(F.col(period_col))).where(F.col("date").isNotNull())


# --- metro --------------------------------------------------------------------------------

def metro_series(metro: DataFrame, metrics: list[str], regions: list[int] | None = None,
                 window: int = 12) -> DataFrame:
    """Long series ``cbsa_code, metric, date, value, value_rolling_12m`` of the
    newest version; NaN is NULL and the rolling mean covers ``window`` rows."""
    rows = dated(newest_snapshot(metro)).where(F.col("cbsa_code").isNotNull())
    if regions is not None:
        rows = rows.where(F.col("cbsa_code").isin(regions))
    long = unpivot_metrics(rows, ["cbsa_code", "date"], metrics)
    return rolling_mean(long, "value", "date", ["cbsa_code", "metric"], window,
                        name="value_rolling_12m")


def metro_metric_series(metro: DataFrame, cbsa_code: int = presets.HOME_CBSA_CODE) -> DataFrame:
    """The home metro's four charted metrics as monthly series with a 12-row
    rolling mean over the full history.  Fails when the region has no rows."""
    series = metro_series(metro, presets.METRO_CHART_METRICS, [cbsa_code])
    require_rows(series, f"metro {cbsa_code}")
    return series.select("metric", "date", "value", "value_rolling_12m")


def metro_all_regions_rolling(metro: DataFrame) -> DataFrame:
    """Rolling 12-row means of all ten measures for every metro at once."""
    return metro_series(metro, METRO_MEASURES).select("cbsa_code", "metric", "date", "value",
                                                      "value_rolling_12m")


def _metro_years(as_of: dt.date) -> list[int]:
    return presets.years_through(presets.METRO_MATRIX_START, as_of)


def metro_year_matrices(metro: DataFrame, cbsa_code: int = presets.HOME_CBSA_CODE,
                        as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Month by year matrices of the home metro's metric values (not the
    rolling mean) since 2020; a repeated month fails the job."""
    series = metro_metric_series(metro, cbsa_code)
    recent = series.where(F.col("date") >= F.lit(presets.METRO_MATRIX_START))
    spine = series.sparkSession.createDataFrame([(m,) for m in presets.METRO_CHART_METRICS],
                                                "metric string")
    return year_value_matrix(recent, ["metric"], "date", "value", _metro_years(as_of), spine)


def metro_series_recency_rank(metro: DataFrame, cbsa_code: int = presets.HOME_CBSA_CODE) -> DataFrame:
    """Years shown in the home metro's year matrices (since 2020, with at least
    one non-null value), ranked newest first per metric, with a capped style slot."""
    series = metro_metric_series(metro, cbsa_code)
    years = (series.where((F.col("date") >= F.lit(presets.METRO_MATRIX_START))
                          & F.col("value").isNotNull())
             .select("metric", F.year("date").alias("year")).distinct())
    return recency_rank(years, "year", ["metric"]).select("metric", "year", "rank", "is_newest",
                                                          "slot")


def metro_year_matrices_all_regions(metro: DataFrame,
                                    as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """The same matrices for every metro, 12 rows per region and metric."""
    rows = dated(newest_snapshot(metro)).where(F.col("cbsa_code").isNotNull())
    long = unpivot_metrics(rows, ["cbsa_code", "date"], presets.METRO_CHART_METRICS)
    spine = (rows.select("cbsa_code").distinct()
             .withColumn("metric", F.explode(F.array(*[F.lit(m)
                                                       for m in presets.METRO_CHART_METRICS]))))
    recent = long.where(F.col("date") >= F.lit(presets.METRO_MATRIX_START))
    return year_value_matrix(recent, ["cbsa_code", "metric"], "date", "value",
                             _metro_years(as_of), spine)


# --- county -------------------------------------------------------------------------------

def county_key(name_col: str = "county_name") -> Column:
    """Name with surrounding white space removed, lower-cased."""
    return F.lower(strip_space(F.col(name_col)))


def _county_rows(county: DataFrame, start: dt.date) -> DataFrame:
    rows = dated(newest_snapshot(county)).withColumn("county_key", county_key())
    rows = rows.where(F.col("date") >= F.lit(start))
    rows = (rows.withColumn("price_per_sqft",
                            plain_decimal(F.col("median_listing_price_per_square_foot")))
            .withColumn("median_price", plain_decimal(F.col("median_listing_price"))))
    return drop_empty_measures(rows, ["price_per_sqft", "median_price"])


def county_panel(county: DataFrame, counties: list[str] | None = None,
                 start: dt.date = presets.COUNTY_START) -> DataFrame:
    """Long monthly panel ``date, county, price_per_sqft, median_price`` of the
    home-region counties.  Fails when no county matches or a county-month repeats."""
    keys = counties or presets.HOME_COUNTIES
    matched = dated(newest_snapshot(county)).where(county_key().isin(keys))
    require_rows(matched, "home-region counties")
    rows = _county_rows(county, start).where(F.col("county_key").isin(keys))
    rows = rows.withColumn("county", F.concat(title_case(F.substring_index("county_key", ",", 1)),
                                              F.lit(" County")))
    cells = (rows.groupBy("date", "county")
             .agg(F.count(F.lit(1)).alias("__n"), F.max("price_per_sqft").alias("price_per_sqft"),
                  F.max("median_price").alias("median_price")))
    check = F.when(F.col("__n") > 1, F.raise_error(F.lit("repeated county and month in panel")))
    return cells.select("date", "county",
                        check.otherwise(F.col("price_per_sqft")).cast("double").alias("price_per_sqft"),
                        check.otherwise(F.col("median_price")).cast("double").alias("median_price"))


def county_panel_all_counties(county: DataFrame, start: dt.date = presets.COUNTY_START) -> DataFrame:
    """The county price panel for every county at once."""
    return _county_rows(county, start).select("county_fips", "county_key", "date",
                                              "price_per_sqft", "median_price")


def county_matrices(panel: DataFrame) -> DataFrame:
    """One month by county table per measure (``measure``, ``month`` =
    first of month, then the counties in alphabetical order)."""
    names = sorted(_county_label(k) for k in presets.HOME_COUNTIES)
    long = panel.unpivot(["date", "county"], ["median_price", "price_per_sqft"], "measure", "value")
    out = entity_matrix(long.withColumnRenamed("date", "month"), ["measure", "month"], "county",
                        "value", names)
    return out.select("measure", "month", *names)


def _county_label(key: str) -> str:
    return " ".join(w.capitalize() for w in key.split(",")[0].split(" ")) + " County"


def county_value_coercion_report(county: DataFrame,
                                 columns: list[str] | None = None) -> DataFrame:
    """Per snapshot and measure column: NULL, blank, non-numeric and usable values."""
    cols = columns or presets.COUNTY_MEASURES
    long = county.select("snapshot", *cols).unpivot(["snapshot"], cols, "column_name", "v")
    trimmed = strip_space(F.col("v"))
    blank = F.col("v").isNotNull() & (trimmed == "")
    numeric = F.col("v").isNotNull() & trimmed.rlike(PLAIN_DECIMAL)
    invalid = F.col("v").isNotNull() & ~blank & ~numeric
    return long.groupBy("snapshot", "column_name").agg(
        F.count_if(F.col("v").isNull()).alias("null_values"),
        F.count_if(blank).alias("blank_values"),
        F.count_if(invalid).alias("invalid_values"),
        F.count_if(numeric).alias("numeric_values"))


# --- snapshot archive report ---------------------------------------------------------------

def snapshot_summary(df: DataFrame, source: str) -> DataFrame:
    """Rows, distinct valid months and newest month of every version."""
    month = parse_period(F.col("month_date_yyyymm"))
    return df.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(month.isNotNull(), F.col("month_date_yyyymm"))).alias("months"),
        F.max(month).alias("newest_month")).select(F.lit(source).alias("source"), "snapshot",
                                                   "rows", "months", "newest_month")
