"""Year-over-year trend matrices: monthly counts over complete months.

Every trend window is anchored on the data: ``A`` is the newest row's date,
and the window ends on the last day ``E`` of the month before ``A``'s month,
so a partial month is never drawn.  When no row anchors the window, ``E``
falls back to the end of the last complete month before ``as_of``.

The anchor is a scalar subquery, evaluated once; categories are tagged on the
filtered rows and counted in one aggregate, so all categories of a source
share one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import at_time, ts_literal
from civiclens.operators import (alias_filter, category_frame, clamp_future_anchor,
                                 complete_month_end, daily_counts, distinct_by_key, recency_rank,
                                 scalar_anchor, tag_categories, trailing_years_start,
                                 year_count_matrix)
from civiclens.plans.feeds import permit_events
from civiclens.plans.inputs import current_requests


def _as_of(as_of: dt.date) -> Column:
    return F.lit(as_of)


def _matrix(rows: DataFrame, ts: str, categories: list[str], years: list[int]) -> DataFrame:
    spine = category_frame(rows.sparkSession, categories)
    return year_count_matrix(rows, ["category"], ts, years, spine)


# --- service requests -----------------------------------------------------------------

def request_daily_counts(current: DataFrame, keys: list[str]) -> DataFrame:
    """Cases per ``keys`` and day of request (see ``daily_counts``): the category
    predicates read only a few columns, so the fact rows are aggregated once
    into this small table and every window, tag and matrix runs on it."""
    return daily_counts(current, "requested_datetime", keys)


_TREND_KEYS = ["service_name", "service_subtype"]


def _in_trend_window(daily: DataFrame, as_of: dt.date, start: dt.date) -> DataFrame:
    """Days from ``start`` through ``E``; on day ``E`` only times at exactly
    midnight (the upper bound is ``E 00:00``)."""
    anchor = daily.agg(F.max("day")).scalar()
    last_day = complete_month_end(anchor, _as_of(as_of))
    day = F.col("day")
    return daily.where((day >= F.lit(start))
                       & ((day < last_day) | ((day == last_day) & F.col("at_midnight"))))


def request_trend_window(current: DataFrame, as_of: dt.date) -> tuple[Column, Column]:
    """(anchor date, last included day) of the 311 trend window."""
    anchor = scalar_anchor(current, "requested_datetime")
    return anchor, complete_month_end(anchor, _as_of(as_of))


def request_trend_rows(current: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                       start: dt.date = presets.TREND_START) -> DataFrame:
    """Current 311 cases counted by the trend charts, one row per case and category.

    The upper bound is midnight of ``E``: later times on day ``E`` are not counted.
    """
    _, last_day = request_trend_window(current, as_of)
    ts = F.col("requested_datetime")
    rows = current.where((ts >= ts_literal(start)) & (ts <= at_time(last_day)))
    return tag_categories(rows.select("service_request_id", "service_name", "service_subtype",
                                      "requested_datetime"),
                          presets.REQUEST_TREND_CATEGORIES)


def _request_trend_cells(current: DataFrame, as_of: dt.date, start: dt.date) -> DataFrame:
    daily = request_daily_counts(current, _TREND_KEYS)
    return tag_categories(_in_trend_window(daily, as_of, start), presets.REQUEST_TREND_CATEGORIES)


def service_request_trends(current: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                           start: dt.date = presets.TREND_START) -> DataFrame:
    """12-month by year matrix of 311 case counts for the five trend categories."""
    cells = _request_trend_cells(current, as_of, start)
    spine = category_frame(current.sparkSession, list(presets.REQUEST_TREND_CATEGORIES))
    return year_count_matrix(cells, ["category"], "day", presets.years_through(start, as_of), spine,
                             weight="cases")


def service_name_trends(current: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                        start: dt.date = presets.TREND_START) -> DataFrame:
    """The 311 trend matrix for every stored service name at once (same
    complete-month window), 12 rows per service name with counted cases."""
    cells = _in_trend_window(request_daily_counts(current, ["service_name"]), as_of, start)
    names = cells.select("service_name").distinct()
    return year_count_matrix(cells, ["service_name"], "day", presets.years_through(start, as_of),
                             names, weight="cases")


def series_recency_rank(current: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Years of each 311 trend series ranked newest first, with a capped style slot."""
    years = (_request_trend_cells(current, as_of, presets.TREND_START)
             .select("category", F.year("day").alias("year")).distinct())
    return recency_rank(years, "year", ["category"]).select("category", "year", "rank",
                                                            "is_newest", "slot")


def trend_revisions(requests: DataFrame,
                    known_at: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """Months of the 311 trend categories whose count has changed since ``known_at``.

    ``requests`` holds every case version.  Counts as known then come from the
    versions updated before ``known_at``, counts as known now from all; whole
    months before that of ``known_at`` are compared.
    """
    end = dt.datetime(known_at.year, known_at.month, 1)
    ts = F.col("requested_datetime")

    def counts(versions: DataFrame, name: str) -> DataFrame:
        cases = current_requests(versions, through="service_subtype")
        cases = cases.where((ts >= ts_literal(presets.TREND_START)) & (ts < ts_literal(end)))
        return (tag_categories(cases, presets.REQUEST_TREND_CATEGORIES)
                .groupBy("category", F.trunc(ts, "month").alias("month"))
                .agg(F.count(F.lit(1)).alias(name)))

    then = counts(requests.where(F.col("updated_datetime") < ts_literal(known_at)), "count_then")
    both = then.join(counts(requests, "count_now"), ["category", "month"], "full")
    return (both.fillna(0, ["count_then", "count_now"])
            .withColumn("change", F.col("count_now") - F.col("count_then")).where("change <> 0"))


# --- incidents --------------------------------------------------------------------------

def incident_trend_window(incidents: DataFrame, as_of: dt.date) -> tuple[Column, Column]:
    anchor = scalar_anchor(incidents, "incident_date")
    return anchor, complete_month_end(anchor, _as_of(as_of))


def incident_trends(incidents: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                    years_back: int = 5) -> DataFrame:
    """Monthly incident-row counts per crime group over the last calendar years.

    Rows sharing a ``row_id`` are copies, so the window filter runs first (and
    reaches the scan) and the copies are dropped afterwards.
    """
    start = trailing_years_start(as_of, years_back)
    _, last_day = incident_trend_window(incidents, as_of)
    ts = F.col("incident_date")
    rows = incidents.where((ts >= ts_literal(start)) & (ts <= at_time(last_day)))
    # distinct() hashes the short rows; dropping by key would sort them for their text columns
    rows = rows.select("row_id", "incident_date", "incident_category", "incident_subcategory").distinct()
    rows = tag_categories(rows, presets.INCIDENT_GROUPS)
    return _matrix(rows, "incident_date", list(presets.INCIDENT_GROUPS),
                   presets.years_through(start, as_of))


# --- permits ----------------------------------------------------------------------------

def permit_trend_window(permits: DataFrame, as_of: dt.date) -> tuple[Column, Column]:
    """Both permit milestones share the anchor on the newest issue date."""
    anchor = scalar_anchor(permits, "issued_date")
    return anchor, complete_month_end(anchor, _as_of(as_of))


def permit_trends(permits: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                  start: dt.date = presets.TREND_START) -> DataFrame:
    """Monthly counts of permits issued and permits completed."""
    _, last_day = permit_trend_window(permits, as_of)
    lo, hi = ts_literal(start), at_time(last_day)
    dates = list(presets.PERMIT_MILESTONES.values())
    in_window = [(F.col(d) >= lo) & (F.col(d) <= hi) for d in dates]
    # the literal lower bounds alone reach the Parquet scan; the anchored upper
    # bound (a scalar subquery) is applied after
    after_start = (F.col(dates[0]) >= lo) | (F.col(dates[1]) >= lo)
    rows = permits.where(after_start).where(in_window[0] | in_window[1]).select("record_id", *dates)
    events = permit_events(distinct_by_key(rows, "record_id")).withColumnRenamed(
        "event_datetime", "event_date")
    events = events.where((F.col("event_date") >= lo) & (F.col("event_date") <= hi))
    return _matrix(events, "event_date", list(presets.PERMIT_MILESTONES),
                   presets.years_through(start, as_of))


# --- businesses -------------------------------------------------------------------------

def business_openings(businesses: DataFrame) -> DataFrame:
    """Home-city registrations with a business start date."""
    return alias_filter(businesses.where(F.col("dba_start_date").isNotNull()), "city",
                        presets.HOME_CITY_SPELLINGS)


def business_trend_window(businesses: DataFrame, as_of: dt.date) -> tuple[Column, Column]:
    """A future anchor (a data error) is clamped to ``as_of``."""
    anchor = clamp_future_anchor(scalar_anchor(business_openings(businesses), "dba_start_date"),
                                 _as_of(as_of))
    return anchor, complete_month_end(anchor, _as_of(as_of))


def business_opening_trends(businesses: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                            start: dt.date = presets.TREND_START) -> DataFrame:
    """Monthly counts of new home-city business registrations; all of day ``E`` counts."""
    _, last_day = business_trend_window(businesses, as_of)
    ts = F.col("dba_start_date")
    rows = business_openings(businesses).where(
        (ts >= ts_literal(start)) & (ts < at_time(F.date_add(last_day, 1))))
    rows = distinct_by_key(rows.select("ttxid", "dba_start_date"), "ttxid")
    rows = rows.withColumn("category", F.lit("openings"))
    return _matrix(rows, "dba_start_date", ["openings"], presets.years_through(start, as_of))


# --- windows ----------------------------------------------------------------------------

def trend_windows(current_requests: DataFrame, incidents: DataFrame, permits: DataFrame,
                  businesses: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Anchor date, first and last included day of each trend source."""
    def row(source: str, df: DataFrame, ts: str, first: dt.date, clamp: bool = False) -> DataFrame:
        anchor = F.max(ts).cast("date")
        if clamp:
            anchor = clamp_future_anchor(anchor, _as_of(as_of))
        return df.agg(anchor.alias("anchor_date")).select(
            F.lit(source).alias("source"), "anchor_date", F.lit(first).alias("first_day"),
            complete_month_end(F.col("anchor_date"), _as_of(as_of)).alias("last_day"))

    return (row("service_requests", current_requests, "requested_datetime", presets.TREND_START)
            .unionByName(row("incidents", incidents, "incident_date",
                             trailing_years_start(as_of)))
            .unionByName(row("permits", permits, "issued_date", presets.TREND_START))
            .unionByName(row("businesses", business_openings(businesses), "dba_start_date",
                             presets.TREND_START, clamp=True)))
