"""Counts and summaries over whole tables: monthly counts for every category,
breakdowns, conditional summaries, clock windows, coordinate checks, a
newest-first page and the data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import (at_time, cost_value, days_between, hours_between, street_label, strip_space,
                                 title_case, ts_literal)
from civiclens.functions.numbers import PLAIN_DECIMAL
from civiclens.operators import (category_breakdown as _breakdown, conditional_summary,
                                 date_range_filter, distinct_by_key, grouped_summary,
                                 monthly_counts, period_counts as _period_counts,
                                 quality_report as _quality, tag_categories, union_reports,
                                 validation_report as _validation)
from civiclens.plans.feeds import activity_type, home_city_locations

DEFAULT_CLOCK = dt.datetime(2025, 11, 30, 12, 0)


def request_category_tags(current: DataFrame) -> DataFrame:
    """One row per current case and every map category it belongs to."""
    return tag_categories(current.select("service_request_id", "service_name", "service_subtype",
                                         "service_details", "agency_responsible"),
                          presets.REQUEST_FEED_CATEGORIES).select("service_request_id", "category")


def service_monthly_counts(current: DataFrame) -> DataFrame:
    """Cases per stored service name, year and month, over the whole history."""
    return monthly_counts(current, "requested_datetime", ["service_name"]).select(
        "service_name", F.col("year").cast("int"), F.col("month").cast("int"), "cases")


def incident_district_monthly_counts(incidents: DataFrame) -> DataFrame:
    """Distinct incident rows per police district, category, year and month."""
    rows = distinct_by_key(incidents.select("row_id", "police_district", "incident_category",
                                            "incident_date"), "row_id")
    return (monthly_counts(rows, "incident_date", ["police_district", "incident_category"],
                           name="rows")
            .select("police_district", "incident_category", F.col("year").cast("int"),
                    F.col("month").cast("int"), "rows"))


def period_counts(current: DataFrame) -> DataFrame:
    """Cases per ``yyyy-MM`` period label (NULL times form one row)."""
    return _period_counts(current, "requested_datetime")


def category_breakdown(current: DataFrame) -> DataFrame:
    """Cases by each descriptive dimension and stored value."""
    return _breakdown(current, presets.REQUEST_BREAKDOWN_DIMENSIONS)


def neighborhood_category_monthly(current: DataFrame) -> DataFrame:
    """Monthly cases per neighborhood for the nine map categories at once."""
    rows = current.where(F.col("requested_datetime").isNotNull())
    tagged = tag_categories(rows, presets.REQUEST_FEED_CATEGORIES)
    return tagged.groupBy(
        "category", F.col("neighborhoods_sffind_boundaries").alias("neighborhood"),
        F.trunc("requested_datetime", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("cases"))


def neighborhood_scorecard(current: DataFrame, incidents: DataFrame, permits: DataFrame, businesses: DataFrame,
                           as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Requests, police incidents, issued permits and home-city business starts per neighborhood and
    month, side by side, from 2020 to the month before ``as_of``'s.

    The four tables are stacked as (neighborhood, date, kind) and counted in one aggregate by the
    names as stored; only that small table gets the display names, whose spellings then add up.  Blank
    and missing names form one NULL group, and rows without their date don't count.
    """
    facts = {
        "requests": (current, "neighborhoods_sffind_boundaries", "requested_datetime"),
        "incidents": (distinct_by_key(incidents.select("row_id", "analysis_neighborhood", "incident_date"), "row_id"),
                      "analysis_neighborhood", "incident_date"),
        "permits_issued": (distinct_by_key(permits.select("record_id", "neighborhoods_analysis_boundaries", "issued_date"), "record_id"),
                           "neighborhoods_analysis_boundaries", "issued_date"),
        "business_starts": (distinct_by_key(home_city_locations(businesses).select(
            "ttxid", "neighborhoods_analysis_boundaries", "location_start_date"), "ttxid"),
            "neighborhoods_analysis_boundaries", "location_start_date"),
    }
    start, end = ts_literal(presets.TREND_START), ts_literal(as_of.replace(day=1))
    stacked = None
    for kind, (rows, place, time) in facts.items():
        part = (date_range_filter(rows, time, start, end)
                .select(F.col(place).alias("stored"), F.trunc(time, "month").alias("month"), F.lit(kind).alias("kind")))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("stored", "month").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in facts])
    name = title_case(strip_space(F.col("stored")))
    return counts.groupBy(F.when(name != "", name).alias("neighborhood"), "month").agg(
        *[F.sum(kind).alias(kind) for kind in facts])


def business_openings_by_neighborhood(businesses: DataFrame) -> DataFrame:
    """Monthly home-city openings and relocations per neighborhood and type."""
    rows = distinct_by_key(home_city_locations(businesses), "ttxid")
    return rows.groupBy(
        F.col("neighborhoods_analysis_boundaries").alias("neighborhood"),
        F.col("naic_code_description").alias("business_type"),
        activity_type(F.col("dba_start_date"), F.col("location_start_date")).alias("activity_type"),
        F.trunc("location_start_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("locations"))


def business_survival(businesses: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Share of home-city locations still open 1 to ``years`` years after they started, per start year
    and business type; only where the whole start year can be judged by ``as_of``.

    Every number of years is counted in the same aggregate, whose few rows are then laid out.
    """
    rows = distinct_by_key(home_city_locations(businesses).select(
        "ttxid", "location_start_date", "location_end_date", "naic_code_description"), "ttxid")
    start, end = F.col("location_start_date"), F.col("location_end_date")
    after = range(1, years + 1)
    counts = rows.groupBy(F.year(start).alias("start_year"), F.col("naic_code_description").alias("business_type")).agg(
        F.count(F.lit(1)).alias("locations"),
        F.array(*[F.struct(F.lit(n).alias("years"), F.count_if(end.isNull() | (end >= F.timestamp_add("YEAR", F.lit(n), start)))
                           .alias("open_locations")) for n in after]).alias("open"))
    return (counts.select("start_year", "business_type", "locations", F.inline("open"))
            .where(F.make_date(F.col("start_year") + F.col("years") + 1, F.lit(1), F.lit(1)) <= F.lit(as_of))
            .select("start_year", "business_type", "years", "locations", "open_locations",
                    (F.col("open_locations") / F.col("locations")).alias("open_share")))


def permit_cost_summary(permits: DataFrame) -> DataFrame:
    """Sum (0 when none) and mean of numeric cost per neighborhood and issue month."""
    rows = distinct_by_key(permits.where(F.col("issued_date").isNotNull())
                           .select("record_id", "neighborhoods_analysis_boundaries",
                                   "issued_date", "estimated_cost"), "record_id")
    rows = rows.withColumn("cost", cost_value(F.col("estimated_cost")))
    keys = [F.col("neighborhoods_analysis_boundaries").alias("neighborhood"),
            F.trunc("issued_date", "month").alias("month")]
    out = grouped_summary(rows, keys, sums=["cost"], means=["cost"])
    return out.select("neighborhood", "month", F.col("rows").alias("permits"),
                      F.col("total_cost").cast("double").alias("total_cost"),
                      F.col("mean_cost"))


def permit_processing_times(permits: DataFrame) -> DataFrame:
    """Days from filing to issue, and from issue to completion, per permit type
    and issue month (issued permits, each record once)."""
    rows = distinct_by_key(permits.where(F.col("issued_date").isNotNull())
                           .select("record_id", "permit_type_definition", "filed_date",
                                   "issued_date", "completed_date"), "record_id")
    to_issue = days_between(F.col("issued_date"), F.col("filed_date"))
    to_complete = days_between(F.col("completed_date"), F.col("issued_date"))
    return rows.groupBy(
        F.col("permit_type_definition").alias("permit_type"),
        F.trunc("issued_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("permits"), F.avg(to_issue).alias("mean_days_to_issue"),
          F.count("completed_date").alias("completed"),
          F.avg(to_complete).alias("mean_days_to_complete"))


def incident_report_delays(incidents: DataFrame, late_days: int = 30) -> DataFrame:
    """How long reports lag the incidents they describe, per category and
    incident month: mean and longest delay in days, and reports filed more
    than ``late_days`` days after the incident (rows that arrive late)."""
    rows = distinct_by_key(incidents.select("row_id", "incident_category", "incident_date",
                                            "incident_datetime", "report_datetime"), "row_id")
    delay = days_between(F.col("report_datetime"), F.col("incident_datetime"))
    return rows.groupBy(
        "incident_category", F.trunc("incident_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg(delay).alias("mean_days_to_report"),
          F.max(delay).alias("max_days_to_report"),
          F.count_if(delay > late_days).alias("late_reports"))


def service_conditional_summary(current: DataFrame) -> DataFrame:
    """Cases, closed cases and mean hours to close per service name and month."""
    rows = current.where(F.col("requested_datetime").isNotNull())
    closed = F.upper(strip_space(F.col("status_description"))) == "CLOSED"
    hours = F.when(F.col("closed_date").isNotNull(),
                   hours_between(F.col("closed_date"), F.col("requested_datetime")))
    keys = ["service_name", F.trunc("requested_datetime", "month").alias("month")]
    out = conditional_summary(rows, keys, hours, closed)
    return out.select("service_name", "month", F.col("rows").alias("cases"),
                      F.col("matching").alias("closed"),
                      F.col("with_value").alias("with_close_time"),
                      F.col("mean_value").alias("mean_hours_to_close"))


def clock_window_counts(current: DataFrame, as_of: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Cases per service name in the last 24 hours, last 7 days and the
    current calendar month up to ``as_of``."""
    now = ts_literal(as_of)
    ts = F.col("requested_datetime")
    day = (ts > F.timestamp_add("HOUR", F.lit(-24), now)) & (ts <= now)
    week = (ts > F.timestamp_add("DAY", F.lit(-7), now)) & (ts <= now)
    month = (ts >= ts_literal(dt.datetime(as_of.year, as_of.month, 1))) & (ts <= now)
    rows = current.where(week | month)
    return rows.groupBy("service_name").agg(
        F.count_if(day).alias("last_24h"), F.count_if(week).alias("last_7d"),
        F.count_if(month).alias("this_month"))


def newest_requests_page(current: DataFrame, limit: int = 1000, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the cases ordered newest first
    (NULL times last), ties broken by case id.

    Cases are counted per hour of request.  Running totals over the hours
    (a table that grows with time, not with cases) tell which hours the page
    touches, and only their cases are sorted, hour by hour.
    """
    ts = F.col("requested_datetime")
    cols = ["service_request_id", "requested_datetime", "service_name"]
    rows = current.select(*cols, F.to_date(ts).alias("__day"), F.hour(ts).alias("__hour"))
    newest_first = (Window.orderBy(F.desc_nulls_last("day"), F.desc_nulls_last("hour"))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = (rows.groupBy(F.col("__day").alias("day"), F.col("__hour").alias("hour"))
             .agg(F.count(F.lit(1)).alias("cases"))
             .withColumn("up_to", F.sum("cases").over(newest_first))
             .withColumn("before", F.col("up_to") - F.col("cases"))
             .where((F.col("up_to") > offset) & (F.col("before") < offset + limit)))
    # every hour kept holds a row of the page, so there are at most ``limit`` of them
    same_hour = F.col("__day").eqNullSafe(F.col("day")) & F.col("__hour").eqNullSafe(F.col("hour"))
    in_hour = Window.partitionBy("__day", "__hour").orderBy(ts.desc_nulls_last(), "service_request_id")
    position = (F.col("before") + F.row_number().over(in_hour)).cast("bigint")
    return (rows.join(F.broadcast(hours), same_hour).select(position.alias("position"), *cols)
            .where((F.col("position") > offset) & (F.col("position") <= offset + limit)))


def request_hotspots(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most cases per map category, over the twelve
    complete months before the newest case's month; ties rank by address."""
    ts = F.col("requested_datetime")
    month = F.trunc(current.agg(F.max(ts).cast("date")).scalar(), "month")
    recent = current.where((ts >= at_time(F.add_months(month, -12))) & (ts < at_time(month)))
    rows = (tag_categories(recent, presets.REQUEST_FEED_CATEGORIES)
            .withColumn("address", street_label(F.col("address"))).where(F.col("address") != ""))
    counts = rows.groupBy("category", "address").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("closed_date").isNull()).alias("open_cases"),
        F.max(ts).alias("last_requested"))
    # Spark keeps only the first k rows of each task before it shuffles for the rank
    most = Window.partitionBy("category").orderBy(F.desc("cases"), "address")
    return (counts.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
            .select("category", "rank", "address", "cases", "open_cases", "last_requested"))


def _coordinate_reason(lat: str, lon: str):
    a, b = F.col(lat), F.col(lon)
    ta, tb = strip_space(a), strip_space(b)
    return (F.when(a.isNull() | b.isNull(), F.lit("missing"))
            .when((ta == "") | (tb == ""), F.lit("blank"))
            .when(~ta.rlike(PLAIN_DECIMAL) | ~tb.rlike(PLAIN_DECIMAL), F.lit("not_numeric"))
            .when((ta.try_cast("double") == 0) | (tb.try_cast("double") == 0), F.lit("zero"))
            .otherwise(F.lit("valid")))


def invalid_coordinates(current: DataFrame, incidents: DataFrame) -> DataFrame:
    """Cases and incident rows by the first reason their coordinates cannot be
    plotted (or ``valid``)."""
    req = current.select(F.lit("service_requests").alias("source"),
                         _coordinate_reason("lat", "long").alias("reason"))
    inc = distinct_by_key(incidents.select("row_id", "latitude", "longitude"), "row_id").select(
        F.lit("incidents").alias("source"), _coordinate_reason("latitude", "longitude")
        .alias("reason"))
    return req.unionByName(inc).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per input table and stored column: required flag, rows, NULLs and NULL share."""
    return union_reports({name: _validation(df, name, presets.REQUIRED_COLUMNS.get(name, []))
                          for name, df in tables.items()})


def quality_report(tables: dict[str, DataFrame],
                   as_of: dt.datetime | dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Too few rows, stale data and fully repeated rows, per event table."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    return union_reports({name: _quality(df, name, presets.QUALITY_TIME_COLUMNS[name], as_of)
                          for name, df in tables.items()})
