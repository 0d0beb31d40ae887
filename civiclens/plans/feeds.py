"""Recent-event map feeds: the latest day or week of located rows per category,
cleaned and labelled for display, with coverage counts and captions.

Each category has its own anchor ``A`` (the newest row of that category,
before the coordinate filter).  Anchors form a table of one row per
category: it is bounded by the preset category list, so broadcasting it to
the fact rows is safe at any data size, and the fact rows are never shuffled
to apply a window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import (ap_date, ap_date_range, ap_datetime, at_time, compose_address,
                                 cost_label, days_between, hours_between, long_date,
                                 long_datetime, round_tenths, sentence_case, street_label,
                                 title_case)
from civiclens.operators import (alias_filter, category_frame, clamp_future_anchor,
                                 conditional_default, daily_counts, distinct_by_key, fill_defaults,
                                 latest_anchor, tag_categories, with_point_coordinates,
                                 with_text_coordinates)

_DAY = 86400
_LAST_MICRO = -1


def _end_of_day(day: Column) -> Column:
    """The last microsecond of ``day``."""
    return F.timestamp_add("MICROSECOND", F.lit(_LAST_MICRO), at_time(F.date_add(day, 1)))


def _windows(anchors: DataFrame, categories: list[str], anchored: dict[str, Column],
             fallback: dict[str, Column]) -> DataFrame:
    """Window bounds per category: anchored values, or the fallback when the
    category has no anchor.  Output: category, anchor_date, first_day,
    last_day, win_start, win_last (inclusive), end_point."""
    spark = anchors.sparkSession
    # anchors hold at most one row per category, so broadcasting them is bounded
    w = category_frame(spark, categories).join(F.broadcast(anchors), "category", "left")
    cols = [F.coalesce(anchored[k], fallback[k]).alias(k)
            for k in ("first_day", "last_day", "win_start", "win_last", "end_point")]
    return w.select("category", "anchor_date", *cols)


def _in_window(ts: str) -> Column:
    return (F.col(ts) >= F.col("win_start")) & (F.col(ts) <= F.col("win_last"))


def _earliest_start(windows: DataFrame) -> Column:
    """The earliest window start of all categories, as a scalar subquery: a
    filter on it reaches the Parquet scan at run time, so only recent row
    groups are read for the window rows (anchors still see every row)."""
    return windows.agg(F.min("win_start")).scalar()


def newest_first(rows: DataFrame, time: str, key: str, by: str | None = None) -> DataFrame:
    """``rows`` in the order of a published feed: per ``by`` value newest first, ties by ``key``.

    Rows are dealt into time ranges and sorted within them, so the files that are
    written from them, read by name, are in order however many there are.
    """
    order = [*([F.col(by)] if by else []), F.col(time).desc_nulls_last(), F.col(key)]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


# --- 311 requests: the latest day per category -------------------------------------------

def request_tags(current: DataFrame,
                 categories: Mapping[str, str] = presets.REQUEST_FEED_CATEGORIES) -> DataFrame:
    """Current cases tagged with every map category they belong to."""
    return tag_categories(current, categories)


def request_windows(tagged: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                    categories: list[str] | None = None,
                    ts: str = "requested_datetime") -> DataFrame:
    """``[A 00:00, A+1 day)`` with end point ``A 23:59:59``; without an anchor,
    ``[as_of-2 days, as_of)`` with end point ``as_of-1 day 23:59:59``."""
    anchors = latest_anchor(tagged, ts, ["category"])
    a, d = F.col("anchor_date"), F.lit(as_of)
    anchored = {"first_day": a, "last_day": a, "win_start": at_time(a),
                "win_last": _end_of_day(a), "end_point": at_time(a, _DAY - 1)}
    fallback = {"first_day": F.date_sub(d, 2), "last_day": F.date_sub(d, 1),
                "win_start": at_time(F.date_sub(d, 2)), "win_last": _end_of_day(F.date_sub(d, 1)),
                "end_point": at_time(F.date_sub(d, 1), _DAY - 1)}
    return _windows(anchors, categories or list(presets.REQUEST_FEED_CATEGORIES),
                    anchored, fallback)


def _request_window_rows(current: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    tagged = request_tags(current)
    windows = request_windows(tagged, as_of)
    rows = (tagged.join(F.broadcast(windows), "category")
            .where(_in_window("requested_datetime")))
    return rows, windows


def service_request_feed_rows(current: DataFrame,
                              as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Located cases of each category's latest day, with age in hours."""
    return _request_feed_base(current, as_of)[0].select(
        "category", "service_request_id", "requested_datetime", "latitude", "longitude",
        "hours_ago")


def _request_feed_base(current: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    rows, windows = _request_window_rows(current, as_of)
    rows = with_text_coordinates(rows, "lat", "long").withColumn(
        "hours_ago", round_tenths(hours_between(F.col("end_point"), F.col("requested_datetime"))))
    return rows, windows


def service_request_feed(current: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                         ordered: bool = False) -> DataFrame:
    """The 13 display columns of the 311 map feed, per category and case; ``ordered`` for publishing."""
    rows, _ = _request_feed_base(current, as_of)
    if ordered:
        rows = newest_first(rows, "requested_datetime", "service_request_id", "category")
    rows = fill_defaults(rows, {"neighborhoods_sffind_boundaries": "N/A", "supervisor_district": "N/A",
                                "service_name": "N/A", "source": "N/A", "agency_responsible": "N/A",
                                "service_subtype": "", "service_details": ""})
    encampment = F.col("service_name").isin("Encampment", "Encampments")
    rows = rows.withColumn("service_details", conditional_default(
        F.col("service_details"), encampment, "Encampment reported"))
    return rows.select(
        "category", "service_request_id", "latitude", "longitude",
        F.col("status_description").alias("status"),
        street_label(F.col("address")).alias("address"),
        ap_datetime(F.col("requested_datetime")).alias("reported_datetime"),
        "hours_ago",
        title_case(F.col("neighborhoods_sffind_boundaries")).alias("neighborhood"),
        F.col("supervisor_district").alias("district"), "service_name",
        sentence_case(F.col("service_subtype")).alias("service_subtype"),
        sentence_case(F.col("service_details")).alias("service_details"),
        "source", "agency_responsible")


# --- incidents: the trailing eight dates per crime group ----------------------------------

def incident_windows(tagged: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """``incident_date`` from ``A-7`` through ``A`` with end point ``A 00:00``;
    without an anchor, ``as_of-7`` through ``as_of`` with end point
    ``as_of 23:59:59``."""
    anchors = latest_anchor(tagged, "incident_date", ["category"])
    a, d = F.col("anchor_date"), F.lit(as_of)
    anchored = {"first_day": F.date_sub(a, 7), "last_day": a,
                "win_start": at_time(F.date_sub(a, 7)), "win_last": at_time(a),
                "end_point": at_time(a)}
    fallback = {"first_day": F.date_sub(d, 7), "last_day": d,
                "win_start": at_time(F.date_sub(d, 7)), "win_last": at_time(d, _DAY - 1),
                "end_point": at_time(d, _DAY - 1)}
    return _windows(anchors, list(presets.INCIDENT_GROUPS), anchored, fallback)


def _incident_feed_base(incidents: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    windows = incident_windows(tag_categories(incidents, presets.INCIDENT_GROUPS), as_of)
    recent = incidents.where(F.col("incident_date") >= _earliest_start(windows))
    rows = (tag_categories(recent, presets.INCIDENT_GROUPS).join(F.broadcast(windows), "category")
            .where(_in_window("incident_date")))
    rows = distinct_by_key(rows, ["category", "row_id"])
    rows = with_text_coordinates(rows.withColumnsRenamed({"latitude": "latitude_text",
                                                          "longitude": "longitude_text"}),
                                 "latitude_text", "longitude_text")
    rows = rows.withColumn("days_ago", round_tenths(days_between(F.col("end_point"),
                                                                 F.col("incident_datetime"))))
    return rows, windows


def incident_feed_rows(incidents: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Located incident rows of each group's trailing eight dates, with age in days."""
    return _incident_feed_base(incidents, as_of)[0].select(
        "category", "row_id", "incident_datetime", "latitude", "longitude", "days_ago")


def incident_feed(incidents: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                  ordered: bool = False) -> DataFrame:
    """The 10 display columns of the incident map feed, per group and row; ``ordered`` for publishing."""
    rows, _ = _incident_feed_base(incidents, as_of)
    if ordered:
        rows = newest_first(rows, "incident_datetime", "row_id", "category")
    unknown = F.lit("Unknown")
    return rows.select(
        "category", "row_id", "latitude", "longitude",
        F.coalesce(F.col("incident_category"), unknown).alias("incident_category"),
        F.coalesce(F.col("incident_subcategory"), unknown).alias("incident_subcategory"),
        F.coalesce(F.col("intersection"), F.lit("Unknown Location")).alias("incident_address"),
        long_datetime(F.col("incident_datetime")).alias("incident_datetime"),
        "days_ago",
        title_case(F.coalesce(F.col("analysis_neighborhood"), unknown)).alias("neighborhood"),
        F.coalesce(F.col("police_district"), unknown).alias("district"),
        F.coalesce(F.col("resolution"), F.lit("Open/Pending")).alias("resolution"))


def ap_date_ranges(incidents: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """News-style caption range of each crime group's feed window."""
    windows = incident_windows(tag_categories(incidents, presets.INCIDENT_GROUPS), as_of)
    return windows.select("category", ap_date_range(F.col("first_day"), F.col("last_day"))
                          .alias("range_label"))


# --- permits: the trailing week per milestone -----------------------------------------------

def _week_windows(anchors: DataFrame, categories: list[str], as_of: dt.date) -> DataFrame:
    """``A-7 00:00`` through ``A 00:00`` (later times on day ``A`` excluded);
    without an anchor, ``as_of-7`` through ``as_of 00:00``."""
    a, d = F.col("anchor_date"), F.lit(as_of)
    anchored = {"first_day": F.date_sub(a, 7), "last_day": a,
                "win_start": at_time(F.date_sub(a, 7)), "win_last": at_time(a),
                "end_point": at_time(a)}
    fallback = {"first_day": F.date_sub(d, 7), "last_day": d,
                "win_start": at_time(F.date_sub(d, 7)), "win_last": at_time(d),
                "end_point": at_time(d)}
    return _windows(anchors, categories, anchored, fallback)


def permit_events(permits: DataFrame) -> DataFrame:
    """One row per permit and milestone date that is set: ``category`` is the
    milestone and ``event_datetime`` its date (one scan, two rows per permit)."""
    pairs = F.array(*[F.struct(F.lit(name).alias("category"), F.col(col).alias("event_datetime"))
                      for name, col in presets.PERMIT_MILESTONES.items()])
    return permits.select("*", F.inline(pairs)).where(F.col("event_datetime").isNotNull())


def permit_windows(events: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    anchors = latest_anchor(events, "event_datetime", ["category"])
    return _week_windows(anchors, list(presets.PERMIT_MILESTONES), as_of)


def _permit_feed_base(permits: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    windows = permit_windows(permit_events(permits), as_of)
    start = _earliest_start(windows)
    recent = permits.where((F.col("issued_date") >= start) | (F.col("completed_date") >= start))
    rows = (permit_events(recent).join(F.broadcast(windows), "category")
            .where(_in_window("event_datetime")))
    rows = with_point_coordinates(distinct_by_key(rows, ["category", "record_id"]))
    return rows, windows


def permit_feed_rows(permits: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Located permits issued, and completed, in each milestone's trailing week."""
    return _permit_feed_base(permits, as_of)[0].select(
        "category", "record_id", "event_datetime", "latitude", "longitude")


def permit_feed(permits: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                ordered: bool = False) -> DataFrame:
    """The display columns of the permit map feed, per milestone and permit; ``ordered`` for publishing."""
    rows, _ = _permit_feed_base(permits, as_of)
    if ordered:
        rows = newest_first(rows, "event_datetime", "record_id", "category")
    issued = F.col("category") == "issued"
    na = F.lit("N/A")
    return rows.select(
        "category", "record_id", "latitude", "longitude",
        F.coalesce(F.col("status"), F.lit("Unknown")).alias("status"),
        compose_address(F.col("street_number"), F.col("street_name"),
                        F.col("street_suffix")).alias("address"),
        F.when(issued, long_datetime(F.col("issued_date"))).otherwise(na)
        .alias("issued_datetime"),
        F.when(issued, F.lit("Not completed")).otherwise(long_datetime(F.col("completed_date")))
        .alias("completed_datetime"),
        title_case(F.coalesce(F.col("neighborhoods_analysis_boundaries"), na)).alias("neighborhood"),
        F.coalesce(F.col("supervisor_district"), na).alias("district"),
        F.coalesce(F.col("permit_type_definition"), F.lit("Unknown"))
        .alias("permit_type_definition"),
        cost_label(F.col("estimated_cost")).alias("estimated_cost"),
        F.coalesce(F.col("description"), F.lit("No description available")).alias("description"))


# --- businesses: the trailing week of openings and relocations -----------------------------

def activity_type(business_start: Column, location_start: Column) -> Column:
    """Same calendar day: a new business; business started earlier: a
    relocation; later, or either date missing: unknown."""
    b, loc = F.to_date(business_start), F.to_date(location_start)
    return (F.when(b == loc, F.lit("New Business"))
            .when(b < loc, F.lit("Business Relocation"))
            .otherwise(F.lit("Unknown")))


def home_city_locations(businesses: DataFrame) -> DataFrame:
    """Home-city business locations with a location start date."""
    return alias_filter(businesses.where(F.col("location_start_date").isNotNull()), "city",
                        presets.HOME_CITY_SPELLINGS)


def business_windows(located: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    anchors = located.groupBy().agg(
        clamp_future_anchor(F.max("location_start_date").cast("date"), F.lit(as_of))
        .alias("anchor_date")).withColumn("category", F.lit("openings"))
    return _week_windows(anchors, ["openings"], as_of)


def _business_feed_base(businesses: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    located = home_city_locations(businesses).withColumn("category", F.lit("openings"))
    windows = business_windows(located, as_of)
    recent = located.where(F.col("location_start_date") >= _earliest_start(windows))
    rows = recent.join(F.broadcast(windows), "category").where(_in_window("location_start_date"))
    rows = with_point_coordinates(distinct_by_key(rows, "ttxid"))
    return rows.withColumn("activity_type", activity_type(F.col("dba_start_date"),
                                                          F.col("location_start_date"))), windows


def business_feed_rows(businesses: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Home-city locations started in the trailing week, with activity type."""
    return _business_feed_base(businesses, as_of)[0].select(
        "ttxid", "location_start_date", "latitude", "longitude", "activity_type")


def business_activity_feed(businesses: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                           ordered: bool = False) -> DataFrame:
    """The display columns of the business openings map feed; ``ordered`` for publishing."""
    rows, _ = _business_feed_base(businesses, as_of)
    if ordered:
        rows = newest_first(rows, "location_start_date", "ttxid")
    na = F.lit("N/A")
    return rows.select(
        "ttxid", "latitude", "longitude",
        F.coalesce(F.col("dba_name"), F.lit("Unknown Business")).alias("dba_name"),
        F.coalesce(F.col("full_business_address"), F.lit("Address Unknown")).alias("address"),
        long_date(F.col("location_start_date")).alias("opened_datetime"),
        title_case(F.coalesce(F.col("neighborhoods_analysis_boundaries"), na)).alias("neighborhood"),
        F.coalesce(F.col("supervisor_district"), na).alias("district"),
        F.coalesce(F.col("naic_code_description"), F.lit("Unknown")).alias("business_type"),
        "activity_type")


# --- coverage and captions ---------------------------------------------------------------

def feed_coverage_counts(current: DataFrame, incidents: DataFrame,
                         as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Rows inside each feed category's window and in all time (before the
    coordinate filter); 0 when nothing matches.

    Cases are first counted per predicate column values and day (one pass
    over the facts); anchors, windows and both counts come from that small
    table.
    """
    keys = ["service_name", "service_subtype", "service_details", "agency_responsible"]
    daily = tag_categories(daily_counts(current, "requested_datetime", keys),
                           presets.REQUEST_FEED_CATEGORIES)
    windows = request_windows(daily, as_of, ts="day")
    in_req = (F.col("day") >= F.col("first_day")) & (F.col("day") <= F.col("last_day"))
    req = (daily.join(F.broadcast(windows), "category")
           .groupBy("category").agg(F.sum(F.when(in_req, F.col("cases"))).alias("in_window"),
                                    F.sum("cases").alias("all_time")))
    # per-category counts: at most one row per category
    req = (windows.select("category").join(F.broadcast(req), "category", "left")
           .select(F.lit("requests").alias("feed"), "category", "in_window", "all_time"))

    inc_tagged = tag_categories(incidents, presets.INCIDENT_GROUPS)
    inc_windows = incident_windows(inc_tagged, as_of)
    inc = (inc_tagged.join(F.broadcast(inc_windows), "category")
           .select("category", "row_id", _in_window("incident_date").alias("__in"))
           .dropDuplicates(["category", "row_id"])
           .groupBy("category").agg(F.count_if("__in").alias("in_window"),
                                    F.count(F.lit(1)).alias("all_time")))
    inc = (inc_windows.select("category").join(F.broadcast(inc), "category", "left")
           .select(F.lit("incidents").alias("feed"), "category", "in_window", "all_time"))
    return req.unionByName(inc).select(
        "feed", "category", F.coalesce("in_window", F.lit(0)).cast("bigint").alias("in_window"),
        F.coalesce("all_time", F.lit(0)).cast("bigint").alias("all_time"))


def location_feed_coverage(permits: DataFrame, businesses: DataFrame,
                           as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Permits per milestone, and business openings, that have a location: those
    inside the feed's window and those of all time; 0 when nothing matches."""
    located = F.col("location").isNotNull().alias("located")
    events = permit_events(permits)
    openings = home_city_locations(businesses)
    parts = {
        "permits": (events.select("category", F.col("record_id").alias("id"), "event_datetime", located),
                    permit_windows(events, as_of)),
        "businesses": (openings.select(F.lit("openings").alias("category"), F.col("ttxid").alias("id"),
                                       F.col("location_start_date").alias("event_datetime"), located),
                       business_windows(openings, as_of)),
    }
    out = None
    for feed, (rows, windows) in parts.items():
        counts = (rows.where("located").join(F.broadcast(windows), "category")
                  .select("category", "id", _in_window("event_datetime").alias("inside")).distinct()
                  .groupBy("category").agg(F.count_if("inside").alias("in_window"),
                                           F.count(F.lit(1)).alias("all_time")))
        part = (windows.select("category").join(F.broadcast(counts), "category", "left")
                .fillna(0, ["in_window", "all_time"])
                .select(F.lit(feed).alias("feed"), "category", "in_window", "all_time"))
        out = part if out is None else out.unionByName(part)
    return out


def _captions(feed: str, rows: DataFrame, windows: DataFrame, as_of: dt.date,
              templates: Mapping[str, str] | None) -> DataFrame:
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("__n"))
    date_label = (ap_date(F.col("first_day")) if feed == "requests"
                  else ap_date_range(F.col("first_day"), F.col("last_day")))
    default = presets.CAPTION_TEMPLATES[feed]
    overrides = dict(templates or {})
    template = F.lit(default)
    if overrides:
        template = F.coalesce(F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
                              [F.col("category")], template)
    out = (windows.join(counts, "category")
           .withColumn("count_label", F.format_number(F.col("__n"), 0))
           .withColumn("date_label", date_label))
    caption = F.replace(template, F.lit("{count}"), F.col("count_label"))
    caption = F.replace(F.replace(caption, F.lit("{date_range}"), F.col("date_label")),
                        F.lit("{date}"), F.col("date_label"))
    return out.select(F.lit(feed).alias("feed"), "category", "count_label", "date_label",
                      caption.alias("caption"),
                      F.concat(F.lit("Data updated on "), ap_date(F.lit(as_of))).alias("note"))


def feed_captions(current: DataFrame, incidents: DataFrame, permits: DataFrame,
                  businesses: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                  templates: Mapping[str, str] | None = None) -> DataFrame:
    """One caption per feed and category with rows: row count, window date(s), note.

    ``templates`` maps a category to its own sentence, replacing the feed's default.
    """
    return _all_captions([
        ("requests", *_request_feed_base(current, as_of)),
        ("incidents", *_incident_feed_base(incidents, as_of)),
        ("permits", *_permit_feed_base(permits, as_of)),
        ("businesses", *_business_feed_base(businesses, as_of)),
    ], as_of, templates)


def captions_of(feeds: Mapping[str, DataFrame], current: DataFrame, incidents: DataFrame, permits: DataFrame,
                businesses: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                templates: Mapping[str, str] | None = None) -> DataFrame:
    """The same captions for feeds that are computed already (by feed name): only their windows are
    derived from the event tables."""
    openings = home_city_locations(businesses)
    windows = {
        "requests": request_windows(request_tags(current), as_of),
        "incidents": incident_windows(tag_categories(incidents, presets.INCIDENT_GROUPS), as_of),
        "permits": permit_windows(permit_events(permits), as_of),
        "businesses": business_windows(openings, as_of),
    }
    rows = {**feeds, "businesses": feeds["businesses"].withColumn("category", F.lit("openings"))}
    return _all_captions([(feed, rows[feed], windows[feed]) for feed in windows], as_of, templates)


def _all_captions(parts: list[tuple[str, DataFrame, DataFrame]], as_of: dt.date,
                  templates: Mapping[str, str] | None) -> DataFrame:
    out = None
    for feed, rows, windows in parts:
        part = _captions(feed, rows, windows, as_of, templates)
        out = part if out is None else out.unionByName(part)
    return out
