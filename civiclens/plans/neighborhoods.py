"""Where events stray from what a neighborhood is used to, and what building work brings with it."""

from __future__ import annotations

import datetime as dt
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import strip_space, title_case, ts_literal
from civiclens.operators import (date_range_filter, distinct_by_key, tag_categories, with_point_coordinates,
                                 with_text_coordinates)

# Cases are counted in Python workers; ship the functions with the job by value so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS = 6_371_000.0
_AXES = ("x", "y", "z")
#: Distances between sites and cases that are held at once.
PAIRS_AT_ONCE = 1 << 16


def neighborhood_surprises(current: DataFrame, incidents: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                           start: dt.date = dt.date(2019, 1, 1), months: int = 24) -> DataFrame:
    """Monthly events per 311 or crime category and neighborhood, against the ``months`` months before.

    ``score`` is the distance from their mean in standard deviations (NULL if they were all alike).
    Months without events count as 0.  Rows are counted before names are cleaned and months filled in,
    so those steps work on a table that grows with categories and neighborhoods, not with events.
    """
    end = as_of.replace(day=1)

    def counted(rows: DataFrame, categories: dict[str, str], place: str, time: str) -> DataFrame:
        rows = date_range_filter(rows, time, ts_literal(start), ts_literal(end))
        return (tag_categories(rows, categories).groupBy("category", F.col(place).alias("stored"), F.trunc(time, "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("events")))

    crimes = distinct_by_key(incidents.select("row_id", "incident_date", "incident_category", "incident_subcategory",
                                              "analysis_neighborhood"), "row_id")
    counts = (counted(current, presets.REQUEST_FEED_CATEGORIES, "neighborhoods_sffind_boundaries", "requested_datetime")
              .unionByName(counted(crimes, presets.INCIDENT_GROUPS, "analysis_neighborhood", "incident_date")))
    name = title_case(strip_space(F.col("stored")))
    by_month = (counts.groupBy("category", F.when(name != "", name).alias("neighborhood"), "month").agg(F.sum("events").alias("events"))
                .groupBy("category", "neighborhood").agg(F.map_from_entries(F.collect_list(F.struct("month", "events"))).alias("events")))
    every = F.sequence(F.lit(start), F.add_months(F.lit(end), -1), F.expr("INTERVAL 1 MONTH"))
    series = (by_month.select("category", "neighborhood", "events", F.explode(every).alias("month"))
              .withColumn("events", F.coalesce(F.try_element_at("events", F.col("month")), F.lit(0))))
    before = Window.partitionBy("category", "neighborhood").orderBy("month").rowsBetween(-months, -1)
    total, squares = F.sum("events").over(before), F.sum(F.col("events") * F.col("events")).over(before)
    # From whole numbers, so that equal months give a spread of exactly 0.
    spread = F.sqrt(months * squares - total * total) / months
    return (series.withColumns({"usual": total / months, "spread": spread})
            .where(F.col("month") >= F.add_months(F.lit(start), months))
            .withColumn("score", F.when(F.col("spread") > 0, (F.col("events") - F.col("usual")) / F.col("spread")))
            .select("category", "neighborhood", "month", "events", "usual", "spread", "score"))


def _on_globe(rows: DataFrame) -> DataFrame:
    """Rows whose coordinates exist on earth, with their place in space (metres from its centre)."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)).withColumns({
        "x": EARTH_RADIUS * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS * F.cos(lat) * F.sin(lon), "z": EARTH_RADIUS * F.sin(lat)})


def near_before(sites: np.ndarray, moments: np.ndarray, cases: np.ndarray, asked: np.ndarray, reach: float) -> np.ndarray:
    """How many cases at most ``reach`` from each site were ``asked`` (ascending) before each of its moments.

    Both sides are halved in space until two groups are near or apart as a whole, which their outer
    bounds tell, or are small.  Single distances are thus only taken around the edge of the reach.
    """
    found = np.zeros(moments.shape, np.int64)
    groups = [(np.arange(len(sites)), np.arange(len(cases)))]
    while groups:
        s, c = groups.pop()
        if not len(s) or not len(c):
            continue
        here, there = sites[s], cases[c]
        low, high = (here.min(0), there.min(0)), (here.max(0), there.max(0))
        gap = np.maximum(np.maximum(low[0] - high[1], low[1] - high[0]), 0)
        span = np.maximum(high[0] - low[1], high[1] - low[0])
        if sum(gap * gap) > reach * reach:
            continue
        if sum(span * span) <= reach * reach:
            found[s] += np.searchsorted(asked[c], moments[s])
        elif len(s) * len(c) <= PAIRS_AT_ONCE:
            apart = sum((here[:, axis, None] - there[:, axis]) ** 2 for axis in range(3))
            near = np.zeros((len(s), len(c) + 1), np.int32)
            np.cumsum(apart <= reach * reach, 1, out=near[:, 1:])
            found[s] += np.take_along_axis(near, np.searchsorted(asked[c], moments[s]), 1)
        else:
            widths = [high[side] - low[side] for side in (0, 1)]
            side = int(widths[1].max() > widths[0].max())
            axis = widths[side].argmax()
            middle = low[side][axis] + widths[side][axis] / 2
            values = (here, there)[side][:, axis]
            first = values < middle if middle > low[side][axis] else values <= middle
            groups += [(s, c[first]), (s, c[~first])] if side else [(s[first], c), (s[~first], c)]
    return found


def permit_site_complaints(permits: DataFrame, current: DataFrame, radius: float = 100.0,
                           as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """Cases within ``radius`` metres of each building site while its work was under way, and in an
    equally long time before; noise complaints also on their own.

    Space is cut into cubes twice as wide as the radius.  A case lies in one of them and a site
    reaches into eight at most, anywhere on earth.  The cases of a cube are counted for all its sites
    together, see ``near_before``.
    """
    size = 2.0 * radius
    started, ended = F.col("issued_date"), F.coalesce("completed_date", ts_literal(as_of))
    reach = {f"cube_{a}": F.sequence(F.floor((F.col(a) - radius) / size), F.floor((F.col(a) + radius) / size)) for a in _AXES}
    sites = _on_globe(with_point_coordinates(distinct_by_key(permits.where(started.isNotNull() & (ended > started)).select(
        "record_id", "issued_date", ended.alias("until"), "location"), "record_id")))
    sites = sites.select("record_id", (started - (F.col("until") - started)).alias("earlier"), started.alias("since"), "until",
                         *_AXES, *[cells.alias(name) for name, cells in reach.items()])
    for cube in reach:
        sites = sites.withColumn(cube, F.explode(cube))

    asked = F.col("requested_datetime")
    noise = F.coalesce(F.expr(presets.REQUEST_FEED_CATEGORIES["noise_complaints"]), F.lit(False))
    cases = _on_globe(with_text_coordinates(current.where(asked.isNotNull()), "lat", "long")).select(
        asked.alias("asked"), noise.alias("noise"), *_AXES, *[F.floor(F.col(a) / size).alias(f"cube_{a}") for a in _AXES])

    # The straight line through the earth that belongs to an arc of ``radius`` metres.
    line = 2 * EARTH_RADIUS * math.sin(radius / (2 * EARTH_RADIUS))
    counts = ("cases_before", "cases_during", "noise_before", "noise_during")

    def count(sites: pa.Table, cases: pa.Table) -> pa.Table:
        cases = cases.sort_by("asked")
        at, of = (np.column_stack([table[a].to_numpy() for a in _AXES]) for table in (sites, cases))
        asked, noisy = cases["asked"].to_numpy(), cases["noise"].to_numpy()
        moments = np.column_stack([sites[name].to_numpy() for name in ("earlier", "since", "until")])
        found = [np.diff(near_before(at, moments, of[kept], asked[kept], line), axis=1) for kept in (slice(None), noisy)]
        return pa.table([sites["record_id"], *map(pa.array, np.hstack(found).T)], ["record_id", *counts])

    cubes = list(reach)
    return (sites.groupBy(*cubes).cogroup(cases.groupBy(*cubes))
            .applyInArrow(count, "record_id long, " + ", ".join(f"{name} long" for name in counts))
            .groupBy("record_id").agg(*[F.sum(name).alias(name) for name in counts]))
