"""What became of 311 cases: response times that the map's captions quote, and problems that return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import days_between, seconds_between, street_label, strip_space, ts_literal
from civiclens.operators import tag_categories


def add_business_days(day: Column, days: int) -> Column:
    """The ``days``-th Monday-to-Friday date after ``day`` (holidays count as working days)."""
    weekday = F.weekday(day)
    worked = F.least(weekday, F.lit(4))
    weekends = F.floor((worked + days) / 5).cast("int")
    return F.date_add(day, worked - weekday + days + 2 * weekends)


def response_time_promises(current: DataFrame) -> DataFrame:
    """How many cases were closed within the longest response time quoted for their category, per
    category and month of request.

    A case counts once its due date lies before the newest request's date, so months fill up as
    their cases fall due.  Closing on the due date, at any time of day, is on time.
    """
    asked = F.col("requested_datetime")
    newest = current.agg(F.max(asked).cast("date")).scalar()
    promised = {**presets.RESPONSE_DAYS, **presets.RESPONSE_BUSINESS_DAYS}
    dues = [F.when(F.col("category") == name, F.date_add(asked.cast("date"), days))
            for name, days in presets.RESPONSE_DAYS.items()]
    dues += [F.when(F.col("category") == name, add_business_days(asked.cast("date"), days))
             for name, days in presets.RESPONSE_BUSINESS_DAYS.items()]
    tagged = tag_categories(current.where(asked.isNotNull()),
                            {name: presets.REQUEST_FEED_CATEGORIES[name] for name in promised})
    closed, due = F.col("closed_date").cast("date"), F.col("due")
    return (tagged.withColumn("due", F.coalesce(*dues)).where(due < newest)
            .groupBy("category", F.trunc(asked, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("cases"), F.count_if(closed <= due).alias("on_time"),
                 F.count_if(closed > due).alias("late"), F.count_if(closed.isNull()).alias("unanswered"))
            .withColumn("on_time_share", F.col("on_time") / F.col("cases")))


def repeat_problem_episodes(current: DataFrame, gap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Cases about one service at one address, grouped into episodes that more than ``gap`` without
    a case sets apart.

    Cases are first counted per stretch of time as long as ``gap``: those of one stretch always belong
    together.  An address with very many cases thus reaches the window as a few rows a year.
    """
    asked = F.col("requested_datetime")
    stretch = F.floor(seconds_between(asked, ts_literal(presets.TREND_START)) / gap.total_seconds())
    stretches = (current.where(asked.isNotNull())
                 .select(F.lower(strip_space(F.col("service_name"))).alias("service"),
                         street_label(F.col("address")).alias("address"), asked, stretch.alias("stretch"))
                 .where(F.col("address") != "").groupBy("service", "address", "stretch")
                 .agg(F.count(F.lit(1)).alias("cases"), F.min(asked).alias("first"), F.max(asked).alias("last")))
    in_order = Window.partitionBy("service", "address").orderBy("stretch")
    before = F.col("before")
    starts = before.isNull() | (F.col("first") > before + F.lit(gap))
    episodes = (stretches.withColumn("before", F.lag("last").over(in_order))
                .withColumn("episode", F.sum(starts.cast("bigint")).over(in_order))
                .groupBy("service", "address", "episode")
                .agg(F.sum("cases").alias("cases"), F.min("first").alias("first_requested"),
                     F.max("last").alias("last_requested"), F.min_by("before", "stretch").alias("before")))
    return episodes.withColumn("days_quiet", days_between(F.col("first_requested"), before)).drop("before")
