"""How many 311 cases are open at the end of every month, and for how long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclens import presets
from civiclens.functions import at_time, ts_literal
from civiclens.functions.dates import seconds_between


def open_case_backlog(current: DataFrame, start: dt.date = presets.TREND_START) -> DataFrame:
    """Open cases and their mean age in days at the end of each month, per service name.

    A case enters in the month of its request and leaves in that of its closing, so two events per
    case are summed by month, and running totals over a service's months give the rest: no row is
    made for each month that a case stays open.  Ages need only the sum of request times, which the
    same events carry.  Months run from ``start`` to the one before the newest request's; cases from
    before ``start`` count while they stay open, and a case closed before it was requested never does.
    """
    asked, closed = F.col("requested_datetime"), F.col("closed_date")
    rows = current.where(asked.isNotNull())
    last = F.add_months(F.trunc(rows.agg(F.max(asked).cast("date")).scalar(), "month"), -1)
    opens, leaves = F.greatest(F.trunc(asked, "month"), F.lit(start)), F.trunc(closed, "month")
    origin = ts_literal(start)
    since = seconds_between(asked, origin).cast("decimal(18,6)")
    events = F.array(F.struct(opens.alias("month"), F.lit(1).alias("cases"), since.alias("since")),
                     F.struct(leaves.alias("month"), F.lit(-1).alias("cases"), (-since).cast("decimal(18,6)").alias("since")))
    changes = (rows.where(leaves.isNull() | (leaves > opens)).select("service_name", F.inline(events))
               .where(F.col("month").isNotNull())
               .groupBy("service_name", "month").agg(F.sum("cases").alias("cases"), F.sum("since").alias("since")))

    by_month = Window.partitionBy("service_name").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("service_name", "month", F.sum("cases").over(so_far).alias("open_cases"),
                            F.sum("since").over(so_far).alias("since"), F.lead("month").over(by_month).alias("next"))
    until = F.least(F.coalesce(F.add_months("next", -1), last), last)
    months = F.when(F.col("month") <= until, F.sequence("month", until, F.expr("INTERVAL 1 MONTH")))
    held = totals.where("open_cases > 0").select("service_name", "open_cases", "since", F.explode(months).alias("month"))
    end = seconds_between(at_time(F.add_months("month", 1)), origin)
    return held.select("service_name", "month", "open_cases",
                       ((end - F.col("since").cast("double") / F.col("open_cases")) / 86400.0).alias("mean_age_days"))
