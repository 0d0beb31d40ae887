"""Date parsing, window arithmetic and news-style date labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclens.presets import MONTH_LABELS, NEWS_MONTHS

_PERIOD = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A zoneless timestamp literal (no session time-zone shift)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def at_time(day: Column, seconds: int = 0) -> Column:
    """Timestamp of ``day`` at midnight plus ``seconds``."""
    ts = day.cast("timestamp_ntz")
    return ts if seconds == 0 else F.timestamp_add("SECOND", F.lit(seconds), ts)


def parse_timestamp(c: Column) -> Column:
    """ISO text (``2025-01-02T13:38:00.000``) to a zoneless timestamp; NULL when invalid."""
    return c.try_cast("timestamp_ntz")


def parse_period(c: Column) -> Column:
    """``yyyyMM`` text to the first day of that month; NULL when not a period."""
    return F.when(c.rlike(_PERIOD),
                  F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"),
                              F.lit(1)))


def prev_month_end(day: Column) -> Column:
    """Last day of the month before ``day``'s month."""
    return F.date_sub(F.trunc(day, "month"), 1)


def fallback_month_end(as_of: Column, grace_days: int = 5) -> Column:
    """End of the last complete month when no data anchors the window: the end
    of last month, or of the month before when ``as_of`` is in the first days."""
    back = F.when(F.dayofmonth(as_of) <= grace_days, -2).otherwise(-1)
    return F.last_day(F.add_months(as_of, back))


def round_tenths(x: Column) -> Column:
    """Round to one decimal, half to even; ``+ 0.0`` clears negative zero."""
    return F.rint(x * 10.0) / 10.0 + F.lit(0.0)


def seconds_between(end: Column, ts: Column) -> Column:
    """Wall-clock seconds from ``ts`` to ``end`` (negative when ``ts`` is later).

    Zoneless timestamps subtract to an exact day-time interval with no time
    zone involved, so a time in a daylight-saving gap of the session zone is
    not shifted (``timestamp_diff`` would shift it).
    """
    iv = end - ts
    return (F.extract(F.lit("DAY"), iv) * 86400 + F.extract(F.lit("HOUR"), iv) * 3600
            + F.extract(F.lit("MINUTE"), iv) * 60 + F.extract(F.lit("SECOND"), iv)).cast("double")


def hours_between(end: Column, ts: Column) -> Column:
    """Hours from ``ts`` to ``end`` (negative when ``ts`` is later)."""
    return seconds_between(end, ts) / 3600.0


def days_between(end: Column, ts: Column) -> Column:
    """Days from ``ts`` to ``end`` (negative when ``ts`` is later)."""
    return seconds_between(end, ts) / 86400.0


def month_label(month_num: Column) -> Column:
    """``Jan`` .. ``Dec`` for month numbers 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), month_num)


def news_month(c: Column) -> Column:
    """News-style month name of a date or timestamp (``Jan.``, ``March``, ``Sept.``)."""
    return F.element_at(F.array(*[F.lit(m) for m in NEWS_MONTHS]), F.month(c))


def ap_date(c: Column) -> Column:
    """``Jan. 2, 2025``: news-style month, unpadded day, year."""
    return F.concat(news_month(c), F.lit(" "), F.dayofmonth(c).cast("string"), F.lit(", "),
                    F.year(c).cast("string"))


def ap_time(c: Column) -> Column:
    """``midnight``, ``noon``, ``3 p.m.`` or ``1:38 p.m.``; seconds are ignored."""
    h, m = F.hour(c), F.minute(c)
    hour12 = F.when(h % 12 == 0, 12).otherwise(h % 12).cast("string")
    minutes = F.when(m == 0, F.lit("")).otherwise(F.concat(F.lit(":"),
                                                           F.lpad(m.cast("string"), 2, "0")))
    half = F.when(h < 12, F.lit(" a.m.")).otherwise(F.lit(" p.m."))
    return (F.when((h == 0) & (m == 0), F.lit("midnight"))
            .when((h == 12) & (m == 0), F.lit("noon"))
            .otherwise(F.concat(hour12, minutes, half)))


def ap_datetime(c: Column) -> Column:
    """``Sept. 1, 2025, 3 p.m.``: the news-style date, a comma, the time."""
    return F.concat(ap_date(c), F.lit(", "), ap_time(c))


def ap_date_range(start: Column, end: Column) -> Column:
    """``Jan. 15-21, 2025`` within one month, else ``Dec. 28 - Jan. 4, 2025``.

    Only the end year is shown, even across a new year.
    """
    same = (F.year(start) == F.year(end)) & (F.month(start) == F.month(end))
    day_s, day_e = F.dayofmonth(start).cast("string"), F.dayofmonth(end).cast("string")
    year_e = F.year(end).cast("string")
    return (F.when(same, F.concat(news_month(start), F.lit(" "), day_s, F.lit("-"), day_e,
                                  F.lit(", "), year_e))
            .otherwise(F.concat(news_month(start), F.lit(" "), day_s, F.lit(" - "),
                                news_month(end), F.lit(" "), day_e, F.lit(", "), year_e)))


def long_datetime(c: Column) -> Column:
    """``January 02, 2025 01:38 PM`` (wall clock, no zone shift).

    ``date_format`` would read the time in the session's zone and move one
    that a daylight-saving gap skips, so only the date goes through it.
    """
    hour = F.lpad(F.when(F.hour(c) % 12 == 0, 12).otherwise(F.hour(c) % 12).cast("string"), 2, "0")
    minute = F.lpad(F.minute(c).cast("string"), 2, "0")
    return F.concat(long_date(F.to_date(c)), F.lit(" "), hour, F.lit(":"), minute,
                    F.when(F.hour(c) < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def long_date(c: Column) -> Column:
    """``January 02, 2025``."""
    return F.date_format(c, "MMMM dd, yyyy")
