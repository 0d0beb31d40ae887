"""Column expressions (``Column -> Column``) for parsing and display labels.

All of them are native Spark expressions, so they run inside the JVM with no
Python round trip per row.
"""

from civiclens.functions.dates import (ap_date, ap_date_range, ap_datetime, ap_time, at_time,
                                       days_between, fallback_month_end, hours_between,
                                       long_date, long_datetime, month_label, news_month,
                                       parse_period, parse_timestamp, prev_month_end, round_tenths,
                                       seconds_between, ts_literal)
from civiclens.functions.numbers import (cost_label, cost_value, is_plain_decimal,
                                         plain_decimal)
from civiclens.functions.text import (compose_address, sentence_case, strip_space,
                                      street_label, title_case)

__all__ = [
    "ap_date", "ap_date_range", "ap_datetime", "ap_time", "at_time", "compose_address",
    "cost_label", "cost_value", "days_between", "fallback_month_end", "hours_between",
    "is_plain_decimal", "long_date", "long_datetime", "month_label", "news_month",
    "parse_period", "parse_timestamp", "plain_decimal", "prev_month_end",
    "round_tenths", "seconds_between", "sentence_case", "street_label", "strip_space", "title_case",
    "ts_literal",
]
