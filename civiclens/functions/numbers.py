"""Number parsing from text: plain decimals and permit cost labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclens.functions.text import strip_space

# Optional sign, ASCII digits, at most one dot; no exponent, NaN or infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Unsigned ASCII digits with at most one dot (the permit cost rule).
COST_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def is_plain_decimal(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return strip_space(c).rlike(PLAIN_DECIMAL)


def plain_decimal(c: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def cost_value(c: Column) -> Column:
    """Cost text as a double when it is ASCII digits with at most one dot."""
    return F.when(c.rlike(COST_NUMBER), c.try_cast("double"))


def cost_label(c: Column, null_label: str = "0", unknown: str = "Unknown") -> Column:
    """Whole units with thousands commas (ties to even); ``unknown`` for text
    that is not a number, ``null_label`` for NULL."""
    return (F.when(c.isNull(), F.lit(null_label))
            .when(c.rlike(COST_NUMBER), F.coalesce(
                F.format_number(c.try_cast("decimal(38,6)"), 0), F.format_number(c.try_cast("double"), 0)))
            .otherwise(F.lit(unknown)))
