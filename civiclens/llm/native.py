"""Column expressions over whole texts, all built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; null and blank texts have none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of ``words``."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it.

    The optimizer may copy a selected column into the functions that use it; within a function
    over an array the copy would run once per element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
