"""Column functions on small hand-built rows, including awkward values."""

# Records built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclens.functions import (ap_date_range, ap_datetime, compose_address, cost_label,
                                 days_between, fallback_month_end, hours_between, long_date,
                                 long_datetime, parse_period, plain_decimal,
                                 round_tenths, sentence_case, street_label,
                                 title_case, ts_literal)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()[0]


@pytest.mark.parametrize("value, expected", [
    (dt.datetime(2025, 1, 2, 0, 0, 59), "Jan. 2, 2025, midnight"),
    (dt.datetime(2025, 3, 15, 12, 0), "March 15, 2025, noon"),
    (dt.datetime(2025, 9, 1, 0, 5), "Sept. 1, 2025, 12:05 a.m."),
    (dt.datetime(2025, 9, 1, 15, 0), "Sept. 1, 2025, 3 p.m."),
    (dt.datetime(2025, 3, 15, 13, 38, 12), "March 15, 2025, 1:38 p.m."),
    (dt.datetime(2025, 6, 30, 12, 30), "June 30, 2025, 12:30 p.m."),
    (None, None),
])
def test_news_datetime(spark, value, expected):
    assert one(spark, ap_datetime, value, "v timestamp_ntz") == expected


@pytest.mark.parametrize("start, end, expected", [
    (dt.date(2024, 12, 28), dt.date(2025, 1, 4), "Dec. 28 - Jan. 4, 2025"),
    (dt.date(2025, 1, 15), dt.date(2025, 1, 21), "Jan. 15-21, 2025"),
    (dt.date(2025, 8, 28), dt.date(2025, 9, 4), "Aug. 28 - Sept. 4, 2025"),
])
def test_news_date_range(spark, start, end, expected):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    assert df.select(ap_date_range(F.col("s"), F.col("e"))).first()[0] == expected


def test_long_forms_do_not_shift_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),)], "v timestamp_ntz")
    row = df.select(long_datetime(F.col("v")), long_date(F.col("v"))).first()
    assert tuple(row) == ("March 09, 2025 02:30 AM", "March 09, 2025")


def test_elapsed_hours_and_days(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 10, 12, 0), dt.datetime(2025, 1, 10, 18, 0))],
                               "r timestamp_ntz, i timestamp_ntz")
    end_of_day = ts_literal(dt.datetime(2025, 1, 10, 23, 59, 59))
    hours = round_tenths(hours_between(end_of_day, F.col("r")))
    days = round_tenths(days_between(ts_literal(dt.date(2025, 1, 10)), F.col("i")))
    assert tuple(df.select(hours, days).first()) == (12.0, -0.8)


def test_round_tenths_is_half_even_and_clears_negative_zero(spark):
    values = [0.25, 0.35, 12.25, -0.04]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_tenths(F.col("v"))).collect()]
    # numpy rounds x * 10 half to even, as pandas does for display values
    assert got == [float(np.round(v, 1)) + 0.0 for v in values]
    assert str(got[3]) == "0.0"


@pytest.mark.parametrize("value, expected", [
    ("sewage_back-up_discharge", "Sewage back-up discharge"),
    ("HUMAN_WASTE_OR_URINE", "Human waste or urine"),
    ("", ""),
    (None, None),
])
def test_sentence_case(spark, value, expected):
    assert one(spark, sentence_case, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("castro/upper market", "Castro/Upper Market"),
    ("N/A", "N/A"),
    ("north beacon/upper hill", "North Beacon/Upper Hill"),
    ("o'FARRELL", "O'Farrell"),
    ("3RD", "3Rd"),
    ("ÉCOLE élan", "École Élan"),
    ("", ""),
    (None, None),
])
def test_title_case_restarts_after_any_non_letter(spark, value, expected):
    assert one(spark, title_case, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("100 STEINER ST, SAN FRANCISCO, CA", "100 STeiner ST"),
    ("5 3RD ST.", "5 3Rd ST."),
    ("1 O'FARRELL ST", "1 O'Farrell ST"),
    ("  OAK AVE & PINE ST  ", "Oak AVE & Pine ST"),
    (None, None),
])
def test_street_label_replaces_plain_substrings(spark, value, expected):
    assert one(spark, street_label, value) == expected


def test_street_label_whole_words_option(spark):
    got = one(spark, lambda c: street_label(c, whole_words=True), "100 STEINER ST")
    assert got == "100 Steiner ST"


@pytest.mark.parametrize("parts, expected", [
    (("12", "Main", None), "12 Main"),
    ((None, None, None), "Address Unknown"),
    (("7", "Not Available", "ST"), "7 ST"),
    (("Not Available", "Not Available", "Not Available"), "Address Unknown"),
])
def test_compose_address(spark, parts, expected):
    df = spark.createDataFrame([parts], "a string, b string, c string")
    assert df.select(compose_address(F.col("a"), F.col("b"), F.col("c"))).first()[0] == expected


@pytest.mark.parametrize("value, expected", [
    ("1234567.5", "1,234,568"), ("2.5", "2"), ("3.5", "4"), (None, "0"), ("-5", "Unknown"),
    ("1e3", "Unknown"), ("", "Unknown"), ("1.2.3", "Unknown"), ("12.", "12"), (".", "Unknown"),
])
def test_cost_label(spark, value, expected):
    assert one(spark, cost_label, value) == expected


@pytest.mark.parametrize("value, expected", [
    (" 37.77 ", 37.77), ("-122.4", -122.4), ("0", 0.0), ("+1.5", 1.5), ("NaN", None),
    ("Infinity", None), ("1e3", None), ("", None), ("1.2.3", None), ("37.7d", None), (None, None),
])
def test_plain_decimal(spark, value, expected):
    assert one(spark, plain_decimal, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("201607", dt.date(2016, 7, 1)), ("202513", None), ("2016-07", None),
    ("Note: data through the latest month", None), (None, None),
])
def test_parse_period(spark, value, expected):
    assert one(spark, parse_period, value) == expected


@pytest.mark.parametrize("as_of, expected", [
    (dt.date(2025, 3, 5), dt.date(2025, 1, 31)),
    (dt.date(2025, 3, 6), dt.date(2025, 2, 28)),
    (dt.date(2025, 1, 2), dt.date(2024, 11, 30)),
])
def test_fallback_month_end(spark, as_of, expected):
    assert one(spark, fallback_month_end, as_of, "v date") == expected


def test_elapsed_time_ignores_session_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:57 on 2019-03-10 does not exist on Los Angeles clocks; wall-clock math must not shift it
        df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 57, 53), dt.datetime(2019, 3, 12, 2, 29, 18))],
                                   "r timestamp_ntz, c timestamp_ntz")
        got = df.select(hours_between(F.col("c"), F.col("r"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == pytest.approx(47 + 31 / 60 + 25 / 3600)
