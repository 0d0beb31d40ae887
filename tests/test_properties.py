"""Property tests: column functions against plain-Python statements of the same
rules, on generated batches (one Spark job per batch), and job invariants."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclens.functions import (cost_label, plain_decimal, round_tenths,
                                 sentence_case, title_case)
from civiclens.operators import current_versions
from civiclens.plans import trends
from civiclens.plans.inputs import load

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(
    list("abcXYZ019 ._-+e,'/") + ["é", "ß", "Ω", "\t", "N", "a"]), max_size=12)), min_size=1, max_size=40)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def py_title(s):
    if s is None:
        return None
    return "".join(r[:1].upper() + r[1:].lower() if r[0].isalpha() else r
                   for r in re.findall(r"[^\W\d_]+|[\W\d_]+", s))


def py_sentence(s):
    if s is None:
        return None
    t = s.replace("_", " ")
    return t[:1].upper() + t[1:].lower()


def py_decimal(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


def py_cost(s):
    if s is None:
        return "0"
    if re.fullmatch(r"[0-9]+", s.replace(".", "")) and s.count(".") <= 1:
        return f"{int(np.rint(float(s))):,}"
    return "Unknown"


@SETTINGS
@given(texts)
def test_title_case_matches_python(spark, values):
    assert _apply(spark, title_case, values) == [py_title(v) for v in values]


@SETTINGS
@given(texts)
def test_sentence_case_matches_python(spark, values):
    assert _apply(spark, sentence_case, values) == [py_sentence(v) for v in values]


@SETTINGS
@given(texts)
def test_plain_decimal_matches_python(spark, values):
    assert _apply(spark, plain_decimal, values) == [py_decimal(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[0-9]{0,9}(\.[0-9]{0,3})?", fullmatch=True),
                          st.sampled_from(["-5", "1e3", "1.2.3", ".", ""])), min_size=1, max_size=40))
def test_cost_label_matches_python(spark, values):
    assert _apply(spark, cost_label, values) == [py_cost(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=40))
def test_round_tenths_matches_numpy(spark, tenths_of_hundredths):
    values = [v / 100.0 for v in tenths_of_hundredths]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r[0] for r in df.orderBy("i").select(round_tenths(F.col("v"))).collect()]
    assert got == [float(np.round(v, 1)) + 0.0 for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 10_000)), min_size=1, max_size=30))
def test_rolling_mean_matches_pandas(spark, values):
    import pandas as pd
    from civiclens.operators import rolling_mean
    df = spark.createDataFrame([("m", i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "metric string, i int, value double")
    got = [r.r for r in rolling_mean(df, "value", "i", ["metric"], 12, "r").orderBy("i").collect()]
    expected = pd.Series(values, dtype="float64").rolling(12, min_periods=1).mean()
    assert [None if pd.isna(x) else x for x in expected] == got


def test_trend_cells_sum_to_counted_rows(spark, sf001):
    cur = load(spark, sf001, "service_requests").transform(
        lambda d: current_versions(d, "service_request_id", "updated_datetime"))
    matrix = trends.service_request_trends(cur)
    years = [c for c in matrix.columns if c.isdigit()]
    total = matrix.select(sum(F.coalesce(F.col(y), F.lit(0)) for y in years).alias("t")).agg(F.sum("t")).first()[0]
    assert total == trends.request_trend_rows(cur).count()
    assert {r["count"] for r in matrix.groupBy("category").count().collect()} == {12}


def test_current_versions_survive_repartition(spark, sf001):
    raw = load(spark, sf001, "service_requests")
    a = current_versions(raw, "service_request_id", "updated_datetime")
    b = current_versions(raw.repartition(13, "status_description"), "service_request_id", "updated_datetime")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
