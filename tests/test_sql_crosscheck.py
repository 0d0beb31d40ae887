"""Every job with a DuckDB statement returns the same rows as the statement,
on the sf0.01 tables and on the small copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest
from oracle import compare

from civiclens import jobs
from civiclens.plans.sql import crosscheck_sql

STATEMENTS = crosscheck_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_at_sf001(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    assert compare(getattr(jobs, name)(spark, base), STATEMENTS[name], base) == []


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd-rows copy of the tables")
    assert compare(getattr(jobs, name)(spark, base), STATEMENTS[name], base) == []
