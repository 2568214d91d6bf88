"""Every query that plain SQL can state is compared with its DuckDB statement,
on the smallest scale and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from compare import compare, duck
from cohortlens import queries
from cohortlens.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, small_dir, small_con, name):
    df = getattr(queries, name)(spark, small_dir)
    assert compare(df, small_con, REFERENCE_SQL[name]) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, odd_con, name):
    df = getattr(queries, name)(spark, odd_dir)
    assert compare(df, odd_con, REFERENCE_SQL[name]) == []
