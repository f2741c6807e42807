"""Each query with a DuckDB statement matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from torquebook.operators.sql_checks import statements
from torquebook.plans import runs

CHECKED = sorted(statements())


@pytest.mark.parametrize("name", CHECKED)
def test_matches_duckdb(spark, sf001, name):
    assert_same(getattr(runs, name)(spark, sf001), statements()[name], sf001)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    assert_same(getattr(runs, name)(spark, odd), statements()[name], odd)
