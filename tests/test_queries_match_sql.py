"""Every table job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from tests.oracle import assert_same, data_dir
from tests.registry import jobs_with_sql

JOBS = jobs_with_sql()


def test_registry_is_populated():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_sf001(spark, name):
    fn, sql = JOBS[name]
    d = data_dir("sf0.01")
    assert_same(fn(spark, d), sql, d)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, name):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    fn, sql = JOBS[name]
    d = data_dir("odd")
    assert_same(fn(spark, d), sql, d)
