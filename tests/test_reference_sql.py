"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

import pytest

from compare import diff, duckdb_rows
from reference_queries import REFERENCE

NAMES = sorted(REFERENCE)


@pytest.mark.parametrize("name", NAMES)
def test_smallest_data_set(spark, sf0001, name):
    fn, sql = REFERENCE[name]
    rows = fn(spark, sf0001).collect()
    _, expected = duckdb_rows(sf0001, sql)
    assert not diff(rows, expected), diff(rows, expected)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    fn, sql = REFERENCE[name]
    rows = fn(spark, odd_dir).collect()
    _, expected = duckdb_rows(odd_dir, sql)
    assert not diff(rows, expected), diff(rows, expected)
