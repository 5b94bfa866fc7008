"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from importlib import import_module

import pytest

from sitepulse.cli import get_builtin_queries
from tests.support import assert_same_rows, run_sql

QUERIES = get_builtin_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
