"""Compare every built-in query that has an exact result with its DuckDB reference SQL."""

import importlib

import pytest

from tallyhouse.queries import all_queries, estimates
from tests.comparison import assert_matches_sql, assert_query_matches_sql

EXACT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ != estimates.__name__
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, folders, name):
    query = EXACT_QUERIES[name]
    sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
    data_dirs = [folders[variant] for variant in ("small", "dirty", "odd", "empty")]
    assert_query_matches_sql(spark, query, sql, data_dirs)


@pytest.mark.parametrize(
    "sql", ["SELECT 2 AS a", "SELECT 1 AS b", "SELECT unnest([1, 1]) AS a"]
)
def test_sql_comparison_detects_mismatches(frame, folders, sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(frame("a int", [(1,)]), folders["empty"], sql)
