"""Test the built-in corpus queries against their SQL equivalents on the sample tables."""

import pytest

from tallyhouse.llm import queries, queries_sql
from tests.comparison import assert_query_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["benchmark_overlap", "archived_pages"],
)
def test_query_matches_reference_sql(spark, folders, query, sql):
    for dataset in ("small", "dirty"):
        assert_query_matches_sql(spark, query, sql, [folders[dataset]])
