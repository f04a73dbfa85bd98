"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.operators.estimates import QUANTILES
from tallyhouse.queries import estimates
from tallyhouse.schemas import RETAIL_SCHEMAS
from tests.comparison import run_sql


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request, folders):
    return folders[request.param]


def fetch_exact_rows(folder, sql):
    return list(zip(*[column.to_pylist() for column in run_sql(folder, sql).columns]))


def test_store_customers(spark, folder):
    counts_sql = "count(*) AS n, count(DISTINCT customer_id) AS d FROM store_orders"
    sql = f"SELECT 'store', store_id, {counts_sql} GROUP BY ALL UNION SELECT 'all', NULL, {counts_sql}"
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_store_customers(spark, folder).collect()
    }
    assert actual == pytest.approx(
        {row[:3]: row[3] for row in fetch_exact_rows(folder, sql)}, rel=0.05
    )


def test_order_value_quantiles(spark, folder):
    sql = """
        SELECT store_id, list(total ORDER BY total)
        FROM (SELECT DISTINCT order_id, store_id FROM store_orders) JOIN (
            SELECT order_id, sum(list_price::DECIMAL(28, 2) * quantity) AS total
            FROM order_items GROUP BY ALL
        ) USING (order_id) WHERE total IS NOT NULL GROUP BY ALL"""
    totals_by_store = dict(fetch_exact_rows(folder, sql))
    rows = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert {row[:2] for row in rows} == {
        (store, len(values)) for store, values in totals_by_store.items()
    }
    for row in rows:
        totals = totals_by_store[row.store_id]
        tolerance = 0.01 * len(totals) + 1
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(totals, row[name]) + 1
            max_rank = bisect_right(totals, row[name])
            assert row[name] in totals
            assert (
                min_rank - tolerance <= quantile * len(totals) <= max_rank + tolerance
            )


def test_column_cardinality(spark, folder):
    sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count({column}), count(DISTINCT {column}) FROM {table}"
        for table in estimates.LARGE_TABLES
        for column in RETAIL_SCHEMAS[table].names
    )
    rows = estimates.approx_column_cardinality(spark, folder).collect()
    expected = {row[:3]: row[3] for row in fetch_exact_rows(folder, sql)}
    assert {row[:3]: row[3] for row in rows} == pytest.approx(expected, rel=0.05)
    assert all(row.approx_distinct <= row.present_count for row in rows)


def test_heavy_keys(spark, folder):
    rows = estimates.approx_heavy_keys(spark, folder).collect()
    for table, columns in estimates.WATCHED_KEYS.items():
        for column in columns:
            sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
            counts = dict(fetch_exact_rows(folder, sql))
            total = sum(counts.values())
            actual = {
                row.value: row.approx_rows for row in rows if row[:2] == (table, column)
            }
            assert actual.keys() >= {
                key for key, count in counts.items() if count >= 0.01 * total
            }
            for key, estimate in actual.items():
                assert abs(estimate - counts[key]) <= 0.005 * total <= counts[key]


def test_sampled_failure_rates(spark, folder):
    rows = estimates.sampled_failure_rates(spark, folder).collect()
    assert len(rows) == 3
    for table, check, sample_size, rate in rows:
        rule = estimates.SAMPLED_RULES[table][check]
        ((total, failed_count),) = fetch_exact_rows(
            folder, f"SELECT count(*), count(*) FILTER ({rule}) FROM {table}"
        )
        assert abs(sample_size - 0.1 * total) <= 5 * math.sqrt(0.09 * total) + 3
        if sample_size:
            exact_rate = failed_count / total
            assert (
                abs(rate - exact_rate)
                <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
                + 3 / sample_size
            )
        else:
            assert rate is None
