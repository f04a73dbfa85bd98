"""Tests for the marts, using inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from tallyhouse.operators import marts
from tallyhouse.operators.sales import clean_sales_summary
from tallyhouse.queries.marts import product_popularity
from tests.comparison import to_multiset


@pytest.fixture
def orders(frame):
    rows = [(1, 10, 1), (2, 10, 1), (3, 11, 1), (4, None, 2)]
    return frame("order_id bigint, customer_id bigint, store_id bigint", rows)


@pytest.fixture
def items(frame):
    rows = [
        (1, 100, 2, "10.5"),
        (1, 101, 1, "4"),
        (2, 100, 1, "10.5"),
        (2, 999, 3, "1.5"),
    ]
    rows += [(9, 101, 5, "4")]
    schema = (
        "order_id bigint, product_id bigint, quantity int, list_price decimal(18,2)"
    )
    return frame(schema, [(*row[:3], Decimal(row[3])) for row in rows])


@pytest.fixture
def products(frame):
    schema = (
        "product_id bigint, product_name string, category_id bigint, brand_id bigint"
    )
    return frame(schema, [(product_id, None, 1, 1) for product_id in (100, 101, 102)])


def test_orders_without_items_are_counted_but_excluded_from_average(orders, items):
    mart = marts.sales_summary(orders, items)
    assert to_multiset(mart) == to_multiset([(1, 40, 20, 3, 3), (2, None, None, 1, 0)])


def test_duplicate_orders_inflate_sales_but_not_counts(orders, items):
    mart = marts.sales_summary(orders.union(orders), items.union(items))
    assert mart.filter("store_id = 1").collect() == [(1, 160, 80, 3, 3)]


@pytest.mark.parametrize("hot_orders", [[], [1], [1, 2, 3, 9]])
def test_clean_sales_summary_is_independent_of_hot_keys(frame, monkeypatch, hot_orders):
    orders = frame(
        "order_id bigint, customer_id bigint, store_id bigint",
        [(1, 10, 1), (1, None, 1), (1, 5, None), (2, 10, 1), (3, None, None), (4, 7, 2)]
        * 2
        + [(None, 8, 3)],
    )
    ten, half = Decimal(10), Decimal("0.5")
    item_rows = [
        (1, 1, 100, 2, ten, half),
        (1, 1, 101, 2, ten, half),
        (1, 2, 100, 2, ten, ten),
    ]
    item_rows += [(None, 3, None, 1, ten, None), (2, 3, 100, None, ten, half)]
    item_rows += [(3, 9, 100, 1, ten, half), (4, None, 100, 1, ten, half), (None,) * 6]
    monkeypatch.setattr("tallyhouse.operators.sales.hot_keys", lambda *_: hot_orders)
    mart = clean_sales_summary(orders, frame("order_items", item_rows * 2))
    assert to_multiset(mart) == to_multiset(
        [(1, 2, 1, 60, 40, 20), (None, 1, 0, 10, 10, 10), (2, 1, 1, 0, 0, 0)]
    )


def test_excludes_unsold_and_unknown_products(items, products):
    mart = marts.sort_by_sales(marts.product_popularity(items, products))
    actual = mart.select("product_id", "total_quantity_sold", "total_sales").collect()
    assert actual == [(100, 3, Decimal("31.5")), (101, 6, 24)]


def test_products_are_sorted_by_sales_descending_with_nulls_last(spark, folders):
    sales = [
        row.total_sales for row in product_popularity(spark, folders["odd"]).collect()
    ]
    non_null_sales = [amount for amount in sales if amount is not None]
    assert sales[: len(non_null_sales)] == sorted(non_null_sales, reverse=True)
