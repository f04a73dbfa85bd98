"""Test queries against hand-calculated results for a small synthetic retail dataset and check history."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import sales
from tallyhouse.queries import all_queries
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.tables import scan_tables
from tests.comparison import to_multiset
from tests.odd_tables import write_table

OCT, NOV, DEC = (date(2024, month, 1) for month in (10, 11, 12))
NEW_YEARS_EVE = date(2024, 12, 31)
DATE_BY_DAY = {day: date(2025, 1, day) for day in range(1, 6)}
EXPORT_TIME_BY_DAY = {day: datetime(2025, 1, day) for day in range(1, 6)}


def item(item_id, order_id, product_id, quantity, price, discount):
    return (
        item_id,
        order_id,
        product_id,
        quantity,
        Decimal(price),
        discount and Decimal(discount),
    )


def page(day, *records):
    return (
        day,
        1,
        EXPORT_TIME_BY_DAY[day],
        0,
        200,
        json.dumps({"totalPages": 1, "content": records}),
    )


def result(status, **fields):
    return {"id": "c", "evaluationStatus": status, **fields}


SOURCE_ROWS = {
    "store_orders": [
        *[(1, 10, "", date(2024, 10, 3), date(2024, 10, 5), date(2024, 10, 4), 1)] * 2,
        (2, 10, "", NEW_YEARS_EVE, DATE_BY_DAY[2], DATE_BY_DAY[4], 1),
        (3, 11, "", NOV, date(2024, 11, 3), date(2024, 11, 8), 1),
        (4, 12, "", date(2024, 10, 2), date(2024, 10, 4), None, 2),
    ],
    "order_items": [
        item(1, 1, 100, 2, 10, "0.1"),
        *[item(2, 2, 100, 1, 10, "5")] * 2,
        item(3, 2, 101, 1, 50, "0.5"),
        item(4, 4, 101, 3, 50, None),
        item(5, 9, 102, 1, 7, None),
    ],
    "products": [(100, "Bell", 1, 1), (101, "Lamp", 2, 1), (101, "Lamp", 2, 1)],
    "brands": [(1, "B"), (1, "A")],
    "categories": [(1, "Parts")],
    "stocks": [(1, 100, 8), (1, 100, 2), (2, 101, -1), (2, 999, 5)],
    "customers": [(10, "Al", "Ash", None), (11, "Bo", "Birch", "555-0100")],
    "stores": [(1, *[None] * 5, "NY"), (1, *[None] * 5, "CA")],
    "landing_lines": [
        *[
            (1, n, "order_items", DATE_BY_DAY[1], line)
            for n, line in enumerate(["6,1", "7,5", "8,6", "9"], 2)
        ],
        (2, 2, "store_orders", DATE_BY_DAY[4], "5"),
    ],
    "dataset_pages": [
        page(5, {"id": "d1", "name": "checked"}, {"id": "d2", "name": "forgotten"})
    ],
    "check_pages": [
        page(1, result("pass"), result("fail")),
        page(2, result("fail", owner={"email": "al@example.com"})),
        page(3),
        page(
            4, result("pass", definition="row_count > 0\nmore", lastCheckResultValue=0)
        ),
        page(
            5,
            result(
                "fail", datasets=[{"id": "d1"}, {"id": "d3"}], attributes={"Weight": 3}
            ),
            result("pass", id="other"),
        ),
    ],
}

EXPECTED = {
    "clean_sales_summary": [(1, 3, 2, 80, 53, 53 / 3), (2, 1, 1, 150, 150, 150)],
    "monthly_store_sales": [
        (1, OCT, 1, 40, None, 40),
        (1, NOV, 1, 0, 40, 40),
        (1, DEC, 1, 70, 0, 110),
        (2, OCT, 1, 150, None, 150),
    ],
    "brand_category_sales": [
        ("brand", 1, 1, "Parts", "A", 1, 4, 40),
        ("brand", 1, 2, "Parts", None, 1, 8, 400),
        ("category", 1, None, "Parts", None, 2, 12, 440),
        ("total", None, None, None, None, 2, 12, 440),
    ],
    "product_sales_ranking": [(101, 200, 1, 200, 200 / 240), (100, 40, 2, 240, 1)],
    "top_products_per_store": [
        (1, 1, 101, 1, 50),
        (1, 2, 100, 4, 40),
        (2, 1, 101, 3, 150),
    ],
    "stock_cover": [
        (1, 100, 8, 4, 180),
        (1, 101, None, 1, 0),
        (2, 101, -1, 0, None),
        (2, 999, 5, 0, None),
    ],
    "shipping_timeliness": [
        (1, 2, 0, 2, 0, 0, 0.5, 3.5),
        (2, 0, 0, 0, 1, 0, None, None),
    ],
    "mart_reconciliation": [
        ("many", "one", 1, 20, 40, 20),
        ("one", "one", 2, 20, 20, 20),
        ("one", "many", 2, 200, 200, 400),
        ("none", "none", 1, 7, 0, 0),
    ],
    "query_warehouse_by_name": [("CA", 1, 3, 110), (None, 1, 1, 150)],
    "order_freshness": [
        ("all", None, NEW_YEARS_EVE, 9 * 3600, "pass"),
        ("store", 1, NEW_YEARS_EVE, 9 * 3600, "pass"),
        ("store", 2, date(2024, 10, 2), (90 * 24 + 9) * 3600, "fail"),
    ],
    "store_quality_scorecard": [
        (1, "Shipment Late", 4, 2, 0.5),
        (1, "Missing phone number", 4, 3, 0.75),
        (1, "No negative quantities", 2, 0, 0),
        (1, "Cross check Product ID", 2, 0, 0),
        (2, "Shipment Late", 1, 0, 0),
        (2, "Missing phone number", 1, 0, 0),
        (2, "No negative quantities", 2, 1, 0.5),
        (2, "Cross check Product ID", 2, 1, 0.5),
    ],
    "items_awaiting_orders": [
        (DATE_BY_DAY[1], "present", 1, 1, None),
        (DATE_BY_DAY[1], "came_later", 1, 1, 3),
        (DATE_BY_DAY[1], "never_came", 1, 1, None),
        (DATE_BY_DAY[1], "no_order_id", 1, 0, None),
    ],
    "check_status_changes": [
        (1, "c", EXPORT_TIME_BY_DAY[4], "pass", EXPORT_TIME_BY_DAY[2], "fail"),
        (1, "c", EXPORT_TIME_BY_DAY[5], "fail", EXPORT_TIME_BY_DAY[4], "pass"),
    ],
    "failure_streaks": [
        (
            1,
            "c",
            EXPORT_TIME_BY_DAY[1],
            EXPORT_TIME_BY_DAY[2],
            2,
            EXPORT_TIME_BY_DAY[4],
            "al@example.com",
        ),
        (1, "c", EXPORT_TIME_BY_DAY[5], EXPORT_TIME_BY_DAY[5], 1, None, ""),
    ],
    "threshold_disagreements": [
        (1, EXPORT_TIME_BY_DAY[4], "c", "row_count", ">", 0, 0, "fail")
    ],
    "quality_score_by_dimension": [
        (EXPORT_TIME_BY_DAY[1], None, None, 1, 0, 1, 0),
        (EXPORT_TIME_BY_DAY[2], None, None, 1, 0, 1, 0),
        (EXPORT_TIME_BY_DAY[4], None, None, 1, 1, 1, 1),
        (EXPORT_TIME_BY_DAY[5], None, None, 2, 1, 4, 0.25),
    ],
    "dataset_check_coverage": [
        (1, EXPORT_TIME_BY_DAY[5], "d1", "checked", 1, 1, "checked"),
        (1, EXPORT_TIME_BY_DAY[5], "d2", "forgotten", 0, 0, "unchecked"),
        (1, EXPORT_TIME_BY_DAY[5], "d3", None, 1, 1, "unlisted"),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    for table_name in SOURCE_SCHEMAS:
        write_table(data_dir, table_name, SOURCE_ROWS.get(table_name, []))
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert to_multiset(all_queries()[name](spark.newSession(), shop)) == to_multiset(
        EXPECTED[name]
    )


def test_clean_sales_summary_ignores_duplicate_rows(spark, shop):
    orders, items = scan_tables(spark, shop, ["store_orders", "order_items"]).values()
    summary_df = sales.clean_sales_summary(orders.union(orders), items.union(items))
    assert to_multiset(summary_df) == to_multiset(EXPECTED["clean_sales_summary"])


def test_mart_totals_match_breakdowns(spark, folders):
    def sum_column(query_name, column, condition="true"):
        return (
            all_queries()[query_name](spark, folders["dirty"])
            .filter(condition)
            .agg(F.sum(column))
            .first()[0]
        )

    store_total, product_total = (
        sum_column(mart, "total_sales")
        for mart in ("sales_summary", "product_popularity")
    )
    assert sum_column("mart_reconciliation", "in_sales_summary") == store_total
    assert sum_column("mart_reconciliation", "in_product_popularity") == product_total
    for level in ("brand", "category", "total"):
        assert (
            sum_column("brand_category_sales", "total_sales", f"level = '{level}'")
            == product_total
        )
