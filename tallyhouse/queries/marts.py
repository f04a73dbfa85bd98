"""Queries that build, validate, publish and analyze the sales marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import marts, sales
from tallyhouse.plans import merging
from tallyhouse.plans.ingestion import CHECK_RESULTS
from tallyhouse.plans.publishing import (
    MART_VERDICTS,
    PRODUCT_POPULARITY,
    SALES_SUMMARY,
    STAGING,
    Mart,
    check_marts,
    materialize,
)
from tallyhouse.queries.support import (
    FIXED_RUN_TIME,
    create_temp_warehouse,
    create_warehouse_from_sources,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.landing import good_records
from tallyhouse.sources.tables import register_datasets, scan_tables, table_scan
from tallyhouse.sources.workspace import keep

STOCK_DAY = date(2024, 12, 31)

# Deduplicate stores by store_id, taking min(state), so each store is counted once.
SALES_PER_STATE = """
SELECT state, count(*) AS store_count, sum(total_orders) AS total_orders,
    sum(total_sales) AS total_sales
FROM staging_t_sales_summary
LEFT JOIN (SELECT store_id, min(state) AS state FROM raw_stores GROUP BY store_id) USING (store_id)
GROUP BY state"""


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the store mart: revenue, average order value, orders and customers."""
    return _stage_and_read_mart(spark, folder, SALES_SUMMARY)


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the product mart and return it sorted by sales in descending order."""
    return marts.sort_by_sales(_stage_and_read_mart(spark, folder, PRODUCT_POPULARITY))


def staged_mart_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and validate both marts, returning each check result with its mart and run status."""
    warehouse = create_warehouse_from_sources(
        spark, folder, "store_orders", "order_items", "products"
    )
    with warehouse.transaction() as txn:
        materialize(txn, STAGING)
    check_marts(warehouse, FIXED_RUN_TIME)
    results = warehouse.read(CHECK_RESULTS).withColumnRenamed("dataset", "mart")
    return results.join(warehouse.read(MART_VERDICTS), ["mart", "checked_at"]).select(
        "mart", "check_name", "value", "outcome", "mart_passed", "run_passed"
    )


def order_totals_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register revenue per order as the temporary view ``order_totals`` and return it."""
    totals = marts.order_totals(
        *_read_tables(spark, folder, "store_orders", "order_items")
    )
    register_datasets({"order_totals": totals})
    return spark.table("order_totals")


def query_warehouse_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the store mart, register all tables as views and query sales per state."""
    warehouse = create_warehouse_from_sources(
        spark, folder, "stores", "store_orders", "order_items"
    )
    with warehouse.transaction() as txn:
        materialize(txn, STAGING, [SALES_SUMMARY])
    warehouse.snapshot().register_views()
    return spark.sql(SALES_PER_STATE)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the mart totals with each other and with the order item totals."""
    tables = _read_tables(spark, folder, "order_items", "store_orders", "products")
    return sales.mart_reconciliation(*tables)


def staging_production_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Show how the delivered items and products would change the product mart."""
    items, products, lines = _read_tables(
        spark, folder, "order_items", "products", "landing_lines"
    )
    product_updates = merging.get_latest_records(
        good_records(lines, "products"), ["product_id"]
    )
    product_updates, current_sales = map_concurrently(
        spark, keep, [product_updates, marts.product_sales(items)]
    )
    merged_products = merging.upsert_by_key(products, product_updates, ["product_id"])
    new_sales = marts.product_sales(good_records(lines, "order_items"))
    combined_sales = marts.add_product_sales(current_sales, new_sales)
    return sales.product_mart_diff(
        marts.items_with_products(current_sales, products),
        marts.items_with_products(combined_sales, merged_products),
    )


def refresh_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the product mart, then incrementally refresh it with the delivered items."""
    items, products, lines = _read_tables(
        spark, folder, "order_items", "products", "landing_lines"
    )
    warehouse = create_temp_warehouse(spark)
    table = "current.product_popularity"
    merging.init_product_mart(
        warehouse, table, marts.product_popularity(items, products)
    )
    merging.refresh_product_popularity(lines, products, warehouse, table)
    return warehouse.read(table).withColumnRenamed("delivered_on", "last_delivered_on")


def clean_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store mart from deduplicated rows, with discounts and distinct customer counts."""
    return sales.clean_sales_summary(
        *_read_tables(spark, folder, "store_orders", "order_items")
    )


def monthly_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per store, with the previous month's sales and a running total."""
    return sales.monthly_store_sales(
        *_read_tables(spark, folder, "store_orders", "order_items")
    )


def brand_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by category and brand, with category subtotals and a grand total."""
    mart = marts.product_popularity(
        *_read_tables(spark, folder, "order_items", "products")
    )
    return sales.brand_category_sales(
        mart, *_read_tables(spark, folder, "categories", "brands")
    )


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue, with their cumulative revenue share."""
    return sales.product_sales_ranking(
        *_read_tables(spark, folder, "order_items", "products")
    )


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top ten products by revenue."""
    return sales.top_products_per_store(
        *_read_tables(spark, folder, "store_orders", "order_items")
    )


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days of cover per store and product from the 90 days of sales up to ``STOCK_DAY``."""
    tables = _read_tables(spark, folder, "stocks", "store_orders", "order_items")
    return sales.stock_cover(*tables, as_of=STOCK_DAY)


def shipping_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each store's shipping performance against order due dates."""
    return sales.shipping_timeliness(table_scan(spark, folder, "store_orders"))


def _stage_and_read_mart(spark: SparkSession, folder: str, mart: Mart) -> DataFrame:
    warehouse = create_warehouse_from_sources(spark, folder, *mart.sources)
    with warehouse.transaction() as txn:
        materialize(txn, STAGING, [mart])
    return warehouse.read(mart.table(STAGING))


def _read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return list(scan_tables(spark, folder, names).values())
