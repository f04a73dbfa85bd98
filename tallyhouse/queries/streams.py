"""Queries that run the streaming jobs on source tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.queries.support import create_temp_warehouse
from tallyhouse.sources.pages import FETCH_ORDER
from tallyhouse.sources.tables import table_scan, table_stream
from tallyhouse.streaming import checks, loads, marts


def incremental_check_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load streamed landing lines, then sum the row counts logged per micro-batch."""
    warehouse = create_temp_warehouse(spark)
    loads.incremental_load(table_stream(spark, folder, "landing_lines"), warehouse)
    totals = [
        F.sum(name).alias(name)
        for name in ("loaded_rows", "rejected_rows", "flagged_rows")
    ]
    return (
        warehouse.read(loads.BATCH_LOG).groupBy("delivered_on", "dataset").agg(*totals)
    )


def stream_failed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Validate streamed order items and return the quarantined rows."""
    items = table_stream(spark, folder, "order_items")
    products = table_scan(spark, folder, "products")
    warehouse = create_temp_warehouse(spark)
    quarantine_table = "quarantine.order_items"
    loads.validate_and_route_items(
        items, products, warehouse, "accepted.order_items", quarantine_table
    )
    return warehouse.read(quarantine_table)


def stream_distinct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and load streamed order items."""
    warehouse = create_temp_warehouse(spark)
    table = "current.order_items"
    loads.load_distinct(table_stream(spark, folder, "order_items"), warehouse, table)
    return warehouse.read(table)


def stream_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product popularity mart incrementally from a stream of order items."""
    items = table_stream(spark, folder, "order_items")
    products = table_scan(spark, folder, "products")
    warehouse = create_temp_warehouse(spark)
    table = "current.product_popularity"
    marts.update_product_popularity(items, products, warehouse, table)
    return warehouse.read(table)


def stream_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store sales summary mart incrementally from order and order item streams."""
    orders, items = (
        table_stream(spark, folder, name) for name in ("store_orders", "order_items")
    )
    warehouse = create_temp_warehouse(spark)
    table = "current.sales_summary"
    marts.update_sales_summary(orders, items, warehouse, table)
    return warehouse.read(table)


def stream_daily_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality metrics per order date, updating them for late-arriving orders."""
    warehouse = create_temp_warehouse(spark)
    table = "current.daily_order_metrics"
    marts.update_daily_order_metrics(
        table_stream(spark, folder, "store_orders"), warehouse, table
    )
    return warehouse.read(table)


def stream_current_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each check from a stream of API pages."""
    warehouse = create_temp_warehouse(spark)
    table = "current.checks"
    checks.update_current_checks(
        table_stream(spark, folder, "check_pages"), warehouse, table
    )
    return warehouse.read(table).drop(*FETCH_ORDER)
