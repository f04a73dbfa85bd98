"""Shared query helpers: a fixed run time, temporary warehouses and table aggregates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.marts import money_sum
from tallyhouse.plans.loading import RAW
from tallyhouse.schemas import MONEY, RETAIL_SCHEMAS
from tallyhouse.session import new_temp_path
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.warehouse import Warehouse

# Use a fixed run time so that query results are reproducible.
FIXED_RUN_TIME = datetime(2025, 1, 1, 9)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared directory."""
    return Warehouse(spark, new_temp_path(spark))


def create_warehouse_from_sources(
    spark: SparkSession, folder: str, *table_names: str
) -> Warehouse:
    """Create a warehouse with the given sources as raw tables. Source files are never modified."""
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as txn:
        for name in table_names:
            txn.create_table(f"{RAW}.{name}", RETAIL_SCHEMAS[name])
            txn.attach(f"{RAW}.{name}", [table_path(folder, name)])
    return warehouse


def total_sales_agg(df: DataFrame) -> Column:
    """Return an expression that sums ``total_sales`` for a mart, or null for any other table."""
    is_mart = "total_sales" in df.columns and df.schema["total_sales"].dataType == MONEY
    return (money_sum("total_sales") if is_mart else lit(None).cast(MONEY)).alias(
        "total_sales"
    )
