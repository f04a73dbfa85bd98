"""Queries that profile, load and merge the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, substring_index

from tallyhouse.operators import deliveries
from tallyhouse.operators.keyed import union_all
from tallyhouse.plans import loading, merging
from tallyhouse.plans.loading import LOAD_LOG, QUARANTINE, RAW
from tallyhouse.queries.support import (
    create_temp_warehouse,
    create_warehouse_from_sources,
)
from tallyhouse.schemas import COUNTRY_CODES, PRIMARY_KEYS, RETAIL_SCHEMAS
from tallyhouse.sources.landing import ARRIVAL_ORDER
from tallyhouse.sources.tables import scan_tables, table_scan


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery atomically into the nine retail tables and return the load log."""
    warehouse = create_temp_warehouse(spark)
    loading.load_deliveries(_read_landing_lines(spark, folder), warehouse)
    return warehouse.read(LOAD_LOG).drop("cause", "folder")


def load_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid order records and return them with their source file and line number."""
    return _load_and_read_dataset(spark, folder, "store_orders")


def load_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return valid customer records, leaving string values unchanged."""
    return _load_and_read_dataset(spark, folder, "customers")


def strict_load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load only fully valid order item files and return per-file error and load statistics."""
    warehouse = create_temp_warehouse(spark)
    table = f"{RAW}.order_items"
    validation_results = loading.csv_load_strict(
        _read_landing_lines(spark, folder),
        "order_items",
        RETAIL_SCHEMAS["order_items"],
        warehouse,
        table,
    )
    file_keys = ["file_id", "delivered_on"]
    load_stats = (
        warehouse.read(table)
        .groupBy(*file_keys)
        .agg(
            count("*").alias("loaded_rows"), F.sum("quantity").alias("loaded_quantity")
        )
    )
    return (
        validation_results.drop("dataset")
        .join(load_stats, file_keys, "left")
        .fillna({"loaded_rows": 0})
    )


def create_table_from_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Create, load and return the country codes table. Table creation is idempotent."""
    warehouse = create_temp_warehouse(spark)
    table = f"{RAW}.retail_country_codes"
    with warehouse.transaction() as txn:
        txn.create_table(table, COUNTRY_CODES)
    loading.csv_load_strict(
        _read_landing_lines(spark, folder),
        "country_codes",
        COUNTRY_CODES,
        warehouse,
        table,
    )
    with warehouse.transaction() as txn:
        txn.create_table(table, COUNTRY_CODES)
    return warehouse.read(table)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the records that would fail a load."""
    warehouse = create_temp_warehouse(spark)
    loading.quarantine_bad_records(_read_landing_lines(spark, folder), warehouse)
    columns = ["file_id", "line_no", "dataset", "reason", "column_name", "line"]
    return warehouse.read(QUARANTINE).select(*columns)


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column of each delivered file, and count its missing values."""
    return deliveries.infer_csv_types(_read_landing_lines(spark, folder))


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each delivered file's header with its table schema."""
    return deliveries.header_drift(_read_landing_lines(spark, folder), RETAIL_SCHEMAS)


def delivery_volume_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag datasets that are missing, are empty or show row count drift in a delivery."""
    return deliveries.delivery_volume_drift(
        _read_landing_lines(spark, folder), list(RETAIL_SCHEMAS)
    )


def missing_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag columns whose null rate changes significantly between consecutive deliveries."""
    return deliveries.missing_value_drift(
        _read_landing_lines(spark, folder), RETAIL_SCHEMAS
    )


def items_awaiting_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish delivered items with late-arriving orders from orphaned items."""
    orders = table_scan(spark, folder, "store_orders")
    return deliveries.items_awaiting_orders(_read_landing_lines(spark, folder), orders)


def resent_record_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the keys in each delivery that are new, changed or resent unchanged."""
    tables = scan_tables(spark, folder)
    return deliveries.resent_record_rates(
        _read_landing_lines(spark, folder), tables, PRIMARY_KEYS
    )


def compact_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicates from the nine tables and return row counts before and after."""
    warehouse = create_warehouse_from_sources(spark, folder, *RETAIL_SCHEMAS)
    tables = [f"{RAW}.{name}" for name in RETAIL_SCHEMAS]
    stats_before = loading.compact_repeated_rows(warehouse, tables)
    remaining_rows = union_all(
        warehouse.read(table).select(lit(table).alias("table")) for table in tables
    )
    return stats_before.join(
        remaining_rows.groupBy("table").count(), "table", "left"
    ).select(
        substring_index("table", ".", -1).alias("table_name"),
        "rows_before",
        coalesce("count", lit(0)).alias("rows_after"),
        "repeated_rows",
        "most_copies",
    )


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the orders table, then upsert delivered orders by ``order_id``."""
    warehouse = create_temp_warehouse(spark)
    table = "current.store_orders"
    merging.init_table(warehouse, table, table_scan(spark, folder, "store_orders"))
    merging.upsert_records(
        _read_landing_lines(spark, folder), "store_orders", warehouse, table
    )
    return warehouse.read(table).drop("file_id", "line_no")


def upsert_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the stocks table with opening stock, then upsert delivered quantities."""
    warehouse = create_temp_warehouse(spark)
    table = "current.stocks"
    initial_stocks = merging.get_initial_stocks(table_scan(spark, folder, "stocks"))
    merging.init_table(warehouse, table, initial_stocks)
    merging.upsert_stocks(_read_landing_lines(spark, folder), warehouse, table)
    return warehouse.read(table).drop(*ARRIVAL_ORDER)


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history with validity dates from the customer deliveries."""
    warehouse = create_temp_warehouse(spark)
    table = "history.customers"
    merging.extend_customer_history(
        _read_landing_lines(spark, folder), warehouse, table
    )
    return warehouse.read(table)


def _read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table_scan(spark, folder, "landing_lines")


def _load_and_read_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    table = f"{RAW}.{dataset}"
    loading.csv_load(_read_landing_lines(spark, folder), dataset, warehouse, table)
    return warehouse.read(table).drop("delivered_on")
