"""Queries for model predictions and for estimates based on sketches and samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.checks.suites import RAW_CHECKS, SHIPMENT_RULE
from tallyhouse.models import order_volume, suggestions
from tallyhouse.models.late_shipments import fit_late_shipments, is_late
from tallyhouse.models.product_categories import predict_categories
from tallyhouse.operators import estimates
from tallyhouse.operators.audits import failure_rates
from tallyhouse.operators.keyed import union_all
from tallyhouse.schemas import PRIMARY_KEYS
from tallyhouse.sources.tables import scan_tables, table_scan

LARGE_TABLES = ("order_items", "store_orders", "customers", "products", "stocks")
WATCHED_KEYS = {
    "order_items": ["product_id"],
    "store_orders": ["store_id", "customer_id"],
}

SAMPLE_FRACTION, SAMPLE_SEED = 0.1, 1
SAMPLED_RULES = {
    "customers": {"Missing phone number": "phone IS NULL"},
    "store_orders": {"Shipment Late": SHIPMENT_RULE},
    "order_items": {"No negative quantities": "quantity < 0"},
}

# Training data cutoffs for each model.
FIRST_NEW_ORDER_DAY = date(2024, 7, 1)
FIRST_NEW_MODEL_YEAR = 2024
VOLUME_DAYS = {
    "first_day": date(2023, 1, 1),
    "learn_until": date(2024, 9, 30),
    "last_day": date(2024, 12, 31),
}


def approx_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct customer count per store and overall."""
    return estimates.approx_store_customers(table_scan(spark, folder, "store_orders"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per store."""
    tables = scan_tables(spark, folder, ["store_orders", "order_items"])
    return estimates.approx_order_value_quantiles(*tables.values())


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every column in ``LARGE_TABLES``."""
    tables = scan_tables(spark, folder, LARGE_TABLES)
    return _union_by_dataset(
        {name: estimates.approx_column_cardinality(df) for name, df in tables.items()}
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (values in at least 1% of rows) for each column in ``WATCHED_KEYS``."""
    tables = scan_tables(spark, folder, WATCHED_KEYS)
    return _union_by_dataset(
        {
            name: estimates.approx_heavy_keys(df, WATCHED_KEYS[name])
            for name, df in tables.items()
        }
    )


def sampled_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate failure rates for ``SAMPLED_RULES`` from a 10% random sample."""
    rates = {
        name: failure_rates(
            df.sample(SAMPLE_FRACTION, SAMPLE_SEED), SAMPLED_RULES[name]
        )
        for name, df in scan_tables(spark, folder, SAMPLED_RULES).items()
    }
    column_renames = {"checked_rows": "sample_rows", "failed_share": "failure_rate"}
    return (
        _union_by_dataset(rates).drop("failed_rows").withColumnsRenamed(column_renames)
    )


def late_shipment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier orders; return late-shipment probabilities and labels for later orders."""
    orders = table_scan(spark, folder, "store_orders")
    is_training = col("order_date") < FIRST_NEW_ORDER_DAY
    test_df = orders.filter(~is_training & is_late().isNotNull()).select(
        "order_id", "store_id", "order_date", "required_date", is_late().alias("late")
    )
    return fit_late_shipments(orders.filter(is_training)).predict(test_df)


def order_volume_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the expected range of daily order counts and flag anomalies in the last quarter."""
    return order_volume.order_volume_bands(
        table_scan(spark, folder, "store_orders"), **VOLUME_DAYS
    )


def fill_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Train on older products and predict categories for new or uncategorized products."""
    products = table_scan(spark, folder, "products")
    is_before_cutoff = (col("model_year") < FIRST_NEW_MODEL_YEAR).eqNullSafe(True)
    is_training = is_before_cutoff & col("category_id").isNotNull()
    predictions = predict_categories(
        products.filter(is_training), products.filter(~is_training)
    )
    return predictions.select(
        "product_id", "product_name", "category_id", "predicted_category_id"
    )


def suggest_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest checks and thresholds for the nine tables, flagging those already defined."""
    suggested_checks = suggestions.suggest_checks(
        scan_tables(spark, folder), PRIMARY_KEYS
    )
    return suggestions.describe_suggestions(spark, suggested_checks, RAW_CHECKS)


def _union_by_dataset(results: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("dataset"), "*") for name, df in results.items()
    )
