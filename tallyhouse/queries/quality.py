"""Data quality checks and audits of the retail tables, and queries for failed and passing rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.checks import failed_rows
from tallyhouse.checks.check import Check
from tallyhouse.checks.failed_rows import failed_rows_table
from tallyhouse.checks.scan import run_checks
from tallyhouse.checks.suites import (
    ITEM_RULES,
    SHIPMENT_RULE,
    loaded_table_checks,
    raw_check,
)
from tallyhouse.operators import audits, clusters, hierarchy, profiling, rows
from tallyhouse.operators.keyed import union_all
from tallyhouse.plans import integrity
from tallyhouse.plans.ingestion import record_failures, scan_deliveries
from tallyhouse.queries.support import FIXED_RUN_TIME, create_temp_warehouse
from tallyhouse.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from tallyhouse.session import create_literal_df
from tallyhouse.sources.tables import scan_tables, table_scan

FRESHNESS_CLOCK = datetime(2024, 12, 31, 9)

ROUTED_CHECKS = (
    raw_check("brands", "Unique brand"),
    raw_check("stores", "Store must have ID"),
    raw_check("stocks", "Cross check Product ID"),
    raw_check("stocks", "No negative quantities"),
    raw_check("customers", "Missing phone number"),
)


def missing_phone_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deterministic sample of customers with no phone number to CSV and read it back."""
    return _save_and_read_failures(
        spark, folder, raw_check("customers", "Missing phone number")
    )


def failed_rows_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all rows returned by the shipment check's SQL to CSV and read them back."""
    return _save_and_read_failures(
        spark, folder, raw_check("store_orders", "Shipment Late")
    )


def failed_rows_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items matching a failure condition in ``ITEM_RULES``, one row per violation."""
    return rows.failed_rows_condition(
        table_scan(spark, folder, "order_items"), ITEM_RULES
    )


def invalid_contact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all malformed emails and phone numbers for stores, staff and customers."""
    tables = scan_tables(spark, folder, ["stores", "staffs", "customers"])
    return union_all(
        audits.invalid_contacts(table, name, *PRIMARY_KEYS[name])
        for name, table in tables.items()
    )


def orphan_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock rows that reference a missing store or product, one row per violation."""
    tables = scan_tables(spark, folder, ["stocks", "stores", "products"])
    flagged = tables["stocks"]
    check_names = [f"Cross check {parent} ID" for parent in ("Store", "Product")]
    for name in check_names:
        foreign_key = raw_check("stocks", name).metric
        flagged = rows.flag_orphans(
            flagged,
            foreign_key.column,
            tables[foreign_key.parent],
            foreign_key.key,
            name,
        )
    return rows.failed_rows_condition(
        flagged, {name: col(name) for name in check_names}
    ).drop(*check_names)


def matched_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items whose referenced order and product both exist."""
    read_table = partial(table_scan, spark, folder)
    matched_items = rows.matched_rows(
        read_table("order_items"), "product_id", read_table("products"), "product_id"
    )
    return rows.matched_rows(
        matched_items, "order_id", read_table("store_orders"), "order_id"
    )


def present_phone_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who have a phone number."""
    return rows.present_rows(table_scan(spark, folder, "customers"), "phone")


def duplicate_email_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customer rows with a duplicate email, along with its occurrence count."""
    return rows.duplicate_rows(table_scan(spark, folder, "customers"), "email")


def unique_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose ``order_id`` occurs exactly once."""
    return rows.unique_rows(table_scan(spark, folder, "store_orders"), "order_id")


def route_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Route all rows that fail ``ROUTED_CHECKS`` to a warehouse sink and count them per check."""
    tables = scan_tables(
        spark, folder, {name for check in ROUTED_CHECKS for name in check.needs}
    )
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as txn:
        failed_rows.route_failed_rows(
            tables,
            ROUTED_CHECKS,
            run_checks(spark, tables, ROUTED_CHECKS),
            FIXED_RUN_TIME,
            sink=lambda check, failures: txn.replace(
                failed_rows_table(check), failures
            ),
        )

    def count_failed_rows(check: Check) -> DataFrame:
        failures = warehouse.read(failed_rows_table(check))
        row_counts = failures.groupBy(*failures.columns).count()
        return row_counts.groupBy(
            lit(check.dataset).alias("dataset"), "failed_check"
        ).agg(F.sum("count").alias("failed_rows"), count("*").alias("distinct_rows"))

    schema = (
        "dataset string, failed_check string, failed_rows bigint, distinct_rows bigint"
    )
    checks_with_output = [
        check for check in ROUTED_CHECKS if warehouse.exists(failed_rows_table(check))
    ]
    return union_all(
        [
            create_literal_df(spark, [], schema),
            *map(count_failed_rows, checks_with_output),
        ]
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every retail column: row, missing, distinct and duplicate counts, and value range."""
    return profiling.column_profile(scan_tables(spark, folder))


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the nine declared primary keys for nulls, duplicates and conflicting rows."""
    return audits.primary_key_audit(scan_tables(spark, folder), PRIMARY_KEYS)


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the eleven declared foreign keys for orphaned rows."""
    return audits.reference_audit(scan_tables(spark, folder), FOREIGN_KEYS)


def enforce_keys_and_references(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the nine tables with key constraints enforced and count valid and quarantined rows."""
    tables = scan_tables(spark, folder)
    warehouse = create_temp_warehouse(spark)
    integrity.enforce_keys_and_references(
        tables, PRIMARY_KEYS, FOREIGN_KEYS, warehouse, "clean"
    )
    row_status = coalesce(integrity.REASON, lit("kept"))
    counts = [
        count_if(row_status == status).alias(f"{status}_rows")
        for status in (*integrity.REASONS, "kept")
    ]

    def count_rows_by_status(name: str) -> DataFrame:
        all_rows = union_all(
            warehouse.read(f"{namespace}.{name}")
            for namespace in ("clean", "quarantine.clean")
        )
        return all_rows.agg(lit(name).alias("table_name"), *counts)

    return union_all(map(count_rows_by_status, tables))


def order_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the latest order, overall and per store, is less than a day old."""
    return audits.order_freshness(
        table_scan(spark, folder, "store_orders"), FRESHNESS_CLOCK
    )


def store_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the row-level check results by store."""
    tables = scan_tables(
        spark, folder, ["store_orders", "stocks", "customers", "products"]
    )
    return audits.store_quality_scorecard(*tables.values(), shipment_rule=SHIPMENT_RULE)


def delivery_quality_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw checks on each delivery independently."""
    results = scan_deliveries(table_scan(spark, folder, "landing_lines"))
    return results.select("delivered_on", "dataset", "check_name", "value", "outcome")


def loaded_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the typed tables against rules the raw checks omit, including freshness."""
    results = run_checks(
        spark, scan_tables(spark, folder), loaded_table_checks(FRESHNESS_CLOCK)
    )
    return results.select("dataset", "check_name", "value", "outcome")


def staff_reporting_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Detect cycles and dangling manager references, and roll handled orders up the hierarchy."""
    tables = scan_tables(spark, folder, ["staffs", "store_orders"])
    return hierarchy.staff_reporting_chains(*tables.values())


def duplicate_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer IDs connected by a shared email or phone number."""
    return clusters.duplicate_customer_clusters(table_scan(spark, folder, "customers"))


def _save_and_read_failures(
    spark: SparkSession, folder: str, check: Check
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as txn:
        record_failures(
            txn, check, scan_tables(spark, folder, check.needs), FIXED_RUN_TIME
        )
    return warehouse.read(failed_rows_table(check))
