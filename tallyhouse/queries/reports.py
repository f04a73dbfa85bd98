"""Queries that write dataset and check records to tables with dynamic schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    map_from_arrays,
)

from tallyhouse.functions.columns import named
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.reports import expand_attributes
from tallyhouse.plans.daily import run_production
from tallyhouse.plans.publishing import MARTS, PRODUCTION
from tallyhouse.plans.reporting import (
    CHECKS_REPORT,
    DATASETS_REPORT,
    Report,
    append_pages,
    export_reports,
    store_dataset_records,
)
from tallyhouse.queries.support import (
    total_sales_agg,
    create_temp_warehouse,
    create_warehouse_from_sources,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.tables import scan_tables, table_scan


def datasets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all dataset records to a flattened report and return its standard columns."""
    return _store_and_read_report(
        DATASETS_REPORT, table_scan(spark, folder, "dataset_pages")
    )


def checks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all check records to a flattened report and return its standard columns."""
    return _store_and_read_report(
        CHECKS_REPORT, table_scan(spark, folder, "check_pages")
    )


def report_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Append each export to both reports and return completeness metrics per column."""
    warehouse = create_temp_warehouse(spark)
    export_reports(warehouse, *_pages(spark, folder))

    def profile_completeness(report: Report) -> DataFrame:
        report_df = warehouse.read(report.table)
        non_null_mask = array(*[named(name).isNotNull() for name in report_df.columns])
        # There are few distinct null patterns, so pre-aggregate by pattern before exploding.
        pattern_counts = report_df.groupBy(
            non_null_mask.alias("filled"), "record_created"
        ).count()
        return (
            pattern_counts.select(
                "*", explode(map_from_arrays(lit(report_df.columns), "filled"))
            )
            .filter("value")
            .groupBy(lit(report.name).alias("report"), col("key").alias("column_name"))
            .agg(
                F.sum("count").alias("filled_rows"),
                F.min("record_created").alias("first_filled"),
                lit(report_df.count()).cast("bigint").alias("table_rows"),
            )
        )

    return union_all(
        map_concurrently(spark, profile_completeness, (DATASETS_REPORT, CHECKS_REPORT))
    )


def production_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run production with staging marked as passed and summarize its four output tables."""
    warehouse = create_warehouse_from_sources(
        spark, folder, "store_orders", "order_items", "products"
    )
    exported_at = run_production(warehouse, *_pages(spark, folder), staging_passed=True)
    # An export may have no records for a report, leaving no row to read the timestamp from.
    export_timestamp = exported_at and exported_at.isoformat(
        sep=" ", timespec="seconds"
    )

    def summarize_table(name: str, table: DataFrame, key: str) -> DataFrame:
        fallback_timestamp = lit(
            export_timestamp if "record_created" in table.columns else None
        )
        return _select_columns_or_null(
            table, [key, "total_sales", "record_created"]
        ).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            total_sales_agg(table),
            coalesce(F.max("record_created"), fallback_timestamp).alias(
                "record_created"
            ),
        )

    tables = [
        (mart.name_in(PRODUCTION), warehouse.read(mart.table(PRODUCTION)), mart.key)
        for mart in MARTS
    ]
    for report, key in ((DATASETS_REPORT, "id"), (CHECKS_REPORT, "check_id")):
        tables.append((report.name, warehouse.read(report.table), key))
    return union_all(summarize_table(*table) for table in tables)


def dataset_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write dataset records with the merged schema of all pages and return the main columns."""
    warehouse = create_temp_warehouse(spark)
    table = "listings.datasets"
    store_dataset_records(table_scan(spark, folder, "dataset_pages"), warehouse, table)
    metadata_columns = ["page_id", "position", "account_id", "exported_at"]
    data_columns = ["id", "name", "datasource_name", "owner_count", "retentiondays"]
    records = warehouse.read(table).select(*metadata_columns, *data_columns)
    return records.withColumnRenamed("retentiondays", "retention_days")


def check_attribute_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Write check attributes with one column per key, then unpivot the non-null values."""
    wide_df, keys_by_column = expand_attributes(
        table_scan(spark, folder, "check_pages")
    )
    warehouse = create_temp_warehouse(spark)
    table = "listings.check_attributes"
    with warehouse.transaction() as txn:
        txn.replace(table, wide_df)
    attribute_map = create_map(
        *[
            expr
            for name, key in keys_by_column.items()
            for expr in (lit(key), named(name))
        ]
    )
    return (
        warehouse.read(table)
        .select(
            "page_id", "position", explode(attribute_map.cast("map<string,string>"))
        )
        .withColumnRenamed("key", "column_name")
        .filter(col("value").isNotNull())
    )


def _pages(spark: SparkSession, folder: str) -> list[DataFrame]:
    return list(scan_tables(spark, folder, ["dataset_pages", "check_pages"]).values())


def _store_and_read_report(report: Report, pages: DataFrame) -> DataFrame:
    warehouse = create_temp_warehouse(pages.sparkSession)
    with warehouse.transaction() as txn:
        append_pages(txn, report, pages)
    return report.usual_columns(warehouse.snapshot())


def _select_columns_or_null(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    missing_columns = {
        name: lit(None).cast("string") for name in columns if name not in table.columns
    }
    return table.withColumns(missing_columns).select(*columns)
