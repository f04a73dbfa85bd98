"""Append-only report tables with string columns and additive schema evolution.

Each dynamic column maps to one field or attribute, recorded in the schema metadata. If a later key
collides with an existing column name, it is prefixed so that two keys never share a column.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructField

from tallyhouse.functions.columns import any_of, named
from tallyhouse.functions.records import lookup_entry
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.reports import (
    ATTRIBUTES,
    ORIGIN_COLUMN,
    DynamicKey,
    dataset_records,
    discover_keys,
    fixed_columns,
    flatten_checks,
    flatten_datasets,
    assign_column_names,
    stringify,
    truncate_strings,
    expand_dynamic_keys,
)
from tallyhouse.plans.backlog import Backlog, period_label
from tallyhouse.schemas import TEXT, table_schema
from tallyhouse.session import map_concurrently, attach_observation
from tallyhouse.sources.pages import PAGE_COLUMNS, read_page_files, parse_pages
from tallyhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tallyhouse.sources.workspace import workspace

log = logging.getLogger(__name__)

TAKEN_PAGES = "ledgers.pages"
PAGE_LOG = "quality.page_log"
PAGE_LOG_COLUMNS = (
    "report string, page_id bigint, account_id bigint, exported_at timestamp_ntz, page_no int, "
    "usable boolean, report_rows bigint, filled_cells bigint"
)

ColumnMapping = Mapping[DynamicKey, str]


@dataclass(frozen=True)
class Report:
    """A report table definition with its page-flattening function and standard attributes."""

    name: str
    flatten: Callable[[DataFrame], DataFrame]
    attributes: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"production.{self.name}"

    def owners(self, snapshot: Snapshot) -> dict[DynamicKey, str]:
        """Return the mapping from dynamic key to column name in the stored table."""
        schema = snapshot.schema(self.table) if self.table in snapshot.tables else []
        return {
            DynamicKey(**field.metadata): field.name
            for field in schema
            if field.metadata
        }

    def usual_columns(self, snapshot: Snapshot) -> DataFrame:
        """Select the fixed columns and standard ``attributes``, resolved via the column mapping."""
        df = snapshot.read(self.table)
        column_mapping = self.owners(snapshot)
        attribute_columns = {
            name: column_mapping.get(DynamicKey(ATTRIBUTES, name))
            for name in self.attributes
        }
        return df.select(
            *[field.name for field in df.schema if not field.metadata],
            *[
                (named(column) if column else lit(None)).cast(TEXT).alias(name)
                for name, column in attribute_columns.items()
            ],
        )


DATASETS_REPORT = Report("datasets_report", flatten_datasets)
CHECKS_REPORT = Report(
    "checks_report",
    flatten_checks,
    ("stage", "data_quality_dimension", "data_domain", "weight"),
)


@dataclass(frozen=True)
class _StagedPages:
    """A report's new pages, written to one folder per export but not yet attached to a table."""

    report: Report
    fixed: list[str]
    added: dict[str, ColumnMapping]
    rows: dict[str, str]
    pages: dict[str, str]

    def append(self, txn: Transaction, export_label: str | None) -> None:
        """Append one export's rows, adding only the columns that its records require."""
        column_mapping = self.added.get(export_label, {})
        create_report_table(txn, self.report.table, self.fixed)
        evolve_schema(
            txn,
            self.report.table,
            [*self.fixed, *column_mapping.values()],
            column_mapping,
        )
        txn.create_table(PAGE_LOG, PAGE_LOG_COLUMNS)
        for table, folders in ((self.report.table, self.rows), (PAGE_LOG, self.pages)):
            txn.attach(
                table, [folders[export_label]] if export_label in folders else []
            )


def create_report_table(txn: Transaction, table: str, columns: Sequence[str]) -> None:
    """Create a table of string columns if it does not exist."""
    txn.create_table(table, table_schema(**dict.fromkeys(columns, TEXT)))


def evolve_schema(
    txn: Transaction,
    table: str,
    columns: Sequence[str],
    column_mapping: ColumnMapping | None = None,
) -> None:
    """Add missing ``columns`` as strings, matching case-insensitively. No column is dropped."""
    existing_columns = {name.lower() for name in txn.schema(table).names}
    metadata = {name: key._asdict() for key, name in (column_mapping or {}).items()}
    new_columns = [name for name in columns if name.lower() not in existing_columns]
    txn.add_columns(
        table,
        [StructField(name, TEXT, metadata=metadata.get(name)) for name in new_columns],
    )


def append_report(
    txn: Transaction,
    table: str,
    df: DataFrame,
    column_mapping: ColumnMapping | None = None,
) -> None:
    """Evolve the report table's schema, then append ``df`` by column name, cast to strings."""
    create_report_table(txn, table, [])
    evolve_schema(txn, table, df.columns, column_mapping)
    txn.append(table, truncate_strings(stringify(df)))


def append_pages(txn: Transaction, report: Report, pages: DataFrame) -> None:
    """Append one flattened, timestamped row per page record, with a column per discovered key."""
    with workspace(txn.spark) as scratch:
        flat_df = scratch.store(
            report.flatten(pages)
            .filter(f"{ORIGIN_COLUMN}.is_record")
            .drop(ORIGIN_COLUMN)
        )
        column_mapping = report.owners(txn)
        new_keys = discover_keys(flat_df).keys() - column_mapping.keys()
        column_mapping |= assign_column_names(
            new_keys, [*fixed_columns(flat_df), *column_mapping.values()]
        )
        append_report(
            txn,
            report.table,
            expand_dynamic_keys(flat_df, column_mapping),
            column_mapping,
        )


def export_reports(
    warehouse: Warehouse, dataset_pages: DataFrame, check_pages: DataFrame
) -> None:
    """Append unprocessed pages to both reports, in a single commit per export.

    Each page is processed exactly once, whenever it arrives, and its metrics go to ``PAGE_LOG``.
    The backlog is parsed and written as one batch, so a backfill produces the same tables without
    a separate pass per export.
    """
    sources = {DATASETS_REPORT: dataset_pages, CHECKS_REPORT: check_pages}
    sources = {
        report: df.withColumn("report", lit(report.name))
        for report, df in sources.items()
    }
    page_keys = union_all(
        pages.select(*PAGE_COLUMNS, "report") for pages in sources.values()
    )
    backlog = Backlog(warehouse, [TAKEN_PAGES], page_keys, "exported_at")
    if not backlog.periods and warehouse.exists(PAGE_LOG):
        return

    staged_reports = map_concurrently(
        warehouse.spark,
        lambda source: _write(warehouse, backlog, *source),
        sources.items(),
    )
    for export_label in backlog.periods or [None]:
        with backlog.taking([export_label] if export_label else []) as txn:
            for staged_report in staged_reports:
                staged_report.append(txn, export_label)


def import_page_files(folder: str, warehouse: Warehouse) -> None:
    """Run ``export_reports`` on the ``dataset_pages`` and ``check_pages`` subfolders, read with
    ``read_page_files``.

    Only new files are opened. Files whose path does not identify a page are logged and skipped.
    """
    spark = warehouse.spark
    tables = ("dataset_pages", "check_pages")
    with workspace(spark) as scratch:
        page_dfs = map_concurrently(
            spark,
            lambda table: read_page_files(spark, f"{folder}/{table}", scratch.store),
            tables,
        )
        unmatched_df = union_all(page_dfs).filter(any_of(map(isnull, PAGE_COLUMNS)))
        unmatched_count, example_path = unmatched_df.agg(
            count("*"), F.min("path")
        ).first()
        if unmatched_count:
            log.warning(
                "%d files aren't named like pages, such as %s",
                unmatched_count,
                example_path,
            )
        export_reports(
            warehouse, *[pages.dropna(subset=PAGE_COLUMNS) for pages in page_dfs]
        )


def store_dataset_records(
    dataset_pages: DataFrame, warehouse: Warehouse, table: str
) -> int:
    """Store untruncated records with lineage and all fields; return the unusable page count."""
    pages, observation = attach_observation(
        parse_pages(dataset_pages), unusable=count_if(isnull("content"))
    )
    with workspace(warehouse.spark) as scratch, warehouse.transaction() as txn:
        txn.replace(table, expand_dynamic_keys(scratch.store(dataset_records(pages))))
    unusable_count = observation.get.get("unusable", 0)
    log.info("stored %s, skipping %d unusable pages", table, unusable_count)
    return unusable_count


def _write(
    warehouse: Warehouse, backlog: Backlog, report: Report, pages: DataFrame
) -> _StagedPages:
    export_label = period_label(col(f"{ORIGIN_COLUMN}.exported_at"))
    is_record = col(f"{ORIGIN_COLUMN}.is_record")
    column_mapping = report.owners(warehouse.snapshot())
    added_columns = {}
    with workspace(warehouse.spark) as scratch:
        flat_df = scratch.store(report.flatten(backlog.rows_of(pages)))
        fixed_names = fixed_columns(flat_df.drop(ORIGIN_COLUMN))

        def write_rows() -> dict[str, str]:
            first_exports = discover_keys(flat_df, export_label)
            for label in backlog.periods:
                new_keys = [
                    key
                    for key, export in first_exports.items()
                    if export == label and key not in column_mapping
                ]
                added_columns[label] = assign_column_names(
                    new_keys, [ORIGIN_COLUMN, *fixed_names, *column_mapping.values()]
                )
                column_mapping.update(added_columns[label])
            report_df = expand_dynamic_keys(
                flat_df.filter(is_record),
                {key: column_mapping[key] for key in first_exports},
            )
            return warehouse.write_parts(
                report.table, truncate_strings(report_df), export_label
            )

        def write_log() -> dict[str, str]:
            columns = [
                *map(col, fixed_names),
                *(lookup_entry(col(ATTRIBUTES), name) for name in report.attributes),
            ]
            non_null_count = when(
                is_record, size(array_compact(array(*columns)))
            ).otherwise(0)
            page_stats = flat_df.groupBy(
                *[f"{ORIGIN_COLUMN}.{name}" for name in (*PAGE_COLUMNS, "usable")]
            ).agg(
                lit(report.name).alias("report"),
                count_if(is_record).alias("report_rows"),
                F.sum(non_null_count).alias("filled_cells"),
            )
            page_stats, observation = attach_observation(
                page_stats, unusable=count_if(~col("usable"))
            )
            folders = warehouse.write_parts(PAGE_LOG, page_stats, backlog.label)
            log.info(
                "%s skips %d unusable pages",
                report.name,
                observation.get.get("unusable", 0),
            )
            return folders

        folders = map_concurrently(
            warehouse.spark, lambda write: write(), [write_rows, write_log]
        )
    return _StagedPages(report, fixed_names, added_columns, *folders)
