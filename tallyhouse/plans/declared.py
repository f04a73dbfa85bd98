"""Incrementally check and load user-declared datasets as their files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from tallyhouse.checks.check import Check
from tallyhouse.checks.failed_rows import (
    failed_rows_table,
    tag_failed_rows,
    write_failed_rows,
)
from tallyhouse.checks.files import run_check_per_file
from tallyhouse.functions.columns import timestamp_ntz_literal
from tallyhouse.functions.csv_fields import header_status
from tallyhouse.operators.keyed import union_all
from tallyhouse.plans.backlog import Backlog
from tallyhouse.plans.loading import (
    LOADED_FILES,
    REJECTED_FILES,
    load_backlog,
    rejected_deliveries,
)
from tallyhouse.schemas import LANDING_LINES
from tallyhouse.session import map_concurrently, create_literal_df
from tallyhouse.sources.csv_lines import CsvDataset, list_files, read_lines
from tallyhouse.sources.csv_scan import CsvScan, profile_lines
from tallyhouse.sources.files import Files
from tallyhouse.sources.landing import FILE_COLUMNS, lookup_by_dataset
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.sources.workspace import workspace

FILE_LOG = "quality.file_log"
FILE_RESULTS = "quality.file_results"
_CHECKED_FILES = "ledgers.checked_files"
_FILE_KEY = ["file_id", "dataset"]


def run_datasets(
    datasets: Sequence[CsvDataset],
    checks: Sequence[Check],
    warehouse: Warehouse,
    at: datetime,
    validate_headers: bool = True,
    retry_rejected: bool = False,
) -> None:
    """Check each new file individually, then load the deliveries into ``raw.<name>``.

    New files are identified by path. A delivery is the set of files with the same date in their
    paths; a path with no date uses the date of ``at``. Each file's path, header status and record
    count are written to ``FILE_LOG``, and its check results to ``FILE_RESULTS``. Failed checks do
    not block the load.

    Columns are loaded by position. A delivery is loaded only if it has no bad records and, with
    ``validate_headers``, every header lists its table's columns in order. Rejection reasons are
    recorded in the load log. ``retry_rejected`` reprocesses rejected files, for example after they
    have been fixed in place.
    """
    spark, run_date = warehouse.spark, at.date()
    available_datasets = [
        dataset
        for dataset in datasets
        if Files(spark, dataset.path).matching(dataset.path)
    ]
    empty_df = create_literal_df(spark, [], LANDING_LINES).withColumn("path", lit(""))
    file_listing = union_all(
        [
            empty_df,
            *(list_files(spark, dataset, run_date) for dataset in available_datasets),
        ]
    )

    def build_backlog(*ledgers: str) -> Backlog:
        return Backlog(
            warehouse,
            ledgers,
            file_listing.select(*FILE_COLUMNS),
            "delivered_on",
            _FILE_KEY,
        )

    unchecked = (
        build_backlog(LOADED_FILES) if retry_rejected else build_backlog(_CHECKED_FILES)
    )
    unloaded = (
        unchecked if retry_rejected else build_backlog(LOADED_FILES, REJECTED_FILES)
    )
    with workspace(spark) as scratch:
        dataset_lines = map_concurrently(
            spark,
            lambda dataset: read_lines(scratch, dataset, unloaded.in_reach, run_date),
            available_datasets,
        )
        # Materialize the records once, since every check and load rereads them.
        lines = scratch.store(
            unloaded.rows_of(union_all([empty_df.drop("path"), *dataset_lines]))
        )
        scan = profile_lines(scratch, lines)
        expected_columns = lookup_by_dataset(
            {dataset.name: dataset.schema.names for dataset in datasets}
        )
        status = header_status(col("names"), expected_columns).alias("header_status")
        files = scan.files.join(file_listing, FILE_COLUMNS).select(
            *FILE_COLUMNS, "path", status, "records"
        )

        if unchecked.periods or not warehouse.exists(FILE_LOG):
            with unchecked.taking(unchecked.periods, _CHECKED_FILES) as txn:
                txn.append(
                    FILE_LOG,
                    unchecked.rows_of(files).withColumn(
                        "checked_at", timestamp_ntz_literal(at)
                    ),
                )
                unchecked_scan = CsvScan(
                    scratch.store(unchecked.rows_of(scan.files)), scan.records
                )
                _run_file_checks(txn, unchecked_scan, checks, at)

        rejection_reasons = {} if retry_rejected else rejected_deliveries(warehouse)
        if validate_headers:
            rejection_reasons = _find_header_mismatches(files) | rejection_reasons
        load_backlog(unloaded, lines, warehouse, datasets, rejection_reasons)


def _run_file_checks(
    txn: Transaction, scan: CsvScan, checks: Sequence[Check], at: datetime
) -> None:
    def evaluate_check(check: Check) -> DataFrame:
        results, failed_rows = run_check_per_file(scan, check)
        if failed_rows is not None:
            write_failed_rows(txn, check, tag_failed_rows(failed_rows, check, at))
        elif failed_rows_table(check) in txn.tables:
            txn.keep_only(failed_rows_table(check), [])
        return results

    if checks:
        results = union_all(map_concurrently(txn.spark, evaluate_check, checks))
        txn.append(
            FILE_RESULTS, results.withColumn("checked_at", timestamp_ntz_literal(at))
        )


def _find_header_mismatches(files: DataFrame) -> dict[str, str]:
    """Return a message for the first header mismatch in each delivery, keyed by delivery date."""
    reason = format_string(
        "%s header in %s, file %s", "header_status", "dataset", "path"
    )
    mismatched_files = files.filter(col("header_status") != "ok")
    return dict(
        mismatched_files.groupBy(col("delivered_on").cast("string"))
        .agg(F.min(reason))
        .collect()
    )
