"""The two scheduled jobs: the staging run, and the production run that follows if it passes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.checks.check import Check
from tallyhouse.checks.suites import RAW_CHECKS
from tallyhouse.functions.columns import timestamp_ntz_literal
from tallyhouse.plans.ingestion import load_all, parse_datasets, scan_raw_datasets
from tallyhouse.plans.loading import RETAIL_DATASETS
from tallyhouse.plans.publishing import (
    PRODUCTION,
    STAGING,
    MartCheckError,
    evaluate_marts,
    materialize,
    get_recorded_verdict,
)
from tallyhouse.plans.reporting import export_reports
from tallyhouse.sources.csv_lines import CsvDataset
from tallyhouse.sources.warehouse import Warehouse


def run_staging(
    input_folder: str,
    warehouse: Warehouse,
    run_at: datetime,
    dataset_pages: DataFrame | None = None,
    checks: Sequence[Check] = RAW_CHECKS,
    datasets: Sequence[CsvDataset] = RETAIL_DATASETS,
    validate_headers: bool = True,
) -> bool:
    """Check and load the CSV datasets, rebuild the staging marts and return whether they passed.

    Use ``datasets`` to override the paths or dialects of the nine retail datasets, or to add more.

    ``run_at`` identifies the run: calling again with the same value skips completed steps. Raw
    checks are non-blocking, but a dataset that can't be loaded raises ``LoadError`` after the scan.
    """
    scan_step, load_step, build_step, evaluate_step = (
        f"staging/{run_at.isoformat()}/{step}"
        for step in ("scan", "load", "build", "judge")
    )
    if not warehouse.done(load_step):
        parsed = parse_datasets(input_folder, warehouse, datasets, validate_headers)
        if not warehouse.done(scan_step):
            with warehouse.transaction(scan_step) as txn:
                scan_raw_datasets(txn, parsed.frames, run_at, checks, dataset_pages)
        with warehouse.transaction(load_step) as txn:
            load_all(txn, parsed)
    if not warehouse.done(build_step):
        with warehouse.transaction(build_step) as txn:
            materialize(txn, STAGING)
    if warehouse.done(evaluate_step):
        return get_recorded_verdict(warehouse, run_at)
    with warehouse.transaction(evaluate_step) as txn:
        return evaluate_marts(txn, run_at)


def run_production(
    warehouse: Warehouse,
    dataset_pages: DataFrame,
    check_pages: DataFrame,
    staging_passed: bool,
) -> datetime | None:
    """Rebuild both production marts, then append the latest export's new pages to the reports.

    Returns that export's timestamp. Raises ``MartCheckError`` before any write if staging failed.
    """
    if not staging_passed:
        raise MartCheckError("the production run needs a passed staging run")
    with warehouse.transaction() as txn:
        materialize(txn, PRODUCTION)

    export_times = dataset_pages.select("exported_at").union(
        check_pages.select("exported_at")
    )
    latest_export_at = export_times.agg(F.max("exported_at")).first()[0]
    is_latest = (
        lit(False)
        if latest_export_at is None
        else col("exported_at") == timestamp_ntz_literal(latest_export_at)
    )
    export_reports(
        warehouse, dataset_pages.filter(is_latest), check_pages.filter(is_latest)
    )
    return latest_export_at
