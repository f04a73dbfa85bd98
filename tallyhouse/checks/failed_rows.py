"""Route failed rows to a sink, and provide a sink that writes them as CSV."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.checks.check import Check
from tallyhouse.checks.metrics import Datasets
from tallyhouse.checks.scan import surviving_data_errors
from tallyhouse.functions.columns import timestamp_ntz_literal
from tallyhouse.operators.rows import sample_failed_rows
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv_files import prepare_for_csv
from tallyhouse.sources.warehouse import Transaction

Sink = Callable[[Check, DataFrame], None]

SAMPLE_SIZE = 100


def tag_failed_rows(rows: DataFrame, check: Check, created_at: datetime) -> DataFrame:
    """Add the ``failed_check`` (check name) and ``created_at`` columns."""
    return rows.withColumns(
        {
            "failed_check": lit(check.name),
            "created_at": timestamp_ntz_literal(created_at),
        }
    )


def route_failed_rows(
    datasets: Datasets,
    checks: Sequence[Check],
    results: DataFrame,
    created_at: datetime,
    sink: Sink,
    enabled: bool = True,
) -> None:
    """Call ``sink`` with all tagged failed rows, once per failed check that can identify them.

    The sink receives a lazy DataFrame, so rows stay on the executors regardless of volume. Calls
    for different checks run concurrently in threads. Does nothing if ``enabled`` is False.
    """
    if not enabled:
        return
    failed_results = (
        results.filter(col("outcome") == "fail").select("check_id").collect()
    )
    failed_ids = {row.check_id for row in failed_results}

    def send_to_sink(check: Check) -> None:
        rows = check.failed_rows(datasets)
        if rows is not None:
            sink(check, tag_failed_rows(rows, check, created_at))

    map_concurrently(
        results.sparkSession, send_to_sink, [c for c in checks if c.id in failed_ids]
    )


def failed_rows_table(check: Check) -> str:
    """Return the name of a check's failed-rows table, which also determines its directory."""
    return f"failed_rows.{check.id}"


def write_failed_rows(changes: Transaction, check: Check, rows: DataFrame) -> None:
    """Overwrite a check's failed-rows table as CSV with a header.

    SQL checks write all failed rows; other checks write a sample. If a selected column raises a
    data error on any row, nothing is written.
    """
    csv_df = prepare_for_csv(rows)
    output_df = (
        sample_failed_rows(csv_df, SAMPLE_SIZE) if check.metric.sampled else csv_df
    )
    with surviving_data_errors(f"saving the rows of check {check.id}"):
        changes.replace(failed_rows_table(check), output_df, file_format="csv")


def failed_rows_paths(changes: Transaction, checks: Sequence[Check]) -> dict[str, str]:
    """Map each check ID to the current directory of its failed-rows CSV files, if it has one."""
    tables = {check.id: failed_rows_table(check) for check in checks}
    paths_by_id = {
        check_id: changes.paths(table)
        for check_id, table in tables.items()
        if table in changes.tables
    }
    return {check_id: paths[0] for check_id, paths in paths_by_id.items() if paths}
