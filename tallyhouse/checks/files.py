"""Run per-file checks on schemaless CSV files, resolving columns by header name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    forall,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)

from tallyhouse.checks.check import Check
from tallyhouse.checks.metrics import Metric
from tallyhouse.checks.scan import run_checks_per_group
from tallyhouse.functions.columns import named
from tallyhouse.operators.keyed import union_all
from tallyhouse.sources.csv_scan import (
    INFERRED_TYPES,
    CsvScan,
    inferred_type,
    typed_columns,
)

# Lineage columns added to every checked row. A SQL check must return ``_file_id``.
_LINEAGE_COLUMNS = {"_file_id": "file_id", "_line_no": "line_no", "_line": "line"}


def run_check_per_file(
    scan: CsvScan, check: Check
) -> tuple[DataFrame, DataFrame | None]:
    """Return the check's result per ``file_id`` in its dataset, and failing files' failed rows.

    Each file is checked independently using its own inferred types. The outcome is ``error`` if
    the file is malformed, is missing a column, or has a non-numeric column where a numeric one is
    required. Files with the same types for the checked columns are evaluated in one plan.
    """
    metric, file_key = check.metric, "_file_id"
    column_names = sorted({name.lower() for name in metric.columns})
    column_types = array(
        *[_resolve_column_type(metric, name) for name in column_names]
    ).cast("array<string>")
    # Identifiers parsed from SQL are only candidate columns; other metrics require every column.
    has_required_columns = forall(column_types, isnotnull) | lit(
        metric.reads == "inferred types"
    )
    files = scan.files.filter(col("dataset") == check.dataset).select(
        col("file_id").alias(file_key),
        when(col("well_formed") & has_required_columns, to_json(column_types)).alias(
            "layout"
        ),
        column_types.alias("kinds"),
    )
    records = scan.records.filter(col("dataset") == check.dataset)
    lineage_columns = [
        col(column).alias(name) for name, column in _LINEAGE_COLUMNS.items()
    ]

    def evaluate_files(
        file_group: DataFrame, datasets: dict[str, DataFrame]
    ) -> DataFrame:
        readable = array(lit(check.dataset)).alias("readable")
        return run_checks_per_group(
            file_group.select(file_key, readable), datasets, [check]
        )

    results = [evaluate_files(files.filter(isnull("layout")), {})]
    failed_row_dfs = []
    for layout, type_names in (
        files.dropna(subset="layout").drop(file_key).distinct().collect()
    ):
        file_group = files.filter(col("layout") == layout)
        types = {
            name: INFERRED_TYPES[dtype]
            for name, dtype in zip(column_names, type_names)
            if dtype
        }
        df = records.select(*lineage_columns, *typed_columns(types)).join(
            file_group, file_key, "left_semi"
        )
        results.append(evaluate_files(file_group, {check.dataset: df}))
        failed_files = results[-1].filter(col("outcome") == "fail")
        if not failed_files.isEmpty():
            df = metric.within([file_key]).failed_rows(
                df, {check.dataset: df}, check.threshold
            )
            if df is not None:
                df = df.join(failed_files, file_key, "left_semi")
                failed_row_dfs.append(
                    df.select(*[named(c).cast("string") for c in df.columns])
                )
    file_results = union_all(results).withColumnRenamed(file_key, "file_id")
    return file_results, union_all(failed_row_dfs) if failed_row_dfs else None


def _resolve_column_type(metric: Metric, column_name: str) -> Column:
    """Return the type a metric reads a file's column as, or null if missing or incompatible."""
    inferred = inferred_type(column_name)
    if metric.reads == "text":
        return when(inferred.isNotNull(), "string")
    if metric.reads == "numbers":
        return when(inferred.isin("bigint", "double"), "double")
    return inferred
