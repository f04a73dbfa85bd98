"""Check raw CSV datasets and load them atomically."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.checks.check import Check, check_catalog
from tallyhouse.checks.failed_rows import (
    failed_rows_paths,
    failed_rows_table,
    route_failed_rows,
    tag_failed_rows,
    write_failed_rows,
)
from tallyhouse.checks.metrics import Datasets
from tallyhouse.checks.scan import (
    RESULT_COLUMNS,
    apply_thresholds,
    normalise_missing,
    run_checks,
    run_checks_per_group,
)
from tallyhouse.checks.suites import DELIVERY_CHECKS, RAW_CHECKS
from tallyhouse.functions.columns import timestamp_ntz_literal
from tallyhouse.functions.csv_fields import column_names, header_status
from tallyhouse.operators.listings import attach_urls, dataset_urls
from tallyhouse.plans.loading import RAW, RETAIL_DATASETS
from tallyhouse.schemas import RETAIL_SCHEMAS
from tallyhouse.session import (
    map_concurrently,
    create_literal_df,
    attach_observation,
    new_temp_path,
)
from tallyhouse.sources.csv_lines import CsvDataset, read_lines, pin_file_splits
from tallyhouse.sources.csv_scan import profile_lines
from tallyhouse.sources.landing import (
    is_valid_record,
    is_record,
    parse_lines,
    parse_records,
)
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.sources.workspace import Workspace, keep, workspace

log = logging.getLogger(__name__)

CHECK_RESULTS = "quality.check_results"
# The data source under which the quality service lists the raw datasets.
LANDING_SOURCE = "landing"

# Spark error conditions caused by bad input rather than a cluster failure.
_INPUT_ERRORS = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


class LoadError(ValueError):
    """A dataset is unreadable or has an invalid header or record, so no datasets were loaded."""


@dataclass
class ParsedDatasets:
    """Datasets parsed from CSV into Parquet ``folders`` that are not yet attached to a table.

    Unreadable datasets are omitted from ``frames``. Every dataset that can't be loaded has an error
    message in ``problems``.
    """

    schemas: Mapping[str, StructType]
    frames: dict[str, DataFrame] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    problems: dict[str, str] = field(default_factory=dict)


def parse_datasets(
    input_folder: str,
    warehouse: Warehouse,
    datasets: Sequence[CsvDataset] = RETAIL_DATASETS,
    validate_headers: bool = True,
) -> ParsedDatasets:
    """Parse each dataset into Parquet exactly once, mapping columns by position.

    Checks then read only the columns they need, and loading writes no further data. Relative paths
    are resolved against ``input_folder``. A dataset with malformed quoting is treated as
    unreadable. With ``validate_headers``, a dataset whose header doesn't match its schema can't be
    loaded, and its DataFrame contains the columns that could be matched by name.
    """
    parsed = ParsedDatasets({dataset.name: dataset.schema for dataset in datasets})

    def parse(dataset: CsvDataset) -> None:
        if not re.match(r"/|[\w+.-]+:/", dataset.path):
            dataset = replace(dataset, path=f"{input_folder}/{dataset.path}")
        folder = warehouse.new_folder(f"{RAW}.{dataset.name}")
        try:
            with workspace(warehouse.spark) as scratch:
                _parse_dataset(scratch, dataset, folder, validate_headers, parsed)
        except (PySparkException, Py4JJavaError) as error:
            condition = next(
                (code for code in _INPUT_ERRORS if code in str(error)), None
            )
            if condition is None:
                raise
            parsed.problems[dataset.name] = f"unreadable ({condition})"

    with pin_file_splits(warehouse.spark):
        map_concurrently(warehouse.spark, parse, datasets)
    for name, problem in parsed.problems.items():
        log.warning("dataset %s can't be loaded: %s", name, problem)
    return parsed


def _parse_dataset(
    scratch: Workspace,
    dataset: CsvDataset,
    folder: str,
    validate_headers: bool,
    parsed: ParsedDatasets,
) -> None:
    name, schema = dataset.name, dataset.schema
    lines = read_lines(scratch, dataset, in_place=True)
    status = header_status(column_names(col("line")), lit(schema.names))
    header_error = when(
        col("line_no") == 1, when(status != "ok", struct(status, "line"))
    )
    record_error = concat_ws(" in ", "reason", "column_name")
    records, observation = attach_observation(
        parse_records(lines, name, schema, dataset.dialect),
        header=F.min(header_error),
        broken=F.min(when(col("reason") == "broken_quoting", col("line_no"))),
        bad=count("reason"),
        example=F.min(when(isnotnull("reason"), struct("line_no", record_error))),
    )
    records.filter(is_record()).select("record.*").write.parquet(folder)
    metrics = observation.get
    if metrics.get("broken"):
        parsed.problems[name] = (
            f"unreadable (broken quoting in line {metrics['broken']})"
        )
    elif metrics.get("header") and validate_headers:
        parsed.problems[name] = "{} header {!r}".format(*metrics["header"])
        scan = profile_lines(scratch, scratch.store(lines))
        present_columns = scan.column_types()
        types = {
            column.name: column.dataType
            for column in schema
            if column.name.lower() in present_columns
        }
        parsed.frames |= {name: keep(scan.table(types))} if types else {}
    else:
        parsed.folders[name] = folder
        parsed.frames[name] = scratch.spark.read.schema(schema).parquet(folder)
        if metrics.get("bad"):
            line_no, record_error = metrics["example"]
            parsed.problems[name] = (
                f"{metrics['bad']} bad records, such as {record_error} in line {line_no}"
            )


def load_all(txn: Transaction, parsed: ParsedDatasets) -> None:
    """Create any missing raw tables and append every dataset, or raise ``LoadError``."""
    if parsed.problems:
        raise LoadError(
            "; ".join(
                f"{name}: {problem}"
                for name, problem in sorted(parsed.problems.items())
            )
        )
    txn.create_tables(parsed.schemas, RAW)
    for name, folder in parsed.folders.items():
        txn.attach(f"{RAW}.{name}", [folder])


def scan_raw_datasets(
    txn: Transaction,
    datasets: Datasets,
    checked_at: datetime,
    checks: Sequence[Check] = RAW_CHECKS,
    dataset_pages: DataFrame | None = None,
    save_failed_rows: bool = True,
) -> None:
    """Run the checks, append their results to ``CHECK_RESULTS`` and save failed rows as CSV.

    Each result links to its dataset's last entry in ``dataset_pages``. Failures are non-blocking.
    """
    cleaned = {name: normalise_missing(df) for name, df in datasets.items()}
    for table in map(failed_rows_table, checks):
        if table in txn.tables:
            txn.keep_only(table, [])

    def evaluate_checks() -> DataFrame:
        results = run_checks(txn.spark, cleaned, checks)
        sink = partial(write_failed_rows, txn)
        route_failed_rows(
            cleaned, checks, results, checked_at, sink, enabled=save_failed_rows
        )
        return results

    def resolve_dataset_links() -> DataFrame | None:
        if dataset_pages is None:
            return None
        names = sorted({check.dataset for check in checks})
        checked_datasets = create_literal_df(txn.spark, zip(names), "dataset string")
        links = attach_urls(
            checked_datasets, dataset_urls(dataset_pages, [LANDING_SOURCE], names)
        )
        return create_literal_df(txn.spark, links.collect(), links.schema)

    results, links = map_concurrently(
        txn.spark, lambda step: step(), [evaluate_checks, resolve_dataset_links]
    )
    results = (
        results
        if links is None
        else results.join(links, "dataset").select(*RESULT_COLUMNS, "dataset_link")
    )
    store_results(txn, results, checked_at, failed_rows_paths(txn, checks))


def record_failures(
    txn: Transaction, check: Check, datasets: Datasets, checked_at: datetime
) -> None:
    """Save a check's failed rows and store their count as its value, in a single pass."""
    failed_rows, observation = attach_observation(
        check.failed_rows(datasets), value=count("*")
    )
    write_failed_rows(txn, check, tag_failed_rows(failed_rows, check, checked_at))
    saved_paths = failed_rows_paths(txn, [check])
    value = lit(observation.get.get("value", 0) if saved_paths else None).cast("double")
    result = apply_thresholds(
        check_catalog(txn.spark, [check]).withColumn("value", value)
    )
    store_results(txn, result.select(*RESULT_COLUMNS), checked_at, saved_paths)


def store_results(
    txn: Transaction,
    results: DataFrame,
    checked_at: datetime,
    saved_paths: Mapping[str, str] | None = None,
) -> None:
    """Append check results to ``CHECK_RESULTS``. The ``dataset_link`` column is optional.

    ``saved_paths`` maps check ID to ``failed_rows_path`` for checks whose failed rows were saved.
    """
    null_string = lit(None).cast("string")
    path_exprs = [
        when(col("check_id") == check_id, path)
        for check_id, path in (saved_paths or {}).items()
    ]
    extra_columns = {
        "checked_at": timestamp_ntz_literal(checked_at),
        "failed_rows_path": coalesce(*path_exprs, null_string),
    }
    if "dataset_link" not in results.columns:
        extra_columns["dataset_link"] = null_string
    # There is only one row per declared check, so a single output file is enough.
    txn.append(CHECK_RESULTS, results.withColumns(extra_columns).coalesce(1))


def scan_deliveries(
    lines: DataFrame, checks: Sequence[Check] = DELIVERY_CHECKS
) -> DataFrame:
    """Evaluate the checks on each delivery's valid records separately, in a single query plan.

    If a dataset has no lines in a delivery, checks that depend on it report ``error`` for that day.
    """
    spark = lines.sparkSession
    schemas = {name: RETAIL_SCHEMAS[name] for check in checks for name in check.needs}
    records = (
        parse_lines(lines, schemas)
        .filter(is_valid_record())
        .drop("line", "reason", "column_name")
    )
    folder = new_temp_path(spark)
    normalise_missing(records).write.partitionBy("dataset").parquet(folder)

    stored_records = spark.read.schema(records.schema).parquet(folder)
    datasets = {
        name: stored_records.filter(col("dataset") == name).select(
            "delivered_on", *schema.names
        )
        for name, schema in schemas.items()
    }
    required_dataset = when(col("dataset").isin(list(schemas)), col("dataset"))
    deliveries = (
        lines.select("delivered_on", "dataset")
        .distinct()
        .groupBy("delivered_on")
        .agg(collect_set(required_dataset).alias("readable"))
    )
    return run_checks_per_group(deliveries, datasets, checks)
