"""Evaluate a suite of checks as a single query plan that returns one row per check."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnan,
    lit,
    size,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallyhouse.checks.check import Check, check_catalog
from tallyhouse.checks.metrics import COMPARISONS, AggregateMetric, Datasets
from tallyhouse.functions.columns import named
from tallyhouse.functions.text import null_if_missing
from tallyhouse.operators.keyed import lookup, union_all
from tallyhouse.session import map_concurrently, cut_lineage, create_literal_df

log = logging.getLogger(__name__)

RESULT_COLUMNS = [
    *("check_id", "dataset", "check_name", "metric", "column_name", "value", "outcome"),
    *("stage", "dimensions", "domain", "weight"),
]
# SQLSTATE classes that indicate an expression or data error rather than a cluster failure.
_DATA_ERROR = re.compile(r"SQLSTATE: (21|22|P0)")

Evaluate = Callable[[DataFrame], DataFrame]


@contextmanager
def surviving_data_errors(what: str) -> Iterator[None]:
    """Log and suppress row-level data errors, such as division by zero."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = _DATA_ERROR.search(message := str(error))
        if not match:
            raise
        log.warning("%s raised: %s", what, message[: match.start()].rpartition("\n")[2])


def normalise_missing(df: DataFrame) -> DataFrame:
    """Replace NaN and missing-value placeholder strings with null."""
    cleaned = {}
    for column in df.schema:
        if isinstance(column.dataType, StringType):
            cleaned[column.name] = null_if_missing(named(column.name))
        elif isinstance(column.dataType, (FloatType, DoubleType)):
            cleaned[column.name] = when(~isnan(named(column.name)), named(column.name))
    return df.withColumns(cleaned)


def apply_thresholds(measurements: DataFrame) -> DataFrame:
    """Add the ``outcome`` of ``value <operator> threshold``: pass, fail, or error if null."""
    value = col("value")
    limit = col("threshold")
    operator = col("operator")
    meets_threshold = coalesce(
        *[
            when(operator == op, compare(value, limit))
            for op, compare in COMPARISONS.items()
        ]
    )
    outcome = (
        when(meets_threshold, "pass").when(~meets_threshold, "fail").otherwise("error")
    )
    return measurements.withColumn("outcome", outcome)


def run_checks(
    spark: SparkSession, datasets: Datasets, checks: Sequence[Check]
) -> DataFrame:
    """Evaluate the checks eagerly and return one row of ``RESULT_COLUMNS`` per check.

    A check with a missing dataset, parent or column, or one that raises a data error, gets the
    outcome ``error`` without affecting the other checks.
    """

    def materialize(df: DataFrame) -> DataFrame:
        # Safe to collect: there is at most one row per check.
        return create_literal_df(spark, df.collect(), df.schema)

    catalog = check_catalog(spark, checks)
    return _build_results(
        catalog, lit(True), _values(datasets, checks, [], materialize), []
    )


def run_checks_per_group(
    groups: DataFrame, datasets: Datasets, checks: Sequence[Check]
) -> DataFrame:
    """Evaluate the checks for each group, such as each delivery, in a single run.

    ``groups`` contains the grouping columns, which must also exist in the datasets, and
    ``readable``, each group's available dataset names. SQL checks must return the grouping columns.
    """
    group_cols = [column for column in groups.columns if column != "readable"]
    check_ids = explode(lit([check.id for check in checks])).alias("check_id")
    # The catalog has only one row per check, so it is small enough to broadcast.
    catalog = broadcast(check_catalog(groups.sparkSession, checks))
    is_readable = size(array_except("needs", "readable")) == 0
    expected = groups.select("*", check_ids).join(catalog, "check_id")
    return _build_results(
        expected,
        is_readable,
        _values(datasets, checks, group_cols, cut_lineage),
        group_cols,
    )


def dataset_metrics(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute aggregate checks in a single scan of ``df``, returning ``check_id`` and ``value``."""
    agg_exprs = [
        check.metric.aggregate().cast("double").alias(check.id) for check in checks
    ]
    return (
        df.groupBy(*group_cols)
        .agg(*agg_exprs)
        .unpivot(list(group_cols), None, "check_id", "value")
    )


def scan_summary(
    results: DataFrame, group_cols: Sequence[str] = (), status_col: str = "outcome"
) -> DataFrame:
    """Count checks by outcome and flag whether all passed, ignoring rows with a null check ID."""
    total = count("check_id")
    passed, warned, failed = (
        count_if(col("check_id").isNotNull() & (col(status_col) == outcome))
        for outcome in ("pass", "warn", "fail")
    )
    return results.groupBy(*group_cols).agg(
        total.alias("checks"),
        passed.alias("passed"),
        warned.alias("warned"),
        failed.alias("failed"),
        (total - passed - warned - failed).alias("other"),
        (passed == total).alias("all_passed"),
    )


def _build_results(
    expected: DataFrame,
    is_readable: Column,
    values: list[tuple[DataFrame, list[str]]],
    group_cols: list[str],
) -> DataFrame:
    if values:
        measurements = union_all(df for df, _ in values)
        joined = lookup(
            expected, measurements, [*group_cols, "check_id"], null_safe=True
        )
    else:
        joined = expected.withColumn("value", lit(None).cast("double"))
    has_value = is_readable & col("check_id").isin(
        [check_id for _, ids in values for check_id in ids]
    )
    results = joined.withColumn(
        "value", when(has_value, coalesce("value", "value_without_rows"))
    )
    return apply_thresholds(results).select(*group_cols, *RESULT_COLUMNS)


def _values(
    datasets: Datasets,
    checks: Sequence[Check],
    group_cols: list[str],
    materialize: Evaluate,
) -> list[tuple[DataFrame, list[str]]]:
    """Return metric values with their check IDs. On a data error, retry each check individually."""
    plans, planned_ids = plan_checks(datasets, checks, group_cols)
    if not plans:
        return []
    with surviving_data_errors(f"check {' or '.join(planned_ids)}"):
        return [(materialize(union_all(plans)), planned_ids)]
    retry_suites = [
        [check] for check in checks if check.id in planned_ids and len(planned_ids) > 1
    ]
    retry_results = map_concurrently(
        plans[0].sparkSession,
        lambda suite: _values(datasets, suite, group_cols, materialize),
        retry_suites,
    )
    return [value for values in retry_results for value in values]


def plan_checks(
    datasets: Datasets, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> tuple[list[DataFrame], list[str]]:
    """Return lazy plans that compute metric values, and the IDs of the checks they cover."""
    plans, planned_ids = [], []
    aggregate_checks = defaultdict(list)
    for check in checks:
        if not all(name in datasets for name in check.needs):
            log.info("check %s lacks one of its datasets %s", check.id, check.needs)
            continue
        df = datasets[check.dataset]
        try:
            if isinstance(check.metric, AggregateMetric):
                # Analyse each aggregate separately so an invalid check can't break the shared scan.
                df.agg(check.metric.aggregate().cast("double"))
                aggregate_checks[check.dataset].append(check)
            else:
                value = col("value").cast("double")
                plan = check.metric.measure(df, datasets, group_cols)
                plans.append(
                    plan.select(*group_cols, lit(check.id).alias("check_id"), value)
                )
        except AnalysisException as error:
            log.warning("check %s can't be evaluated: %s", check.id, error.getMessage())
        else:
            planned_ids.append(check.id)
    plans += [
        dataset_metrics(datasets[name], suite, group_cols)
        for name, suite in aggregate_checks.items()
    ]
    return plans, planned_ids
