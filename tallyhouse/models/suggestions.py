"""Suggest data quality checks by profiling the data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if
from pyspark.sql.types import NumericType, StringType

from tallyhouse.checks.check import Check
from tallyhouse.checks.metrics import (
    Datasets,
    DuplicateCount,
    FailedRows,
    InvalidCount,
    MissingCount,
    OrphanCount,
    RowCount,
    Threshold,
    as_row_ratio,
)
from tallyhouse.functions.columns import quoted
from tallyhouse.functions.text import FORMATS
from tallyhouse.operators.audits import reference_audit
from tallyhouse.operators.profiling import column_profile
from tallyhouse.schemas import ForeignKey
from tallyhouse.session import map_concurrently, create_literal_df

# Minimum share of values that must satisfy a rule for it to be suggested.
MIN_SUPPORT = 0.9
# Violations may grow by this many standard deviations before the suggested check fails.
HEADROOM_FACTOR = 3


@dataclass(frozen=True)
class CheckCandidate:
    """A candidate check, with the number of ``violations`` found and ``values`` evaluated."""

    check: Check
    column: str | None
    violations: int
    values: int

    @property
    def support(self) -> float:
        return 1 - self.violations / self.values if self.values else 0.0


def suggest_checks(
    tables: Datasets, keys: Mapping[str, Sequence[str]]
) -> list[CheckCandidate]:
    """Return runnable, currently passing checks for the rules that meet ``MIN_SUPPORT``.

    A rule with no violations gets a threshold of 0. A rule with some violations gets a threshold
    slightly above its current violation rate, so it fails when quality degrades but not when the
    table grows. Spark evaluates every rule on the full tables, and only a few aggregates per
    column are collected to the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    generators = [
        _suggest_completeness_and_uniqueness_checks(tables),
        _suggest_foreign_key_checks(tables, keys),
        *[
            _suggest_composite_key_check(name, table, keys.get(name, ()))
            for name, table in tables.items()
        ],
        *[
            _suggest_format_and_sign_checks(name, table)
            for name, table in tables.items()
        ],
    ]
    candidates = [
        c for batch in map_concurrently(spark, list, generators) for c in batch
    ]
    row_counts = {
        c.check.dataset: c.values for c in candidates if c.check.metric == RowCount()
    }
    supported = [c for c in candidates if c.support >= MIN_SUPPORT]
    suggestions = [_with_headroom(c, row_counts[c.check.dataset]) for c in supported]
    return sorted(suggestions, key=lambda c: (c.check.dataset, c.check.name))


def describe_suggestions(
    spark: SparkSession,
    suggestions: Sequence[CheckCandidate],
    declared_checks: Sequence[Check],
) -> DataFrame:
    """Return one row per suggestion, flagging metrics already covered by ``declared_checks``."""
    declared_metrics = {(check.dataset, check.metric) for check in declared_checks}
    rows = [
        (
            s.check.dataset,
            s.check.name,
            s.check.metric.kind,
            s.column,
            s.check.threshold.operator,
            float(s.check.threshold.limit),
            s.violations,
            s.support,
            (s.check.dataset, getattr(s.check.metric, "count", s.check.metric))
            in declared_metrics,
        )
        for s in suggestions
    ]
    return create_literal_df(
        spark,
        rows,
        "dataset string, check_name string, metric string, column_name string, operator string, "
        "threshold double, violations bigint, support double, already_declared boolean",
    )


def _suggest_completeness_and_uniqueness_checks(
    tables: Datasets,
) -> Iterator[CheckCandidate]:
    for row in column_profile(tables).collect():
        dataset, column = row.dataset, row.column_name
        if column == tables[dataset].columns[0]:
            row_count_check = Check(dataset, RowCount(), Threshold(">", 0), "has rows")
            yield CheckCandidate(row_count_check, None, 0, row.row_count)
        completeness_check = Check(
            dataset, MissingCount(column), name=f"{column} is present"
        )
        yield CheckCandidate(
            completeness_check, column, row.missing_count, row.row_count
        )
        # Low-cardinality columns, such as a status, are not candidates for a uniqueness check.
        if row.distinct_count >= MIN_SUPPORT * (row.row_count - row.missing_count):
            uniqueness_check = Check(
                dataset, DuplicateCount(column), name=f"{column} is unique"
            )
            yield CheckCandidate(
                uniqueness_check, column, row.duplicate_count, row.distinct_count
            )


def _suggest_composite_key_check(
    dataset: str, table: DataFrame, key: Sequence[str]
) -> Iterator[CheckCandidate]:
    if len(key) > 1:
        metric = DuplicateCount(tuple(key))
        key_counts = table.dropna(subset=list(key)).groupBy(*key).count()
        stats = key_counts.agg(count_if(col("count") > 1), count("*")).first()
        uniqueness_check = Check(
            dataset, metric, name=f"{metric.column_name} is unique"
        )
        yield CheckCandidate(uniqueness_check, metric.column_name, *stats)


def _suggest_foreign_key_checks(
    tables: Datasets, keys: Mapping[str, Sequence[str]]
) -> Iterator[CheckCandidate]:
    """Infer foreign keys by testing columns against single-column primary keys of the same name.

    Non-key id columns, such as ``manager_id``, are tested against all single-column keys. Small
    ids match any large table by chance, so prefer a self-reference, then the smallest matching
    parent table.
    """
    parent_keys = {
        name: keys[name][0] for name in tables if len(keys.get(name, ())) == 1
    }
    foreign_keys = [
        ForeignKey(dataset, field.name, parent, key)
        for dataset, table in tables.items()
        for field in table.schema
        for parent, key in parent_keys.items()
        if (parent, key) != (dataset, field.name)
        and field.dataType == tables[parent].schema[key].dataType
        and (key == field.name or _is_non_key_id_column(field.name, keys))
    ]
    matches_by_column = {}
    for row in reference_audit(tables, foreign_keys).collect() if foreign_keys else []:
        metric = OrphanCount(row.column_name, row.parent, parent_keys[row.parent])
        check = Check(
            row.dataset, metric, name=f"{row.column_name} exists in {row.parent}"
        )
        candidate = CheckCandidate(
            check, row.column_name, row.orphan_rows, row.orphan_rows + row.matched_rows
        )
        if candidate.support >= MIN_SUPPORT:
            matches_by_column.setdefault((row.dataset, row.column_name), {})[
                row.parent
            ] = candidate
    for (dataset, _), matches in matches_by_column.items():
        if dataset in matches or len(matches) == 1:
            yield matches.get(dataset) or next(iter(matches.values()))
        else:
            yield matches[
                min(matches, key=lambda parent: (tables[parent].count(), parent))
            ]


def _is_non_key_id_column(column: str, keys: Mapping[str, Sequence[str]]) -> bool:
    return column.endswith("_id") and not any(column in key for key in keys.values())


def _suggest_format_and_sign_checks(
    dataset: str, table: DataFrame
) -> Iterator[CheckCandidate]:
    rules = []
    for field in table.schema:
        name = field.name
        if isinstance(field.dataType, StringType):
            rules += [
                (name, InvalidCount(name, fmt), f"is a valid {fmt}") for fmt in FORMATS
            ]
        elif isinstance(field.dataType, NumericType) and not name.endswith("_id"):
            rules.append((name, FailedRows(f"{quoted(name)} < 0"), "is not negative"))
    if not rules:
        return
    stats = table.agg(
        *[array(metric.aggregate(), count(name)) for name, metric, _ in rules]
    )
    for (name, metric, description), counts in zip(rules, stats.first()):
        yield CheckCandidate(
            Check(dataset, metric, name=f"{name} {description}"), name, *counts
        )


def _with_headroom(candidate: CheckCandidate, row_count: int) -> CheckCandidate:
    if not candidate.violations:
        return candidate
    limit = (
        candidate.violations + HEADROOM_FACTOR * math.sqrt(candidate.violations)
    ) / row_count
    ratio_check = replace(
        candidate.check,
        metric=as_row_ratio(candidate.check.metric),
        threshold=Threshold("<=", limit),
    )
    return replace(candidate, check=ratio_check)
