"""Data quality metrics and the logic that identifies their failed rows."""

from __future__ import annotations

import operator
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, try_divide

from tallyhouse.functions.columns import age_in_seconds
from tallyhouse.functions.text import is_invalid
from tallyhouse.operators import rows as row_sets
from tallyhouse.operators.keyed import lookup
from tallyhouse.sources.tables import query_datasets

Datasets = Mapping[str, DataFrame]

COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
    "<=": operator.le,
    "<": operator.lt,
}


@dataclass(frozen=True)
class Threshold:
    """The pass condition of a check: ``value <operator> limit``."""

    operator: str = "="
    limit: float = 0

    def __post_init__(self) -> None:
        if self.operator not in COMPARISONS:
            raise ValueError(
                f"operator must be one of {list(COMPARISONS)}, not {self.operator!r}"
            )

    def __str__(self) -> str:
        return f"{self.operator} {self.limit}"

    def holds(self, value: Column) -> Column:
        return COMPARISONS[self.operator](value, self.limit)


class Metric(ABC):
    """A numeric measurement of a dataset, which may also reference other datasets."""

    kind: ClassVar[str]
    value_without_rows: ClassVar[float | None] = 0.0
    # Whether to save a sample of the failed rows rather than all of them.
    sampled: ClassVar[bool] = True
    # How columns are typed when reading a schemaless file.
    reads: ClassVar[Literal["text", "numbers", "inferred types"]] = "text"

    def __str__(self) -> str:
        return f"{self.kind}({', '.join(map(str, vars(self).values()))})"

    @property
    def column_name(self) -> str | None:
        return getattr(self, "column", None)

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of all columns the metric reads, possibly with non-column identifiers."""
        return (self.column_name,) if self.column_name else ()

    @property
    def other_datasets(self) -> tuple[str, ...]:
        """Additional datasets required to compute the metric."""
        return ()

    def within(self, group_cols: Sequence[str]) -> Metric:
        """Return a metric whose ``failed_rows`` are computed independently for each group."""
        return self

    def offends(self, threshold: Threshold) -> Column | None:
        """Return a row-level predicate selecting ``failed_rows``, or None if there isn't one."""
        return None

    @abstractmethod
    def failed_rows(
        self, df: DataFrame, datasets: Datasets, threshold: Threshold
    ) -> DataFrame | None:
        """Return the failed rows, or None if a failure can't be attributed to specific rows."""


class AggregateMetric(Metric):
    """A metric defined by one aggregate expression. All such metrics on a dataset share a scan."""

    @abstractmethod
    def aggregate(self) -> Column: ...

    def failed_rows(self, df, datasets, threshold):
        predicate = self.offends(threshold)
        return None if predicate is None else df.filter(predicate)


class PredicateMetric(AggregateMetric):
    """The number of rows matching a predicate."""

    @abstractmethod
    def fails(self) -> Column: ...

    def aggregate(self):
        return count_if(self.fails())

    def offends(self, threshold):
        return self.fails()


class QueryMetric(Metric):
    """A metric that requires its own group-by or join."""

    @abstractmethod
    def measure(
        self, df: DataFrame, datasets: Datasets, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``group_cols`` and ``value``. Groups whose value is 0 may be omitted."""


@dataclass(frozen=True)
class RowCount(AggregateMetric):
    """The number of rows."""

    kind = "row_count"

    def aggregate(self):
        return F.count("*")


@dataclass(frozen=True)
class MissingCount(PredicateMetric):
    """The number of nulls in a column."""

    column: str
    kind = "missing_count"

    def fails(self):
        return col(self.column).isNull()


@dataclass(frozen=True)
class InvalidCount(PredicateMetric):
    """The number of non-missing values that don't match a format (``email`` or ``phone``)."""

    column: str
    format_name: str
    kind = "invalid_count"

    def fails(self):
        return is_invalid(col(self.column), self.format_name)


@dataclass(frozen=True)
class FailedRows(PredicateMetric):
    """The number of rows matching a SQL condition."""

    condition: str
    kind = "failed_rows"
    sampled = False
    reads = "inferred types"

    @property
    def columns(self):
        return _extract_identifiers(self.condition)

    def fails(self):
        return expr(self.condition)


@dataclass(frozen=True)
class MinValue(AggregateMetric):
    """The minimum non-null value of a column."""

    column: str
    kind = "min"
    value_without_rows = None
    reads = "numbers"

    def aggregate(self):
        return F.min(self.column)

    def offends(self, threshold):
        return ~threshold.holds(col(self.column))


@dataclass(frozen=True)
class Freshness(AggregateMetric):
    """The age in seconds of a column's latest date or timestamp, relative to ``as_of``."""

    column: str
    as_of: datetime
    kind = "freshness"
    value_without_rows = None

    def aggregate(self):
        return age_in_seconds(F.max(self.column), self.as_of)


@dataclass(frozen=True)
class DuplicateCount(QueryMetric):
    """The number of duplicated non-null values or composite keys: A, A, A counts as one."""

    column: str | tuple[str, ...]
    kind = "duplicate_count"

    @property
    def columns(self):
        return (self.column,) if isinstance(self.column, str) else self.column

    @property
    def column_name(self):
        return ", ".join(self.columns)

    def within(self, group_cols):
        return DuplicateCount((*group_cols, *self.columns))

    def measure(self, df, datasets, group_cols):
        return (
            self._repeated(df, group_cols)
            .groupBy(*group_cols)
            .agg(F.count("*").alias("value"))
        )

    def failed_rows(self, df, datasets, threshold):
        return lookup(df, self._repeated(df, ()), self.columns, "left_semi")

    def _repeated(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        grouped = df.dropna(subset=list(self.columns)).groupBy(
            *group_cols, *self.columns
        )
        return (
            grouped.agg(F.count("*").alias("_rows"))
            .filter(col("_rows") > 1)
            .drop("_rows")
        )


@dataclass(frozen=True)
class OrphanCount(QueryMetric):
    """The number of rows whose non-null foreign key matches no ``key`` in ``parent``."""

    column: str
    parent: str
    key: str
    kind = "orphan_count"

    @property
    def other_datasets(self):
        return (self.parent,)

    def measure(self, df, datasets, group_cols):
        counts = df.groupBy(*group_cols, col(self.column).alias("_value")).count()
        parent_keys = (
            datasets[self.parent]
            .select(*group_cols, col(self.key).alias("_value"))
            .distinct()
        )
        orphans = counts.join(parent_keys, [*group_cols, "_value"], "left_anti").dropna(
            subset="_value"
        )
        return orphans.groupBy(*group_cols).agg(F.sum("count").alias("value"))

    def failed_rows(self, df, datasets, threshold):
        return row_sets.orphan_rows(df, self.column, datasets[self.parent], self.key)


@dataclass(frozen=True)
class FailedRowsQuery(QueryMetric):
    """The number of rows returned by a SQL query over the named datasets."""

    sql: str
    kind = "failed_rows"
    sampled = False
    reads = "inferred types"

    @property
    def columns(self):
        return _extract_identifiers(self.sql)

    def measure(self, df, datasets, group_cols):
        return (
            query_datasets(self.sql, datasets)
            .groupBy(*group_cols)
            .agg(F.count("*").alias("value"))
        )

    def failed_rows(self, df, datasets, threshold):
        return query_datasets(self.sql, datasets)


def as_row_ratio(metric: AggregateMetric | QueryMetric) -> Metric:
    """Divide a count metric by the row count, so its threshold stays valid as the dataset grows."""
    return (
        _AggregateRatio(metric)
        if isinstance(metric, AggregateMetric)
        else _QueryRatio(metric)
    )


@dataclass(frozen=True)
class _RatioMetric(Metric):
    count: AggregateMetric | QueryMetric

    kind = property(lambda self: f"{self.count.kind.removesuffix('_count')}_share")
    sampled = property(lambda self: self.count.sampled)
    reads = property(lambda self: self.count.reads)
    columns = property(lambda self: self.count.columns)
    column_name = property(lambda self: self.count.column_name)
    other_datasets = property(lambda self: self.count.other_datasets)

    def within(self, group_cols):
        return self.count.within(group_cols)

    def offends(self, threshold):
        return self.count.offends(threshold)

    def failed_rows(self, df, datasets, threshold):
        return self.count.failed_rows(df, datasets, threshold)


class _AggregateRatio(_RatioMetric, AggregateMetric):
    def aggregate(self):
        return try_divide(self.count.aggregate(), F.count("*"))


class _QueryRatio(_RatioMetric, QueryMetric):
    def measure(self, df, datasets, group_cols):
        row_counts = df.groupBy(*group_cols).agg(F.count("*").alias("rows"))
        combined = row_counts.unionByName(
            self.count.measure(df, datasets, group_cols), allowMissingColumns=True
        )
        return combined.groupBy(*group_cols).agg(
            try_divide(F.sum("value"), F.sum("rows")).alias("value")
        )


def _extract_identifiers(sql: str) -> tuple[str, ...]:
    return tuple(
        quoted or unquoted for quoted, unquoted in re.findall(r"`([^`]+)`|(\w+)", sql)
    )
