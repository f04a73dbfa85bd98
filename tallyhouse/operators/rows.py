"""Select the rows that fail or pass each type of check. Duplicate rows are always preserved."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from tallyhouse.functions.columns import named
from tallyhouse.functions.text import is_invalid
from tallyhouse.operators.keyed import key_counts, lookup


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(col(column).isNull())


def present_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is not null."""
    return df.filter(col(column).isNotNull())


def invalid_rows(df: DataFrame, column: str, format_name: str) -> DataFrame:
    """Return rows whose non-null value doesn't match the named format."""
    return df.filter(is_invalid(col(column), format_name))


def duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows whose non-null value is duplicated, with its count in ``occurrences``."""
    return lookup(df, key_counts(df, column).filter("occurrences > 1"), column, "inner")


def unique_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows whose non-null value occurs once, by anti-joining only the duplicated values."""
    duplicate_keys = key_counts(df, column).filter("occurrences > 1")
    return lookup(present_rows(df, column), duplicate_keys, column, "left_anti")


def orphan_rows(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent."""
    return lookup(
        present_rows(child, foreign_key),
        _distinct_keys(parent, parent_key, foreign_key),
        foreign_key,
        "left_anti",
    )


def matched_rows(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows with a match in the parent. Duplicate parent keys cause no fan-out."""
    return lookup(
        child, _distinct_keys(parent, parent_key, foreign_key), foreign_key, "left_semi"
    )


def flag_orphans(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str,
    flag_column: str,
) -> DataFrame:
    """Return all child rows, with a boolean ``flag_column`` that marks the ``orphan_rows``."""
    joined = lookup(
        child,
        _distinct_keys(parent, parent_key, foreign_key).withColumn(
            flag_column, lit(False)
        ),
        foreign_key,
    )
    return joined.withColumn(
        flag_column, coalesce(flag_column, col(foreign_key).isNotNull())
    )


def failed_rows_condition(
    df: DataFrame, conditions: Mapping[str, Column | str]
) -> DataFrame:
    """Return each row once per condition it matches, with the condition name in ``failed_check``."""
    predicates = {
        name: expr(cond) if isinstance(cond, str) else cond
        for name, cond in conditions.items()
    }
    failed_checks = array(
        *[when(predicate, name) for name, predicate in predicates.items()]
    )
    failed_df = df.filter(reduce(or_, predicates.values()))
    return present_rows(
        failed_df.withColumn("failed_check", explode(failed_checks)), "failed_check"
    )


def sample_failed_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the first ``sample_size`` rows, sorted by all columns to be deterministic."""
    return df.orderBy(*[named(name).asc_nulls_last() for name in df.columns]).limit(
        sample_size
    )


def _distinct_keys(parent: DataFrame, parent_key: str, alias: str) -> DataFrame:
    return parent.select(col(parent_key).alias(alias)).distinct()
