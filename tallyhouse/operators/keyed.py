"""Joins and per-key aggregations that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    max_by,
    shiftright,
    struct,
    zeroifnull,
)

from tallyhouse.functions.columns import any_of, named

_MAX_KEY_RANGES = 64


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` aggregated to few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions of ``df`` across tasks. Splitting requires both sides to come directly from a
    shuffle, which an aggregate on the join key does not. Joining on ``greatest(key, key)`` forces
    a separate shuffle of the lookup table, so the skew join optimisation can still apply.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    rekeyed = lookup_df.withColumns(
        {alias: greatest(key, key) for key, alias in key_aliases.items()}
    )
    condition = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(rekeyed.drop(*key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` appears in ``keys_df``, using null-safe equality.

    The requested keys are covered by a few narrow range predicates that are pushed down to the
    scan. For Parquet files sorted by the key, only the pages in those ranges are read.
    """
    key_col = col(key)
    min_key, max_key = keys_df.agg(
        zeroifnull(F.min(key)), zeroifnull(F.max(key))
    ).first()
    bucket = shiftright(key_col, ((max_key - min_key) // _MAX_KEY_RANGES).bit_length())
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    range_filter = any_of(
        key_col.isNull() if low is None else key_col.between(low, high)
        for _, low, high in ranges
    )
    return lookup(
        df.filter(range_filter),
        keys_df.select(key).distinct(),
        key,
        "left_semi",
        null_safe=True,
    )


def key_counts(
    df: DataFrame, column: str, count_column: str = "occurrences"
) -> DataFrame:
    """Count the rows for each non-null value of ``column``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Unlike a window, this reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*df.columns)


def distinct_for_join(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, partitioning and sorting them so a join on ``key`` needs no extra shuffle.

    All rows for a key go to one task, so use ``DataFrame.distinct`` for hot keys instead.
    """
    value_columns = [named(column) for column in df.columns if column != key]
    row_number = F.row_number().over(
        Window.partitionBy(key, *value_columns).orderBy(key)
    )
    return (
        df.repartition(key)
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
