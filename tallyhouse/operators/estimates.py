"""Approximate aggregates using mergeable sketches, which shuffle fixed-size summaries, not rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import named
from tallyhouse.operators.keyed import lookup, union_all
from tallyhouse.operators.marts import order_revenue
from tallyhouse.session import cut_lineage

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TRACKED_KEYS = 10_000
# Minimum row-share threshold for hot keys. Bounds the sketch size and the number of keys returned.
MIN_HEAVY_KEY_SHARE = 0.0001


def approx_store_customers(orders: DataFrame) -> DataFrame:
    """Count order rows and estimate distinct customers, per store and overall.

    The overall estimate merges the per-store sketches.
    """
    per_store = orders.groupBy("store_id").agg(
        count("*").alias("order_rows"),
        _build_hll_sketch(col("customer_id")).alias("sketch"),
    )
    overall = per_store.agg(
        coalesce(F.sum("order_rows"), lit(0)).alias("order_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = union_all(
        df.select(lit(scope).alias("scope"), "*")
        for scope, df in (("store", per_store), ("all", overall))
    )
    return combined.withColumn("approx_customers", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each store's priced order count and approximate ``QUANTILES`` of its order totals."""
    order_stores = orders.select("order_id", "store_id").distinct()
    totals = cut_lineage(
        order_stores.join(order_revenue(items).dropna(), "order_id").drop("order_id")
    )
    quantiles = percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = totals.groupBy("store_id").agg(
        count("*").alias("order_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
    # The sketch stores doubles, which lose cents on large amounts. Recover the nearest exact total.
    revenue_double = col("revenue").cast("double")
    nearest_totals = [
        min_by("revenue", struct(F.abs(revenue_double - col(name)), "revenue")).alias(
            name
        )
        for name in QUANTILES
    ]
    joined = lookup(totals, estimates, "store_id", null_safe=True)
    return joined.groupBy("store_id", "order_count").agg(*nearest_totals)


def approx_column_cardinality(table: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(named(name)).alias("present_count"),
            hll_sketch_estimate(_build_hll_sketch(named(name))).alias(
                "approx_distinct"
            ),
        )
        for name in table.columns
    ]
    column_stats = table.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    return column_stats.withColumn(
        "approx_distinct", least("approx_distinct", "present_count")
    )


def approx_heavy_keys(
    table: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one pass.

    The sketch's error is well below ``min_share / 4``, so a cutoff of ``0.75 * min_share`` returns
    every such value and none with a share below ``min_share / 2``.
    """
    cutoff = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_tracked = max(TRACKED_KEYS, 10 * k)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("rows"),
            call_function("approx_top_k", col(name), lit(k), lit(max_tracked)).alias(
                "top"
            ),
        )
        for name in columns
    ]
    return (
        table.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("column_name", "rows", inline("top"))
        .filter(col("item").isNotNull() & (col("count") >= cutoff * col("rows")))
        .select(
            "column_name", col("item").alias("value"), col("count").alias("approx_rows")
        )
    )


def hot_keys(table: DataFrame, column: str) -> list:
    """Eagerly collect the values that would fill about a quarter of a shuffle partition or more."""
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(0.25 / num_partitions, MIN_HEAVY_KEY_SHARE)
    return [
        row.value for row in approx_heavy_keys(table, [column], min_share).collect()
    ]


def _build_hll_sketch(column: Column) -> Column:
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise skips.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)
