"""Compute global ranks and running totals without a single-partition sort."""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from tallyhouse.session import cut_lineage, create_literal_df


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_column: str
) -> DataFrame:
    """Add a 1-based ``rank``, and the ``running_total`` and ``grand_total`` of ``amount_column``.

    Rows are range-partitioned, ranked and summed within each partition, then offset by the totals
    of the preceding partitions. ``order_by`` must define a total ordering, and ``amount_column``
    must not contain nulls.
    """
    # Range bounds are sampled, so fix the partitioning for both consumers below.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialised = cut_lineage(partitioned)
    offsets = _compute_range_offsets(
        materialised.groupBy("_range").agg(
            count("*"), F.sum(amount_column).alias("total")
        )
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialised.join(broadcast(offsets), "_range").select(
        *df.columns,
        (col("_rows_before") + count("*").over(window)).alias("rank"),
        (col("_total_before") + F.sum(amount_column).over(window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def _compute_range_offsets(range_stats: DataFrame) -> DataFrame:
    """Return the row count and total before each range. Collects one row per shuffle partition."""
    offsets, running_count, running_total = [], 0, 0
    with decimal.localcontext(prec=decimal.MAX_PREC):
        for range_id, row_count, total in sorted(range_stats.collect()):
            offsets.append((range_id, running_count, running_total))
            running_count, running_total = (
                running_count + row_count,
                running_total + total,
            )
    total_type = range_stats.schema["total"].dataType.simpleString()
    schema = f"_range int, _rows_before bigint, _total_before {total_type}, grand_total {total_type}"
    return create_literal_df(
        range_stats.sparkSession,
        [(*offset, running_total) for offset in offsets],
        schema,
    )
