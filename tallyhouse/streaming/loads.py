"""Incremental validation and loading. Each call processes rows added since the previous call."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, explode, isnull, when

from tallyhouse.checks.check import Check
from tallyhouse.checks.scan import run_checks_per_group
from tallyhouse.checks.suites import RECORD_CHECKS
from tallyhouse.functions.columns import any_of
from tallyhouse.operators.rows import flag_orphans
from tallyhouse.plans.loading import QUARANTINE, RAW
from tallyhouse.schemas import RETAIL_SCHEMAS
from tallyhouse.session import attach_observation
from tallyhouse.sources.landing import REJECTED_RECORDS, is_record, parse_lines
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.journal import PendingFiles, consume_stream

BATCH_LOG = "quality.batch_log"
BATCH_RESULTS = "quality.batch_results"


def incremental_load(
    lines_df: DataFrame, warehouse: Warehouse, checks: Sequence[Check] = RECORD_CHECKS
) -> None:
    """Append valid records to their raw tables and quarantine invalid ones.

    Checks run separately on each micro-batch's valid records and never block the load.
    ``BATCH_RESULTS`` gets one row per batch and check, for datasets in that batch. ``BATCH_LOG``
    counts each batch's loaded, rejected and flagged records (those violating a row-level check).
    """
    is_valid = col("reason").isNull()
    parsed_df = parse_lines(lines_df.filter(is_record())).withColumn(
        "line", when(~is_valid, col("line"))
    )
    route = when(is_valid, col("dataset")).otherwise("rejected")

    def apply_pending(pending: PendingFiles) -> None:
        for name, schema in RETAIL_SCHEMAS.items():
            pending.append(name, f"{RAW}.{name}", schema)
        pending.append("rejected", QUARANTINE, REJECTED_RECORDS)
        is_flagged = any_of(
            when(col("route") == check.dataset, is_violation)
            for check in _check_batches(pending, checks)
            if (is_violation := check.metric.offends(check.threshold)) is not None
        )
        counts_df = (
            pending.labelled_rows()
            .groupBy("batch", "delivered_on", "dataset")
            .agg(
                count_if(is_valid).alias("loaded_rows"),
                count_if(~is_valid).alias("rejected_rows"),
                count_if(is_flagged).alias("flagged_rows"),
            )
        )
        pending.changes.append(BATCH_LOG, counts_df)

    consume_stream(parsed_df, warehouse, "load", apply_pending, route)


def _check_batches(pending: PendingFiles, checks: Sequence[Check]) -> list[Check]:
    """Write check results for each pending batch and return the checks that could be evaluated."""
    pending_df = pending.labelled_rows()
    datasets = {
        name: pending_df.filter(col("route") == name).select("batch", *schema.names)
        for name, schema in RETAIL_SCHEMAS.items()
    }
    batches_df = pending.batches().withColumnRenamed("routes", "readable")
    batch_datasets_df = batches_df.select("batch", explode("readable").alias("dataset"))
    results_df, observation = attach_observation(
        run_checks_per_group(batches_df, datasets, checks).join(
            batch_datasets_df, ["batch", "dataset"]
        ),
        evaluated=collect_set(when(col("outcome") != "error", col("check_id"))),
    )
    pending.changes.append(BATCH_RESULTS, results_df)
    return [
        check for check in checks if check.id in observation.get.get("evaluated", ())
    ]


def validate_and_route_items(
    items_df: DataFrame,
    products_df: DataFrame,
    warehouse: Warehouse,
    accepted_table: str,
    failed_table: str,
) -> None:
    """Append items to ``accepted_table`` or, with their first failed check, ``failed_table``."""
    has_null_key = isnull("order_item_id") | isnull("order_id") | isnull("product_id")
    failure_reason = (
        when(has_null_key, "missing_key")
        .when(col("_unknown"), "unknown_product")
        .when(col("quantity") < 0, "negative_quantity")
    )
    checked_df = flag_orphans(
        items_df, "product_id", products_df, "product_id", "_unknown"
    ).select(*items_df.columns, failure_reason.alias("failed_check"))
    route = when(isnull("failed_check"), "accepted").otherwise("failed")

    def apply_pending(pending: PendingFiles) -> None:
        pending.append("accepted", accepted_table, items_df.schema)
        pending.append("failed", failed_table, checked_df.schema)

    consume_stream(checked_df, warehouse, accepted_table, apply_pending, route)


def load_distinct(stream_df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Deduplicate the stream into ``table``, regardless of how late duplicates arrive.

    This rules out a watermark, so the state holds every distinct row, distributed across executors.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    # Streaming dropDuplicates shuffles every duplicate, so deduplicate locally first to limit skew.
    deduplicated_df = stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates()
    consume_stream(
        deduplicated_df,
        warehouse,
        table,
        lambda pending: pending.append("all", table, stream_df.schema),
    )
