"""Maintain the current state of every check from a stream of result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, posexplode_outer, struct, when

from tallyhouse.checks.history import CHECK_KEY_COLUMNS, first_dataset_name
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.listings import field
from tallyhouse.plans.merging import merge, quarantine_table_name
from tallyhouse.schemas import SAVED_PAGES
from tallyhouse.sources.pages import FETCH_ORDER, parse_pages, with_fields
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.journal import PendingFiles, consume_stream

_DETAIL_COLUMNS = ["check_name", "check_status", "dataset_name", *FETCH_ORDER]


def update_current_checks(
    pages_df: DataFrame, warehouse: Warehouse, table: str
) -> None:
    """Upsert one row per check and quarantine unusable pages.

    Each row stores its record's position in fetch order, so a late-arriving older page can only
    update ``first_seen``.
    """
    is_unusable = col("content").isNull()
    parsed_df = parse_pages(pages_df).withColumns(
        {"unusable": is_unusable, "body": when(is_unusable, col("body"))}
    )
    exploded_df = parsed_df.select(
        *SAVED_PAGES.names,
        "unusable",
        posexplode_outer("content").alias("position", "record"),
    )
    records_df = with_fields(
        exploded_df, "id", "name", "evaluationStatus", "datasets"
    ).select(
        *SAVED_PAGES.names,
        "unusable",
        "position",
        field("id").alias("check_id"),
        field("name").alias("check_name"),
        field("evaluationStatus").alias("check_status"),
        first_dataset_name().alias("dataset_name"),
    )
    route = when(col("unusable"), "unusable").otherwise("records")

    def upsert_batch(pending: PendingFiles) -> None:
        pending.append("unusable", quarantine_table_name(table), SAVED_PAGES)
        seen_at = col("exported_at")
        checks_df = pending.rows().dropna(subset="check_id")
        updates_df = _get_latest_checks(
            checks_df.withColumns({"first_seen": seen_at, "last_seen": seen_at})
        )
        pending.changes.create_table(table, updates_df.schema)
        merge(pending.changes, table, updates_df, CHECK_KEY_COLUMNS, _get_latest_checks)

    consume_stream(records_df, warehouse, table, upsert_batch, route)


def _get_latest_checks(*sightings: DataFrame) -> DataFrame:
    return (
        union_all(sightings)
        .groupBy(*CHECK_KEY_COLUMNS)
        .agg(
            max_by(struct(*_DETAIL_COLUMNS), struct(*FETCH_ORDER)).alias("last"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*CHECK_KEY_COLUMNS, "last.*", "first_seen", "last_seen")
    )
