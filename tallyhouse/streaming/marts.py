"""Incremental updates to marts and metrics from streams.

Totals are stored in tables rather than streaming state, so late-arriving data is never dropped.
Each call aggregates the new rows by key and merges the result into the files containing those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tallyhouse.operators import marts
from tallyhouse.operators.keyed import filter_by_keys, union_all
from tallyhouse.plans.merging import merge
from tallyhouse.session import cut_lineage
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.journal import PendingFiles, consume_stream

DAILY_METRICS = {
    "row_count": "true",
    "missing_order_ids": "order_id IS NULL",
    "missing_customer_ids": "customer_id IS NULL",
    "shipped_early": "shipped_date < required_date",
    "shipped_late": "shipped_date > required_date",
}


def update_product_popularity(
    items_df: DataFrame, products_df: DataFrame, warehouse: Warehouse, table: str
) -> None:
    """Merge newly streamed items into the product mart."""

    def apply_pending(pending: PendingFiles) -> None:
        updates_df = marts.product_popularity(pending.rows(), products_df)
        pending.changes.create_table(table, updates_df.schema)
        merge(
            pending.changes, table, updates_df, ["product_id"], marts.add_product_sales
        )

    consume_stream(
        items_df.select("product_id", "quantity", "list_price"),
        warehouse,
        table,
        apply_pending,
    )


def update_daily_order_metrics(
    orders_df: DataFrame, warehouse: Warehouse, table: str
) -> None:
    """Update the ``DAILY_METRICS`` for each order date with newly streamed orders."""

    def sum_metrics(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        by_date = existing_df.unionByName(updates_df).groupBy("order_date")
        return by_date.agg(*[F.sum(name).alias(name) for name in DAILY_METRICS])

    def apply_pending(pending: PendingFiles) -> None:
        count_exprs = [count_if(name).alias(name) for name in DAILY_METRICS]
        updates_df = pending.rows().groupBy("order_date").agg(*count_exprs)
        pending.changes.create_table(table, updates_df.schema)
        merge(pending.changes, table, updates_df, ["order_date"], sum_metrics)

    flags = [expr(condition).alias(name) for name, condition in DAILY_METRICS.items()]
    consume_stream(
        orders_df.select("order_date", *flags), warehouse, table, apply_pending
    )


def update_sales_summary(
    orders_df: DataFrame, items_df: DataFrame, warehouse: Warehouse, table: str
) -> None:
    """Incrementally update the store mart, whether orders or their items arrive first.

    A ledger table stores each order's aggregated rows and revenue, buffering items that arrive
    before their order. Only affected orders are recomputed: their previous contribution is
    subtracted from the store totals and their current contribution is added. Ledger files are
    sorted by order ID so that reads can skip data for unaffected orders.
    """
    ledger_table = f"{table}_ledger"
    totals_table = f"{table}_totals"
    order_events_df = orders_df.select(*marts.ORDER, lit(1).alias("copies"))
    item_events_df = items_df.select(
        "order_id", marts.line_revenue().alias("revenue")
    ).dropna()

    def apply_pending(pending: PendingFiles) -> None:
        txn = pending.changes
        aggregated_df = _aggregate_order_events(pending.rows()).sortWithinPartitions(
            "order_id"
        )
        txn.create_table(ledger_table, aggregated_df.schema)
        existing_df = txn.read(ledger_table)
        was_empty = not txn.paths(ledger_table)
        txn.append(ledger_table, aggregated_df)
        new_df = txn.read(ledger_table, txn.paths(ledger_table)[-1:])
        if not was_empty:
            existing_df = cut_lineage(filter_by_keys(existing_df, new_df, "order_id"))

        additions_df = _aggregate_store_totals(existing_df.unionByName(new_df))
        retractions_df = _aggregate_store_totals(existing_df).withColumns(
            {name: -col(name) for name in marts.STORE_TOTAL_COLUMNS}
        )
        txn.create_table(totals_table, additions_df.schema)
        updated_totals_df = (
            union_all([txn.read(totals_table), additions_df, retractions_df])
            .groupBy("store_id")
            .agg(*[F.sum(name).alias(name) for name in marts.STORE_TOTAL_COLUMNS])
        )
        txn.replace(totals_table, updated_totals_df)
        txn.replace(table, marts.summarise_stores(txn.read(totals_table)))

    consume_stream(
        union_all([order_events_df, item_events_df]), warehouse, table, apply_pending
    )


def _aggregate_order_events(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*marts.ORDER).agg(
        F.sum("copies").alias("copies"), marts.money_sum("revenue").alias("revenue")
    )


def _aggregate_store_totals(ledger_df: DataFrame) -> DataFrame:
    """Compute per-store totals. ``ledger_df`` must hold every entry of the orders it covers."""
    order_events_df = ledger_df.dropna(subset="copies")
    item_events_df = ledger_df.dropna(subset="revenue")
    order_counts_df = order_events_df.groupBy(*marts.ORDER).agg(
        F.sum("copies").alias("copies")
    )
    revenue_df = item_events_df.groupBy("order_id").agg(
        marts.money_sum("revenue").alias("revenue")
    )
    return marts.store_totals(
        marts.orders_with_items(
            marts.order_distinct_counts(order_counts_df), revenue_df
        )
    )
