"""Merge deliveries into warehouse tables by key.

Each job tracks the files it has processed, and each row tracks its source record. The resulting
tables are therefore the same regardless of file arrival order or the number of runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.columns import any_of
from tallyhouse.operators.keyed import latest_per_key, lookup, union_all
from tallyhouse.operators.marts import (
    add_product_sales,
    items_with_products,
    product_sales,
)
from tallyhouse.plans.backlog import Backlog
from tallyhouse.schemas import LANDING_LINES, PRIMARY_KEYS, RETAIL_SCHEMAS
from tallyhouse.session import attach_observation, run_concurrently
from tallyhouse.sources.files import data_files, uri_to_path
from tallyhouse.sources.landing import (
    ARRIVAL_ORDER,
    FILE_COLUMNS,
    bad_records,
    is_valid_record,
    parse_dataset,
)
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.sources.workspace import workspace

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

STOCK_KEY = PRIMARY_KEYS["stocks"]
CUSTOMER_DETAIL_COLUMNS = RETAIL_SCHEMAS["customers"].names[1:]


def merge(
    txn: Transaction,
    table: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    merge_fn: MergeFunction,
) -> None:
    """Rewrite files containing any updated key with ``merge_fn(existing rows, updates_df)``.

    Only key columns are read from the other files, so the cost scales with the size of the change.
    """
    target_df = txn.read(table)
    if not txn.paths(table):
        txn.append(table, merge_fn(target_df, updates_df))
        return
    with workspace(txn.spark) as scratch:
        updates_df = scratch.store(updates_df)
        keys_with_paths = target_df.select(*keys, "_metadata.file_path")
        matched_df = lookup(
            keys_with_paths,
            updates_df.select(*keys).distinct(),
            keys,
            "left_semi",
            null_safe=True,
        )
        touched_files = {
            uri_to_path(row.file_path)
            for row in matched_df.select("file_path").distinct().collect()
        }
        txn.keep_only(table, _list_paths_excluding(txn, table, touched_files))
        txn.append(table, merge_fn(txn.read(table, sorted(touched_files)), updates_df))


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each non-null key, keeping its ``ARRIVAL_ORDER`` columns."""
    return latest_per_key(df.dropna(subset=list(keys)), keys, ARRIVAL_ORDER)


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert updates, replacing all target rows with a matching key. Expects one update per key."""
    unmatched_df = lookup(target_df, updates_df.select(*keys), keys, "left_anti")
    return unmatched_df.unionByName(updates_df.select(*target_df.columns))


def init_table(
    warehouse: Warehouse,
    table: str,
    initial_df: DataFrame,
    lineage_columns: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Create a merge target table from ``initial_df`` if it does not exist.

    The ``lineage_columns`` from the landing schema are added and set to null for the initial rows.
    """
    if not warehouse.exists(table):
        null_columns = {
            name: lit(None).cast(LANDING_LINES[name].dataType)
            for name in lineage_columns
        }
        with warehouse.transaction() as txn:
            txn.replace(table, initial_df.withColumns(null_columns))


def upsert_records(
    lines: DataFrame, dataset: str, warehouse: Warehouse, table: str
) -> None:
    """Upsert the latest delivered record for each key into a table created by ``init_table``."""
    keys = PRIMARY_KEYS[dataset]

    def merge_rows(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # A late-arriving file must not overwrite newer data.
        delivered_df = target_df.filter(isnotnull("delivered_on")).unionByName(
            updates_df
        )
        initial_df = target_df.filter(isnull("delivered_on"))
        unmatched_df = lookup(initial_df, updates_df.select(*keys), keys, "left_anti")
        return unmatched_df.unionByName(
            latest_per_key(delivered_df, keys, ARRIVAL_ORDER)
        )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge(txn, table, get_latest_records(batch_df, keys), keys, merge_rows)

    _apply_deliveries(lines, dataset, keys, warehouse, table, apply_batch)


def get_initial_stocks(stocks: DataFrame) -> DataFrame:
    """Return the maximum quantity per store and product as the baseline for ``upsert_stocks``."""
    return (
        stocks.dropna(subset=STOCK_KEY)
        .groupBy(*STOCK_KEY)
        .agg(
            F.max("quantity").alias("quantity"),
            F.max("quantity").alias("opening_quantity"),
            lit("unchanged").alias("change"),
        )
    )


def upsert_stocks(lines: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Upsert the latest quantity per store and product, with its ``change`` from opening stock."""

    def merge_rows(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Order by a struct so an initial row's null date sorts first instead of being ignored.
        latest_quantity = max_by("quantity", struct(*ARRIVAL_ORDER))
        opening_quantity = F.max("opening_quantity")
        change_type = (
            when(count_if(col("change") != "inserted") == 0, "inserted")
            .when(latest_quantity.eqNullSafe(opening_quantity), "unchanged")
            .otherwise("updated")
        )
        return (
            union_all([target_df, updates_df])
            .groupBy(*STOCK_KEY)
            .agg(
                latest_quantity.alias("quantity"),
                opening_quantity.alias("opening_quantity"),
                change_type.alias("change"),
                *[
                    F.max(struct(*ARRIVAL_ORDER))[name].alias(name)
                    for name in ARRIVAL_ORDER
                ],
            )
        )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge(
            txn, table, get_latest_records(batch_df, STOCK_KEY), STOCK_KEY, merge_rows
        )

    _apply_deliveries(lines, "stocks", STOCK_KEY, warehouse, table, apply_batch)


def extend_customer_history(lines: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Update the SCD Type 2 customer history: each change adds a version and closes the prior one.

    An unchanged record creates no version, but a late-arriving file can turn it into a change.
    Each day's latest records are therefore kept in ``<table>_records``, and versions are recomputed
    from the earliest new delivery onward. For in-order deliveries, this covers only new records.
    """
    keys = ["customer_id"]
    ledger_table = f"{table}_records"
    daily_keys = [*keys, "delivered_on"]

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df, observation = attach_observation(
            get_latest_records(batch_df, daily_keys), since=F.min("delivered_on")
        )
        txn.append(ledger_table, new_df)
        start_date = lit(observation.get.get("since")).cast("date")
        recent_df = txn.read(ledger_table).filter(col("delivered_on") >= start_date)
        updates_df = get_latest_records(recent_df, daily_keys).select(
            *keys,
            *CUSTOMER_DETAIL_COLUMNS,
            col("delivered_on").alias("valid_from"),
            lit(None).cast("date").alias("valid_to"),
        )

        def merge_rows(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            # A customer has at most one row per delivery here.
            customer_window = Window.partitionBy(*keys).orderBy("valid_from")
            details = struct(*CUSTOMER_DETAIL_COLUMNS)
            return (
                union_all(
                    [target_df.filter(col("valid_from") < start_date), updates_df]
                )
                .withColumn(
                    "_same", details.eqNullSafe(lag(details).over(customer_window))
                )
                .filter(~col("_same"))
                .withColumn("valid_to", lead("valid_from").over(customer_window))
                .drop("_same")
            )

        txn.create_table(table, updates_df.schema)
        merge(txn, table, updates_df, keys, merge_rows)

    _apply_deliveries(lines, "customers", keys, warehouse, table, apply_batch)


def init_product_mart(warehouse: Warehouse, table: str, mart_df: DataFrame) -> None:
    """Call ``init_table`` for a mart, whose aggregated rows track only the latest delivery date."""
    init_table(warehouse, table, mart_df, ["delivered_on"])


def refresh_product_popularity(
    lines: DataFrame, products: DataFrame, warehouse: Warehouse, table: str
) -> None:
    """Incrementally add order items from new files to a mart created by ``init_product_mart``."""
    latest_date = F.max("delivered_on").alias("delivered_on")

    def apply_batch(txn: Transaction, items: DataFrame) -> None:
        updates_df = items_with_products(product_sales(items, latest_date), products)
        merge(
            txn,
            table,
            updates_df,
            ["product_id"],
            lambda *dfs: add_product_sales(*dfs, latest_date),
        )

    _apply_deliveries(lines, "order_items", [], warehouse, table, apply_batch)


def quarantine_table_name(table: str) -> str:
    """Return the quarantine table name for bad or null-key records from merges into ``table``."""
    return f"quarantine.{table}"


def _apply_deliveries(
    lines: DataFrame,
    dataset: str,
    keys: Sequence[str],
    warehouse: Warehouse,
    table: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Apply valid records from new files and quarantine the rest in a single commit."""
    files = lines.filter(col("dataset") == dataset).select(*FILE_COLUMNS)
    backlog = Backlog(warehouse, [f"ledgers.{table}"], files, "delivered_on")
    if not backlog.periods and warehouse.exists(table):
        return

    has_null_key = is_valid_record() & any_of(map(isnull, keys))
    reason = when(has_null_key, "missing_key").otherwise(col("reason"))
    with workspace(warehouse.spark) as scratch, backlog.taking(backlog.periods) as txn:
        parsed_df = scratch.store(
            parse_dataset(backlog.rows_of(lines), dataset).withColumn("reason", reason)
        )
        valid_df = parsed_df.filter(is_valid_record()).select(
            *ARRIVAL_ORDER, *RETAIL_SCHEMAS[dataset].names
        )
        run_concurrently(
            warehouse.spark,
            lambda: apply_batch(txn, valid_df),
            lambda: txn.append(quarantine_table_name(table), bad_records(parsed_df)),
        )


def _list_paths_excluding(
    txn: Transaction, table: str, excluded_files: set[str]
) -> list[str]:
    """List the table's paths without ``excluded_files``, expanding only the affected folders."""
    prefixes = {
        file[:end]
        for file in excluded_files
        for end, char in enumerate(f"{file}/")
        if char == "/"
    }
    paths = txn.paths(table)
    listed_files = set(
        data_files(txn.read(table, [path for path in paths if path in prefixes]))
    )
    if not excluded_files <= listed_files:
        raise RuntimeError(
            f"{table} has rows in files that it doesn't list: {excluded_files - listed_files}"
        )
    return [path for path in paths if path not in prefixes] + sorted(
        listed_files - excluded_files
    )
