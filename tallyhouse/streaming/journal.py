"""Exactly-once writes from a stream to warehouse tables.

The streaming query writes each micro-batch to a journal through Spark's file sink, which commits
each batch exactly once regardless of retries. Pending batches are then applied and marked as
applied in a single transaction, so one stream can feed several tables and keep them consistent.
Rerunning the job recovers from a failure at any point.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit, unix_millis
from pyspark.sql.types import StructType

from tallyhouse.schemas import ID, TEXT, table_schema
from tallyhouse.session import default_settings, create_literal_df
from tallyhouse.sources.files import data_files
from tallyhouse.sources.warehouse import Transaction, Warehouse

_STREAM_SETTINGS = {
    # Unbounded state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # One concurrent writer per route avoids sorting each batch before the journal write.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}
_OPENED = "opened"
_JOURNAL_FILE_PATTERN = re.compile(
    r".*/batch=(?P<batch>\d+)/route=(?P<route>\w+)/[^/]+"
)


@dataclass(frozen=True)
class PendingFiles:
    """Journal files not yet applied by a transaction, grouped by route."""

    changes: Transaction
    schema: StructType
    journal: str
    routes: dict[str, list[str]]

    def rows(self) -> DataFrame:
        """Return all pending rows."""
        return self.labelled_rows().drop("batch", "route")

    def labelled_rows(self) -> DataFrame:
        """Return all pending rows with ``route`` and ``batch`` (micro-batch timestamp in ms)."""
        files = [path for paths in self.routes.values() for path in paths]
        schema = StructType([*self.schema, *table_schema(batch=ID, route=TEXT)])
        return self.changes.spark.read.load(
            files, "parquet", schema, basePath=self.journal
        )

    def batches(self) -> DataFrame:
        """Return one row per pending ``batch``, listing the ``routes`` it contains."""
        routes_by_batch = defaultdict(set)
        for route, paths in self.routes.items():
            for path in paths:
                routes_by_batch[
                    int(_JOURNAL_FILE_PATTERN.fullmatch(path)["batch"])
                ].add(route)
        rows = [(batch, sorted(routes)) for batch, routes in routes_by_batch.items()]
        return create_literal_df(
            self.changes.spark, rows, "batch bigint, routes array<string>"
        )

    def append(self, route: str, table: str, schema: StructType) -> None:
        """Attach a route's pending files to a table without copying, creating it if needed."""
        self.changes.create_table(table, schema)
        self.changes.attach(table, self.routes.get(route, []))


def consume_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_pending: Callable[[PendingFiles], None],
    route: Column | None = None,
) -> None:
    """Consume all available rows of ``stream_df`` and commit the changes from ``apply_pending``.

    ``name`` identifies the checkpoint. ``route`` labels each row (default ``all``) so that
    ``PendingFiles.append`` can send it to its target table. Nothing is committed if there are no
    new rows, except on the first call, which lets ``apply_pending`` create its tables.
    """
    job = f"stream/{name}"
    stream_dir = warehouse.folder(f"streams.{name}")
    applied_batches = set(warehouse.done_under(job))
    pending_batches = {_OPENED} - applied_batches
    files_by_route = {}
    for path in _write_journal(stream_df, stream_dir, route):
        partition = _JOURNAL_FILE_PATTERN.fullmatch(path)
        if partition["batch"] not in applied_batches:
            pending_batches.add(partition["batch"])
            files_by_route.setdefault(partition["route"], []).append(path)
    if pending_batches:
        with warehouse.transaction(
            *[f"{job}/{batch}" for batch in pending_batches]
        ) as txn:
            apply_pending(
                PendingFiles(
                    txn, stream_df.schema, f"{stream_dir}/journal", files_by_route
                )
            )


def _write_journal(
    stream_df: DataFrame, stream_dir: str, route: Column | None
) -> list[str]:
    """Write all available rows to the journal and return its committed files."""
    spark = stream_df.sparkSession
    # Spark logs a batch's timestamp before running it, so the batch ID is stable across retries.
    labelled_df = stream_df.withColumns(
        {
            "batch": unix_millis(current_timestamp()),
            "route": lit("all") if route is None else route,
        }
    )
    with default_settings(spark, _STREAM_SETTINGS):
        query = (
            labelled_df.writeStream.partitionBy("batch", "route")
            .option("checkpointLocation", f"{stream_dir}/progress")
            .trigger(availableNow=True)
            .start(f"{stream_dir}/journal", format="parquet")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return data_files(
        spark.read.schema(labelled_df.schema).parquet(f"{stream_dir}/journal")
    )
