"""Find the files or pages that a job has not processed yet, including late arrivals.

A *unit* is one file or page. Processed units are recorded in a ledger table, which is committed in
the same transaction as the job's output, so each unit is processed exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, translate

from tallyhouse.session import attach_observation
from tallyhouse.sources.warehouse import (
    ConcurrentCommitError,
    Snapshot,
    Transaction,
    Warehouse,
)


def period_label(period: Column) -> Column:
    """Format a date or timestamp as a path-safe string that preserves its sort order."""
    return translate(period.cast("string"), " :", "T_")


class Backlog:
    """The ``units`` not recorded in any of the ``ledgers``, grouped by period.

    ``period`` names a date or timestamp column. ``units`` must have a numeric ID as its first
    column and may contain duplicates. ``keys`` identifies a unit and defaults to all columns. No
    other historical data is read. ``periods`` holds the ``label`` of each period with pending
    units, oldest first.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ledgers: Sequence[str],
        units: DataFrame,
        period: str,
        keys: list[str] | None = None,
    ):
        self._warehouse = warehouse
        self._ledgers = ledgers
        self._schema = units.schema
        snapshot = warehouse.snapshot()
        self._taken = self._fingerprint(snapshot)
        pending = units.distinct()
        id_column = units.columns[0]
        for ledger in ledgers:
            if ledger in snapshot.tables:
                pending = pending.join(
                    snapshot.read(ledger), keys or units.columns, "left_anti"
                )
        pending, id_bounds = attach_observation(
            pending, least=F.min(id_column), greatest=F.max(id_column)
        )

        self.label = period_label(col(period))
        self._folders = warehouse.write_parts(ledgers[0], pending, self.label)
        self.periods = sorted(self._folders)
        # Typed bounds allow predicate pushdown, so the scan skips old partitions and row groups.
        self.in_reach: Column = lit(False)
        if self.periods:
            period_type = units.schema[period].dataType
            is_pending_period = col(period).isin(
                [
                    lit(label.replace("_", ":")).cast(period_type)
                    for label in self.periods
                ]
            )
            self.in_reach = is_pending_period & col(id_column).between(
                id_bounds.get["least"], id_bounds.get["greatest"]
            )

    def units(self) -> DataFrame:
        """Return one row per pending unit."""
        return self._warehouse.spark.read.schema(self._schema).parquet(
            *self._folders.values()
        )

    def rows_of(self, source: DataFrame) -> DataFrame:
        """Return the rows of ``source`` that belong to pending units."""
        pending_rows = source.filter(self.in_reach).join(
            self.units(), self._schema.names, "left_semi"
        )
        return pending_rows.select(*source.columns)

    @contextmanager
    def taking(
        self, periods: Sequence[str], ledger: str | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction that also marks the units in ``periods`` as processed.

        The units are recorded in ``ledger``, which defaults to the first ledger.
        """
        ledger = ledger or self._ledgers[0]
        with self._warehouse.transaction() as txn:
            if self._fingerprint(txn) != self._taken:
                raise ConcurrentCommitError(f"another job has added to {ledger}")
            txn.create_table(ledger, self._schema)
            txn.attach(ledger, [self._folders[period] for period in periods])
            yield txn
        self._taken = self._fingerprint(txn)

    def _fingerprint(self, snapshot: Snapshot) -> str:
        return snapshot.fingerprint(
            *[name for name in self._ledgers if name in snapshot.tables]
        )
