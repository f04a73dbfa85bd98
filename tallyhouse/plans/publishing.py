"""Materialize marts, validate them in staging and promote them to production."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit

from tallyhouse.checks.scan import run_checks
from tallyhouse.checks.suites import mart_checks
from tallyhouse.functions.columns import timestamp_ntz_literal
from tallyhouse.operators.marts import product_popularity, sales_summary
from tallyhouse.plans.ingestion import store_results
from tallyhouse.plans.loading import RAW
from tallyhouse.session import (
    map_concurrently,
    cut_lineage_with_metrics,
    run_concurrently,
)
from tallyhouse.sources.warehouse import Snapshot, Transaction, Warehouse

STAGING, PRODUCTION = "staging", "production"
MART_VERDICTS = "quality.mart_verdicts"

_PREFIXES = {STAGING: "t_", PRODUCTION: "prod_"}


class MartCheckError(RuntimeError):
    """Raised when the staged marts have not passed their data quality checks."""


@dataclass(frozen=True)
class Mart:
    """A query over raw tables that is materialized in both staging and production."""

    name: str
    key: str
    query: Callable[..., DataFrame]
    sources: tuple[str, ...]

    @property
    def source_tables(self) -> list[str]:
        return [f"{RAW}.{name}" for name in self.sources]

    def name_in(self, layer: str) -> str:
        return _PREFIXES[layer] + self.name

    def table(self, layer: str) -> str:
        return f"{layer}.{self.name_in(layer)}"


SALES_SUMMARY = Mart(
    "sales_summary", "store_id", sales_summary, ("store_orders", "order_items")
)
PRODUCT_POPULARITY = Mart(
    "product_popularity", "product_id", product_popularity, ("order_items", "products")
)
MARTS = (SALES_SUMMARY, PRODUCT_POPULARITY)


def materialize(txn: Transaction, layer: str, marts: Sequence[Mart] = MARTS) -> None:
    """Rebuild the marts from the raw tables, replacing their tables in ``layer``."""

    def build_mart(mart: Mart) -> None:
        txn.replace(mart.table(layer), mart.query(*map(txn.read, mart.source_tables)))
        txn.steps.add(_built_marker(txn, mart, layer))

    map_concurrently(txn.spark, build_mart, marts)


def evaluate_marts(
    txn: Transaction, checked_at: datetime, marts: Sequence[Mart] = MARTS
) -> bool:
    """Check the staged marts, record results per check and mart, and return whether all passed."""
    staged_tables = {
        mart.name_in(STAGING): txn.read(mart.table(STAGING)) for mart in marts
    }
    checks = [
        check
        for mart in marts
        for check in mart_checks(mart.name_in(STAGING), mart.key)
    ]
    all_passed = bool_and(col("outcome") == "pass")
    results, metrics = cut_lineage_with_metrics(
        run_checks(txn.spark, staged_tables, checks), passed=all_passed
    )
    mart_results = results.groupBy(col("dataset").alias("mart")).agg(
        all_passed.alias("mart_passed"),
        lit(metrics["passed"]).alias("run_passed"),
        timestamp_ntz_literal(checked_at).alias("checked_at"),
    )
    run_concurrently(
        txn.spark,
        lambda: store_results(txn, results, checked_at),
        lambda: txn.append(MART_VERDICTS, mart_results),
    )
    if metrics["passed"]:
        txn.steps.update(_passed_marker(txn, mart) for mart in marts)
    return metrics["passed"]


def check_marts(
    warehouse: Warehouse,
    checked_at: datetime,
    marts: Sequence[Mart] = MARTS,
    strict: bool = False,
) -> bool:
    """Run ``evaluate_marts`` and commit, then raise ``MartCheckError`` on failure if ``strict``."""
    with warehouse.transaction() as txn:
        passed = evaluate_marts(txn, checked_at, marts)
    if strict and not passed:
        raise MartCheckError(
            f"a staged mart failed its checks at {checked_at}; see {MART_VERDICTS}"
        )
    return passed


def get_recorded_verdict(warehouse: Warehouse, checked_at: datetime) -> bool:
    """Return whether all marts passed the checks recorded at ``checked_at``."""
    mart_results = warehouse.read(MART_VERDICTS).filter(
        col("checked_at") == timestamp_ntz_literal(checked_at)
    )
    return bool(mart_results.agg(bool_and("run_passed")).first()[0])


def get_staging_verdict(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> bool:
    """Return whether the staged marts passed and were built from the current raw tables.

    A production run rebuilds from the raw tables, so loading more data invalidates an earlier pass.
    """
    snapshot = warehouse.snapshot()
    return all(
        mart.table(STAGING) in snapshot.tables
        and snapshot.steps
        >= {_built_marker(snapshot, mart, STAGING), _passed_marker(snapshot, mart)}
        for mart in marts
    )


def promote(
    warehouse: Warehouse, checked_at: datetime, marts: Sequence[Mart] = MARTS
) -> bool:
    """Publish the staged marts if all pass their checks, and return whether they passed.

    The exact files that were validated are promoted in a single commit. The commit fails if
    anything was staged concurrently, and an interruption before it leaves production unchanged.
    """
    with warehouse.transaction() as txn:
        passed = evaluate_marts(txn, checked_at, marts)
        if passed:
            for mart in marts:
                txn.copy_table(mart.table(STAGING), mart.table(PRODUCTION))
    return passed


def _built_marker(snapshot: Snapshot, mart: Mart, layer: str) -> str:
    return f"built/{snapshot.fingerprint(mart.table(layer), *mart.source_tables)}"


def _passed_marker(snapshot: Snapshot, mart: Mart) -> str:
    return f"passed/{snapshot.fingerprint(mart.table(STAGING))}"
