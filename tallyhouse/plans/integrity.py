"""Enforce primary and foreign key constraints by quarantining the rows that violate them."""

from __future__ import annotations

import graphlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.columns import any_of, named
from tallyhouse.operators.keyed import lookup, union_all
from tallyhouse.schemas import ForeignKey
from tallyhouse.session import map_concurrently, attach_observation
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workspace import Workspace, workspace

REASON = "quarantine_reason"
REASONS = ("null_key", "duplicate", "orphan", "dependent")

_COPIES_PER_ROW = 4096


class _ReferenceTargets(NamedTuple):
    """A foreign key column and its parent keys (``target``), each with a ``rejected`` flag."""

    column: str
    targets: DataFrame
    to_own_table: bool


class _ClassifiedRows(NamedTuple):
    """A table split into null-key rows, duplicates and the first row per key.

    Each first row carries its rejection ``reason``, or null if it is valid.
    """

    keyless: DataFrame
    duplicates: DataFrame
    firsts: DataFrame


def enforce_keys_and_references(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
    warehouse: Warehouse,
    namespace: str = "clean",
) -> None:
    """Atomically replace ``<namespace>.<name>`` and ``quarantine.<namespace>.<name>``.

    All tables are written in one commit. Invalid rows are quarantined with all their columns and
    the first ``REASON`` that applies:

    - ``null_key``: a primary key column is null;
    - ``duplicate``: it isn't the single first row for its key, ordering by all columns, nulls last;
    - ``orphan``: a non-null foreign key has no matching parent row;
    - ``dependent``: it references an orphan, directly or transitively.

    A foreign key must reference its parent's entire primary key. A table may have one
    self-referencing column, and its rows may form cycles. Multiple self-references or circular
    dependencies between tables raise ``ValueError``.
    """
    parents = {
        name: [fk.parent for fk in foreign_keys if fk.dataset == name]
        for name in tables
    }
    if any(
        list(primary_keys[fk.parent]) != [fk.key]
        or parents[fk.parent].count(fk.parent) > 1
        for fk in foreign_keys
    ):
        raise ValueError(
            "a reference must name a whole key, and a table refer to itself at most once"
        )
    sorter = graphlib.TopologicalSorter(
        {name: set(parents[name]) - {name} for name in tables}
    )
    sorter.prepare()
    classified_tables: dict[str, _ClassifiedRows] = {}
    with workspace(warehouse.spark) as scratch, warehouse.transaction() as txn:

        def resolve_reference(fk: ForeignKey) -> _ReferenceTargets:
            parent = tables[fk.parent]
            is_self_reference = fk.parent == fk.dataset
            if is_self_reference:
                targets = parent.select(named(fk.key), lit(False)).distinct()
            else:
                first_rows = classified_tables[fk.parent].firsts
                targets = first_rows.select(
                    _positional_alias(parent, fk.key), isnotnull("reason")
                )
            column = _positional_alias(tables[fk.dataset], fk.column)
            return _ReferenceTargets(
                column, targets.toDF("target", "rejected"), is_self_reference
            )

        def classify_table(name: str) -> None:
            table = tables[name]
            references = [
                resolve_reference(fk) for fk in foreign_keys if fk.dataset == name
            ]
            aliased_df = table.toDF(
                *[_positional_alias(table, column) for column in table.columns]
            )
            classified_tables[name] = _classify_rows(
                scratch,
                aliased_df,
                [_positional_alias(table, column) for column in primary_keys[name]],
                references,
            )

        while ready := sorter.get_ready():
            map_concurrently(warehouse.spark, classify_table, ready)
            sorter.done(*ready)
        outputs = {}
        for name, classified in classified_tables.items():
            columns, valid_rows = tables[name].columns, classified.firsts.filter(
                isnull("reason")
            )
            outputs[f"{namespace}.{name}"] = valid_rows.drop("reason").toDF(*columns)
            outputs[f"quarantine.{namespace}.{name}"] = _get_quarantined_rows(
                classified
            ).toDF(*columns, REASON)
        map_concurrently(
            warehouse.spark, lambda output: txn.replace(*output), outputs.items()
        )


def _classify_rows(
    scratch: Workspace,
    df: DataFrame,
    key_columns: Sequence[str],
    references: Sequence[_ReferenceTargets],
) -> _ClassifiedRows:
    """Classify a table's rows by the constraints they violate.

    Violations are found from primary and foreign key columns alone, so full rows are shuffled only
    once. Only rows with duplicate keys are then ordered, and the first row for each such key is
    revalidated independently of its duplicates.
    """

    def flag_violations(subset: DataFrame) -> DataFrame:
        return scratch.store(
            lookup(
                subset, _find_violations(subset, key_columns, references), key_columns
            )
        )

    has_null_key = any_of(map(isnull, key_columns))
    is_orphan = col("orphan")
    reason = when(is_orphan, "orphan").when(~is_orphan, "dependent").alias("reason")
    flagged = flag_violations(df.filter(~has_null_key))

    duplicate_rows = flagged.filter("repeated").select(*df.columns)
    nulls_last = [
        expr
        for column in df.columns
        if column not in key_columns
        for expr in (isnull(column), column)
    ]
    min_per_key = duplicate_rows.groupBy(*key_columns).agg(
        F.min(struct(*nulls_last)).alias("first")
    )
    deduplicated = scratch.store(
        min_per_key.select(*key_columns, "first.*").select(*df.columns)
    )
    parts = [
        flagged.filter(isnull("repeated")),
        flag_violations(deduplicated) if references else deduplicated,
    ]
    first_rows = union_all(parts).select(*df.columns, reason)
    for reference in references:
        if reference.to_own_table:
            first_rows = _propagate_rejections(
                scratch, first_rows, key_columns[0], reference.column
            )
    return _ClassifiedRows(
        df.filter(has_null_key),
        _subtract_first_rows(duplicate_rows, deduplicated),
        first_rows,
    )


def _find_violations(
    df: DataFrame, key_columns: Sequence[str], references: Sequence[_ReferenceTargets]
) -> DataFrame:
    """Return one row per primary key that is duplicated or has an invalid foreign key.

    ``repeated`` is true for duplicate keys. ``orphan`` is true if any parent row is missing, and
    otherwise false if a parent row was rejected. Each flag is null when it doesn't apply.
    """
    duplicate_keys = df.groupBy(*key_columns).count().filter(col("count") > 1)
    violations = [
        duplicate_keys.selectExpr(
            *key_columns, "true AS repeated", "boolean(NULL) AS orphan"
        )
    ]
    for column, targets, _ in references:
        child_rows = df.filter(isnotnull(column)).select(
            *key_columns, col(column).alias("target")
        )
        invalid_rows = lookup(child_rows, targets, "target").filter(
            ~col("rejected").eqNullSafe(False)
        )
        violations.append(
            invalid_rows.select(*key_columns, isnull("rejected").alias("orphan"))
        )
    flags = [bool_or(name).alias(name) for name in ("repeated", "orphan")]
    return union_all(violations).groupBy(*key_columns).agg(*flags)


def _propagate_rejections(
    scratch: Workspace, first_rows: DataFrame, key_column: str, fk_column: str
) -> DataFrame:
    """Reject the rows of a self-referencing table that have a rejected ancestor.

    Uses pointer jumping: each iteration doubles the depth searched. If an iteration rejects no new
    rows, there are none at a greater depth either.
    """
    ancestors = first_rows.select(key_column, fk_column, isnotnull("reason")).toDF(
        "id", "ahead", "bad"
    )
    while True:
        is_newly_rejected = ~col("bad") & col("bad_ahead").eqNullSafe(True)
        joined = lookup(
            ancestors, ancestors.toDF("ahead", "further", "bad_ahead"), "ahead"
        )
        joined, observation = attach_observation(
            joined, rejected=count_if(is_newly_rejected)
        )
        ancestors = scratch.store(
            joined.select("id", "further", col("bad") | is_newly_rejected).toDF(
                *ancestors.columns
            )
        )
        if not observation.get.get("rejected"):
            break
    flagged = first_rows.withColumn("id", col(key_column)).join(
        ancestors.filter("bad"), "id", "left"
    )
    reason = coalesce("reason", when(col("bad"), "dependent"))
    return scratch.store(
        flagged.withColumn("reason", reason).select(*first_rows.columns)
    )


def _subtract_first_rows(df: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Remove one occurrence of each row in ``first_rows`` from ``df``."""
    row_counts = (
        union_all(
            [df.withColumn("copies", lit(1)), first_rows.withColumn("copies", lit(-1))]
        )
        .groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    # Explode the copies in batches so that a heavily duplicated row is spread across tasks.
    batches = row_counts.withColumn(
        "made", explode(sequence(lit(0), "copies", lit(_COPIES_PER_ROW)))
    )
    batch_size = least(col("copies") - col("made"), lit(_COPIES_PER_ROW)).cast("int")
    exploded_copies = explode(array_repeat(lit(0), batch_size))
    return (
        batches.hint("rebalance")
        .withColumn("copy", exploded_copies)
        .select(*df.columns)
    )


def _get_quarantined_rows(classified: _ClassifiedRows) -> DataFrame:
    return union_all(
        [
            classified.keyless.withColumn("reason", lit("null_key")),
            classified.duplicates.withColumn("reason", lit("duplicate")),
            classified.firsts.filter(isnotnull("reason")),
        ]
    )


def _positional_alias(table: DataFrame, name: str) -> str:
    """Return a position-based column alias that can't collide with this module's helper columns."""
    if name in table.columns:
        return f"cell_{table.columns.index(name)}"
    return f"cell_{[column.lower() for column in table.columns].index(name.lower())}"
