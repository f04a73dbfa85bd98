"""Tests for primary and foreign key enforcement, using synthetic rows and the sample data."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.operators import audits
from tallyhouse.plans.integrity import REASON, enforce_keys_and_references
from tallyhouse.schemas import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey
from tallyhouse.session import default_settings
from tallyhouse.sources.tables import scan_tables
from tests.comparison import to_multiset

SAMPLE_PRIMARY_KEYS = {"people": ["id"], "tasks": ["id"]}
SAMPLE_FOREIGN_KEYS = [
    ForeignKey("people", "boss", "people", "id"),
    ForeignKey("tasks", "owner", "people", "id"),
]


def test_rows_are_quarantined_with_first_matching_reason(frame, warehouse):
    valid_rows = [(1, 2, "Z"), (2, 1, None), (3, None, "a")]
    dependents = [(person_id, person_id - 1, "") for person_id in range(11, 40)]
    duplicates = [(1, 2, "Z")] * 5_000 + [(1, 2, "a"), (1, 2, None), (2, 99, "")]
    people = frame(
        "id int, boss int, reason string",
        [*valid_rows, *dependents, *duplicates, (10, 99, ""), (None, 99, "")],
    )
    tasks = frame("id int, owner int", [(1, 1), (2, 39), (3, 99), (4, None)])
    enforce_keys_and_references(
        {"people": people, "tasks": tasks},
        SAMPLE_PRIMARY_KEYS,
        SAMPLE_FOREIGN_KEYS,
        warehouse,
    )

    assert to_multiset(warehouse.read("clean.people")) == to_multiset(valid_rows)
    assert to_multiset(warehouse.read("quarantine.clean.people")) == to_multiset(
        [(None, 99, "", "null_key"), (10, 99, "", "orphan")]
        + [(*row, "duplicate") for row in duplicates]
        + [(*row, "dependent") for row in dependents]
    )
    assert to_multiset(warehouse.read("clean.tasks")) == to_multiset(
        [(1, 1), (4, None)]
    )
    assert to_multiset(warehouse.read("quarantine.clean.tasks")) == to_multiset(
        [(2, 39, "dependent"), (3, 99, "orphan")]
    )


def test_no_rows_are_lost_and_clean_tables_pass_key_audits(spark, folders, warehouse):
    tables = scan_tables(spark, folders["small"])
    enforce_keys_and_references(tables, PRIMARY_KEYS, FOREIGN_KEYS, warehouse)
    clean_tables = {name: warehouse.read(f"clean.{name}") for name in tables}
    for name, table in tables.items():
        assert to_multiset(clean_tables[name]) + to_multiset(
            warehouse.read(f"quarantine.clean.{name}").drop(REASON)
        ) == to_multiset(table)
    assert (
        audits.primary_key_audit(clean_tables, PRIMARY_KEYS)
        .filter("NOT passed")
        .isEmpty()
    )
    assert (
        audits.reference_audit(clean_tables, FOREIGN_KEYS)
        .filter("NOT passed")
        .isEmpty()
    )


def test_rejects_circular_foreign_keys_between_tables(frame, warehouse):
    tables = dict.fromkeys(
        SAMPLE_PRIMARY_KEYS, frame("id int, boss int, owner int", [])
    )
    with pytest.raises(ValueError):
        enforce_keys_and_references(
            tables,
            SAMPLE_PRIMARY_KEYS,
            [SAMPLE_FOREIGN_KEYS[1], ForeignKey("people", "boss", "tasks", "id")],
            warehouse,
        )


def test_foreign_keys_are_checked_only_on_first_row_of_duplicate_key(frame, warehouse):
    tasks = [
        (1, 1, "a"),
        (1, 99, "a"),
        (2, 0, "b"),
        (2, 1, "a"),
        (3, None, "a"),
        (3, 99, None),
    ]
    tables = {
        "people": frame("ID int", [(1,), (1,)]),
        "tasks": frame("id int, owner int, `cell_0.note` string", tasks),
    }
    enforce_keys_and_references(
        tables, SAMPLE_PRIMARY_KEYS, SAMPLE_FOREIGN_KEYS[1:], warehouse
    )
    assert all(
        warehouse.read(f"clean.{name}").schema == df.schema
        for name, df in tables.items()
    )
    assert to_multiset(warehouse.read("clean.people")) == to_multiset([(1,)])
    assert to_multiset(warehouse.read("clean.tasks")) == to_multiset([(1, 1, "a")])
    assert to_multiset(warehouse.read("quarantine.clean.tasks")) == to_multiset(
        [(2, 0, "b", "orphan"), (3, 99, None, "orphan")]
        + [(*row, "a", "duplicate") for row in [(1, 99), (2, 1), (3, None)]]
    )


def test_full_rows_are_shuffled_once_with_multiple_foreign_keys(
    spark, warehouse, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    shuffle_sizes = []

    def get_shuffle_bytes(plan) -> int:
        size = (
            plan.metrics().apply("dataSize").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        children = plan.children()
        return size + sum(
            get_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    def measure_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        shuffle_sizes.append(get_shuffle_bytes(plan))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    num_rows, note_length = 500, 4_000
    note_expr = f"rpad(string(id), {note_length}, 'x') AS note"
    tasks = spark.range(num_rows).selectExpr(
        "id", "id % 7 AS owner", "id % 5 AS helper", note_expr
    )
    foreign_keys = [
        ForeignKey("tasks", column, "people", "id") for column in ("owner", "helper")
    ]
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        tables = {"people": spark.range(7), "tasks": tasks}
        enforce_keys_and_references(
            tables, SAMPLE_PRIMARY_KEYS, foreign_keys, warehouse
        )
    assert to_multiset(warehouse.read("clean.tasks")) == to_multiset(tasks)
    assert 0 < sum(shuffle_sizes) < 1.5 * num_rows * note_length
