"""Tests for loads and merges across interruptions and reruns. The invalid records are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, raise_error, when

from tallyhouse.operators.deliveries import missing_value_drift, resent_record_rates
from tallyhouse.operators.marts import product_popularity
from tallyhouse.plans import loading, merging
from tallyhouse.plans.backlog import Backlog
from tallyhouse.queries import loads_sql, marts_sql
from tallyhouse.schemas import RETAIL_SCHEMAS
from tallyhouse.sources.files import data_files
from tallyhouse.sources.landing import ARRIVAL_ORDER, FILE_COLUMNS
from tallyhouse.sources.tables import scan_tables, table_scan
from tallyhouse.sources.warehouse import ConcurrentCommitError
from tests.comparison import assert_matches_sql, to_multiset
from tests.odd_tables import DAYS


@pytest.fixture
def deliver(frame):
    """Return a factory for landing lines, with one ``(January day, dataset, records)`` per file."""

    def build_landing_lines(*files):
        return frame(
            "landing_lines",
            [
                (file_id, line_no, dataset, date(2025, 1, day), line)
                for file_id, (day, dataset, records) in enumerate(files)
                for line_no, line in enumerate(["header", *records], 1)
            ],
        )

    return build_landing_lines


@pytest.fixture
def odd_lines(spark, folders):
    """Return a helper that filters the edge-case landing lines to delivery dates from ``DAYS``."""
    lines = table_scan(spark, folders["odd"], "landing_lines")
    return lambda days: lines.filter(F.col("delivered_on").isin(days))


def test_delivery_load_is_atomic_and_idempotent(deliver, warehouse, stop_at_commit):
    lines = deliver(
        (1, "brands", ["1,A", "1,A"]),
        (1, "stocks", ["1,2"]),
        (2, "brands", ["2,B"]),
        (2, "stocks", ["1,2,many"]),
        (3, "brands", ['3,""']),
        (3, "stocks", []),
    )
    with stop_at_commit(4):
        loading.load_deliveries(lines, warehouse)
    assert warehouse.read("raw.brands").collect() == [(1, "A"), (1, "A")]

    for _ in range(2):
        loading.load_deliveries(lines, warehouse)
    assert to_multiset(warehouse.read("raw.brands")) == to_multiset(
        [(1, "A"), (1, "A"), (3, "")]
    )
    assert warehouse.read("raw.stocks").collect() == [(1, 2, None)]
    assert warehouse.read("raw.stores").collect() == []
    assert warehouse.read(loading.QUARANTINE).collect() == [
        (3, 2, "stocks", date(2025, 1, 2), "1,2,many", "bad_value", "quantity")
    ]
    log = (
        warehouse.read(loading.LOAD_LOG)
        .filter("dataset = 'brands'")
        .orderBy("delivered_on")
    )
    assert log.select("table_rows", "cause").collect() == [
        (2, None),
        (2, "bad_value in stocks, file 3, line 2"),
        (3, None),
    ]


def test_csv_load_appends_or_overwrites_and_counts_bad_records(deliver, warehouse):
    lines = deliver((1, "brands", ["1,A", "x,B", '3,"C', ""]))
    for overwrite, expected_count in ((False, 1), (False, 2), (True, 1)):
        assert (
            loading.csv_load(lines, "brands", warehouse, "raw.brands", overwrite) == 2
        )
        assert warehouse.read("raw.brands").count() == expected_count


def test_dropped_column_is_reported_as_missing_value_drift(deliver):
    lines = deliver((1, "stocks", ["1,2,3"] * 30), (2, "stocks", ["1,2"] * 29 + [",2"]))
    drift_df = missing_value_drift(lines, RETAIL_SCHEMAS).filter("shifted")
    assert drift_df.select(F.day("delivered_on"), "column_name").collect() == [
        (2, "quantity")
    ]


def test_compaction_is_idempotent(frame, warehouse):
    rows = [(1, "A"), (1, "a"), (None, None)]
    with warehouse.transaction() as txn:
        txn.append("t", frame("brands", rows * 2))
    assert loading.compact_repeated_rows(warehouse, ["t"]).collect() == [("t", 6, 3, 2)]
    assert loading.compact_repeated_rows(warehouse, ["t"]).collect() == [("t", 3, 0, 1)]
    assert to_multiset(warehouse.read("t")) == to_multiset(rows)


def test_merge_rewrites_only_affected_files(frame, warehouse):
    with warehouse.transaction() as txn:
        for row in [(1, "A"), (2, "B")]:
            txn.append("t", frame("brands", [row]))
        files_before = data_files(txn.read("t"))
        key = ["brand_id"]
        updates = frame("brands", [(2, "C"), (3, "D")])
        merging.merge(
            txn, "t", updates, key, lambda *dfs: merging.upsert_by_key(*dfs, key)
        )
    assert to_multiset(warehouse.read("t")) == to_multiset(
        [(1, "A"), (2, "C"), (3, "D")]
    )
    assert len(set(files_before) & set(data_files(warehouse.read("t")))) == 1


def test_interrupted_merge_leaves_table_and_quarantine_unchanged(
    frame, deliver, warehouse, stop_at_commit
):
    lines = deliver((1, "brands", ["1,New", ",Keyless", "x,Bad"]))
    merging.init_table(warehouse, "t", frame("brands", [(1, "Old")]))
    with stop_at_commit(1):
        merging.upsert_records(lines, "brands", warehouse, "t")
    assert warehouse.read("t").collect() == [(1, "Old", None, None, None)]
    for _ in range(2):
        merging.upsert_records(lines, "brands", warehouse, "t")
    assert warehouse.read("t").collect() == [(1, "New", date(2025, 1, 1), 0, 2)]
    quarantine_df = warehouse.read(merging.quarantine_table_name("t")).select(
        "line", "reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(",Keyless", "missing_key"), ("x,Bad", "bad_value")]
    )


def test_merges_are_independent_of_delivery_order(spark, folders, odd_lines, warehouse):
    folder = folders["odd"]
    tables = scan_tables(spark, folder)
    products = tables["products"]
    merging.init_table(warehouse, "orders", tables["store_orders"])
    merging.init_table(
        warehouse, "stocks", merging.get_initial_stocks(tables["stocks"])
    )
    merging.init_product_mart(
        warehouse, "mart", product_popularity(tables["order_items"], products)
    )
    for days in (DAYS[1:3], DAYS[:2], DAYS):
        merging.upsert_records(odd_lines(days), "store_orders", warehouse, "orders")
        merging.upsert_stocks(odd_lines(days), warehouse, "stocks")
        merging.refresh_product_popularity(odd_lines(days), products, warehouse, "mart")

    mart = warehouse.read("mart").withColumnRenamed("delivered_on", "last_delivered_on")
    assert_matches_sql(mart, folder, marts_sql.REFRESH_PRODUCT_POPULARITY)
    assert_matches_sql(
        warehouse.read("orders").drop("file_id", "line_no"),
        folder,
        loads_sql.UPSERT_ORDERS,
    )
    assert_matches_sql(
        warehouse.read("stocks").drop(*ARRIVAL_ORDER), folder, loads_sql.UPSERT_STOCKS
    )


def test_incremental_deliveries_close_and_add_customer_versions(deliver, warehouse):
    for day, records in ((2, ["1,Al", "2,Bo"]), (3, ["1,Al", "2,Cy"]), (4, ["2,Bo"])):
        merging.extend_customer_history(
            deliver((day, "customers", records)), warehouse, "t"
        )
    versions = warehouse.read("t").select(
        "first_name", F.day("valid_from"), F.day("valid_to")
    )
    assert to_multiset(versions) == to_multiset(
        [("Al", 2, None), ("Bo", 2, 3), ("Cy", 3, 4), ("Bo", 4, None)]
    )


def test_late_arriving_files_rewrite_customer_history(deliver, warehouse):
    files = [(1, ["1,Al"]), (2, ["1,Cy"]), (2, ["1,Bo"]), (3, ["1,Al"]), (3, ["2,Di"])]
    lines = deliver(*[(day, "customers", records) for day, records in files])
    for file_ids in ([0, 3], [2, 4], [1], [0, 1, 2, 3, 4]):
        merging.extend_customer_history(
            lines.filter(F.col("file_id").isin(file_ids)), warehouse, "t"
        )
    versions = warehouse.read("t").select(
        "first_name", F.day("valid_from"), F.day("valid_to")
    )
    assert to_multiset(versions) == to_multiset(
        [("Al", 1, 2), ("Bo", 2, 3), ("Al", 3, None), ("Di", 3, None)]
    )


def test_late_arriving_file_does_not_overwrite_newer_records(frame, deliver, warehouse):
    lines = deliver(
        *[
            (1, "brands", records)
            for records in (["1,First", "2,Only"], ["1,Second"], ["3,Third"])
        ],
        *[
            (1, "stocks", records)
            for records in (["1,1,5", "2,2,6"], ["1,1,7"], ["3,3,8"])
        ],
    )
    merging.init_table(warehouse, "brands", frame("brands", []))
    merging.init_table(
        warehouse, "stocks", merging.get_initial_stocks(frame("stocks", []))
    )
    for batch_df in (lines.filter("file_id % 3 = 1"), lines, lines):
        version = warehouse.snapshot().version
        merging.upsert_records(batch_df, "brands", warehouse, "brands")
        merging.upsert_stocks(batch_df, warehouse, "stocks")
    assert warehouse.snapshot().version == version
    assert to_multiset(warehouse.read("brands").select("brand_name")) == to_multiset(
        zip(["Second", "Only", "Third"])
    )
    assert to_multiset(warehouse.read("stocks").select("quantity")) == to_multiset(
        zip([7, 6, 8])
    )


def test_late_arriving_file_is_loaded_once_or_rejected_with_cause(
    spark, deliver, warehouse, monkeypatch
):
    files = [(1, "1,A"), (2, "x,B"), (1, "3,C"), (2, "4,D"), (1, "y,E"), (1, "6,F")]
    lines = deliver(*[(day, "brands", [record]) for day, record in files])
    monkeypatch.setattr(
        type(lines), "count", lambda _: pytest.fail("a table was counted again")
    )
    for num_files in (2, 4, 5, 6, 6):
        loading.load_deliveries(lines.filter(F.col("file_id") < num_files), warehouse)
    assert to_multiset(warehouse.read("raw.brands")) == to_multiset(
        [(1, "A"), (3, "C"), (6, "F")]
    )
    day2_cause, late_cause = (
        f"bad_value in brands, file {file_id}, line 2" for file_id in (1, 4)
    )
    log = warehouse.read(loading.LOAD_LOG).select(
        F.day("delivered_on"), "table_rows", "cause"
    )
    assert to_multiset(log) == to_multiset(
        [
            (1, 1, None),
            (2, 1, day2_cause),
            (1, 2, None),
            (2, 2, day2_cause),
            (1, 2, late_cause),
            (1, 3, None),
        ]
    )
    stored_df = spark.read.parquet(*data_files(warehouse.read("raw.brands")))
    assert stored_df.columns == RETAIL_SCHEMAS["brands"].names


def test_backlog_scans_only_pending_dates_and_commits_once(
    spark, folders, warehouse, capsys
):
    lines = table_scan(spark, folders["odd"], "landing_lines")
    backlog, concurrent_backlog = (
        Backlog(warehouse, ["ledger"], lines.select(*FILE_COLUMNS), "delivered_on")
        for _ in "ab"
    )
    with backlog.taking(backlog.periods[:-1]):
        pass
    with pytest.raises(ConcurrentCommitError), concurrent_backlog.taking(
        concurrent_backlog.periods
    ):
        pass
    pending_df = Backlog(
        warehouse, ["ledger"], lines.select(*FILE_COLUMNS), "delivered_on"
    ).rows_of(lines)
    pending_df.explain("formatted")
    assert f"EqualTo(delivered_on,{backlog.periods[-1]})" in capsys.readouterr().out
    assert to_multiset(pending_df) == to_multiset(
        lines.filter(F.col("delivered_on") == backlog.periods[-1])
    )


def test_classifies_keys_as_new_changed_or_resent(frame, deliver):
    stored_tables = {
        "brands": frame("brands", [(1, "A"), (1, "B"), (2, "C"), (None, "N")])
    }
    lines = deliver(
        (1, "brands", ["1,B", "2,C", "2,X", "3,D", "3,D", ",N", "bad,Z"]),
        (2, "brands", ["1,A", "2,X", "3,E"]),
        (3, "brands", []),
    )
    rates = resent_record_rates(lines, stored_tables, {"brands": ["brand_id"]})
    assert [row[2:] for row in rates.orderBy("delivered_on").collect()] == [
        (6, 1, 1, 1, 1, 1 / 3, 4),
        (3, 0, 0, 2, 1, 1 / 3, 2),
        (0, 0, 0, 0, 0, None, 0),
    ]


def test_stored_rows_with_undelivered_keys_are_not_hashed(frame, deliver, monkeypatch):
    original_md5 = md5

    def guarded_md5(col):
        return original_md5(when(col.contains("777"), raise_error(col)).otherwise(col))

    monkeypatch.setattr(F, "md5", guarded_md5)
    rows = [
        (1, 1, 5),
        (1, 1, 6),
        (2, 2, 7),
        (1, None, 8),
        (1, 2, 777),
        (2, 1, 777),
        (9, 9, 777),
    ]
    lines = deliver((1, "stocks", ["1,1,6", "2,2,0", "3,3,1", "1,,8", ",1,8"]))
    rates = resent_record_rates(
        lines, {"stocks": frame("stocks", rows)}, {"stocks": ["store_id", "product_id"]}
    )
    assert [row[2:] for row in rates.collect()] == [(5, 2, 1, 1, 1, 1 / 3, 2)]
