"""Test data quality check definitions, evaluation and failed-row routing."""

from datetime import date, datetime

import pytest

from tallyhouse.checks import metrics as M
from tallyhouse.checks.check import Check, check_catalog
from tallyhouse.checks.failed_rows import failed_rows_table, route_failed_rows
from tallyhouse.checks.scan import normalise_missing, run_checks, scan_summary
from tallyhouse.checks.suites import NOT_NEGATIVE, POSITIVE, RAW_CHECKS
from tallyhouse.operators import rows
from tallyhouse.plans.ingestion import CHECK_RESULTS, record_failures, scan_raw_datasets
from tallyhouse.sources.tables import scan_tables
from tests.comparison import to_multiset

NOON = datetime(2025, 3, 9, 12)


@pytest.fixture
def datasets(frame):
    brands = [(1, "A"), (2, "A"), (3, "A"), (4, "B"), (5, None), (None, None)]
    stocks = [(1, 100, 5), (7, 100, 0), (7, 101, -1), (None, 999, 2)]
    return {
        "brands": frame("brands", brands),
        "stocks": frame("stocks", stocks),
        "stores": frame(
            "id bigint, email string, day date", [(1, "x", date(2025, 3, 9))]
        ),
        "nothing": frame("n int", []),
    }


def collect_outcomes(spark, datasets, checks):
    results = run_checks(spark, datasets, checks).collect()
    outcomes_by_id = {row.check_id: (row.value, row.outcome) for row in results}
    return {check: outcomes_by_id[check.id] for check in checks}


def test_evaluates_all_metric_types(spark, datasets):
    join_sql = "SELECT * FROM stocks JOIN stores ON id = store_id"
    expected = {
        Check("brands", M.RowCount(), POSITIVE): (6, "pass"),
        Check("brands", M.MissingCount("brand_id")): (1, "fail"),
        Check("brands", M.DuplicateCount("brand_name")): (1, "fail"),
        Check("brands", M.DuplicateCount("brand_id")): (0, "pass"),
        Check("stocks", M.OrphanCount("store_id", "stores", "id")): (2, "fail"),
        Check("stocks", M.MinValue("quantity"), NOT_NEGATIVE): (-1, "fail"),
        Check("stocks", M.FailedRows("store_id > 1"), M.Threshold("<=", 2)): (
            2,
            "pass",
        ),
        Check("stocks", M.FailedRowsQuery(join_sql)): (1, "fail"),
        Check("stores", M.InvalidCount("email", "email")): (1, "fail"),
        Check("stores", M.Freshness("day", NOON), M.Threshold("<", 86_400)): (
            43_200,
            "pass",
        ),
        Check("nothing", M.RowCount(), POSITIVE): (0, "fail"),
        Check("nothing", M.MinValue("n"), NOT_NEGATIVE): (None, "error"),
    }
    assert collect_outcomes(spark, datasets, list(expected)) == expected


def test_invalid_checks_do_not_affect_other_checks(spark, datasets):
    expected = {
        Check("absent", M.RowCount()): (None, "error"),
        Check("stocks", M.OrphanCount("product_id", "absent", "id")): (None, "error"),
        Check("stocks", M.MissingCount("no_such_column")): (None, "error"),
        Check("stocks", M.FailedRowsQuery("SELEKT 1")): (None, "error"),
        Check("stocks", M.RowCount(), POSITIVE): (4, "pass"),
    }
    assert collect_outcomes(spark, datasets, list(expected)) == expected
    assert scan_summary(run_checks(spark, {}, RAW_CHECKS)).collect() == [
        (14, 0, 0, 0, 14, False)
    ]


def test_runtime_errors_are_isolated_per_check(spark, datasets):
    expected = {
        Check("stocks", M.FailedRows("10 / quantity > 1")): (None, "error"),
        Check(
            "stores", M.FailedRowsQuery("SELECT * FROM stores WHERE int(email) > 0")
        ): (None, "error"),
        Check("stocks", M.FailedRows("quantity > 0")): (2, "fail"),
        Check("stocks", M.FailedRows("quantity < 0")): (1, "fail"),
    }
    assert collect_outcomes(spark, datasets, list(expected)) == expected


def test_supports_row_ratios_and_composite_keys(spark, datasets):
    expected = {
        Check("brands", M.as_row_ratio(M.MissingCount("brand_name"))): (2 / 6, "fail"),
        Check("stocks", M.as_row_ratio(M.OrphanCount("store_id", "stores", "id"))): (
            2 / 4,
            "fail",
        ),
        Check("nothing", M.as_row_ratio(M.DuplicateCount("n"))): (0, "pass"),
        Check("stocks", M.DuplicateCount(("store_id", "product_id"))): (0, "pass"),
    }
    assert collect_outcomes(spark, datasets, list(expected)) == expected
    assert [check.failed_rows(datasets).count() for check in expected] == [2, 2, 0, 0]


def test_query_check_runs_once_and_records_failed_rows_path(spark, datasets, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    spark.udf.register("counted", lambda value: call_count.add(1) or value, "int")
    check = Check(
        "stocks", M.FailedRowsQuery("SELECT counted(quantity) FROM stocks"), name="all"
    )
    with warehouse.transaction() as txn:
        record_failures(txn, check, datasets, NOON)
    (result,) = warehouse.read(CHECK_RESULTS).collect()
    assert (result.value, result.outcome, call_count.value) == (4, "fail", 4)
    assert spark.read.csv(result.failed_rows_path, header=True).count() == 4


def test_check_names_must_be_unique_per_dataset(spark):
    assert check_catalog(spark, RAW_CHECKS).select("check_id").distinct().count() == 14
    with pytest.raises(ValueError, match="distinct names"):
        check_catalog(
            spark, [Check("a", M.RowCount(), name=name) for name in ("x y", "x-y")]
        )


def test_missing_tokens_and_nan_count_as_null(frame):
    cleaned = normalise_missing(
        frame("t string, x double", [("N/A", float("nan")), ("na", 1.0)])
    )
    assert cleaned.collect() == [(None, None), ("na", 1.0)]


def test_union_of_passing_failing_and_null_rows_equals_input(spark, folders):
    tables = scan_tables(spark, folders["small"])
    items = tables["order_items"]
    foreign_key = ("order_id", tables["store_orders"], "order_id")
    nulls = to_multiset(rows.missing_rows(items, "order_id"))
    duplicates = rows.duplicate_rows(items, "order_id").drop("occurrences")
    assert nulls + to_multiset(rows.present_rows(items, "order_id")) == to_multiset(
        items
    )
    assert nulls + to_multiset(duplicates) + to_multiset(
        rows.unique_rows(items, "order_id")
    ) == to_multiset(items)
    orphans = rows.orphan_rows(items, *foreign_key)
    matched = rows.matched_rows(items, *foreign_key)
    assert nulls + to_multiset(orphans) + to_multiset(matched) == to_multiset(items)


def test_null_is_missing_but_not_invalid(frame):
    phones = frame("phone string", [("555-0100",), ("",), (None,)])
    assert rows.invalid_rows(phones, "phone", "phone").collect() == [("",)]
    assert rows.missing_rows(phones, "phone").collect() == [(None,)]


def test_sink_receives_only_failed_checks_and_can_be_disabled(spark, datasets):
    failing_check = Check("stocks", M.MinValue("quantity"), NOT_NEGATIVE, "negative")
    checks = [
        failing_check,
        Check("stocks", M.MissingCount("quantity")),
        Check("stocks", M.RowCount()),
    ]
    results = run_checks(spark, datasets, checks)
    calls = []

    def sink(check, failed_df):
        calls.append((check, failed_df.collect()))

    route_failed_rows(datasets, checks, results, NOON, sink, enabled=False)
    assert calls == []
    route_failed_rows(datasets, checks, results, NOON, sink)
    assert calls == [(failing_check, [(7, 101, -1, "negative", NOON)])]


def test_saves_failed_rows_with_arbitrary_query_schema(frame, warehouse):
    sql = "SELECT a.n, b.n, array(a.n) AS list, NULL AS nothing FROM t a JOIN t b ON a.n = b.n"
    check = Check("t", M.FailedRowsQuery(sql), name="pairs")
    with warehouse.transaction() as txn:
        scan_raw_datasets(txn, {"t": frame("n int", [(1,)])}, NOON, [check])
    saved_df = warehouse.read(failed_rows_table(check))
    assert saved_df.collect() == [(1, 1, "[1]", None, "pairs", NOON)]


def test_saved_rows_are_capped_for_metrics_only_and_overwritten_on_rerun(
    frame, warehouse
):
    checks = [
        Check("t", M.MissingCount("gap")),
        Check("t", M.FailedRowsQuery("SELECT n FROM t WHERE gap IS NULL")),
    ]

    def scan_and_read_failed_rows(n_failures):
        df = frame("n int, gap int", [(n, None) for n in reversed(range(n_failures))])
        with warehouse.transaction() as txn:
            scan_raw_datasets(txn, {"t": df}, NOON, checks)
        rows_per_check = [
            warehouse.read(failed_rows_table(check)).collect() for check in checks
        ]
        return [sorted(row.n for row in failed_rows) for failed_rows in rows_per_check]

    assert scan_and_read_failed_rows(150) == [list(range(100)), list(range(150))]
    assert scan_and_read_failed_rows(1) == [[0], [0]]
    assert scan_and_read_failed_rows(0) == [[], []]
    assert warehouse.read(CHECK_RESULTS).count() == 6
