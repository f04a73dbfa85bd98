"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.checks.check import Check
from tallyhouse.checks.metrics import FailedRows
from tallyhouse.plans.loading import QUARANTINE
from tallyhouse.plans.merging import quarantine_table_name
from tallyhouse.queries import loads_sql, streams_sql
from tallyhouse.schemas import RETAIL_SCHEMAS
from tallyhouse.sources.landing import ARRIVAL_ORDER, good_records
from tallyhouse.sources.pages import FETCH_ORDER, parse_pages
from tallyhouse.sources.tables import table_scan, table_stream
from tallyhouse.streaming import checks, loads, marts
from tests.comparison import assert_matches_sql, to_multiset
from tests.odd_tables import DAYS, generate_edge_case_tables, write_table


@pytest.fixture
def odd(folders):
    return folders["odd"]


@pytest.fixture
def feed(spark, tmp_path, warehouse, stop_at_commit):
    """Return a helper that streams the edge-case tables to a job in three randomly ordered parts.

    The second run is interrupted at commit, and a final rerun with no new data must be a no-op.
    """
    tables = generate_edge_case_tables(seed=1)

    def feed_job(job, *table_names):
        def run():
            job(*[table_stream(spark, str(tmp_path), name) for name in table_names])

        def write_part(part):
            for name in table_names:
                rows = random.Random(name).sample(tables[name], len(tables[name]))
                write_table(tmp_path, name, rows[part::3], f"{part}.parquet")

        write_part(0)
        run()
        write_part(1)
        with stop_at_commit(1):
            run()
        write_part(2)
        run()
        version = warehouse.snapshot().version
        run()
        assert warehouse.snapshot().version == version

    return feed_job


def test_each_line_is_loaded_or_quarantined_once(spark, odd, feed, warehouse):
    feed(lambda lines: loads.incremental_load(lines, warehouse), "landing_lines")
    for name in RETAIL_SCHEMAS:
        expected = good_records(table_scan(spark, odd, "landing_lines"), name).drop(
            *ARRIVAL_ORDER
        )
        assert to_multiset(warehouse.read(f"raw.{name}")) == to_multiset(expected)
    columns = ["file_id", "line_no", "dataset", "reason", "column_name", "line"]
    rejected = warehouse.read(QUARANTINE).select(*columns)
    assert_matches_sql(rejected, odd, loads_sql.QUARANTINE_BAD_RECORDS)
    sums = [
        F.sum(name).alias(name)
        for name in ("loaded_rows", "rejected_rows", "flagged_rows")
    ]
    results = (
        warehouse.read(loads.BATCH_LOG).groupBy("delivered_on", "dataset").agg(*sums)
    )
    assert_matches_sql(results, odd, streams_sql.INCREMENTAL_CHECK_AND_LOAD)


def test_custom_checks_produce_a_result_per_batch(spark, warehouse, tmp_path):
    for file_id, records in enumerate(
        (["1,1,-1", "1,2,-2"], ["1,1,0"], ["1,3,-3", "bad"])
    ):
        lines = [
            (file_id, line_no, "stocks", DAYS[0], line)
            for line_no, line in enumerate(records, 2)
        ]
        write_table(tmp_path, "landing_lines", lines, f"{file_id}.parquet")
    negative_check = Check("stocks", FailedRows("quantity < 0"), name="negative")
    faulty_check = Check("stocks", FailedRows("1 / quantity > 0"), name="faulty")
    stream = table_stream(spark, str(tmp_path), "landing_lines", max_batch_bytes=1)
    loads.incremental_load(stream, warehouse, [negative_check, faulty_check])
    results = warehouse.read(loads.BATCH_RESULTS).join(
        warehouse.read(loads.BATCH_LOG), "batch"
    )
    assert to_multiset(
        results.select("check_name", "value", "flagged_rows")
    ) == to_multiset(
        [
            *[("negative", n, n) for n in (2, 0, 1)],
            *[("faulty", None, n) for n in (2, 0, 1)],
        ]
    )


def test_each_item_is_accepted_or_quarantined_once(spark, odd, feed, warehouse):
    products = table_scan(spark, odd, "products")
    feed(
        lambda items: loads.validate_and_route_items(
            items, products, warehouse, "good", "bad"
        ),
        "order_items",
    )
    assert_matches_sql(warehouse.read("bad"), odd, streams_sql.STREAM_FAILED_ITEMS)
    all_items = warehouse.read("good").union(warehouse.read("bad").drop("failed_check"))
    assert_matches_sql(all_items, odd, "FROM order_items")


def test_redelivered_rows_are_deduplicated_across_restarts(
    spark, odd, feed, warehouse, tmp_path
):
    feed(lambda items: loads.load_distinct(items, warehouse, "t"), "order_items")
    write_table(
        tmp_path,
        "order_items",
        generate_edge_case_tables(seed=1)["order_items"] * 2,
        "again.parquet",
    )
    loads.load_distinct(
        table_stream(spark, str(tmp_path), "order_items"), warehouse, "t"
    )
    assert_matches_sql(
        warehouse.read("t"), odd, streams_sql.STREAM_DISTINCT_ORDER_ITEMS
    )


def test_product_mart(spark, odd, feed, warehouse):
    products = table_scan(spark, odd, "products")
    feed(
        lambda items: marts.update_product_popularity(items, products, warehouse, "t"),
        "order_items",
    )
    assert_matches_sql(warehouse.read("t"), odd, streams_sql.STREAM_PRODUCT_POPULARITY)


def test_store_mart(odd, feed, warehouse):
    feed(
        lambda *streams: marts.update_sales_summary(*streams, warehouse, "t"),
        "store_orders",
        "order_items",
    )
    assert_matches_sql(warehouse.read("t"), odd, streams_sql.STREAM_SALES_SUMMARY)


def test_daily_metrics(odd, feed, warehouse):
    feed(
        lambda orders: marts.update_daily_order_metrics(orders, warehouse, "t"),
        "store_orders",
    )
    assert_matches_sql(warehouse.read("t"), odd, streams_sql.STREAM_DAILY_ORDER_METRICS)


def test_current_checks(spark, odd, feed, warehouse):
    feed(
        lambda pages: checks.update_current_checks(pages, warehouse, "t"), "check_pages"
    )
    current = warehouse.read("t").drop(*FETCH_ORDER)
    assert_matches_sql(current, odd, streams_sql.STREAM_CURRENT_CHECKS)
    pages = table_scan(spark, odd, "check_pages")
    unusable = parse_pages(pages).filter("content IS NULL").select(*pages.columns)
    assert to_multiset(warehouse.read(quarantine_table_name("t"))) == to_multiset(
        unusable
    )


def test_single_run_processes_multiple_micro_batches(spark, odd, warehouse, tmp_path):
    orders = generate_edge_case_tables(seed=1)["store_orders"]
    for part in range(3):
        write_table(tmp_path, "store_orders", orders[part::3], f"{part}.parquet")
    stream = table_stream(spark, str(tmp_path), "store_orders", max_batch_bytes=1)
    marts.update_daily_order_metrics(stream, warehouse, "t")
    assert sum(batch.isdigit() for batch in warehouse.done_under("stream/t")) == 3
    assert_matches_sql(warehouse.read("t"), odd, streams_sql.STREAM_DAILY_ORDER_METRICS)
