"""Tests for the physical plan properties that determine whether jobs scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import asc, desc, spark_partition_id

from tallyhouse import session
from tallyhouse.checks.scan import plan_checks
from tallyhouse.checks.suites import RAW_CHECKS
from tallyhouse.operators import audits, listings, marts, rows, sales
from tallyhouse.operators.keyed import distinct_for_join, lookup, filter_by_keys
from tallyhouse.operators.listings import dataset_urls
from tallyhouse.operators.ranking import with_running_total
from tallyhouse.operators.reports import flatten_checks
from tallyhouse.queries import quality
from tallyhouse.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from tallyhouse.sources.landing import good_records, parse_lines
from tallyhouse.sources.tables import scan_tables, table_scan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def tables(spark, folders):
    return scan_tables(spark, folders["small"])


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables: disable broadcast joins and coalescing, and lower skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session.default_settings(spark, settings):
        yield


def make_order_items(spark, order_id_expr, order_item_id_expr):
    """Build 30,000 items priced at 1, with IDs from SQL expressions over the row number ``id``."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        f"{order_item_id_expr} AS order_item_id",
        f"{order_id_expr} AS order_id",
        *("1 AS quantity", "1.00 AS list_price", "0.10 AS discount"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: rows.duplicate_rows(df, "key"),
        lambda df: rows.unique_rows(df, "key"),
        lambda df: rows.matched_rows(df, "key", df, "id"),
        lambda df: rows.flag_orphans(df, "key", df, "id", "orphan"),
    ],
)
def test_skewed_key_is_split_across_tasks(spark, as_if_large, plan_of, operator):
    result = operator(
        spark.range(30_000, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id) key"
        )
    )
    result.collect()
    assert "skew=true" in plan_of(result)


def test_skewed_listing_join_is_split_across_tasks(spark, as_if_large, monkeypatch):
    pages = spark.range(40_000).selectExpr(
        "id AS page_id",
        "if(id % 2 = 0, 0, id) AS account_id",
        "timestamp_ntz'2025-01-01' AS exported_at",
        "int(if(id % 2 = 0, id / 2, 0)) AS page_no",
        "200 AS http_status",
        """format_string('{"totalPages":%d,"content":[]}', if(id % 2 = 0, 20001, 1)) AS body""",
    )
    partition_sizes = []

    def spy_lookup(*args):
        partition_sizes.append(
            lookup(*args).groupBy(spark_partition_id()).count().collect()
        )
        return lookup(*args)

    monkeypatch.setattr(listings, "lookup", spy_lookup)
    incomplete = listings.page_completeness(pages).filter("NOT complete")
    assert incomplete.select("account_id", "missing_pages").collect() == [(0, 1)]
    assert max(row["count"] for row in partition_sizes[0]) < 40_000 / 4


def test_audits_scan_and_shuffle_each_table_once(spark, folders, tables, plan_of):
    assert (
        plan_of(quality.orphan_stock_rows(spark, folders["small"])).count("FileScan")
        == 3
    )
    plan = plan_of(audits.primary_key_audit(tables, PRIMARY_KEYS))
    assert plan.count("Exchange hashpartitioning") == len(tables)


def test_top_level_record_json_is_parsed_once(spark, folders, plan_of):
    plan = plan_of(
        flatten_checks(table_scan(spark, folders["small"], "check_pages")), "formatted"
    )
    assert len(re.findall(r"from_json\([^#]*StartsWith\(record#", plan)) == 1


def test_filter_by_keys_prunes_scan_of_sorted_table(spark, frame, tmp_path):
    spark.range(400_000, numPartitions=2).write.parquet(str(tmp_path / "ledger"))
    keys_df = frame("id bigint", [(5,), (399_999,), (None,), (10**6,)])
    matched_df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "ledger")), keys_df, "id"
    )
    with session.default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted(matched_df.collect()) == [(5,), (399_999,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 400_000 / 5


def test_running_totals_are_correct_across_range_partitions_and_ties(
    spark, as_if_large
):
    amounts = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id % 17 - 5) amount")
    ranked = with_running_total(
        amounts, [desc("amount"), asc("id")], "amount"
    ).collect()
    total = 0
    grand_total = sum(row.amount for row in ranked)
    for rank, row in enumerate(sorted(ranked, key=lambda r: (-r.amount, r.id)), 1):
        total += row.amount
        assert (row["rank"], row.running_total, row.grand_total) == (
            rank,
            total,
            grand_total,
        )


def test_top_products_limit_is_applied_before_shuffle(tables, plan_of):
    plan = plan_of(
        sales.top_products_per_store(tables["store_orders"], tables["order_items"])
    )
    assert re.search(r"WindowGroupLimit.*10, Partial", plan)


def test_clean_sales_summary_shuffles_items_once_and_sums_by_store(
    spark, as_if_large, plan_of
):
    orders = spark.range(1_000).selectExpr(
        "id order_id", "id % 7 store_id", "id % 90 customer_id"
    )
    items = make_order_items(spark, "id % 1000", "id % 20000")
    plan = plan_of(sales.clean_sales_summary(orders, items))
    assert not re.search(r"Exchange hashpartitioning\([^)]*order_item_id", plan)
    grouping_keys = re.findall(r"keys=\[([^]]*)\].*partial_sum", plan)
    assert [re.sub(r"#\w+", "", keys) for keys in grouping_keys] == ["store_id"]


@pytest.mark.parametrize("hot_item_id", ["id", "0"])
def test_clean_sales_summary_avoids_partition_skew_on_hot_order(
    spark, frame, as_if_large, monkeypatch, hot_item_id
):
    orders = frame(
        "order_id bigint, store_id bigint, customer_id bigint", [(0, 1, 1), (1, 2, 1)]
    )
    items = make_order_items(
        spark, "if(id % 3 = 0, 0, id)", f"if(id % 3 = 0, {hot_item_id}, id)"
    )
    partition_sizes = []

    def spy_distinct(df, key):
        partition_sizes.extend(
            df.repartition(key).groupBy(spark_partition_id()).count().collect()
        )
        return distinct_for_join(df, key)

    monkeypatch.setattr(sales, "distinct_for_join", spy_distinct)
    gross_sales = sales.clean_sales_summary(orders, items).select(
        "store_id", "gross_sales"
    )
    assert dict(gross_sales.collect()) == {
        1: 10_000 if hot_item_id == "id" else 1,
        2: 1,
    }
    assert max(row["count"] for row in partition_sizes) < 30_000 / 8


def test_sales_summary_prunes_columns_and_avoids_expand(tables, plan_of):
    plan = plan_of(marts.sales_summary(tables["store_orders"], tables["order_items"]))
    assert "Expand" not in plan
    assert "discount" not in plan and "order_status" not in plan


def test_table_metrics_share_one_scan(tables, plan_of):
    checks = [check for check in RAW_CHECKS if check.dataset == "stores"]
    (metrics_df,), _ = plan_checks(tables, checks)
    assert plan_of(metrics_df).count("FileScan") == 1
    assert plan_of(audits.reference_audit(tables, FOREIGN_KEYS)).count(
        "FileScan"
    ) == len(tables)


def test_text_is_parsed_once_without_python_udfs(spark, folders, plan_of):
    lines, pages = scan_tables(
        spark, folders["small"], ["landing_lines", "dataset_pages"]
    ).values()
    records_plan = plan_of(good_records(lines, "store_orders").filter("order_id > 0"))
    urls_plan = plan_of(dataset_urls(pages, ["landing"], ["stores"]))
    assert (
        records_plan.count("split(") == 1
        and "EqualTo(dataset,store_orders)" in records_plan
    )
    assert urls_plan.count('{"_end":0}') == 1
    assert "Python" not in records_plan + urls_plan


def test_line_parser_codegen_stays_under_jit_limit(spark, folders, plan_of):
    lines = table_scan(spark, folders["small"], "landing_lines")
    with session.default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(parse_lines(lines), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_temp_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured = make_cluster_session({"spark.checkpoint.dir": "hdfs:/x/"})
    assert session.new_temp_path(configured).startswith("hdfs:/x/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_temp_path(make_cluster_session({}))
