"""Tests for the daily runs, promotion and the CLI, using synthetic retail data."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.checks.failed_rows import failed_rows_table
from tallyhouse.checks.suites import raw_check
from tallyhouse.plans import publishing
from tallyhouse.plans.daily import run_production, run_staging
from tallyhouse.plans.ingestion import CHECK_RESULTS, LoadError, parse_datasets
from tallyhouse.plans.loading import RETAIL_DATASETS
from tallyhouse.queries.reports import production_run
from tallyhouse.queries.reports_sql import PRODUCTION_RUN
from tallyhouse.schemas import ID, RETAIL_SCHEMAS, SOURCE_SCHEMAS, TEXT, table_schema
from tallyhouse.sources.csv_lines import CsvDataset
from tallyhouse.sources.tables import scan_tables
from tallyhouse.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, to_multiset
from tests.odd_tables import write_table

MONDAY = datetime(2025, 1, 6, 9)
TUESDAY = datetime(2025, 1, 7, 9)
RETAIL_CSV_ROWS = {
    "brands": "1,Acme",
    "categories": "1,Bikes",
    "customers": "1,Al,Ash,N/A,al@example.com",
    "order_items": "1,1,1,2,10.50,0.1",
    "products": "1,Racer,1,1,2024,11",
    "staffs": "1,Bo,Birch,NULL,NULL,true,1",
    "stocks": "1,1,3",
    "store_orders": "1,1,shipped,2025-1-1,1/3/2025,20250104,1,1",
    "stores": "1,Main,555-0100,main@example.com",
}
STAGED = "staging.t_sales_summary"
LIVE = "production.prod_sales_summary"


@pytest.fixture
def inbox(tmp_path_factory):
    """Return a factory for retail CSV folders. Overrides replace a file's rows; None omits it."""

    def write_csv_files(**overrides):
        folder = tmp_path_factory.mktemp("inbox")
        for name, records in {**RETAIL_CSV_ROWS, **overrides}.items():
            if records is not None:
                header = ",".join(RETAIL_SCHEMAS[name].names)
                (folder / f"{name}.csv").write_text(f"{header}\n{records}\n")
        return str(folder)

    return write_csv_files


@pytest.fixture
def pages_folder(tmp_path):
    for name in ("dataset_pages", "check_pages"):
        pages = []
        for page_id, exported_at in enumerate((MONDAY, TUESDAY)):
            record = {
                "id": page_id,
                "name": "stores",
                "datasource": {"name": "landing"},
            }
            body = json.dumps({"content": [{**record, "cloudUrl": f"link-{page_id}"}]})
            pages.append((page_id, 1, exported_at, 0, 200, body))
        write_table(tmp_path, name, pages)
    return str(tmp_path)


@pytest.fixture
def pages(spark, pages_folder):
    return list(
        scan_tables(spark, pages_folder, ["dataset_pages", "check_pages"]).values()
    )


def test_staging_resumes_after_interruption_at_each_commit(
    inbox, pages, warehouse, stop_at_commit
):
    folder = inbox()
    for commit in (1, 2, 2, 2):
        with stop_at_commit(commit):
            run_staging(folder, warehouse, MONDAY, pages[0])
    assert run_staging(folder, warehouse, MONDAY, pages[0])
    assert run_staging(folder, warehouse, MONDAY, pages[0])

    assert warehouse.snapshot().version == 4
    assert warehouse.read(STAGED).collect() == [(1, 21, 21, 1, 1)]
    assert warehouse.read("raw.customers").first().phone == "N/A"
    results = warehouse.read(CHECK_RESULTS).collect()
    assert len(results) == 14 + 8
    assert [row.check_name for row in results if row.outcome != "pass"] == [
        "Missing phone number"
    ]
    assert {row.dataset_link for row in results if row.dataset == "stores"} == {
        "link-1"
    }
    failed_df = warehouse.read(
        failed_rows_table(raw_check("customers", "Missing phone number"))
    )
    assert failed_df.select("customer_id", "created_at").collect() == [(1, MONDAY)]


def test_parses_files_without_materializing_all_lines(inbox, warehouse, monkeypatch):
    original_store, row_counts = Workspace.store, []

    def spy_store(workspace, df):
        stored_df = original_store(workspace, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", spy_store)
    folder = inbox(brands='1,Acme\n,NULL\n\n2,""\n' * 100 + '3,"two\nlines"')
    brands = [dataset for dataset in RETAIL_DATASETS if dataset.name == "brands"]
    parsed = parse_datasets(folder, warehouse, brands)
    expected = [(1, "Acme"), (None, None), (2, "")] * 100 + [(3, "two\nlines")]
    assert (
        to_multiset(parsed.frames["brands"]) == to_multiset(expected)
        and not parsed.problems
    )
    assert sum(row_counts) == 1 + 2, "one split, and the two lines of one record"


def test_invalid_input_is_checked_but_not_loaded(inbox, warehouse):
    with pytest.raises(
        LoadError, match="brands: unreadable.*products: unreadable.*staffs: 1 bad"
    ):
        run_staging(
            inbox(products=None, brands='1,"a"b', staffs="one"), warehouse, MONDAY
        )
    assert not warehouse.exists("raw.stores")
    errors = (
        warehouse.read(CHECK_RESULTS)
        .filter("outcome = 'error'")
        .groupBy("dataset")
        .count()
    )
    assert to_multiset(errors) == to_multiset(
        [("brands", 3), ("products", 1), ("stocks", 1)]
    )


def test_unclosed_quote_fails_load(inbox, warehouse):
    with pytest.raises(LoadError, match="brands: unreadable .broken quoting in line 2"):
        run_staging(inbox(brands='1,"Acme\n2,B\n3,C'), warehouse, MONDAY)
    assert not warehouse.exists("raw.brands")


def test_reordered_columns_are_checked_by_name_and_fail_load(
    inbox, warehouse, tmp_path
):
    folder = inbox()
    Path(folder, "stocks.csv").write_text("quantity,store_id,product_id\n-4,1,1\n")
    (tmp_path / "sent back.csv").write_text("order_id,reason\n1,too big\n")
    returns = CsvDataset(
        "returns", table_schema(order_id=ID, reason=TEXT), f"{tmp_path}/sent*.csv"
    )
    datasets = [*RETAIL_DATASETS, returns]
    with pytest.raises(LoadError, match="stocks: reordered header"):
        run_staging(folder, warehouse, MONDAY, datasets=datasets)
    min_quantity_df = warehouse.read(CHECK_RESULTS).filter(
        "check_name = 'No negative quantities'"
    )
    assert min_quantity_df.first().value == -4 and not warehouse.exists("raw.returns")

    assert run_staging(
        folder, warehouse, MONDAY, datasets=datasets, validate_headers=False
    )
    assert warehouse.read("raw.returns").collect() == [(1, "too big")]


def test_only_passing_marts_are_promoted(inbox, warehouse, stop_at_commit):
    assert run_staging(inbox(), warehouse, MONDAY)
    with stop_at_commit(1):
        publishing.promote(warehouse, MONDAY)
    assert not any(
        name.startswith("production.") for name in warehouse.snapshot().tables
    )
    assert publishing.promote(warehouse, MONDAY)
    assert warehouse.snapshot().paths(LIVE) == warehouse.snapshot().paths(STAGED)

    assert not run_staging(inbox(store_orders="2,1"), warehouse, TUESDAY)
    assert not publishing.promote(warehouse, TUESDAY)
    assert warehouse.read(STAGED).count() == 2
    assert warehouse.read(LIVE).collect() == [(1, 21, 21, 1, 1)]
    assert (
        warehouse.read("production.prod_product_popularity").first().total_sales == 21
    )
    assert publishing.get_recorded_verdict(warehouse, MONDAY)
    assert not publishing.get_staging_verdict(warehouse)
    with pytest.raises(publishing.MartCheckError):
        publishing.check_marts(warehouse, TUESDAY, strict=True)


def test_production_replaces_marts_and_appends_each_export_once(
    inbox, pages, warehouse, stop_at_commit
):
    with pytest.raises(publishing.MartCheckError):
        run_production(warehouse, *pages, staging_passed=False)
    assert warehouse.snapshot().version == 0

    passed = run_staging(inbox(), warehouse, MONDAY)
    run_production(warehouse, *[df.filter("page_id = 0") for df in pages], passed)
    with stop_at_commit(2):
        run_production(warehouse, *pages, passed)
    for _ in range(2):
        run_production(warehouse, *pages, passed)
    assert warehouse.read(LIVE).count() == 1
    for report in ("production.datasets_report", "production.checks_report"):
        timestamps = warehouse.read(report).select("record_created")
        assert to_multiset(timestamps) == to_multiset([(str(MONDAY),), (str(TUESDAY),)])


def test_export_without_checks_produces_both_reports(spark, tmp_path):
    for name in SOURCE_SCHEMAS:
        write_table(tmp_path, name, [])
    write_table(
        tmp_path, "dataset_pages", [(1, 1, TUESDAY, 0, 200, '{"content":[{"id":1}]}')]
    )
    write_table(
        tmp_path, "check_pages", [(1, 1, MONDAY, 0, 200, '{"content":[{"id":1}]}')]
    )
    assert_matches_sql(production_run(spark, str(tmp_path)), tmp_path, PRODUCTION_RUN)


def test_command_line(spark, inbox, pages_folder, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    common_args = ["--warehouse", warehouse.root]
    production_args = ["production", "--sources", pages_folder, *common_args]
    assert cli.main(production_args) == 1
    assert (
        cli.main(
            ["staging", "--input", inbox(), "--at", MONDAY.isoformat(), *common_args]
        )
        == 0
    )
    assert cli.main(production_args) == 0

    write_table(
        Path(pages_folder),
        "landing_lines",
        [(1, 2, "store_orders", MONDAY.date(), "2")],
    )
    assert cli.main(["load", "--sources", pages_folder, *common_args]) == 0
    assert (
        cli.main(production_args) == 1
    ), "rows were loaded that staging hasn't checked"

    assert (
        cli.main(
            [
                "sql",
                "SELECT total_sales FROM production_prod_sales_summary",
                *common_args,
            ]
        )
        == 0
    )
    assert "21.00" in capsys.readouterr().out
    assert cli.main(["query", "dataset_links", "--sources", pages_folder]) == 0
    assert "link-1" in capsys.readouterr().out
