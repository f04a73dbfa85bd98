"""Tests for report tables with evolving schemas. All records are synthetic."""

import json
from datetime import datetime

import pytest

from tallyhouse.operators.listings import dataset_listing_changes
from tallyhouse.operators.reports import expand_attributes
from tallyhouse.plans import reporting
from tallyhouse.plans.reporting import CHECKS_REPORT, DATASETS_REPORT
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import to_multiset


@pytest.fixture
def pages(frame):
    """Return a factory that builds one single-page export per record."""

    def build(*records):
        bodies = [json.dumps({"content": [record]}) for record in records]
        rows = [
            (day, 1, datetime(2025, 1, day), 0, 200, body)
            for day, body in enumerate(bodies, 1)
        ]
        return frame("check_pages", rows)

    return build


def test_schema_evolves_per_export_and_preserves_existing_rows(
    pages, warehouse, stop_at_commit
):
    checks = pages(
        {"id": "a", "muted": True, "attributes": {"Weight": 3}},
        {
            "id": "b",
            "attributes": {
                "WEIGHT": 4,
                "sla.hours": 8,
                "check_owner": "x",
                "Muted": "no",
            },
        },
    )
    with stop_at_commit(2):
        reporting.export_reports(warehouse, pages(), checks)
    (first,) = warehouse.read(CHECKS_REPORT.table).collect()
    assert "sla.hours" not in first

    for _ in range(2):
        reporting.export_reports(warehouse, pages(), checks)
    old_row, new_row = (
        warehouse.read(CHECKS_REPORT.table).orderBy("record_created").collect()
    )
    added_columns = {"sla.hours": "8", "attr_check_owner": "x", "attr_muted": "no"}
    assert old_row.asDict() == {**first.asDict(), **dict.fromkeys(added_columns)}
    expected = {**added_columns, "weight": "4", "muted": None, "check_owner": ""}
    assert {name: new_row[name] for name in expected} == expected


@pytest.fixture
def stored(warehouse):
    """Return a helper that appends pages to a report and reads its table back."""

    def append(report, pages_df):
        with warehouse.transaction() as txn:
            reporting.append_pages(txn, report, pages_df)
        return warehouse.read(report.table)

    return append


def test_column_name_collisions_preserve_all_values(pages, stored):
    attributes = {"check_id": "c", "attr_check_id": "d", "": "e"}
    (row,) = stored(
        CHECKS_REPORT, pages({"id": "a", "check_id": "b", "attributes": attributes})
    ).collect()
    names = [
        "check_id",
        "field_check_id",
        "attr_attr_check_id",
        "attr_check_id",
        "attr_",
    ]
    assert [row[name] for name in names] == ["a", "b", "c", "d", "e"]


def test_standard_attributes_ignore_top_level_fields_with_same_name(
    pages, stored, warehouse
):
    stored(
        CHECKS_REPORT,
        pages(
            {"attributes": {"stage": "Pre"}},
            {"stage": "TOP", "attributes": {"Stage": "Post"}},
        ),
    )
    df = CHECKS_REPORT.usual_columns(warehouse.snapshot())
    assert to_multiset(df.select("stage", "weight")) == to_multiset(
        [("Pre", None), ("Post", None)]
    )


def test_fields_differing_only_by_case_are_not_overwritten(pages, stored, warehouse):
    pages_df = pages(
        {"id": "a", "name": "real", "ID": "other", "Name": "shadow", "x": 1, "X": 2},
        {"Y": 3},
        {"y": 4},
    )
    reporting.store_dataset_records(pages_df, warehouse, "records")
    for df in (stored(DATASETS_REPORT, pages_df), warehouse.read("records")):
        first = df.filter("id = 'a'").select(
            "name", "field_id", "field_name", "x", "field_x"
        )
        assert first.collect() == [("real", "other", "shadow", "1", "2")]
        assert to_multiset(df.select("y")) == to_multiset(zip([None, "3", "4"]))


def test_stores_thousands_of_attribute_keys(pages, warehouse):
    attributes = {f"key{i}": str(i) for i in range(2_500)}
    reporting.export_reports(warehouse, pages(), pages({"attributes": attributes}))
    assert (
        warehouse.read(CHECKS_REPORT.table).first().asDict().items()
        >= attributes.items()
    )
    assert len(expand_attributes(pages({"attributes": attributes}))[1]) == len(
        attributes
    )


def test_daily_runs_match_single_backfill(spark, pages, warehouse, tmp_path):
    checks = pages(
        {"attributes": {"muted": "a1"}}, {"muted": "f2", "attributes": {"muted": "a2"}}
    )
    daily_warehouse = Warehouse(spark, str(tmp_path / "daily"))
    for day in (1, 2):
        reporting.export_reports(
            daily_warehouse, pages(), checks.filter(f"page_id = {day}")
        )
    reporting.export_reports(warehouse, pages(), checks)
    tables = [wh.read(CHECKS_REPORT.table) for wh in (daily_warehouse, warehouse)]
    assert tables[0].schema == tables[1].schema and to_multiset(
        tables[0]
    ) == to_multiset(tables[1])
    assert to_multiset(tables[0].select("muted", "field_muted")) == to_multiset(
        [("a1", None), ("a2", "f2")]
    )


def test_late_arriving_page_file_is_appended_once(warehouse, tmp_path):
    files = {
        "1/0_1": '{"content":\n[{"id":"a"}]}',
        "2/0_2": '{"content":[{"id":"b"},{}]}',
    }
    files |= {"2/1_3": '{"content":[{"id":"cut"}', "notes": "{}"}
    for name, body in files.items():
        path = (
            tmp_path / "saved" / "check_pages" / "2025-01-01T09-00-00" / f"{name}.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        reporting.import_page_files(str(tmp_path / "saved"), warehouse)
    assert warehouse.snapshot().version == 3
    assert to_multiset(
        warehouse.read(CHECKS_REPORT.table).select("check_id")
    ) == to_multiset(zip(["a", "b", None]))
    page_log = warehouse.read(reporting.PAGE_LOG).select(
        "page_id", "usable", "report_rows", "filled_cells"
    )
    assert to_multiset(page_log) == to_multiset(
        [(1, True, 1, 4), (2, True, 2, 7), (3, False, 0, 0)]
    )


def test_dataset_changes_ignore_incomplete_listings(frame):
    listings = [
        (1, {"a": "A", "b": "B"}),
        (2, {"c": "lost page"}),
        (1, {"a": "renamed"}),
        (1, {}),
        (1, {"b": "back"}),
    ]
    rows = []
    for day, (total, names) in enumerate(listings, 1):
        body = {
            "totalPages": total,
            "content": [{"id": key, "name": name} for key, name in names.items()],
        }
        rows.append((day, 1, datetime(2025, 1, day), 0, 200, json.dumps(body)))
    changes = dataset_listing_changes(frame("dataset_pages", rows))
    assert to_multiset(
        changes.selectExpr(
            "day(previous_at)", "day(exported_at)", "change", "dataset_name"
        )
    ) == to_multiset(
        [
            (1, 3, "vanished", "B"),
            (3, 4, "vanished", "renamed"),
            (4, 5, "appeared", "back"),
        ]
    )


def test_append_report_casts_columns_to_truncated_strings(frame, warehouse):
    with warehouse.transaction() as txn:
        reporting.append_report(
            txn, "t", frame("n int, note string", [(1, "🚲" * 600)])
        )
        reporting.append_report(
            txn, "t", frame("tags array<int>, N int", [([1, 2], None)])
        )
    assert warehouse.read("t").dtypes == [
        (name, "string") for name in ("n", "note", "tags")
    ]
    assert to_multiset(warehouse.read("t")) == to_multiset(
        [("1", "🚲" * 500, None), (None, None, "[1,2]")]
    )


def test_stored_records_are_not_truncated_and_unusable_pages_are_counted(
    frame, pages, warehouse
):
    throttled = frame(
        "dataset_pages", [(9, 1, datetime(2025, 1, 1), 0, 429, '{"content":[{}]}')]
    )
    pages_df = pages({"label": "x" * 600}, {"extra": [1]}).union(throttled)
    assert reporting.store_dataset_records(pages_df, warehouse, "t") == 1
    stored_df = warehouse.read("t").select("label", "extra")
    assert to_multiset(stored_df) == to_multiset([("x" * 600, None), (None, "[1]")])
