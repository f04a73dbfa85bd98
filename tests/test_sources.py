"""Tests for CSV files, saved pages and the warehouse. The malformed files are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.operators.listings import field
from tallyhouse.session import default_settings
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_lines import CsvDataset, read_lines, pin_file_splits
from tallyhouse.sources.csv_scan import csv_scan
from tallyhouse.sources.landing import (
    LENIENT,
    STRICT,
    is_record,
    parse_lines,
    parse_records,
)
from tallyhouse.sources.pages import FETCH_ORDER, read_page_files, read_pages
from tallyhouse.sources.tables import query_datasets
from tallyhouse.sources.warehouse import ConcurrentCommitError, NoSuchTable, Warehouse
from tallyhouse.sources.workspace import workspace
from tests.comparison import to_multiset
from tests.odd_tables import TEXTS

DIRTY_CSV = (
    'x,y,z\n1,NULL,2\n2,,3\n3,"",4\n4,x\n5,y,zz\n6,NA,1,9\n7,"a\nb",1,\n\n8,"c\nd"\n'
)


def test_csv_round_trip_is_lossless(spark, frame, tmp_path):
    ts = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    rows = [
        (s, s, Decimal("-0.50"), date(1, 1, 1), ts)
        for s in [*TEXTS, "\r", "a\rb", '""']
    ]
    rows.append((None,) * 5)
    df = frame("a string, b string, c decimal(18,2), d date, e timestamp_ntz", rows)
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        csv_files.read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(rows)


@pytest.fixture
def typed_rows(spark, tmp_path):
    """Return a helper that parses CSV text into ordered records, each with its rejection reason.

    The helper's ``tasks`` attribute holds the number of tasks that read the file.
    """

    def read(content, columns="a int, b string, c int", dialect=LENIENT):
        (tmp_path / "in.csv").write_bytes(content.encode())
        dataset = CsvDataset(
            "t", StructType.fromDDL(columns), str(tmp_path / "in.csv"), dialect
        )
        with workspace(spark) as ws:
            lines = read_lines(ws, dataset)
            records = parse_records(lines, "t", dataset.schema, dialect).filter(
                is_record()
            )
            read.tasks = len({path.split("/")[-1][:10] for path in lines.inputFiles()})
            return [
                (*row.record, row.reason)
                for row in records.orderBy("line_no", "record").collect()
            ]

    return read


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_lenient_csv_pads_short_rows_and_flags_invalid_rows(typed_rows, end):
    assert typed_rows(DIRTY_CSV.replace("\n", end)) == [
        (1, None, 2, None),
        (2, None, 3, None),
        (3, "", 4, None),
        (4, "x", None, None),
        (5, "y", None, "bad_value"),
        (6, "NA", 1, "extra_fields"),
        (7, f"a{end}b", 1, "extra_fields"),
        (8, f"c{end}d", None, None),
    ]


def test_strict_csv_has_no_padding_and_no_null_token(typed_rows):
    rows = typed_rows(DIRTY_CSV, dialect=STRICT)
    assert rows[0] == (1, "NULL", 2, None)
    assert rows[3] == (4, "x", None, "missing_fields")


def test_mixed_line_endings_preserve_values(typed_rows):
    rows = typed_rows(
        'a,b\r\n1,x\n2,y\r\n3,z\r4,"\r\n\n\r"\r\n5,end', "line int, reason string"
    )
    assert rows == [
        (n, text, None) for n, text in enumerate(["x", "y", "z", "\r\n\n\r", "end"], 1)
    ]


@pytest.mark.parametrize(
    ("records", "broken"),
    [
        (['1,"Acme', "2,B", "3,C"], [True, False, False]),
        (['1,Ac"me', "2,B", '3,C"'], [True, False, True]),
        (['1,"Acme', "2,B", '3,"C'], [True, False, True]),
        (["1,A", '2,"B"x', '3,"C""'], [False, True, True]),
    ],
)
def test_malformed_quoting_does_not_affect_other_records(typed_rows, records, broken):
    rows = typed_rows("\n".join(["a,b", *records]), "a int, b string")
    assert [row[-1] == "broken_quoting" for row in rows] == broken


def test_multiline_csv_file_is_split_across_tasks(spark, typed_rows):
    # Include values that look like records, and one that spans several file splits.
    texts = [*TEXTS, '\n7,"x"\n8,y\n', '"\n"', ",\n,"]
    rows = [(n, texts[n % len(texts)], texts[n % 7]) for n in range(1_500)] + [
        (1_500, "9,z\n" * 9_000, "")
    ]
    content = io.StringIO()
    csv.writer(content, quoting=csv.QUOTE_STRINGS).writerows([("a", "b", "c"), *rows])
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = typed_rows(content.getvalue(), "a int, b string, c string", STRICT)
    assert typed_rows.tasks > 5
    assert actual == [(*row, None) for row in rows]


def test_in_place_read_matches_staged_read(spark, tmp_path):
    files = {
        "dirty": DIRTY_CSV * 300,
        "long": 'x,y\r\n1,"' + "9,z\n" * 5_000 + '"\r2,b\r\n,\n,\n3,"open',
        "header only": "x,y\n",
        "blank": "\n\n",
        "empty": "",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    dataset = CsvDataset("t", StructType(), str(tmp_path))
    small_splits = default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"})
    with workspace(spark) as ws, small_splits, pin_file_splits(spark):
        in_place = to_multiset(read_lines(ws, dataset, in_place=True))
        assert in_place == to_multiset(read_lines(ws, dataset))
    assert in_place.total() == 300 * 10 + 6 + 1 + 2


def test_pinned_splits_preserve_line_numbers_when_parallelism_changes(spark, tmp_path):
    (tmp_path / "in.csv").write_text("".join(f"{n:0500}\n" for n in range(1, 2_001)))
    dataset = CsvDataset("t", StructType(), str(tmp_path))

    def count_matching_lines_after_scale_out():
        with workspace(spark) as ws:
            with default_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
                lines = read_lines(ws, dataset, in_place=True)
            with default_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
                return lines.filter("line_no = int(line)").count()

    with pin_file_splits(spark):
        assert count_matching_lines_after_scale_out() == 2_000
    with pytest.raises(PySparkException, match="split anew"):
        count_matching_lines_after_scale_out()


def test_csv_scan_type_inference_ignores_missing_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "n,x.y,ok,word,none\n007,1,true,a,NaN\nN/A,2.5,NULL,1,\n"
    )
    df = csv_scan(spark, str(tmp_path / "in.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        *["string"] * 2,
    ]
    assert to_multiset(df) == to_multiset(
        [(7, 1.0, True, "a", None), (None, 2.5, None, "1", None)]
    )


def test_csv_scan_resolves_columns_by_header_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,x\n")
    (tmp_path / "2.csv").write_text('"B", a ,a\ny,2,z\n')
    assert to_multiset(csv_scan(spark, str(tmp_path))) == to_multiset(
        [(1, "x"), (2, "y")]
    )
    (tmp_path / "3.csv").write_text("a\n1,2\n")
    with pytest.raises(ValueError, match="wider"):
        csv_scan(spark, str(tmp_path))


def test_parse_lines_rejects_conflicting_column_types(frame):
    schemas = {"a": StructType.fromDDL("id int"), "b": StructType.fromDDL("id string")}
    with pytest.raises(ValueError, match="two types"):
        parse_lines(frame("landing_lines", []), schemas)


def test_page_files_from_different_listings_stay_separate(spark, tmp_path):
    files = {
        "7/0_10": '{"id":"c"}',
        "7/1_9": '{"id":"a"},\n{"id":"b"}',
        "8/0_11": '{"id":"d"}',
    }
    for name, records_json in files.items():
        path = tmp_path / "2025-01-01T09-00-00.5" / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f'{{"content": [{records_json}]}}\n')
    records = read_pages(read_page_files(spark, str(tmp_path)), "id").orderBy(
        *FETCH_ORDER
    )
    assert records.select("account_id", field("id")).collect() == [
        (7, "a"),
        (7, "b"),
        (7, "c"),
        (8, "d"),
    ]
    assert records.first().exported_at == datetime(2025, 1, 1, 9, 0, 0, 500_000)


def test_views_avoid_namespace_collisions_and_reflect_latest_snapshot(
    spark, frame, tmp_path
):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    for i, name in enumerate(["a.t", "b.t", "a_b.c", "a.b_c", "a.t"]):
        with warehouse.transaction() as txn:
            txn.append(name, frame("n int", [(i,)]))
        warehouse.snapshot().register_views()
    sql = "SELECT " + ", ".join(
        f"(SELECT sum(n) FROM {view})" for view in ("a_t", "b_t", "`a_b.c`", "`a.b_c`")
    )
    assert warehouse.spark.sql(sql).collect() == [(4, 1, 2, 3)]


def test_query_datasets_runs_arbitrary_sql_without_leaking_views(spark, frame):
    sql = "WITH big AS (SELECT * FROM numbers WHERE n > 1) SELECT '{x}', n FROM big -- all\n;"
    assert query_datasets(sql, {"numbers": frame("n int", [(1,), (2,)])}).collect() == [
        ("{x}", 2)
    ]
    assert not spark.catalog.tableExists("numbers")


def test_transaction_commits_atomically(spark, frame, warehouse, stop_at_commit):
    def write_both_tables():
        with warehouse.transaction("both") as txn:
            txn.append("area.a", frame("n int", [(1,)]))
            txn.append("area.b", txn.read("area.a"))
            assert not warehouse.exists("area.a")

    with stop_at_commit(1):
        write_both_tables()
    assert not warehouse.done("both")
    with pytest.raises(NoSuchTable):
        warehouse.read("area.a")

    write_both_tables()
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.done("both")
    assert (
        reopened.read("area.a").collect() == reopened.read("area.b").collect() == [(1,)]
    )


def test_new_reader_sees_latest_commit(spark, warehouse):
    for version in range(1, 20):
        with warehouse.transaction():
            pass
        assert Warehouse(spark, warehouse.root).snapshot().version == version


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(ConcurrentCommitError), warehouse.transaction() as slow_txn:
        slow_txn.create_table("slow", "n int")
        with Warehouse(spark, warehouse.root).transaction() as fast_txn:
            fast_txn.create_table("fast", "n int")
    assert list(warehouse.snapshot().tables) == ["fast"]


def test_append_resolves_columns_by_name_and_create_table_is_idempotent(
    frame, warehouse
):
    with warehouse.transaction() as txn:
        txn.create_table("t", "a bigint, b string, c int")
        txn.append("t", frame("B string, a int", [("x", 1)]))
        txn.create_table("t", "other date")
        with pytest.raises(ValueError, match="no columns"):
            txn.append("t", frame("d int", []))
    assert warehouse.read("t").collect() == [(1, "x", None)]


def test_reader_keeps_its_snapshot_when_table_is_replaced(frame, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("t", frame("n int", [(1,)]))
    original_df = warehouse.read("t")
    with warehouse.transaction() as txn:
        txn.replace("t", original_df.withColumn("n", col("n") + 1))
    assert (original_df.collect(), warehouse.read("t").collect()) == ([(1,)], [(2,)])


@pytest.mark.parametrize("name", ["", "..", "a/b", "a..b"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.folder(name)
