"""Tests for validating and loading user-defined datasets. The invalid files are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import substring, substring_index

from tallyhouse.checks import metrics as M
from tallyhouse.checks.check import Check
from tallyhouse.checks.failed_rows import failed_rows_table
from tallyhouse.checks.suites import NOT_NEGATIVE
from tallyhouse.plans.declared import FILE_LOG, FILE_RESULTS, run_datasets
from tallyhouse.plans.loading import LOAD_LOG
from tallyhouse.schemas import INT, TEXT, table_schema
from tallyhouse.sources.csv_lines import CsvDataset
from tests.comparison import to_multiset

MONDAY = datetime(2025, 1, 6, 9)
TUESDAY = datetime(2025, 1, 7, 9)
CHECKS = [
    Check("parts", M.DuplicateCount("code"), name="repeated"),
    Check("parts", M.MinValue("n"), NOT_NEGATIVE, "least"),
    Check("parts", M.FailedRows("n > 9"), name="large"),
]


@pytest.fixture
def run(tmp_path, warehouse):
    """Return a helper that adds files to the ``parts`` dataset and runs the job."""
    schema = table_schema(code=TEXT, n=INT)
    datasets = [
        CsvDataset(name, schema, str(tmp_path / name))
        for name in ("parts", "never_sent")
    ]
    (tmp_path / "parts").mkdir()

    def run_job(files, checks=(), at=MONDAY, **options):
        for name, content in files.items():
            (tmp_path / "parts" / f"{name}.csv").write_text(content)
        run_datasets(datasets, checks, warehouse, at, **options)
        return to_multiset(warehouse.read("raw.parts"))

    return run_job


def test_each_file_is_checked_independently_using_its_header(run, warehouse):
    files = {
        "2025-01-01-a": "code,n\n07,1\n7,10\n8,2\n8,3\n",
        "2025-01-02-b": " N ,code\n-1.5,7\n",
        "2025-01-02-c": "code,amount\n9,1\n",
        "2025-01-03-d": "code,n\nx,1,extra\n",
    }
    assert run(files, CHECKS) == to_multiset([("07", 1), ("7", 10), ("8", 2), ("8", 3)])
    results = warehouse.read(FILE_RESULTS).join(warehouse.read(FILE_LOG), "file_id")
    values = (
        results.groupBy(substring("path", -5, 1), "header_status")
        .pivot("check_name")
        .sum("value")
    )
    assert to_multiset(values) == to_multiset(
        [
            ("a", "ok", 1, 1, 1),
            ("b", "reordered", 0, -1.5, 0),
            ("c", "changed", None, None, 0),
            ("d", "ok", None, None, None),
        ]
    )
    assert to_multiset(
        warehouse.read(failed_rows_table(CHECKS[0])).select("_line")
    ) == to_multiset(zip(["8,2", "8,3"]))
    causes = warehouse.read(LOAD_LOG).select(substring_index("cause", " in ", 1))
    assert to_multiset(causes) == to_multiset(
        zip([None, "changed header", "extra_fields"])
    )


def test_files_load_exactly_once_across_interruptions_and_reruns(
    run, warehouse, stop_at_commit
):
    with stop_at_commit(4):
        run(
            {
                "2025-01-01": "code,n\na,1\n",
                "undated": "code,n\nb,2\n",
                "2025-01-02": "x,y\nc,3\n",
            }
        )
    assert run({}) == to_multiset([("a", 1), ("b", 2)])
    assert run({"2025-01-01-late": "code,n\nd,4\n"}, at=TUESDAY) == to_multiset(
        [("a", 1), ("b", 2), ("d", 4)]
    )
    assert warehouse.read(FILE_LOG).count() == 4
    assert run({}, validate_headers=False, retry_rejected=True).total() == 4
