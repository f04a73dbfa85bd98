"""Tests that task retries do not drop or duplicate rows."""

from datetime import date

import pytest
from pyspark import TaskContext

from tallyhouse.plans import loading
from tallyhouse.sources.tables import table_scan, table_stream
from tallyhouse.streaming.loads import incremental_load
from tests.comparison import to_multiset
from tests.odd_tables import write_table

BRANDS = [(brand_id, f"Brand {brand_id}") for brand_id in range(50)]


@pytest.fixture
def folder(tmp_path):
    """Write one valid brands delivery and one with a synthetic malformed record."""
    valid_lines = [
        (1, key + 2, "brands", date(2025, 1, 1), f"{key},{name}")
        for key, name in BRANDS
    ]
    write_table(
        tmp_path,
        "landing_lines",
        [*valid_lines, (2, 2, "brands", date(2025, 1, 2), "x")],
    )
    return str(tmp_path)


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits all of them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is meant to fail")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_batch_loads_are_retry_safe(spark, folder, warehouse):
    lines = fail_first_attempt(table_scan(spark, folder, "landing_lines"))
    loading.load_deliveries(lines, warehouse)
    assert to_multiset(warehouse.read("raw.brands")) == to_multiset(BRANDS)
    assert loading.csv_load(lines, "brands", warehouse, "counted") == 1
    assert warehouse.read("counted").count() == len(BRANDS)


def test_streaming_load_is_retry_safe(spark, folder, warehouse):
    incremental_load(
        fail_first_attempt(table_stream(spark, folder, "landing_lines")), warehouse
    )
    assert to_multiset(warehouse.read("raw.brands")) == to_multiset(BRANDS)
    assert warehouse.read(loading.QUARANTINE).count() == 1
