"""Helpers for comparing a DataFrame with expected rows or with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import Query
from tallyhouse.session import map_concurrently


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB, within floating-point tolerance."""
    actual, expected = df.toArrow(), run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by floating-point columns last so that rounding errors can't change the row order.
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                rows = [table.slice(index, 1) for table in (actual, expected)]
                assert _same(
                    *pair
                ), f"{name} differs: {[row.to_pylist() for row in rows]}"


def assert_query_matches_sql(
    spark: SparkSession, query: Query, sql: str, data_dirs: Iterable[str]
) -> None:
    """Run ``assert_matches_sql`` on several directories concurrently, each in its own session."""

    def compare(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark.newSession(), data_dir), data_dir, sql)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    map_concurrently(spark, compare, data_dirs)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
