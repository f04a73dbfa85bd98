"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write tables use a fresh
temporary warehouse and return the data read back from it. Each module has a matching ``*_sql``
module with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    estimates,
    listings,
    loads,
    marts,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (marts, loads, quality, listings, reports, streams, estimates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
