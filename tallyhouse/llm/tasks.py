"""Helpers for running the operators' Arrow functions in Spark tasks and building row keys."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tallyhouse.session import new_temp_path
from tallyhouse.sources.files import Files

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **options
) -> DataFrame:
    """Apply ``func(batches, **options)`` to each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        _copy_function_name(lambda batches: func(batches, **options), func), schema
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[..., pa.Table],
    schema: str,
    **options,
) -> DataFrame:
    """Apply ``func(table, **options)`` to each group. Callers must limit the group size."""
    ship_library(df.sparkSession)
    wrapper = _copy_function_name(lambda table: func(table, **options), func)
    return df.groupBy(*keys).applyInArrow(wrapper, schema)


def _copy_function_name(wrapper: Callable, wrapped: Callable) -> Callable:
    wrapper.__name__ = wrapped.__name__
    return wrapper


@functools.lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it."""
    if any(path.endswith("/tallyhouse.zip") for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("tallyhouse"), "tallyhouse"
        ):
            archive.writestr(name, source)
    path = f"{new_temp_path(spark)}/tallyhouse.zip"
    Files(spark, path).publish(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_source_files(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def digest(value: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256 hash."""
    return unhex(left(sha2(value, 256), lit(32)))


def row_key() -> Column:
    """Return a hash key that identifies a document by both its id and its text."""
    return digest(concat_ws(":", doc_id(), xxhash64(text_or_empty()))).alias("key")


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
