"""Distributed listing and reading of directory trees with very many small files.

Spark's file readers start a task per directory and collect every file's status on the driver
before reading any. Here the listing is a DataFrame, so no single process holds all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit

from tallyhouse.session import create_literal_df
from tallyhouse.sources.files import Files

Store = Callable[[DataFrame], DataFrame]

# An entry's name is its URI-encoded path relative to the root, with a leading slash.
_ENTRY_SCHEMA = "name string, is_folder boolean"
_URI_SAFE_CHARS = "/:@&=+$,;!*'()"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20


def read_tree(spark: SparkSession, folder: str, suffix: str, store: Store) -> DataFrame:
    """Recursively read the ``path`` (a URI) and ``content`` of each file with the given suffix.

    The directory is listed once and ``store`` materializes the listing. A file is opened only if
    its content is used. As in Spark's readers, empty files and hidden paths are skipped. Falls back
    to those readers for file systems that only Hadoop can access.
    """
    root = quote(Files(spark, folder).qualified(folder), _URI_SAFE_CHARS)
    if not _is_arrow_accessible(root):
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        files_df = reader.load(folder, "binaryFile")
        return files_df.select(col("_metadata.file_path").alias("path"), "content")

    # Distribute the top two directory levels across tasks, which then list the rest recursively.
    entries_df = create_literal_df(spark, [("", True)], _ENTRY_SCHEMA)
    num_partitions = spark.sparkContext.defaultParallelism
    for recursive in (False, False, True):
        entries_df = _expand_folders(entries_df, root, suffix, recursive).repartition(
            num_partitions, "name"
        )
    return store(entries_df.select("name")).select(
        concat(lit(root), "name").alias("path"),
        _read_content(root, col("name")).alias("content"),
    )


def _is_arrow_accessible(root: str) -> bool:
    try:
        filesystem, root_path = fs.FileSystem.from_uri(root)
        return filesystem.get_file_info(root_path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError, ValueError):
        return False


def _expand_folders(
    entries_df: DataFrame, root: str, suffix: str, recursive: bool
) -> DataFrame:
    """Replace each directory in the listing with its contents."""

    def is_hidden(name: str) -> bool:
        is_marker = name.startswith("_") and "=" not in name
        return is_marker or name.startswith(".") or name.endswith("._COPYING_")

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(root)

        def list_folder(folder: str) -> Iterator[dict]:
            selector = fs.FileSelector(
                root_path + unquote(folder), allow_not_found=True
            )
            for file_info in filesystem.get_file_info(selector):
                if is_hidden(file_info.base_name):
                    continue
                name = f"{folder}/{quote(file_info.base_name, _URI_SAFE_CHARS)}"
                if file_info.type == fs.FileType.Directory:
                    yield from (
                        list_folder(name)
                        if recursive
                        else [{"name": name, "is_folder": True}]
                    )
                elif file_info.size and file_info.base_name.endswith(suffix):
                    yield {"name": name, "is_folder": False}

        rows = (row for batch in batches for row in batch.to_pylist())
        expanded = (
            entry
            for row in rows
            for entry in (list_folder(row["name"]) if row["is_folder"] else [row])
        )
        for chunk in batched(expanded, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk))

    return entries_df.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def _read_content(root: str, name: Column) -> Column:
    """Read the named file's bytes. Output is batched by byte size, however large the input batch."""

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root_path = fs.FileSystem.from_uri(root)
        for paths in batches:
            contents, batch_bytes = [], 0
            for file_count, path in enumerate(paths.to_pylist(), 1):
                with filesystem.open_input_file(root_path + unquote(path)) as file:
                    contents.append(file.read())
                batch_bytes += len(contents[-1])
                if batch_bytes >= _BYTES_PER_BATCH or file_count == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, batch_bytes = [], 0

    return read_files(name)
