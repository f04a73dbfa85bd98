"""Manage small control files on any file system configured for the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Files:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``publish``."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Write a new file atomically. Raises if it already exists."""
        temp_path = self._path(
            self._path(path).getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file. Raises instead of overwriting an existing destination."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named directory under ``parent`` and delete it on exit."""
        folder = self._path(f"{parent}/tallyhouse-{uuid.uuid4().hex}")
        self._system.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._system.delete(folder, True)


def data_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of the DataFrame's input files."""
    return sorted(uri_to_path(uri) for uri in df.inputFiles())


def uri_to_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of ``Files.qualified``."""
    return unquote(uri).replace(":///", ":/", 1)
