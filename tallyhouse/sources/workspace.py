"""Intermediate tables that survive executor loss and are deleted when their job ends."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.session import default_settings, new_temp_path, shared_folder
from tallyhouse.sources.files import Files

# Once a table is written, its upstream shuffle files are no longer needed.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Workspace:
    """A job's scratch directory in shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, truncating its lineage and giving Spark accurate size statistics.

        A checkpoint retains its plan's size estimate. That can prevent a broadcast join, and in a
        loop every join multiplies the estimates until Spark spends minutes on the arithmetic
        alone.
        """
        return write_table(frame, self.new_path())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace that is deleted on exit. Pass the job's result to ``keep`` before then."""
    shared_root = shared_folder(spark)
    with Files(spark, shared_root).temporary_folder(shared_root) as folder:
        yield Workspace(spark, folder)


def keep(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in shared storage, outside any workspace."""
    return write_table(frame, new_temp_path(frame.sparkSession))


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to a new Parquet directory and read it back."""
    spark = frame.sparkSession
    with default_settings(spark, _RELEASE_SHUFFLES):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def measure(frame: DataFrame, aggregate: Column) -> int | float:
    """Compute one numeric aggregate of ``frame``, returning 0 if there is nothing to aggregate."""
    return frame.agg(aggregate).first()[0] or 0
