"""A file-based warehouse with atomic multi-table commits.

Loading and publishing need multi-table transactions, which plain Parquet doesn't provide. Spark
therefore always writes to new directories, and a small JSON commit file, written last, lists each
table's paths and the completed steps. A job that fails before the commit has changed nothing, and
one that fails after it finds its step completed on restart. Nothing is ever deleted.
"""

from __future__ import annotations

import copy
import hashlib
import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.session import create_literal_df
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.files import Files

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)*")
_PARTITION_COLUMN = "warehouse_part"


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. Nothing was changed, and the job can be retried."""


class NoSuchTable(LookupError):
    """The requested table does not exist in the warehouse."""


class Snapshot:
    """The tables and completed steps of a warehouse as of one commit."""

    def __init__(
        self, spark: SparkSession, version: int, tables: dict, steps: Iterable[str]
    ):
        self.spark = spark
        self.version = version
        self.tables = tables
        self.steps = set(steps)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def paths(self, name: str) -> list[str]:
        """Return the table's data files and directories."""
        return list(self._table(name)["paths"])

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the tables' data paths, for change detection."""
        return hashlib.sha256(
            json.dumps([self.paths(name) for name in names]).encode()
        ).hexdigest()

    def read(self, name: str, paths: list[str] | None = None) -> DataFrame:
        """Read the table or a subset of its files. Columns missing from a file are null."""
        schema = self.schema(name)
        paths = self.paths(name) if paths is None else paths
        if not paths:
            return create_literal_df(self.spark, [], schema)
        if self._table(name)["format"] == "csv":
            return read_csv(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def register_views(self) -> None:
        """Create or replace a temporary view for every table. No data is copied.

        The table ``raw.stores`` is registered under that name in backticks, and as ``raw_stores``
        unless that alias is ambiguous. The views reflect this snapshot regardless of later commits.
        """
        alias_counts = Counter(name.replace(".", "_").lower() for name in self.tables)
        for name in self.tables:
            df = self.read(name)
            alias = name.replace(".", "_")
            df.createOrReplaceTempView(quoted(name))
            if alias_counts[alias.lower()] == 1:
                df.createOrReplaceTempView(quoted(alias))

    def _table(self, name: str) -> dict:
        if name not in self.tables:
            raise NoSuchTable(f"the warehouse has no table {name}")
        return self.tables[name]


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads see the transaction's own uncommitted writes."""

    def __init__(self, warehouse: Warehouse, base: Snapshot):
        super().__init__(
            base.spark, base.version + 1, copy.deepcopy(base.tables), base.steps
        )
        self._warehouse = warehouse

    def create_table(self, name: str, columns: StructType | str) -> None:
        """Create an empty table from a schema or DDL column list if it doesn't exist."""
        if name not in self.tables:
            schema = (
                StructType.fromDDL(columns) if isinstance(columns, str) else columns
            )
            self._define(name, schema)

    def create_tables(self, schemas: Mapping[str, StructType], namespace: str) -> None:
        """Create any of the given tables that don't exist in ``namespace``."""
        for name, schema in schemas.items():
            self.create_table(f"{namespace}.{name}", schema)

    def add_columns(self, name: str, columns: Iterable[StructField]) -> None:
        """Add columns to a table without rewriting its data. They are null for existing rows."""
        self._table(name)["schema"] = StructType(
            [*self.schema(name), *columns]
        ).jsonValue()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name, creating the table if needed. Omitted columns are null."""
        self.create_table(name, df.schema)
        schema = self.schema(name)
        unknown_columns = {col.lower() for col in df.columns} - {
            col.lower() for col in schema.names
        }
        if unknown_columns:
            raise ValueError(f"table {name} has no columns {sorted(unknown_columns)}")
        self._write(name, df.to(schema))

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the table with ``df``, stored as ``parquet`` or ``csv``."""
        self._define(name, df.schema, file_format)
        self._write(name, df)

    def attach(self, name: str, paths: Iterable[str]) -> None:
        """Add Parquet files or directories to a table in place. Extra columns are ignored."""
        self._table(name)["paths"] += [
            self._warehouse.files.qualified(path) for path in paths
        ]

    def keep_only(self, name: str, paths: Iterable[str]) -> None:
        """Restrict the table to the given subset of its files."""
        self._table(name)["paths"] = list(paths)

    def copy_table(self, source: str, target: str) -> None:
        """Create or replace ``target`` as a shallow clone of ``source``, without copying data."""
        self.tables[target] = copy.deepcopy(self._table(source))

    def _define(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> None:
        schema_json = schema.toNullable().jsonValue()
        self.tables[_validate_table_name(name)] = {
            "schema": schema_json,
            "format": file_format,
            "paths": [],
        }

    def _write(self, name: str, df: DataFrame) -> None:
        folder = self._warehouse.new_folder(name)
        if self._table(name)["format"] == "csv":
            write_csv(df, folder)
        else:
            df.write.parquet(folder)
        self._table(name)["paths"].append(folder)


class Warehouse:
    """A collection of tables named ``namespace.table`` under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.qualified(root)
        self._latest = Snapshot(spark, 0, {}, ())

    def folder(self, name: str) -> str:
        """Return the table's data directory."""
        return f"{self.root}/{_validate_table_name(name).replace('.', '/')}"

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``folder(name)``, prefixed with the next commit version."""
        return f"{self.folder(name)}/{self._latest.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def write_parts(
        self, name: str, df: DataFrame, partition_by: Column | str
    ) -> dict[str, str]:
        """Write one new directory per partition in a single pass, for transactions to ``attach``.

        If ``partition_by`` is a column name, that column is omitted from the data files.
        """
        folder = self.new_folder(name)
        part_col = _PARTITION_COLUMN
        while part_col in map(str.lower, df.columns):
            part_col += "_"
        by_name = isinstance(partition_by, str)
        output_df = (
            df.withColumnRenamed(partition_by, part_col)
            if by_name
            else df.withColumn(part_col, partition_by)
        )
        output_df.write.partitionBy(part_col).parquet(folder)
        partition_paths = self.files.matching(f"{folder}/{part_col}=*")
        return {unquote(path.rpartition("=")[2]): path for path in partition_paths}

    def snapshot(self) -> Snapshot:
        """Return the snapshot of the latest commit made by any job."""
        # Versions have no gaps, so exponential search finds the latest of thousands in a few probes.
        version, stride = self._latest.version, 1
        while stride:
            if self.files.exists(self._commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._latest.version:
            state = json.loads(self.files.read_text(self._commit_path(version)))
            self._latest = Snapshot(
                self.spark, version, state["tables"], state["steps"]
            )
        return self._latest

    def exists(self, name: str) -> bool:
        return name in self.snapshot().tables

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def done(self, step: str) -> bool:
        """Return whether a committed transaction has recorded ``step``."""
        return step in self.snapshot().steps

    def done_under(self, job: str) -> list[str]:
        """Return the job's completed steps, sorted and without the ``job/`` prefix."""
        steps = self.snapshot().steps
        return sorted(
            step.removeprefix(f"{job}/") for step in steps if step.startswith(f"{job}/")
        )

    @contextmanager
    def transaction(self, *steps: str) -> Iterator[Transaction]:
        """Commit the block's changes and mark ``steps`` as completed, unless the block raises."""
        txn = Transaction(self, self.snapshot())
        if txn.steps.intersection(steps):
            raise ConcurrentCommitError(
                f"already done: {sorted(txn.steps.intersection(steps))}"
            )
        txn.steps.update(steps)
        yield txn
        state = json.dumps({"tables": txn.tables, "steps": sorted(txn.steps)})
        try:
            self.files.publish_text(self._commit_path(txn.version), state)
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"another job made commit {txn.version}"
            ) from exc
        self._latest = Snapshot(self.spark, txn.version, txn.tables, txn.steps)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a table name")
    return name
