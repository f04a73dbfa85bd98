"""Lossless reading and writing of CSV files with headers."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, NullType, StructType

from tallyhouse.functions.columns import named

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark only distinguishes a quoted empty string from null when nullValue is non-empty.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}


def prepare_for_csv(df: DataFrame) -> DataFrame:
    """Add numeric suffixes to duplicate column names and serialize nested columns to JSON."""
    name_counts, output_names = Counter(), []
    for name in df.columns:
        name_counts[name.lower()] += 1
        output_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}#{name_counts[name.lower()]}"
        )
    string_columns = {}
    for name, column in zip(output_names, df.schema):
        if isinstance(column.dataType, (StructType, ArrayType, MapType)):
            string_columns[name] = to_json(named(name))
        elif isinstance(column.dataType, NullType):
            string_columns[name] = named(name).cast("string")
    return df.toDF(*output_names).withColumns(string_columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header row. Values round-trip exactly through ``read_csv``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return (
        spark.read.schema(schema).options(**_READ_OPTIONS, mode="FAILFAST").csv(paths)
    )
