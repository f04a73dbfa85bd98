"""Read source tables by their declared names, and query named datasets with SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import RETAIL_SCHEMAS, SOURCE_SCHEMAS

# Cap the micro-batch size so that a restart reprocesses only a small part of a backlog.
MAX_BATCH_BYTES = 2**40


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table: a single Parquet file or a directory of them."""
    return f"{folder}/{name}.parquet"


def table_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a declared source table."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(folder, name))


def scan_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = RETAIL_SCHEMAS
) -> dict[str, DataFrame]:
    """Read several declared source tables, by default the nine retail tables."""
    return {name: table_scan(spark, folder, name) for name in names}


def table_stream(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a declared source table as a stream of the files that are added to it."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
        table_path(folder, f"{{{name}}}")
    )


def register_datasets(datasets: Mapping[str, DataFrame]) -> None:
    """Create or replace a temporary view for each named DataFrame. No data is materialized."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)


def query_datasets(sql: str, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Run a SQL query against the named DataFrames without changing the session's views."""
    spark = next(iter(datasets.values())).sparkSession
    bindings = {f"dataset_{index}": df for index, df in enumerate(datasets.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(datasets, bindings)
    )
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **bindings)
