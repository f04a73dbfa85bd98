"""Read CSV files with schema inference, matching columns by header name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tallyhouse.functions.csv_fields import (
    column_names,
    narrowest_type,
    parse_value,
    split_fields,
    excluded_type_mask,
    unquote,
)
from tallyhouse.functions.text import null_if_missing
from tallyhouse.sources.csv_lines import CsvDataset, read_lines
from tallyhouse.sources.landing import FILE_COLUMNS, is_record
from tallyhouse.sources.workspace import Workspace, keep, workspace

INFERRED_TYPES = {
    "empty": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


@dataclass(frozen=True)
class CsvScan:
    """The profile and records of CSV files whose columns are defined only by their headers.

    ``files`` has ``FILE_COLUMNS``, the trimmed, lowercase header ``names``, the number of
    ``records``, and ``well_formed``: quoting is valid and no record has more fields than the header.
    ``records`` has the lines with their file's ``names`` and their ``values``, null where missing.
    If a column name is duplicated, its first occurrence is used.
    """

    files: DataFrame
    records: DataFrame

    def column_types(self) -> dict[str, DataType]:
        """Infer the narrowest type for each column in any header, using values from all files."""
        columns_df = self.files.select(
            "evidence", posexplode("names").alias("index", "name"), "names"
        )
        types_df = (
            columns_df.filter(_column_index(col("name")) == col("index"))
            .groupBy("name")
            .agg(
                F.min("index"),
                narrowest_type(bit_or(try_element_at("evidence", "index"))),
            )
        )
        sorted_columns = sorted(
            (index, name, type_name) for name, index, type_name in types_df.collect()
        )
        return {
            name: INFERRED_TYPES[type_name] for _, name, type_name in sorted_columns
        }

    def table(self, types: Mapping[str, DataType]) -> DataFrame:
        """Select the given typed columns from all records. Missing or unparsable values are null."""
        return self.records.select(*typed_columns(types))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers into one DataFrame, inferring each column's narrowest type.

    Missing-value tokens become null first, so one ``N/A`` doesn't make a numeric column a string.
    Column order may differ between files. Raises ``ValueError`` if any file is malformed.
    """
    with workspace(spark) as work:
        scan = profile_lines(work, read_lines(work, CsvDataset("", StructType(), path)))
        if not scan.files.filter(~col("well_formed")).isEmpty():
            raise ValueError(
                f"{path} has broken quoting or a record wider than its header"
            )
        return keep(scan.table(scan.column_types()))


def profile_lines(work: Workspace, lines_df: DataFrame) -> CsvScan:
    """Profile landing lines by file, shuffling only a few aggregates per column."""
    file_key = ["file_id", "dataset"]
    headers_df = lines_df.filter("line_no = 1").select(
        *file_key, column_names(col("line")).alias("names")
    )
    values = transform(
        split_fields(col("line")), lambda field: null_if_missing(unquote(field))
    )
    parsed_df = lines_df.join(work.store(headers_df), file_key, "left").withColumn(
        "values", when(is_record(), values)
    )
    is_well_formed = coalesce(
        size("values") <= size("names"), ~is_record() & isnotnull("names")
    )
    cells_df = parsed_df.select(
        *FILE_COLUMNS,
        "names",
        is_well_formed.alias("fits"),
        is_record().alias("is_record"),
        posexplode_outer("values").alias("index", "value"),
    )
    column_stats_df = cells_df.groupBy(*FILE_COLUMNS, "names", "index").agg(
        count_if("is_record").alias("records"),
        bool_and("fits").alias("fits"),
        bit_or(excluded_type_mask(col("value"))).alias("ruled_out"),
    )
    type_mask_entry = when(col("index") < size("names"), struct("index", "ruled_out"))
    file_stats_df = column_stats_df.groupBy(*FILE_COLUMNS, "names").agg(
        F.sum(when(zeroifnull("index") == 0, col("records"))).alias("records"),
        bool_and("fits").alias("well_formed"),
        map_from_entries(collect_list(type_mask_entry)).alias("evidence"),
    )
    return CsvScan(work.store(file_stats_df), parsed_df.filter(is_record()))


def inferred_type(name: str) -> Column:
    """Return a column's ``INFERRED_TYPES`` key, or null if it is absent. Use on ``CsvScan.files``."""
    index = _column_index(lit(name))
    return when(index >= 0, narrowest_type(try_element_at("evidence", index)))


def typed_columns(types: Mapping[str, DataType]) -> list[Column]:
    """Build expressions that parse the named columns of ``CsvScan.records`` as the given types."""
    return [
        parse_value(get("values", _column_index(lit(name.lower()))), data_type).alias(
            name
        )
        for name, data_type in types.items()
    ]


def _column_index(name: Column) -> Column:
    return (array_position("names", name) - 1).cast("int")
