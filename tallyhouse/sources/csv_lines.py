"""Read CSV files of any size in parallel splits, producing records with line numbers.

A task that starts mid-file can't know whether it is inside a quoted field, so physical lines are
assigned positions first. A line with an odd number of quotes opens or closes a multiline field,
and counting those few lines per split is enough to pair them across the whole file. Only the lines
within such a pair are shuffled, to be merged into one record.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_fields import closes_quoted_field, opens_quoted_field
from tallyhouse.session import default_settings, attach_observation
from tallyhouse.sources.landing import FILE_COLUMNS, LENIENT, CsvDialect
from tallyhouse.sources.workspace import Workspace

_SPLIT_KEY = ["file_id", "split"]
# The last date in a file's path is its delivery date.
_DELIVERY_DATE_PATTERN = r".*(?<![0-9])([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"
_UP_TO_UNQUOTED_CR_PATTERN = r'(?:"[^"]*+"|[^\r])++'


@dataclass(frozen=True)
class CsvDataset:
    """A table's schema and the location of its CSV files: a file, directory or glob pattern."""

    name: str
    schema: StructType
    path: str
    dialect: CsvDialect = LENIENT


def list_files(
    spark: SparkSession, dataset: CsvDataset, today: date | None = None
) -> DataFrame:
    """Return ``FILE_COLUMNS`` and ``path`` for a dataset's non-empty files without opening them."""
    files_df = spark.read.load(dataset.path, "binaryFile", recursiveFileLookup=True)
    paths_df = files_df.select(col("_metadata.file_path").alias("path"))
    return paths_df.select(*_file_columns(dataset, today), "path")


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits stable within the context, even if executors are added or removed."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    min_partitions = spark.conf.get("spark.sql.leafNodeDefaultParallelism", parallelism)
    return default_settings(spark, {"spark.sql.files.minPartitionNum": min_partitions})


def read_lines(
    work: Workspace,
    dataset: CsvDataset,
    file_filter: Column | None = None,
    today: date | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Read a dataset's files as landing lines, with a header or a complete record per ``line``.

    ``file_id`` is a hash of the file's path, and ``delivered_on`` is the last date in that path,
    defaulting to ``today``. ``file_filter`` is a predicate on those two columns; files that don't
    match aren't read. Line endings may be any mix of CRLF, LF and CR, and line breaks inside quotes
    are preserved. Lines with unmatched quotes aren't merged, so parsing flags them as broken quoting.

    The lines are materialized in ``work``. With ``in_place`` they are only counted, and the result
    reads the source files directly, which is cheaper if it is used once. In that case, call this
    function and consume its result within one ``pin_file_splits`` block: reading raises if a line's
    position has changed since it was counted.
    """
    text_df = work.spark.read.text(
        dataset.path, lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        "value",
    )
    text_df = text_df.select("*", *_file_columns(dataset, today)).filter(
        lit(True) if file_filter is None else file_filter
    )
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    indexed_df = text_df.select(
        "path",
        *_SPLIT_KEY,
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
        when(quote_count % 2 == 1, opens_quoted_field(line)).alias("opens"),
        when(quote_count % 2 == 1, closes_quoted_field(line)).alias("closes"),
    )
    raw_df = indexed_df if in_place else work.store(indexed_df)
    offsets_df, observation = attach_observation(
        _compute_split_offsets(raw_df), unbalanced=F.sum("odd")
    )
    splits_df = offsets_df.select(
        *_file_columns(dataset, today),
        "split",
        "first_place",
        "last_place",
        "shift",
        "odd_before",
    )
    numbered_df = raw_df.join(work.store(splits_df), _SPLIT_KEY, "left").withColumns(
        {"dataset": lit(dataset.name), "line_no": _line_number(dataset)}
    )
    lines_df = numbered_df.select(*FILE_COLUMNS, "line_no", "line")
    if dataset.dialect.line_breaks_in_text and observation.get.get("unbalanced"):
        lines_df = _merge_multiline_records(
            lines_df, work.store(_find_multiline_records(numbered_df))
        )
    return _strip_line_endings(lines_df)


def _file_columns(dataset: CsvDataset, today: date | None) -> list[Column]:
    delivery_date = regexp_extract("path", _DELIVERY_DATE_PATTERN, 1).try_cast("date")
    return [
        xxhash64("path").alias("file_id"),
        lit(dataset.name).alias("dataset"),
        coalesce(delivery_date, lit(today)).alias("delivered_on"),
    ]


def _line_number(dataset: CsvDataset) -> Column:
    position = col("place")
    is_in_range = position.between(col("first_place"), col("last_place"))
    split_changed_error = raise_error(
        f"the files of {dataset.name} changed or were split anew while read"
    )
    return when(is_in_range, position + col("shift")).otherwise(split_changed_error)


def _compute_split_offsets(raw_df: DataFrame) -> DataFrame:
    """Compute each split's position range and its offset (``shift``) from positions to line numbers.

    Also count the lines with an odd number of quotes in the split and in the file's earlier splits.
    """
    split_stats_df = raw_df.groupBy("path", *_SPLIT_KEY).agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        count("*").alias("lines"),
        count("opens").alias("odd"),
    )
    prior_splits = (
        Window.partitionBy("file_id")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return split_stats_df.select(
        *("path", "split", "first_place", "last_place", "odd"),
        (zeroifnull(F.sum("lines").over(prior_splits)) + 1 - col("first_place")).alias(
            "shift"
        ),
        zeroifnull(F.sum("odd").over(prior_splits)).alias("odd_before"),
    )


def _find_multiline_records(numbered_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first`` line number."""
    rank = col("odd_before") + row_number().over(
        Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    )
    quote_pairs_df = (
        numbered_df.filter(isnotnull("opens"))
        .withColumn("pair", shiftright(rank + 1, 1))
        .groupBy("file_id", "pair")
        .agg(
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
            (min_by("opens", "line_no") & max_by("closes", "line_no")).alias("fits"),
        )
    )
    return quote_pairs_df.filter(col("fits") & (col("first") < col("last"))).select(
        "file_id", "first", explode(sequence("first", "last")).alias("line_no")
    )


def _merge_multiline_records(lines_df: DataFrame, multiline_df: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    merged_df = (
        lines_df.join(multiline_df, ["file_id", "line_no"])
        .groupBy(*FILE_COLUMNS, "first")
        .agg(array_join(sorted_lines, "\n").alias("line"))
        .withColumnRenamed("first", "line_no")
    )
    return lines_df.join(multiline_df, ["file_id", "line_no"], "left_anti").unionByName(
        merged_df
    )


def _strip_line_endings(lines_df: DataFrame) -> DataFrame:
    """Strip each line's trailing CR and split it into records at unquoted CRs.

    Records separated only by a CR share a line number, but never the header's.
    """
    line = col("line")
    stripped = when(
        line.endswith("\r"), substring(line, 1, length(line) - 1)
    ).otherwise(line)
    records = when(
        line.contains("\r"),
        regexp_extract_all(line, lit(_UP_TO_UNQUOTED_CR_PATTERN), 0),
    )
    line_no = greatest("line_no", least(col("pos") + 1, lit(2)))
    return (
        lines_df.withColumn("line", stripped)
        .select(*FILE_COLUMNS, "line_no", posexplode(records.otherwise(array(line))))
        .select(
            "file_id",
            line_no.alias("line_no"),
            *FILE_COLUMNS[1:],
            col("col").alias("line"),
        )
    )
