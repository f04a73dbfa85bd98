"""Parse the saved JSON pages of a data-quality service into records.

A page's body is ``{"totalPages": n, "content": [...]}``. It is *usable* if the HTTP status was 200
and the whole body is such an object. A *listing* is one account's pages in one export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, regexp_replace, when

from tallyhouse.functions.columns import unpack_once
from tallyhouse.functions.json_values import (
    as_number,
    extract_fields,
    is_object,
    parse_document,
)
from tallyhouse.schemas import SAVED_PAGES
from tallyhouse.session import create_literal_df
from tallyhouse.sources.file_tree import Store, read_tree
from tallyhouse.sources.files import Files
from tallyhouse.sources.workspace import keep

HTTP_OK = 200
LISTING_KEY = ["account_id", "exported_at"]
FETCH_ORDER = ["exported_at", "page_id", "position"]
RECORD_POSITION_COLUMNS = ["account_id", *FETCH_ORDER]
PAGE_COLUMNS = ["page_id", *LISTING_KEY, "page_no"]

_PAGE_FILE_PATTERN = (
    r".*/([0-9-]+)T([0-9]+)-([0-9]+)-([0-9.]+)/(-?[0-9]+)/(-?[0-9]+)_(-?[0-9]+)\.json\z"
)


def read_page_files(spark: SparkSession, folder: str, store: Store = keep) -> DataFrame:
    """Read pages saved as JSON files, from any number of listings, each with its ``path``.

    Pages are stored at ``<exported_at>/<account_id>/<page_no>_<page_id>.json``, with the timestamp
    formatted like ``2025-01-31T09-00-00``. Those four columns are null for any other ``.json`` file.
    A file is opened only if its ``body`` is used, and a missing directory gives an empty DataFrame.
    ``store`` materializes the file list.
    """
    if not Files(spark, folder).exists(folder):
        return create_literal_df(spark, [], SAVED_PAGES).withColumn("path", lit(""))
    files_df = read_tree(spark, folder, ".json", store)
    path = col("path")
    parts = [
        regexp_replace(path, _PAGE_FILE_PATTERN, repl)
        for repl in ("$7", "$5", "$1 $2:$3:$4", "$6")
    ]
    return files_df.select(
        *[
            part.try_cast(SAVED_PAGES[name].dataType).alias(name)
            for name, part in zip(PAGE_COLUMNS, parts)
        ],
        lit(HTTP_OK).alias("http_status"),
        col("content").cast("string").alias("body"),
        path,
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add ``content`` (an array of JSON values) and ``total_pages``, both null for unusable pages."""
    body = when(col("http_status") == HTTP_OK, col("body"))
    document = parse_document(body, "totalPages string, content array<string>")
    total_pages = as_number(col("totalPages")).try_cast("bigint")
    return pages_df.select("*", unpack_once(document)).select(
        *pages_df.columns,
        "content",
        when(col("content").isNotNull(), total_pages).alias("total_pages"),
    )


def read_pages(pages_df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per record on a usable page, including duplicates.

    Each row has ``RECORD_POSITION_COLUMNS``, the full ``record``, and a column for each of
    ``fields``. The record and its fields are JSON values (see ``functions.json_values``).
    """
    return explode_records(
        parse_pages(pages_df.filter(col("http_status") == HTTP_OK)), *fields
    )


def explode_records(parsed_df: DataFrame, *fields: str) -> DataFrame:
    """Explode the output of ``parse_pages`` into the records described in ``read_pages``."""
    elements = posexplode("content").alias("position", "record")
    records_df = parsed_df.select(*LISTING_KEY, "page_id", elements).filter(
        is_object(col("record"))
    )
    return with_fields(records_df, *fields) if fields else records_df


def with_fields(records_df: DataFrame, *fields: str) -> DataFrame:
    """Add the named fields of each ``record`` as columns of JSON values."""
    return records_df.select("*", unpack_once(extract_fields(col("record"), *fields)))
