"""Extract records, completeness metrics and dataset URLs from saved quality service listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    floor,
    inline,
    lag,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import let, unpack_once
from tallyhouse.functions.json_values import as_text, extract_fields, is_object
from tallyhouse.functions.records import extract_text_field
from tallyhouse.operators.keyed import latest_per_key, lookup
from tallyhouse.session import cut_lineage
from tallyhouse.sources.pages import (
    FETCH_ORDER,
    LISTING_KEY,
    RECORD_POSITION_COLUMNS,
    parse_pages,
    read_pages,
)

_PAGES_PER_BLOCK = 256


def field(name: str) -> Column:
    """Return a top-level field extracted by ``read_pages`` as text."""
    return as_text(col(name))


def select_records(
    pages: DataFrame, fields: Sequence[str], **columns: Column
) -> DataFrame:
    """Select each record's position and the ``columns`` computed from its top-level ``fields``."""
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return read_pages(pages, *fields).select(
        *RECORD_POSITION_COLUMNS, unpack_once(computed)
    )


def deduplicate_records(records: DataFrame, key: str) -> DataFrame:
    """Keep the last record fetched for each non-null ``key`` within each listing."""
    return latest_per_key(
        records.filter(col(key).isNotNull()), [*LISTING_KEY, key], FETCH_ORDER
    )


def page_completeness(pages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report whether each listing has a usable response for every page the service declared."""
    return _completeness(
        parse_pages(pages).withColumn("content", F.filter("content", is_object)), by
    )


def dataset_listing_changes(dataset_pages: DataFrame) -> DataFrame:
    """Return the datasets added or removed between an account's consecutive complete listings.

    Incomplete listings are skipped, so a missing page is not mistaken for a removal. Datasets are
    matched by id, and their attributes come from their last record in the listing that has them.
    """

    def build_dataset_struct(fields: Column) -> Column:
        return struct(
            as_text(fields["id"]).alias("dataset_id"),
            as_text(fields["name"]).alias("dataset_name"),
            extract_text_field(fields["datasource"], "name").alias("datasource_name"),
        )

    datasets = transform(
        F.filter("content", is_object),
        lambda record: let(
            extract_fields(record, "id", "name", "datasource"), build_dataset_struct
        ),
    )
    pages = cut_lineage(
        parse_pages(dataset_pages).withColumn("content", datasets).drop("body")
    )
    export_window = Window.partitionBy("account_id").orderBy("exported_at")

    def build_comparison(later: Column, earlier: Column, change: str) -> Column:
        return struct(
            later.alias("later"),
            earlier.alias("previous_at"),
            lit(change).alias("change"),
        )

    # Each listing is compared with both the previous listing and the next one.
    exported_at = col("exported_at")
    comparisons = array(
        build_comparison(exported_at, lag(exported_at).over(export_window), "appeared"),
        build_comparison(
            lead(exported_at).over(export_window), exported_at, "vanished"
        ),
    )
    complete_listings = (
        _completeness(pages, ())
        .filter("complete")
        .select(*LISTING_KEY, comparisons.alias("sides"))
    )
    records = pages.select(
        *LISTING_KEY, "page_id", posexplode("content").alias("position", "record")
    )
    comparison_rows = (
        lookup(records, complete_listings, LISTING_KEY, "inner")
        .select("account_id", "page_id", "position", "record.*", inline("sides"))
        .dropna(subset=["dataset_id", "later", "previous_at"])
    )
    latest_record = max_by(
        struct("change", "dataset_name", "datasource_name"),
        struct("page_id", "position"),
    )
    group_keys = ["account_id", "exported_at", "previous_at", "dataset_id"]
    return (
        comparison_rows.withColumnRenamed("later", "exported_at")
        .groupBy(*group_keys)
        .agg(
            latest_record.alias("last"),
            (F.min("change") == F.max("change")).alias("one_sided"),
        )
        .filter("one_sided")
        .select(*group_keys, "last.*")
    )


def _completeness(parsed_pages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``page_completeness`` from parsed pages whose ``content`` holds only records."""
    listing_keys = [*by, *LISTING_KEY]
    page_stats = cut_lineage(
        parsed_pages.groupBy(*listing_keys, "page_no").agg(
            count("*").alias("responses"),
            count("content").alias("usable"),
            F.max("total_pages").alias("announced"),
            zeroifnull(F.sum(array_size("content"))).alias("records"),
            floor(col("page_no") / _PAGES_PER_BLOCK).alias("block"),
        )
    )
    # Replicate each listing's expected page count per block of pages to avoid a skewed join key.
    blocks = page_stats.groupBy(*listing_keys, "block").agg(
        F.max("announced").alias("expected")
    )
    totals = blocks.withColumn(
        "expected", F.max("expected").over(Window.partitionBy(*listing_keys))
    )
    in_range = (col("page_no") >= 0) & (col("page_no") < col("expected"))
    is_received = (col("usable") > 0) & in_range
    expected_pages = F.max("expected")
    missing_pages = when(expected_pages < 0, 0).otherwise(
        expected_pages - count_if(is_received)
    )
    return (
        lookup(page_stats, totals, [*listing_keys, "block"])
        .groupBy(*listing_keys)
        .agg(
            F.sum("responses").alias("responses"),
            F.sum(col("responses") - col("usable")).alias("unusable_responses"),
            expected_pages.alias("total_pages"),
            missing_pages.alias("missing_pages"),
            count_if(col("usable") > 1).alias("repeated_pages"),
            F.sum("records").alias("records"),
            missing_pages.eqNullSafe(0).alias("complete"),
        )
    )


def listed_datasets(
    dataset_pages: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return each dataset record's position, name, data source and URL, filtered by any ``names``."""
    records = read_pages(dataset_pages, "name", "datasource", "cloudUrl")
    if names is not None:
        records = records.filter(field("name").isin(list(names)))
    return records.select(
        *RECORD_POSITION_COLUMNS,
        field("name").alias("table_name"),
        extract_text_field(col("datasource"), "name").alias("datasource"),
        field("cloudUrl").alias("cloud_url"),
    )


def dataset_urls(
    dataset_pages: DataFrame, sources: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Return the URLs of datasets in the given data sources, optionally filtered by name."""
    return listed_datasets(dataset_pages, names).filter(
        col("datasource").isin(list(sources))
    )


def first_url(dataset_pages: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the URL of the first record that exactly matches each name, per listing."""
    return (
        listed_datasets(dataset_pages, names)
        .groupBy(*LISTING_KEY, "table_name")
        .agg(min_by("cloud_url", struct(*FETCH_ORDER)).alias("cloud_url"))
    )


def attach_urls(
    results: DataFrame, urls: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``dataset_link``: the latest ``dataset_urls`` match for ``dataset``, ignoring case."""
    latest_urls = urls.groupBy(*by, lower("table_name").alias("_name")).agg(
        max_by("cloud_url", struct(*FETCH_ORDER)).alias("dataset_link")
    )
    keyed_results = results.withColumn("_name", lower("dataset"))
    return lookup(keyed_results, latest_urls, [*by, "_name"]).drop("_name")
