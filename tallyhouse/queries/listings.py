"""Queries for datasets, links and check results in pages saved from the data quality service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.checks import history
from tallyhouse.checks.suites import CHECKED_DATASETS
from tallyhouse.operators import listings
from tallyhouse.operators.keyed import union_all
from tallyhouse.plans.ingestion import LANDING_SOURCE
from tallyhouse.sources.pages import LISTING_KEY
from tallyhouse.sources.tables import table_scan


def page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether all pages arrived for each dataset listing and check listing."""
    pages = union_all(
        table_scan(spark, folder, name).withColumn("source", lit(name))
        for name in ("dataset_pages", "check_pages")
    )
    return listings.page_completeness(pages, by=["source"])


def dataset_listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return datasets added to or removed from an account's listing between complete exports."""
    return listings.dataset_listing_changes(table_scan(spark, folder, "dataset_pages"))


def dataset_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URLs of the checked datasets in the landing data source."""
    urls = listings.dataset_urls(
        _read_dataset_pages(spark, folder), [LANDING_SOURCE], CHECKED_DATASETS
    )
    return urls.select(*LISTING_KEY, "table_name", "datasource", "cloud_url")


def first_dataset_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first URL per listing for each checked dataset, matched by exact name."""
    return listings.first_url(_read_dataset_pages(spark, folder), CHECKED_DATASETS)


def results_with_links(spark: SparkSession, folder: str) -> DataFrame:
    """Join each check result to its dataset's URL from the same export."""
    results = history.get_latest_results(
        _read_check_pages(spark, folder),
        "datasets",
        dataset=history.first_dataset_name(),
    ).select(*LISTING_KEY, "check_id", col("status").alias("check_status"), "dataset")
    urls = listings.dataset_urls(_read_dataset_pages(spark, folder), [LANDING_SOURCE])
    return listings.attach_urls(results, urls, by=LISTING_KEY)


def scan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize check results by outcome for each account and export."""
    return history.summarize_listings(_read_check_pages(spark, folder))


def check_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List named checks with their dataset, labels and identifier, flagging ID collisions."""
    return history.get_latest_checks(_read_check_pages(spark, folder))


def threshold_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return results whose status is inconsistent with their threshold and value."""
    return history.threshold_disagreements(_read_check_pages(spark, folder))


def check_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all status transitions for each check."""
    return history.check_status_changes(_read_check_pages(spark, folder))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive failures of a check into incidents, each with an owner."""
    return history.failure_streaks(_read_check_pages(spark, folder))


def quality_score_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a weighted quality score per export, domain and dimension."""
    return history.quality_score_by_dimension(_read_check_pages(spark, folder))


def dataset_check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find datasets with no checks and checks that reference unlisted datasets."""
    return history.dataset_check_coverage(
        _read_dataset_pages(spark, folder), _read_check_pages(spark, folder)
    )


def _read_dataset_pages(spark: SparkSession, folder: str) -> DataFrame:
    return table_scan(spark, folder, "dataset_pages")


def _read_check_pages(spark: SparkSession, folder: str) -> DataFrame:
    return table_scan(spark, folder, "check_pages")
