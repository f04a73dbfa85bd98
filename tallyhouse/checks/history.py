"""Historical analysis of check results exported from the data quality service.

A check is keyed by account ID and check ID. Its records are deduplicated to one per export before
any window function runs, so window partition size is bounded by the number of exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from tallyhouse.checks.metrics import COMPARISONS
from tallyhouse.checks.scan import apply_thresholds, scan_summary
from tallyhouse.functions.columns import let
from tallyhouse.functions.csv_fields import DECIMAL
from tallyhouse.functions.json_values import as_number, array_elements, member
from tallyhouse.functions.records import (
    dictionary,
    lookup_entry,
    first_dataset,
    extract_text_field,
)
from tallyhouse.functions.text import check_slug, matches
from tallyhouse.operators.keyed import latest_per_key, lookup
from tallyhouse.operators.listings import field, deduplicate_records, select_records
from tallyhouse.session import cut_lineage
from tallyhouse.sources.pages import (
    FETCH_ORDER,
    LISTING_KEY,
    RECORD_POSITION_COLUMNS,
    parse_pages,
    with_fields,
)

CHECK_KEY_COLUMNS = ["account_id", "check_id"]

# Matches a check definition whose first line is ``<metric> <operator> <number>``.
_RULE_PATTERN = (
    rf"\A([^\s\p{{IsWhite_Space}}]+) ({'|'.join(COMPARISONS)}) ({DECIMAL})(?:\r?\n|\z)"
)


def get_latest_results(
    check_pages: DataFrame, *fields: str, **columns: Column
) -> DataFrame:
    """Return the latest ``status`` per listing and check, plus ``columns`` built on ``fields``."""
    records = select_records(
        check_pages,
        ["id", "evaluationStatus", *fields],
        check_id=field("id"),
        status=field("evaluationStatus"),
        **columns,
    )
    return deduplicate_records(records, "check_id")


def first_dataset_name() -> Column:
    """Return the name of the first entry in a record's ``datasets``."""
    return first_dataset(col("datasets"), "name")["name"]


def attributes(*keys: str) -> Column:
    """Extract ``keys`` from a record's ``attributes`` as a struct of strings, ignoring key case."""
    return let(
        dictionary(col("attributes")),
        lambda entries: struct(
            *[lookup_entry(entries, key).alias(key) for key in keys]
        ),
    )


def summarize_listings(check_pages: DataFrame) -> DataFrame:
    """Return ``scan_summary`` for each listing with a valid page, even if it has no checks."""
    valid_pages = parse_pages(check_pages).filter(col("content").isNotNull())
    exploded = valid_pages.select(
        *LISTING_KEY, "page_id", posexplode_outer("content").alias("position", "record")
    )
    records = with_fields(exploded, "id", "evaluationStatus").select(
        *RECORD_POSITION_COLUMNS,
        field("id").alias("check_id"),
        field("evaluationStatus").alias("status"),
    )
    # Retain rows with a null check ID so that empty listings appear in the result.
    return scan_summary(
        latest_per_key(records, [*LISTING_KEY, "check_id"], FETCH_ORDER),
        LISTING_KEY,
        "status",
    )


def get_latest_checks(check_pages: DataFrame, job: str = "ingestion") -> DataFrame:
    """Return each named check's latest record and slug, flagging slug collisions per account."""
    records = select_records(
        check_pages,
        ["id", "name", "datasets", "attributes"],
        check_id=field("id"),
        check_name=field("name"),
        datasets=col("datasets"),
        attributes=col("attributes"),
    )
    latest = latest_per_key(
        records.dropna(subset="check_id"), CHECK_KEY_COLUMNS, FETCH_ORDER
    ).select(
        *CHECK_KEY_COLUMNS,
        "check_name",
        first_dataset_name().alias("dataset"),
        attributes("stage", "data_quality_dimension", "data_domain", "weight").alias(
            "labels"
        ),
    )
    slug = check_slug(lit(job), col("check_name"), col("dataset"))
    checks = cut_lineage(
        latest.dropna(subset=["check_name", "dataset"]).withColumn("slug", slug)
    )
    collision_flags = checks.groupBy("account_id", "slug").agg(
        (count("*") > 1).alias("slug_clashes")
    )
    return (
        lookup(checks, collision_flags, ["account_id", "slug"])
        .select(
            *CHECK_KEY_COLUMNS,
            "check_name",
            "dataset",
            "slug",
            "slug_clashes",
            "labels.*",
        )
        .withColumnRenamed("data_quality_dimension", "dimensions")
    )


def threshold_disagreements(check_pages: DataFrame) -> DataFrame:
    """Return results whose reported status differs from that recomputed from rule and value."""
    raw_value = col("lastCheckResultValue")
    results = get_latest_results(
        check_pages,
        "definition",
        "lastCheckResultValue",
        rule=regexp_extract(field("definition"), _RULE_PATTERN, 0),
        value=let(coalesce(member(raw_value, "value"), raw_value), as_number).cast(
            "double"
        ),
    )
    is_comparable = col("status").isin("pass", "fail") & (col("rule") != "")
    measurements = results.filter(is_comparable & col("value").isNotNull()).withColumns(
        {
            "metric": regexp_extract("rule", _RULE_PATTERN, 1),
            "operator": regexp_extract("rule", _RULE_PATTERN, 2),
            "threshold": regexp_extract("rule", _RULE_PATTERN, 3).try_cast("double"),
        }
    )
    return (
        apply_thresholds(measurements)
        .filter(col("outcome") != col("status"))
        .select(
            *LISTING_KEY,
            "check_id",
            "metric",
            "operator",
            "threshold",
            "value",
            "outcome",
        )
    )


def check_status_changes(check_pages: DataFrame) -> DataFrame:
    """Return results whose status differs from the check's previous status."""
    check_window = Window.partitionBy(*CHECK_KEY_COLUMNS).orderBy("exported_at")
    history = get_latest_results(check_pages).select(
        *CHECK_KEY_COLUMNS,
        "exported_at",
        "status",
        lag("exported_at").over(check_window).alias("previous_at"),
        lag("status").over(check_window).alias("previous_status"),
    )
    return history.filter(
        isnotnull("previous_at") & ~equal_null("status", "previous_status")
    )


def failure_streaks(check_pages: DataFrame) -> DataFrame:
    """Return each check's streaks of consecutive failures, with time span, end time and owner."""
    is_failure = col("status").eqNullSafe("fail")
    email = when(
        field("evaluationStatus") == "fail", extract_text_field(col("owner"), "email")
    )
    check_window = Window.partitionBy(*CHECK_KEY_COLUMNS).orderBy("exported_at")
    # Gaps and islands: failures in one streak share the same running count of non-failures.
    history = get_latest_results(check_pages, "owner", email=email).withColumns(
        {
            "streak": count_if(~is_failure).over(check_window),
            "next_at": lead("exported_at").over(check_window),
        }
    )
    return (
        history.filter(is_failure)
        .groupBy(*CHECK_KEY_COLUMNS, "streak")
        .agg(
            F.min("exported_at").alias("started_at"),
            F.max("exported_at").alias("last_failed_at"),
            count("*").alias("failures"),
            max_by("next_at", "exported_at").alias("ended_at"),
            coalesce(max_by("email", "exported_at"), lit("")).alias("owner_email"),
        )
        .drop("streak")
    )


def quality_score_by_dimension(check_pages: DataFrame) -> DataFrame:
    """Compute the weighted pass rate of evaluated checks per export, domain and dimension."""
    labels = attributes("data_domain", "data_quality_dimension", "weight")
    results = get_latest_results(check_pages, "attributes", labels=labels)
    dimensions = transform(
        split("labels.data_quality_dimension", ","), lambda x: trim(x)
    )
    raw_weight = col("labels.weight")
    weight = when(
        matches(raw_weight, "[0-9]{1,9}"), raw_weight.try_cast("bigint")
    ).otherwise(1)
    weighted_results = results.filter(
        col("status").isin("pass", "warn", "fail")
    ).select(
        "exported_at",
        "labels.data_domain",
        explode_outer(array_distinct(array_remove(dimensions, ""))).alias("dimension"),
        (col("status") == "pass").alias("ok"),
        weight.alias("weight"),
    )
    passed_weight = F.sum(col("weight") * col("ok").cast("int"))
    return weighted_results.groupBy("exported_at", "data_domain", "dimension").agg(
        count("*").alias("checks"),
        count_if("ok").alias("passed"),
        F.sum("weight").alias("total_weight"),
        try_divide(passed_weight, F.sum("weight")).alias("score"),
    )


def dataset_check_coverage(
    dataset_pages: DataFrame, check_pages: DataFrame
) -> DataFrame:
    """Count checks per listing and dataset, marking each as checked, unchecked or unlisted."""
    join_keys = [*LISTING_KEY, "dataset_id"]
    datasets = select_records(
        dataset_pages,
        ["id", "name"],
        dataset_id=field("id"),
        dataset_name=field("name"),
    )
    listed_datasets = deduplicate_records(datasets, "dataset_id").select(
        *join_keys, "dataset_name", lit(True).alias("listed")
    )
    dataset_ids = transform(
        array_elements(col("datasets")),
        lambda dataset: extract_text_field(dataset, "id"),
    )
    check_counts = (
        get_latest_results(
            check_pages, "datasets", ids=array_distinct(array_compact(dataset_ids))
        )
        .select(*LISTING_KEY, "status", explode("ids").alias("dataset_id"))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("checks"),
            count_if(col("status") == "fail").alias("failed"),
        )
    )
    coverage = when(isnull("listed"), "unlisted").when(isnull("checks"), "unchecked")
    return listed_datasets.join(check_counts, join_keys, "full").select(
        *join_keys,
        "dataset_name",
        coalesce("checks", lit(0)).alias("checks"),
        coalesce("failed", lit(0)).alias("failed_checks"),
        coverage.otherwise("checked").alias("coverage"),
    )
