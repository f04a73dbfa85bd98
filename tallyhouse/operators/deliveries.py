"""Profile delivered CSV files before loading: headers, types, volumes and missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    md5,
    posexplode,
    posexplode_outer,
    size,
    sqrt,
    struct,
    to_json,
    try_divide,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.csv_fields import (
    column_names,
    parse_header,
    header_status,
    narrowest_type,
    split_fields,
    excluded_type_mask,
    unquote,
    strip_bom,
)
from tallyhouse.functions.text import null_if_missing
from tallyhouse.operators.keyed import lookup, union_all
from tallyhouse.session import map_concurrently
from tallyhouse.sources.landing import (
    ARRIVAL_ORDER,
    FILE_COLUMNS,
    good_records,
    is_valid_record,
    is_record,
    parse_lines,
    lookup_by_dataset,
)
from tallyhouse.sources.workspace import keep, workspace


def header_drift(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Compare each file's header with its table schema to detect drift a positional load misses."""
    headers = lines.filter(
        (col("line_no") == 1) & col("dataset").isin(list(schemas))
    ).select(
        *FILE_COLUMNS,
        column_names(col("line")).alias("found"),
        lookup_by_dataset(
            {name: schema.names for name, schema in schemas.items()}
        ).alias("expected"),
    )
    actual = col("found")
    expected = col("expected")
    extra = F.filter(actual, lambda name: ~array_contains(expected, name))
    return headers.select(
        *FILE_COLUMNS,
        header_status(actual, expected).alias("status"),
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(extra, ",").alias("extra_columns"),
    )


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count missing values for each header column of each file.

    Records with more fields than their header are skipped. Statistics are pre-aggregated by record
    width to avoid joining the headers to every line of a large file.
    """
    fields = lines.filter(is_record()).select(
        *FILE_COLUMNS, split_fields(col("line")).alias("fields")
    )
    cells = fields.select(
        *FILE_COLUMNS, size("fields").alias("width"), "fields"
    ).select(*FILE_COLUMNS, "width", posexplode_outer("fields").alias("index", "field"))
    values = cells.withColumn("value", null_if_missing(unquote(col("field"))))
    stats_by_width = values.groupBy(*FILE_COLUMNS, "width", "index").agg(
        count("*").alias("records"),
        count("value").alias("present"),
        bit_or(excluded_type_mask(col("value"))).alias("ruled_out"),
    )

    header_lines = lines.filter("line_no = 1").filter(strip_bom(col("line")) != "")
    headers = header_lines.select(
        *FILE_COLUMNS, parse_header(col("line")).alias("names")
    )
    header_widths = headers.select(
        *FILE_COLUMNS, array_size("names").alias("header_width")
    )
    per_column = (
        lookup(stats_by_width, header_widths, FILE_COLUMNS, "inner")
        .filter(col("index").isNotNull() & (col("width") <= col("header_width")))
        .groupBy(*FILE_COLUMNS, "index")
        .agg(
            struct(
                F.sum("records").alias("records"),
                F.sum("present").alias("present"),
                bit_or("ruled_out").alias("ruled_out"),
            ).alias("seen")
        )
    )
    # The collected list is bounded: at most one entry per header field.
    per_file = per_column.groupBy(*FILE_COLUMNS).agg(
        map_from_entries(collect_list(struct("index", "seen"))).alias("columns")
    )
    column_stats = try_element_at("columns", col("index"))
    present_count = coalesce(column_stats["present"], lit(0))
    record_count = coalesce(try_element_at("columns", lit(0))["records"], lit(0))
    return (
        headers.join(per_file, FILE_COLUMNS, "left")
        .select("*", posexplode("names").alias("index", "column_name"))
        .select(
            "file_id",
            (col("index") + 1).alias("position"),
            "dataset",
            "column_name",
            narrowest_type(column_stats["ruled_out"]).alias("inferred_type"),
            present_count.alias("present_values"),
            (record_count - present_count).alias("missing_values"),
        )
    )


def delivery_volume_drift(
    lines: DataFrame, datasets: Sequence[str], tolerance: float = 0.5
) -> DataFrame:
    """Count records per dataset and delivery, flagging missing or empty datasets and volume drift.

    Drift is a relative change from the previous delivery of more than ``tolerance``.
    """
    expected = when(col("dataset").isin(list(datasets)), col("dataset")).alias(
        "dataset"
    )
    counts = lines.groupBy("delivered_on", expected).agg(
        count_if(is_record()).alias("records")
    )
    entry = when(col("dataset").isNotNull(), struct("dataset", "records"))
    delivery_spine = (
        counts.groupBy("delivered_on")
        .agg(map_from_entries(collect_list(entry)).alias("counts"))
        .select("*", explode(lit(list(datasets))).alias("dataset"))
    )
    delivered_count = try_element_at("counts", col("dataset"))
    record_count = coalesce(delivered_count, lit(0))
    prev_count = lag(record_count).over(
        Window.partitionBy("dataset").orderBy("delivered_on")
    )
    relative_change = try_divide(record_count - prev_count, prev_count)
    status = (
        when(delivered_count.isNull(), "missing")
        .when(delivered_count == 0, "empty")
        .when(F.abs(relative_change) > tolerance, "drift")
        .otherwise("ok")
    )
    return delivery_spine.select(
        "delivered_on",
        "dataset",
        record_count.alias("records"),
        prev_count.alias("previous_records"),
        relative_change.alias("change"),
        status.alias("status"),
    )


def missing_value_drift(
    lines: DataFrame, schemas: Mapping[str, StructType], z_threshold: float = 4
) -> DataFrame:
    """Compute the null rate per column and delivery, flagging significant changes.

    The loader pads short records and maps by position, so a dropped column produces nulls rather
    than an error. A rate is flagged as ``shifted`` when it is more than ``z_threshold`` standard
    errors from that of the previous delivery with valid records, which avoids false positives on
    small files.
    """
    null_flags = coalesce(
        *[
            when(col("dataset") == dataset, array(*map(isnull, schema.names)))
            for dataset, schema in schemas.items()
        ]
    )
    records = parse_lines(lines, schemas).filter(is_valid_record())
    null_patterns = records.groupBy(
        "delivered_on", "dataset", null_flags.alias("gaps")
    ).count()
    names = lookup_by_dataset(
        {dataset: schema.names for dataset, schema in schemas.items()}
    )
    exploded_flags = explode(map_from_arrays(names, "gaps")).alias("column_name", "gap")
    null_counts = (
        null_patterns.select("*", exploded_flags)
        .groupBy("delivered_on", "dataset", "column_name")
        .agg(
            F.sum("count").alias("records"),
            F.sum(col("count") * col("gap").cast("int")).alias("missing"),
        )
    )
    window = Window.partitionBy("dataset", "column_name").orderBy("delivered_on")
    total = col("records")
    missing = col("missing")
    prev_total = lag(total).over(window)
    prev_missing = lag(missing).over(window)
    pooled_rate = (missing + prev_missing) / (total + prev_total)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / total + 1 / prev_total)
    )
    rate_change = F.abs(missing / total - prev_missing / prev_total)
    return null_counts.withColumns(
        {
            "missing_share": missing / total,
            "previous_share": prev_missing / prev_total,
            "shifted": (rate_change > z_threshold * standard_error).eqNullSafe(True),
        }
    )


def items_awaiting_orders(lines: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Count items per delivery by whether their order was present, arrived late or never arrived.

    A referential integrity check on a single delivery reports the last two groups as orphans, but
    only items whose order never arrived need investigation.
    """
    item_counts = (
        good_records(lines, "order_items").groupBy("delivered_on", "order_id").count()
    )
    all_orders = union_all(
        [
            known_orders.select("order_id", lit(True).alias("known")),
            good_records(lines, "store_orders").select("order_id", "delivered_on"),
        ]
    )
    order_arrivals = all_orders.groupBy("order_id").agg(
        bool_or("known").alias("known"), F.min("delivered_on").alias("first_delivered")
    )
    wait_days = when(col("known"), 0).otherwise(
        datediff("first_delivered", "delivered_on")
    )
    order_state = (
        when(isnull("order_id"), "no_order_id")
        .when(wait_days.isNull(), "never_came")
        .when(wait_days > 0, "came_later")
        .otherwise("present")
    )
    return (
        item_counts.join(order_arrivals, "order_id", "left")
        .groupBy("delivered_on", order_state.alias("order_state"))
        .agg(
            F.sum("count").alias("item_rows"),
            count("order_id").alias("orders"),
            F.max(when(wait_days > 0, wait_days)).alias("longest_wait_days"),
        )
    )


def resent_record_rates(
    lines: DataFrame, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count new, changed and resent (unchanged) keys per delivery and dataset.

    Each key's latest record in a delivery is compared with its latest record from earlier
    deliveries or, if there is none, with its rows in ``tables``. ``repeated_records`` counts exact
    duplicates of any stored row or earlier record. Keys and rows are compared by hash, so all
    datasets share the same shuffles. Stored rows whose key was never delivered cannot affect the
    counts and are filtered out first.
    """

    def hash_rows(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
        key_hash, row_hash = (
            unhex(md5(to_json(struct(*columns))))
            for columns in (keys[name], tables[name].columns)
        )
        key_hash = when(~any_of(map(isnull, keys[name])), key_hash)
        return df.select(
            lit(name).alias("dataset"),
            key_hash.alias("key"),
            row_hash.alias("row"),
            *extra_columns,
        )

    deliveries = lines.filter(col("dataset").isin(list(tables))).select(
        "delivered_on", "dataset"
    )
    with workspace(lines.sparkSession) as ws:

        def hash_dataset(name: str) -> DataFrame:
            records = ws.store(good_records(lines, name))
            stored = _comparable_rows(tables[name], records, keys[name])
            return union_all(
                [hash_rows(stored, name), hash_rows(records, name, *ARRIVAL_ORDER)]
            )

        hashes = union_all(map_concurrently(lines.sparkSession, hash_dataset, tables))
        return keep(_count_change_types(hashes, deliveries.distinct()))


def _comparable_rows(
    table: DataFrame, records: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``records``, plus null-key rows, which may also match one."""
    has_null_key = any_of(map(isnull, key))
    matched = lookup(
        table.filter(~has_null_key), records.select(*key).distinct(), key, "left_semi"
    )
    return union_all([matched, table.filter(has_null_key)])


def _count_change_types(hashes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute ``resent_record_rates`` for ``deliveries`` from stored and delivered row hashes."""
    delivered_on = col("delivered_on")
    # After grouping, each row hash has at most one entry per delivery, plus one undated if stored.
    row_window = Window.partitionBy("dataset", "row")
    versions = (
        hashes.groupBy("dataset", "key", "row", delivered_on)
        .agg(
            count("*").alias("records"),
            F.max(struct("file_id", "line_no")).alias("place"),
        )
        .withColumns(
            {
                "is_stored": bool_or(delivered_on.isNull()).over(row_window),
                "first": F.min(delivered_on).over(row_window),
            }
        )
    )
    per_key = versions.groupBy("dataset", "key", delivered_on).agg(
        F.sum("records").alias("records"),
        count_if(~col("is_stored") & (delivered_on == col("first"))).alias("unseen"),
        max_by(struct("row", "is_stored"), "place").alias("last"),
    )
    previous = lag(struct(delivered_on, "last.row")).over(
        Window.partitionBy("dataset", "key").orderBy(delivered_on)
    )
    matches_stored = when(previous["delivered_on"].isNull(), col("last.is_stored"))
    change_type = (
        when(isnull("key"), "keyless")
        .when(previous.isNull(), "new")
        .when(matches_stored.otherwise(previous["row"] == col("last.row")), "resent")
        .otherwise("changed")
    )
    new, changed, resent = (
        count_if(col("fate") == label) for label in ("new", "changed", "resent")
    )
    return (
        union_all(
            [
                per_key.withColumn("fate", change_type).filter(
                    delivered_on.isNotNull()
                ),
                deliveries,
            ]
        )
        .groupBy(delivered_on, "dataset")
        .agg(
            zeroifnull(F.sum("records")).alias("good_records"),
            zeroifnull(F.sum(when(isnull("key"), col("records")))).alias(
                "keyless_records"
            ),
            new.alias("new_keys"),
            changed.alias("changed_keys"),
            resent.alias("resent_keys"),
            try_divide(resent, new + changed + resent).alias("resent_share"),
            zeroifnull(F.sum(col("records") - col("unseen"))).alias("repeated_records"),
        )
    )
