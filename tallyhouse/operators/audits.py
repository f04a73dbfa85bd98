"""Audits of primary keys, foreign keys, contact details and freshness across the retail tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import age_in_seconds, any_of
from tallyhouse.functions.text import is_email, is_phone
from tallyhouse.operators.keyed import lookup, union_all
from tallyhouse.operators.rows import flag_orphans, missing_rows
from tallyhouse.schemas import ForeignKey
from tallyhouse.session import create_literal_df


def primary_key_audit(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count null-key rows, duplicate keys and keys with conflicting rows in each table."""
    row_count = col("rows")
    is_null = col("is_null")
    is_duplicate = ~is_null & (row_count > 1)
    metrics = [
        _sum_or_zero(row_count).alias("row_count"),
        _sum_or_zero(when(is_null, row_count)).alias("null_key_rows"),
        count_if(is_duplicate).alias("duplicate_keys"),
        _sum_or_zero(when(is_duplicate, row_count)).alias("duplicate_rows"),
        count_if(~is_null & col("conflicting")).alias("conflicting_keys"),
    ]

    def audit_table(name: str, table: DataFrame) -> DataFrame:
        # Compare rows by a 64-bit hash to avoid shuffling full rows. xxhash64 skips nulls, so
        # include each column's null flag in the hash.
        row_hash = xxhash64(*table.columns, *map(isnull, table.columns))
        per_key = table.groupBy(*keys[name]).agg(
            count("*").alias("rows"),
            (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
            any_of(map(isnull, keys[name])).alias("is_null"),
        )
        return per_key.agg(lit(name).alias("dataset"), *metrics)

    passed = (col("null_key_rows") == 0) & (col("duplicate_keys") == 0)
    return union_all(audit_table(*table) for table in tables.items()).withColumn(
        "passed", passed
    )


def reference_audit(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count null, matched and orphaned rows for each foreign key.

    Each table is scanned once for all its relationships, as child or parent. Child and parent
    values are matched in a single aggregation, which avoids join skew on hot keys.
    """

    def build_key_structs(name: str) -> list[Column]:
        return [
            struct(
                lit(index).alias("link"),
                col(column).alias("value"),
                is_child.alias("child"),
            )
            for index, fk in enumerate(foreign_keys)
            for table, column, is_child in (
                (fk.dataset, fk.column, lit(True)),
                (fk.parent, fk.key, lit(False)),
            )
            if table == name
        ]

    datasets = {fk.dataset for fk in foreign_keys} | {fk.parent for fk in foreign_keys}
    key_values = union_all(
        tables[name].select(inline(array(*build_key_structs(name))))
        for name in sorted(datasets)
    )
    per_value = key_values.groupBy("link", "value").agg(
        count_if("child").alias("rows"), bool_or(~col("child")).alias("known")
    )
    row_count = col("rows")
    has_value = col("value").isNotNull()
    is_orphan = has_value & ~col("known")
    spark = key_values.sparkSession
    fk_metadata = create_literal_df(
        spark,
        [
            (index, fk.dataset, fk.column, fk.parent)
            for index, fk in enumerate(foreign_keys)
        ],
        "link int, dataset string, column_name string, parent string",
    )
    fk_counts = (
        union_all([per_value, fk_metadata.select("link")])
        .groupBy("link")
        .agg(
            _sum_or_zero(when(~has_value, row_count)).alias("null_rows"),
            _sum_or_zero(when(has_value & col("known"), row_count)).alias(
                "matched_rows"
            ),
            _sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    passed = col("orphan_rows") == 0
    return fk_metadata.join(fk_counts, "link").drop("link").withColumn("passed", passed)


def invalid_contacts(table: DataFrame, dataset: str, key: str) -> DataFrame:
    """Return one row per malformed ``email`` or ``phone`` value, scanning the table once."""
    contacts = [
        struct(
            lit(column).alias("column_name"),
            when(~is_valid(col(column)), col(column)).alias("value"),
        )
        for column, is_valid in (("email", is_email), ("phone", is_phone))
    ]
    return table.select(
        lit(dataset).alias("dataset"),
        col(key).alias("record_id"),
        inline(array(*contacts)),
    ).filter(col("value").isNotNull())


def order_freshness(
    orders: DataFrame, as_of: datetime, max_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Check that the latest order is less than ``max_age`` old, overall and for each store."""
    per_store = orders.groupBy("store_id").agg(
        F.max("order_date").alias("newest_order")
    )
    overall = per_store.agg(F.max("newest_order").alias("newest_order"))
    combined = union_all(
        df.select(lit(scope).alias("scope"), "*")
        for scope, df in (("store", per_store), ("all", overall))
    )
    age = age_in_seconds(col("newest_order"), as_of)
    outcome = when(age.isNull(), "error").when(age < max_age.total_seconds(), "pass")
    return combined.withColumns(
        {"age_seconds": age, "outcome": outcome.otherwise("fail")}
    )


def store_quality_scorecard(
    orders: DataFrame,
    stocks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    shipment_rule: str,
) -> DataFrame:
    """Return each row-level check's failure rate per store, to show where bad data comes from."""
    no_phone_ids = missing_rows(customers, "phone").select("customer_id").distinct()
    flagged_orders = lookup(
        orders, no_phone_ids.withColumn("no_phone", lit(True)), "customer_id"
    )
    flagged_stocks = flag_orphans(
        stocks, "product_id", products, "product_id", "unknown"
    )
    order_rules = {"Shipment Late": shipment_rule, "Missing phone number": "no_phone"}
    stock_rules = {
        "No negative quantities": "quantity < 0",
        "Cross check Product ID": "unknown",
    }
    return union_all(
        [
            failure_rates(flagged_orders, order_rules, by=["store_id"]),
            failure_rates(flagged_stocks, stock_rules, by=["store_id"]),
        ]
    )


def failure_rates(
    df: DataFrame, rules: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and share of rows matching each named SQL failure condition, per group."""
    failures = [
        struct(lit(name).alias("check_name"), count_if(expr(rule)).alias("failed_rows"))
        for name, rule in rules.items()
    ]
    counts = df.groupBy(*by).agg(
        count("*").alias("checked_rows"), array(*failures).alias("failures")
    )
    return counts.select("*", inline("failures")).select(
        *by,
        "check_name",
        "checked_rows",
        "failed_rows",
        try_divide("failed_rows", "checked_rows").alias("failed_share"),
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
