"""Sales analytics built on the marts: cleaning, rollups, rankings, reconciliation and diffs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    equal_null,
    get,
    greatest,
    grouping_id,
    isnull,
    lag,
    lit,
    percentile,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.operators.estimates import hot_keys
from tallyhouse.operators.keyed import distinct_for_join, key_counts, lookup, union_all
from tallyhouse.operators.marts import (
    PRODUCT_COLUMNS,
    line_revenue,
    money_sum,
    zero_if_null,
    order_revenue,
    orders_with_items,
    product_sales,
    sales_measures,
)
from tallyhouse.operators.ranking import with_running_total
from tallyhouse.schemas import MONEY


def clean_sales_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the store mart with deduplicated rows, discounts and distinct customer counts.

    Conflicting rows for an order resolve to the lowest store ID, then the lowest customer ID.
    Discounts outside the range 0 to 1 are treated as invalid and ignored.

    Deduplicating the items and joining them to orders share a single shuffle. Skewed order IDs are
    detected eagerly, at call time, and their items are pre-aggregated across tasks before the join.
    """
    sort_key = struct(
        isnull("store_id"), "store_id", isnull("customer_id"), "customer_id"
    )
    deduplicated_orders = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(sort_key).alias("kept"))
        .select("order_id", "kept.store_id", "kept.customer_id")
    )
    discount = when(col("discount").between(0, 1), col("discount")).otherwise(0)
    net_revenue = line_revenue() * (1 - discount).cast("decimal(3,2)")
    keyed_items = items.filter(col("order_id").isNotNull())
    is_hot_key = col("order_id").isin(hot_keys(keyed_items, "order_id"))
    item_amounts = distinct_for_join(
        keyed_items.filter(~is_hot_key), "order_id"
    ).select("order_id", line_revenue().alias("gross"), net_revenue.alias("net"))
    hot_order_amounts = (
        keyed_items.filter(is_hot_key)
        .distinct()
        .groupBy("order_id")
        .agg(money_sum(line_revenue()).alias("gross"), F.sum(net_revenue).alias("net"))
    )
    sales = [
        amounts.join(deduplicated_orders, "order_id")
        for amounts in (item_amounts, hot_order_amounts)
    ]
    # Count separately: aggregating sales with a distinct count would shuffle them per customer
    # rather than per store.
    counts = deduplicated_orders.groupBy("store_id").agg(
        count("*").alias("orders"), count_distinct("customer_id").alias("customers")
    )
    store_totals = (
        union_all([counts, *sales])
        .groupBy("store_id")
        .agg(
            zeroifnull(F.sum("orders")).alias("total_orders"),
            zeroifnull(F.sum("customers")).alias("total_customers"),
            zero_if_null(money_sum("gross")).alias("gross_sales"),
            coalesce(F.sum("net"), lit(0)).cast("decimal(38,4)").alias("net_sales"),
        )
    )
    average_net_order = col("net_sales").cast("double") / col("total_orders")
    return store_totals.withColumn("average_net_order", average_net_order)


def monthly_store_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders and sales by store and month, with prior-month sales and a running total."""
    dated_orders = (
        orders.filter(col("order_date").isNotNull())
        .groupBy("store_id", trunc("order_date", "month").alias("month"), "order_id")
        .agg(count("*").alias("copies"))
    )
    monthly_totals = (
        orders_with_items(dated_orders, order_revenue(items))
        .groupBy("store_id", "month")
        .agg(
            count("order_id").alias("total_orders"),
            zero_if_null(money_sum("order_total")).alias("total_sales"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("month")
    has_previous_month = lag("month").over(store_window) == add_months("month", -1)
    return monthly_totals.withColumns(
        {
            "previous_month_sales": when(
                has_previous_month, lag("total_sales").over(store_window)
            ),
            "running_sales": F.sum("total_sales").over(store_window),
        }
    )


def brand_category_sales(
    mart: DataFrame, categories: DataFrame, brands: DataFrame
) -> DataFrame:
    """Roll up the product mart to brand within category, category and grand total levels."""
    level = get(lit(["brand", "category", "total"]), bit_count(grouping_id()))
    measures = {
        "products_sold": count_distinct("product_id"),
        "total_quantity_sold": F.sum("total_quantity_sold"),
        "total_sales": money_sum("total_sales"),
    }
    rollup_df = mart.rollup("category_id", "brand_id").agg(
        level.alias("level"), *[value.alias(name) for name, value in measures.items()]
    )
    for dimension, key, name in (
        (categories, "category_id", "category_name"),
        (brands, "brand_id", "brand_name"),
    ):
        rollup_df = lookup(
            rollup_df, dimension.groupBy(key).agg(F.min(name).alias(name)), key
        )
    return rollup_df.select(
        "level", "category_id", "brand_id", "category_name", "brand_name", *measures
    )


def product_sales_ranking(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank known products that have sales by revenue, with their cumulative share of the total."""
    sales = (
        product_sales(items)
        .join(products.select("product_id").distinct(), "product_id")
        .select("product_id", zero_if_null("total_sales").alias("total_sales"))
    )
    ranked = with_running_total(
        sales, [desc("total_sales"), asc("product_id")], "total_sales"
    )
    share = try_divide(
        col("running_total").cast("double"), col("grand_total").cast("double")
    )
    return ranked.select(
        "product_id",
        "total_sales",
        col("rank").alias("sales_rank"),
        col("running_total").cast(MONEY).alias("running_sales"),
        share.alias("running_share"),
    )


def items_by_store(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join items to stores through their orders, returning one row per item and distinct store."""
    order_stores = orders.select("order_id", "store_id").dropna().distinct()
    return lookup(items, order_stores, "order_id", "inner")


def top_products_per_store(
    orders: DataFrame, items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's ``top_n`` products by revenue.

    Spark applies the per-store limit within each partition before shuffling for the rank, so a
    store with many products does not send them all to a single task.
    """
    priced_items = items.dropna(subset=["product_id", "quantity", "list_price"])
    sales = (
        items_by_store(orders, priced_items)
        .groupBy("store_id", "product_id")
        .agg(*sales_measures())
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        desc("total_sales"), "product_id"
    )
    return (
        sales.withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select(
            "store_id", "sales_rank", "product_id", "total_quantity_sold", "total_sales"
        )
    )


def stock_cover(
    stocks: DataFrame, orders: DataFrame, items: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Compute days of stock cover per store and product from sales over the last ``days`` days."""
    recent_orders = orders.filter(
        col("order_date").between(as_of - timedelta(days - 1), as_of)
    )
    recent_sales = items_by_store(recent_orders, items).select(
        "store_id", "product_id", "quantity"
    )
    stock_and_sales = (
        union_all([stocks.withColumnRenamed("quantity", "on_hand"), recent_sales])
        .filter(col("store_id").isNotNull() & col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(
            F.max("on_hand").alias("on_hand"),
            coalesce(F.sum("quantity"), lit(0)).alias("units_sold"),
        )
    )
    available = greatest("on_hand", lit(0)).cast("double")
    days_of_cover = when(col("units_sold") > 0, days * available / col("units_sold"))
    return stock_and_sales.withColumn("days_of_cover", days_of_cover)


def shipping_timeliness(orders: DataFrame) -> DataFrame:
    """Summarise each store's shipping performance against order due dates.

    The exact median is computed from a frequency table of delays, which avoids collecting all of a
    store's orders in one task.
    """
    delay = col("delay")
    delay_counts = orders.groupBy(
        "store_id",
        datediff("shipped_date", "required_date").alias("delay"),
        col("shipped_date").isNotNull().alias("shipped"),
    ).count()

    def count_orders(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return delay_counts.groupBy("store_id").agg(
        count_orders(delay < 0).alias("early"),
        count_orders(delay == 0).alias("on_time"),
        count_orders(delay > 0).alias("late"),
        count_orders(~col("shipped")).alias("unshipped"),
        count_orders(col("shipped") & delay.isNull()).alias("no_due_date"),
        try_divide(count_orders(delay > 0), count_orders(delay.isNotNull())).alias(
            "late_share"
        ),
        percentile(when(delay > 0, delay), 0.5, col("count")).alias("median_days_late"),
    )


def mart_reconciliation(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Report the item revenue each mart loses to orphan rows or inflates through duplicate keys."""

    def match_cardinality(count_column: str) -> Column:
        return (
            when(col(count_column) > 1, "many")
            .when(col(count_column) == 1, "one")
            .otherwise("none")
        )

    amounts = items.select("order_id", "product_id", line_revenue().alias("amount"))
    per_product = (
        lookup(amounts, key_counts(orders, "order_id", "orders"), "order_id")
        .groupBy("product_id", "orders")
        .agg(count("*").alias("rows"), money_sum("amount").alias("amount"))
    )
    amount = col("amount")
    return (
        lookup(
            per_product, key_counts(products, "product_id", "products"), "product_id"
        )
        .groupBy(
            match_cardinality("orders").alias("order_match"),
            match_cardinality("products").alias("product_match"),
        )
        .agg(
            F.sum("rows").alias("item_rows"),
            zero_if_null(money_sum(amount)).alias("item_sales"),
            zero_if_null(money_sum(amount * col("orders"))).alias("in_sales_summary"),
            zero_if_null(money_sum(amount * col("products"))).alias(
                "in_product_popularity"
            ),
        )
    )


def product_mart_diff(production: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the rows that promoting the staging product mart would add, remove or change."""
    combined = union_all(
        mart.select(
            *PRODUCT_COLUMNS,
            lit(True).alias(env),
            col("total_sales").alias(f"{env}_sales"),
        )
        for env, mart in (("production", production), ("staging", staging))
    )
    per_product = combined.groupBy(*PRODUCT_COLUMNS).agg(
        *[
            F.max(name).alias(name)
            for name in combined.columns
            if name not in PRODUCT_COLUMNS
        ]
    )
    change_type = (
        when(col("production").isNull(), "added")
        .when(col("staging").isNull(), "removed")
        .when(~equal_null("production_sales", "staging_sales"), "changed")
    )
    diff = per_product.select(
        *PRODUCT_COLUMNS,
        change_type.alias("change"),
        "production_sales",
        "staging_sales",
    )
    return diff.filter(col("change").isNotNull())
