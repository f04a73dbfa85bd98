"""Build the store and product sales marts.

Key uniqueness isn't enforced, and the marts are defined over joins in which duplicate rows fan out.
The fan-out is never materialised: each side is aggregated to one row per key, with a row count in
``copies``, and the sums are multiplied instead. Hot keys, such as a best seller or a catch-all id,
are therefore pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_last, lit, try_divide

from tallyhouse.operators.keyed import lookup
from tallyhouse.schemas import MONEY

PRODUCT_COLUMNS = ["product_id", "product_name", "category_id", "brand_id"]
ORDER = ["store_id", "order_id", "customer_id"]
STORE_TOTAL_COLUMNS = [
    "total_sales",
    "priced_orders",
    "total_orders",
    "total_customers",
]


def line_revenue(
    price_column: str = "list_price", quantity_column: str = "quantity"
) -> Column:
    """Return an item's price times its quantity. The marts deliberately ignore discounts."""
    return col(price_column) * col(quantity_column)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0).cast(MONEY))


def order_revenue(items: DataFrame) -> DataFrame:
    """Sum item ``revenue`` for each non-null ``order_id``."""
    valid_items = items.filter(col("order_id").isNotNull())
    return valid_items.groupBy("order_id").agg(
        money_sum(line_revenue()).alias("revenue")
    )


def count_order_rows(orders: DataFrame) -> DataFrame:
    """Count the rows for each combination of store, order and customer as ``copies``."""
    return orders.groupBy(*ORDER).agg(count("*").alias("copies"))


def order_distinct_counts(row_counts: DataFrame) -> DataFrame:
    """Count distinct orders and customers per store and order from ``count_order_rows`` output."""
    return row_counts.groupBy("store_id", "order_id").agg(
        F.sum("copies").alias("copies"),
        col("order_id").isNotNull().cast("bigint").alias("total_orders"),
        count("customer_id").alias("total_customers"),
    )


def orders_with_items(orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute each aggregated order's total as revenue times ``copies``, or null without items."""
    total = (col("revenue") * col("copies")).cast(MONEY)
    joined = orders.join(revenue, "order_id", "left")
    return joined.withColumn("order_total", total).drop("revenue", "copies")


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and customers per store and order, as input to the store mart."""
    totals = orders_with_items(
        order_distinct_counts(count_order_rows(orders)), order_revenue(items)
    )
    return totals.select(
        "store_id", "order_id", "order_total", "total_orders", "total_customers"
    )


def store_totals(order_totals_df: DataFrame) -> DataFrame:
    """Roll ``order_totals`` up to the additive ``STORE_TOTAL_COLUMNS`` for each store."""
    return order_totals_df.groupBy("store_id").agg(
        money_sum("order_total").alias("total_sales"),
        count("order_total").alias("priced_orders"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_customers").alias("total_customers"),
    )


def summarise_stores(totals: DataFrame) -> DataFrame:
    """Build the store mart from ``store_totals``. The average excludes orders without items."""
    average = try_divide(col("total_sales").cast("double"), "priced_orders")
    return totals.select(
        "store_id",
        "total_sales",
        average.alias("average_order_value"),
        "total_orders",
        "total_customers",
    )


def sales_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the store mart. ``total_customers`` counts a returning customer once per order."""
    return summarise_stores(store_totals(order_totals(orders, items)))


def sales_measures() -> list[Column]:
    """Return the ``total_quantity_sold`` and ``total_sales`` aggregate expressions for items."""
    return [
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum(line_revenue()).alias("total_sales"),
    ]


def product_sales(items: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate units, revenue at item prices and any ``extra`` measures per ``product_id``."""
    valid_items = items.filter(col("product_id").isNotNull())
    return valid_items.groupBy("product_id").agg(*sales_measures(), *extra)


def items_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich ``product_sales`` with product attributes, dropping unsold and unknown products."""
    product_counts = products.groupBy(*PRODUCT_COLUMNS).agg(count("*").alias("copies"))
    scaled_measures = {
        "total_quantity_sold": col("total_quantity_sold") * col("copies"),
        "total_sales": (col("total_sales") * col("copies")).cast(MONEY),
    }
    return (
        lookup(product_counts, sales, "product_id", "inner")
        .withColumns(scaled_measures)
        .drop("copies")
    )


def product_popularity(items: DataFrame, products: DataFrame) -> DataFrame:
    """Build the product mart: units sold and revenue per product, in no particular order."""
    return items_with_products(product_sales(items), products)


def add_product_sales(mart: DataFrame, further: DataFrame, *extra: Column) -> DataFrame:
    """Sum two product marts, or two ``product_sales`` results, with any ``extra`` aggregates."""
    return (
        mart.unionByName(further)
        .groupBy(*[column for column in PRODUCT_COLUMNS if column in mart.columns])
        .agg(
            F.sum("total_quantity_sold").alias("total_quantity_sold"),
            money_sum("total_sales").alias("total_sales"),
            *extra,
        )
    )


def sort_by_sales(mart: DataFrame) -> DataFrame:
    """Sort the product mart by total sales in descending order."""
    return mart.orderBy(desc_nulls_last("total_sales"), "product_id")
