"""DuckDB SQL equivalents of the queries in ``marts``."""

from tallyhouse.queries.support_sql import (
    AMOUNT,
    ORDER_BY_LATEST_ARRIVAL,
    MARTS,
    OUTCOME,
    SPLIT_LINES,
    mart_metrics,
    build_parse_ctes,
)

SALES_SUMMARY = f"WITH {MARTS} SELECT * FROM sales_summary"

PRODUCT_POPULARITY = f"""
WITH {MARTS} SELECT * FROM product_popularity ORDER BY total_sales DESC NULLS LAST"""

ORDER_TOTALS_VIEW = f"WITH {MARTS} SELECT * FROM order_totals"

STAGED_MART_CHECKS = f"""
WITH {MARTS},
results AS (
    SELECT mart, check_name, value, {OUTCOME} AS outcome FROM (
        SELECT 't_sales_summary' AS mart, * FROM ({mart_metrics("sales_summary", "store_id")})
        UNION ALL
        SELECT 't_product_popularity', * FROM ({mart_metrics("product_popularity", "product_id")})
    )
)
SELECT *, bool_and(outcome = 'pass') OVER (PARTITION BY mart) AS mart_passed,
    bool_and(outcome = 'pass') OVER () AS run_passed
FROM results"""

MART_RECONCILIATION = f"""
WITH matched AS (
    SELECT coalesce({AMOUNT}, 0) AS amount,
        (SELECT count(*) FROM store_orders o WHERE o.order_id = i.order_id) AS m,
        (SELECT count(*) FROM products p WHERE p.product_id = i.product_id) AS n
    FROM order_items i
)
SELECT CASE m WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS order_match,
    CASE n WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS product_match,
    count(*) AS item_rows, sum(amount) AS item_sales,
    sum(amount * m) AS in_sales_summary, sum(amount * n) AS in_product_popularity
FROM matched GROUP BY ALL"""

STAGING_PRODUCTION_DIFF = f"""
WITH {MARTS}, {SPLIT_LINES}, {build_parse_ctes("order_items")}, {build_parse_ctes("products")},
delivered AS (
    SELECT * EXCLUDE (delivered_on, file_id, line_no)
    FROM good_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id {ORDER_BY_LATEST_ARRIVAL}) = 1
),
staged AS (
    SELECT product_id, product_name, category_id, brand_id, sum({AMOUNT}) AS total_sales
    FROM (FROM order_items UNION ALL BY NAME FROM good_order_items) i
    JOIN (FROM products ANTI JOIN delivered USING (product_id) UNION ALL BY NAME FROM delivered)
        USING (product_id)
    GROUP BY ALL
)
SELECT coalesce(p.product_id, s.product_id) AS product_id,
    coalesce(p.product_name, s.product_name) AS product_name,
    coalesce(p.category_id, s.category_id) AS category_id,
    coalesce(p.brand_id, s.brand_id) AS brand_id,
    CASE WHEN p.product_id IS NULL THEN 'added' WHEN s.product_id IS NULL THEN 'removed'
        WHEN p.total_sales IS DISTINCT FROM s.total_sales THEN 'changed' END AS change,
    p.total_sales AS production_sales, s.total_sales AS staging_sales
FROM product_popularity p FULL JOIN staged s ON p.product_id = s.product_id
    AND p.product_name IS NOT DISTINCT FROM s.product_name
    AND p.category_id IS NOT DISTINCT FROM s.category_id
    AND p.brand_id IS NOT DISTINCT FROM s.brand_id
WHERE change IS NOT NULL"""

REFRESH_PRODUCT_POPULARITY = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("order_items")}
SELECT product_id, product_name, category_id, brand_id,
    sum(quantity)::BIGINT AS total_quantity_sold, sum({AMOUNT}) AS total_sales,
    max(delivered_on) AS last_delivered_on
FROM (FROM order_items UNION ALL BY NAME FROM good_order_items) i JOIN products USING (product_id)
GROUP BY ALL"""

CLEAN_SALES_SUMMARY = f"""
WITH kept AS (
    SELECT * FROM store_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY store_id NULLS LAST, customer_id NULLS LAST) = 1
),
amounts AS (
    SELECT order_id, {AMOUNT} AS gross,
        gross * (1 - CASE WHEN discount BETWEEN 0 AND 1 THEN discount ELSE 0 END) AS net
    FROM (SELECT DISTINCT * FROM order_items) i
)
SELECT store_id, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers, coalesce(sum(gross), 0) AS gross_sales,
    coalesce(sum(net), 0) AS net_sales, net_sales::DOUBLE / total_orders AS average_net_order
FROM kept LEFT JOIN amounts USING (order_id) GROUP BY store_id"""

MONTHLY_STORE_SALES = f"""
WITH months AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS month,
        count(DISTINCT order_id) AS total_orders, coalesce(sum({AMOUNT}), 0) AS total_sales
    FROM store_orders LEFT JOIN order_items i USING (order_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.total_sales AS previous_month_sales,
    sum(m.total_sales) OVER (PARTITION BY m.store_id ORDER BY m.month) AS running_sales
FROM months m LEFT JOIN months p
    ON p.store_id IS NOT DISTINCT FROM m.store_id AND p.month = m.month - INTERVAL 1 MONTH"""

BRAND_CATEGORY_SALES = f"""
WITH rolled AS (
    SELECT CASE grouping(category_id, brand_id) WHEN 0 THEN 'brand' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
        category_id, brand_id, count(DISTINCT product_id) AS products_sold,
        sum(quantity)::BIGINT AS total_quantity_sold, sum({AMOUNT}) AS total_sales
    FROM order_items i JOIN products USING (product_id)
    GROUP BY ROLLUP (category_id, brand_id) HAVING count(*) > 0
)
SELECT level, category_id, brand_id,
    (SELECT min(category_name) FROM categories c WHERE c.category_id = r.category_id)
        AS category_name,
    (SELECT min(brand_name) FROM brands b WHERE b.brand_id = r.brand_id) AS brand_name,
    products_sold, total_quantity_sold, total_sales
FROM rolled r"""

PRODUCT_SALES_RANKING = f"""
WITH sales AS (
    SELECT product_id, coalesce(sum({AMOUNT}), 0) AS total_sales
    FROM order_items i SEMI JOIN products USING (product_id) GROUP BY ALL
)
SELECT *, row_number() OVER best AS sales_rank, sum(total_sales) OVER best AS running_sales,
    running_sales::DOUBLE / nullif(sum(total_sales) OVER (), 0)::DOUBLE AS running_share
FROM sales WINDOW best AS (ORDER BY total_sales DESC, product_id)"""

TOP_PRODUCTS_PER_STORE = f"""
WITH sales AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS total_quantity_sold,
        sum({AMOUNT}) AS total_sales
    FROM order_items i JOIN (SELECT DISTINCT order_id, store_id FROM store_orders) USING (order_id)
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND {AMOUNT} IS NOT NULL GROUP BY ALL
)
SELECT store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY total_sales DESC, product_id)::INTEGER
        AS sales_rank,
    product_id, total_quantity_sold, total_sales
FROM sales QUALIFY sales_rank <= 10"""

STOCK_COVER = """
WITH held AS (SELECT store_id, product_id, max(quantity) AS on_hand FROM stocks GROUP BY ALL),
sold AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM order_items JOIN (
        SELECT DISTINCT order_id, store_id FROM store_orders
        WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
    ) USING (order_id) GROUP BY ALL
)
SELECT store_id, product_id, on_hand, coalesce(units, 0)::BIGINT AS units_sold,
    CASE WHEN units > 0 THEN 90 * greatest(coalesce(on_hand, 0), 0)::DOUBLE / units END
        AS days_of_cover
FROM held FULL JOIN sold USING (store_id, product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL"""

SHIPPING_TIMELINESS = """
SELECT store_id, count(*) FILTER (shipped_date < required_date) AS early,
    count(*) FILTER (shipped_date = required_date) AS on_time,
    count(*) FILTER (shipped_date > required_date) AS late,
    count(*) FILTER (shipped_date IS NULL) AS unshipped,
    count(shipped_date) FILTER (required_date IS NULL) AS no_due_date,
    late / nullif(early + on_time + late, 0) AS late_share,
    median((shipped_date - required_date)::DOUBLE) FILTER (shipped_date > required_date)
        AS median_days_late
FROM store_orders GROUP BY store_id"""

QUERY_WAREHOUSE_BY_NAME = f"""
WITH {MARTS}
SELECT (SELECT min(state) FROM stores WHERE stores.store_id = sales_summary.store_id) AS state,
    count(*) AS store_count, sum(total_orders)::BIGINT AS total_orders,
    sum(total_sales) AS total_sales
FROM sales_summary GROUP BY 1"""
