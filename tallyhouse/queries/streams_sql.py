"""DuckDB SQL equivalents of the queries in ``streams``."""

from tallyhouse.queries.marts_sql import PRODUCT_POPULARITY, SALES_SUMMARY
from tallyhouse.queries.support_sql import (
    CHECK_RECORDS,
    VALIDATED_LINES,
    ORDER_BY_LATEST_FETCH,
)

STREAM_PRODUCT_POPULARITY = PRODUCT_POPULARITY

STREAM_SALES_SUMMARY = SALES_SUMMARY

STREAM_DISTINCT_ORDER_ITEMS = "SELECT DISTINCT * FROM order_items"

INCREMENTAL_CHECK_AND_LOAD = f"""
WITH {VALIDATED_LINES},
flagged AS (
    SELECT file_id, line_no FROM good_brands WHERE brand_id IS NULL
    UNION ALL SELECT file_id, line_no FROM good_stores WHERE store_id IS NULL
    UNION ALL SELECT file_id, line_no FROM good_customers WHERE phone IS NULL
    UNION ALL SELECT file_id, line_no FROM good_stocks WHERE quantity < 0
    UNION ALL SELECT file_id, line_no FROM good_store_orders WHERE shipped_date < required_date
)
SELECT delivered_on, dataset, count(*) - count(reason) AS loaded_rows,
    count(reason) AS rejected_rows, count(f.line_no) AS flagged_rows
FROM judged_lines l LEFT JOIN flagged f ON f.file_id = l.file_id AND f.line_no = l.line_no
WHERE is_record GROUP BY ALL"""

STREAM_FAILED_ITEMS = """
SELECT *,
    CASE WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL THEN 'missing_key'
        WHEN NOT EXISTS (FROM products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
        WHEN quantity < 0 THEN 'negative_quantity' END AS failed_check
FROM order_items i WHERE failed_check IS NOT NULL"""

STREAM_DAILY_ORDER_METRICS = """
SELECT order_date, count(*) AS row_count, count(*) - count(order_id) AS missing_order_ids,
    count(*) - count(customer_id) AS missing_customer_ids,
    count(*) FILTER (shipped_date < required_date) AS shipped_early,
    count(*) FILTER (shipped_date > required_date) AS shipped_late
FROM store_orders GROUP BY order_date"""

STREAM_CURRENT_CHECKS = f"""
WITH {CHECK_RECORDS}
SELECT account_id, id AS check_id, r ->> 'name' AS check_name,
    r ->> 'evaluationStatus' AS check_status, r ->> '$.datasets[0].name' AS dataset_name,
    min(exported_at) OVER (PARTITION BY account_id, id) AS first_seen, exported_at AS last_seen
FROM check_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, id {ORDER_BY_LATEST_FETCH}) = 1"""
