"""DuckDB SQL equivalents of the queries in ``quality``."""

import re

from tallyhouse.queries.support_sql import (
    EMAIL_PATTERN,
    VALIDATED_LINES,
    OUTCOME,
    PHONE_PATTERN,
    RAW_METRICS,
    union,
)
from tallyhouse.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RETAIL_SCHEMAS

_CREATED_AT = "TIMESTAMP '2025-01-01 09:00:00' AS created_at"

MISSING_PHONE_SAMPLE = f"""
SELECT *, 'Missing phone number' AS failed_check, {_CREATED_AT}
FROM customers WHERE phone IS NULL ORDER BY ALL NULLS LAST LIMIT 100"""

FAILED_ROWS_BY_QUERY = f"""
SELECT order_id AS failed_orders, 'Shipment Late' AS failed_check, {_CREATED_AT}
FROM store_orders WHERE shipped_date < required_date"""

FAILED_ROWS_BY_CONDITION = """
SELECT *, 'quantity_not_positive' AS failed_check FROM order_items WHERE quantity <= 0
UNION ALL SELECT *, 'negative_price' FROM order_items WHERE list_price < 0
UNION ALL SELECT *, 'discount_out_of_range' FROM order_items WHERE discount NOT BETWEEN 0 AND 1"""

INVALID_CONTACT_ROWS = union(
    f"""
SELECT '{table}' AS dataset, {PRIMARY_KEYS[table][0]} AS record_id, '{column}' AS column_name,
    {column} AS value
FROM {table} WHERE NOT regexp_full_match({column}, {pattern})"""
    for table in ("stores", "staffs", "customers")
    for column, pattern in (("email", EMAIL_PATTERN), ("phone", PHONE_PATTERN))
)

_UNKNOWN_STORES = (
    "FROM stocks ANTI JOIN stores USING (store_id) WHERE store_id IS NOT NULL"
)
_UNKNOWN_PRODUCTS = (
    "FROM stocks ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL"
)
ORPHAN_STOCK_ROWS = f"""
SELECT *, 'Cross check Store ID' AS failed_check {_UNKNOWN_STORES}
UNION ALL SELECT *, 'Cross check Product ID' {_UNKNOWN_PRODUCTS}"""

MATCHED_ITEM_ROWS = """
SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM store_orders)
    AND product_id IN (SELECT product_id FROM products)"""

PRESENT_PHONE_ROWS = "SELECT * FROM customers WHERE phone IS NOT NULL"

DUPLICATE_EMAIL_ROWS = """
SELECT *, count(email) OVER (PARTITION BY email) AS occurrences
FROM customers QUALIFY occurrences > 1"""

UNIQUE_ORDER_ROWS = """
SELECT * FROM store_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1"""

_DUPLICATE_BRANDS = (
    "FROM brands QUALIFY count(brand_name) OVER (PARTITION BY brand_name) > 1"
)
ROUTE_FAILED_ROWS = union(
    f"""
SELECT '{dataset}' AS dataset, '{check}' AS failed_check, count(*) AS failed_rows,
    count(DISTINCT failed) AS distinct_rows
FROM ({failed_rows_sql}) failed HAVING count(*) > 0"""
    for dataset, check, failed_rows_sql in (
        ("brands", "Unique brand", _DUPLICATE_BRANDS),
        ("stores", "Store must have ID", "FROM stores WHERE store_id IS NULL"),
        ("stocks", "Cross check Product ID", _UNKNOWN_PRODUCTS),
        ("stocks", "No negative quantities", "FROM stocks WHERE quantity < 0"),
        ("customers", "Missing phone number", "FROM customers WHERE phone IS NULL"),
    )
)


def _build_column_profile_sql(table: str, column: str, type_name: str) -> str:
    numeric_expr = "v" if type_name in ("integer", "long", "decimal") else "NULL"
    date_expr = "v" if type_name == "date" else "NULL"
    length_expr = "length(v)" if type_name == "string" else "NULL"
    return f"""
SELECT '{table}' AS dataset, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS missing_count,
    count(v) AS distinct_count, count(v) FILTER (n > 1) AS duplicate_count,
    min({numeric_expr}::DECIMAL(38, 2)) AS min_number, max({numeric_expr}::DECIMAL(38, 2)) AS max_number,
    min({date_expr}::DATE) AS min_date, max({date_expr}::DATE) AS max_date, max({length_expr}::INTEGER) AS max_length
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY ALL)"""


COLUMN_PROFILE = union(
    _build_column_profile_sql(table, column.name, column.dataType.typeName())
    for table, schema in RETAIL_SCHEMAS.items()
    for column in schema
)

PRIMARY_KEY_AUDIT = union(f"""
SELECT '{table}' AS dataset, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (keyed AND n > 1) AS duplicate_keys,
    coalesce(sum(n) FILTER (keyed AND n > 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (keyed AND versions > 1) AS conflicting_keys,
    null_key_rows = 0 AND duplicate_keys = 0 AS passed
FROM (
    SELECT {" AND ".join(f"{column} IS NOT NULL" for column in key)} AS keyed,
        count(*) AS n, count(DISTINCT t) AS versions
    FROM {table} t GROUP BY {", ".join(key)}
)""" for table, key in PRIMARY_KEYS.items())

REFERENCE_AUDIT = union(
    f"""
SELECT '{dataset}' AS dataset, '{column}' AS column_name, '{parent}' AS parent,
    count(*) - count(v) AS null_rows, count(k) AS matched_rows, count(v) - count(k) AS orphan_rows,
    count(DISTINCT v) FILTER (k IS NULL) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT {column} AS v FROM {dataset})
LEFT JOIN (SELECT DISTINCT {key} AS k FROM {parent}) ON v = k"""
    for dataset, column, parent, key in FOREIGN_KEYS
)

ORDER_FRESHNESS = """
SELECT *, date_diff('second', newest_order, TIMESTAMP '2024-12-31 09:00:00') AS age_seconds,
    CASE WHEN age_seconds < 86400 THEN 'pass' WHEN age_seconds IS NULL THEN 'error' ELSE 'fail' END
        AS outcome
FROM (
    SELECT 'store' AS scope, store_id, max(order_date) AS newest_order
    FROM store_orders GROUP BY store_id
    UNION ALL SELECT 'all', NULL, max(order_date) FROM store_orders
)"""

STORE_QUALITY_SCORECARD = union(
    f"""
SELECT store_id, '{check}' AS check_name, count(*) AS checked_rows,
    count(*) FILTER (fails) AS failed_rows, failed_rows / checked_rows AS failed_share
FROM (SELECT store_id, {fail_condition} AS fails FROM {table} t) GROUP BY store_id"""
    for table, check, fail_condition in (
        ("store_orders", "Shipment Late", "shipped_date < required_date"),
        (
            "store_orders",
            "Missing phone number",
            "customer_id IN (SELECT customer_id FROM customers WHERE phone IS NULL)",
        ),
        ("stocks", "No negative quantities", "quantity < 0"),
        (
            "stocks",
            "Cross check Product ID",
            "product_id IS NOT NULL AND NOT EXISTS (FROM products WHERE product_id = t.product_id)",
        ),
    )
)


def _build_delivery_check_sql(
    dataset: str, check: str, rule: str, metric_sql: str
) -> str:
    required_datasets = re.findall(r"@([a-z_]+)", metric_sql)
    scoped_sql = re.sub(
        r"@([a-z_]+)", r"(FROM good_\1 WHERE delivered_on = d.delivered_on)", metric_sql
    )
    return f"""
SELECT delivered_on, '{dataset}' AS dataset, '{check}' AS check_name, '{rule}' AS rule,
    CASE WHEN list_has_all(datasets, {required_datasets}) THEN (SELECT {scoped_sql}) END::DOUBLE AS value
FROM deliveries d"""


DELIVERY_QUALITY_SCAN = f"""
WITH {VALIDATED_LINES},
deliveries AS (
    SELECT delivered_on, list(DISTINCT dataset) AS datasets FROM landing_lines GROUP BY ALL
)
SELECT delivered_on, dataset, check_name, value, {OUTCOME} AS outcome
FROM ({union(_build_delivery_check_sql(*metric) for metric in RAW_METRICS)})"""

LOADED_TABLE_SCAN = f"""
SELECT *, CASE WHEN value IS NULL THEN 'error'
    WHEN if(check_name = 'fresh_orders', value < 86400, value = 0) THEN 'pass'
    ELSE 'fail' END AS outcome
FROM (
    SELECT 'store_orders' AS dataset, 'fresh_orders' AS check_name, age_seconds::DOUBLE AS value
        FROM ({ORDER_FRESHNESS}) WHERE scope = 'all'
    UNION ALL SELECT 'store_orders', 'shipped_before_placed', count(*)
        FROM store_orders WHERE shipped_date < order_date
    UNION ALL SELECT 'order_items', name, count(failed_check)
        FROM unnest(['quantity_not_positive', 'negative_price', 'discount_out_of_range']) t(name)
        LEFT JOIN ({FAILED_ROWS_BY_CONDITION}) ON failed_check = name GROUP BY name
    UNION ALL SELECT 'order_items', 'known_order', count(order_id)
        FROM order_items ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'categories', 'unique_name', count(category_name)
        FROM (SELECT category_name FROM categories GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'staffs', 'valid_email', count(*)
        FROM staffs WHERE NOT regexp_full_match(email, {EMAIL_PATTERN})
    UNION ALL SELECT 'staffs', 'known_manager', count(s.manager_id)
        FROM staffs s ANTI JOIN staffs boss ON boss.staff_id = s.manager_id
)"""

STAFF_REPORTING_CHAINS = """
WITH RECURSIVE people AS (
    SELECT staff_id, min(manager_id) AS boss FROM staffs WHERE staff_id IS NOT NULL GROUP BY ALL
),
reaches(person, above) AS (
    SELECT staff_id, staff_id FROM people
    UNION
    SELECT person, b.staff_id
    FROM reaches JOIN people a ON a.staff_id = above JOIN people b ON b.staff_id = a.boss
),
chains AS (
    SELECT person AS staff_id, count(*) - 1 AS steps, bool_or(a.boss IS NULL) AS rooted,
        max(above) FILTER (b.staff_id IS NULL) AS top_staff_id
    FROM reaches JOIN people a ON a.staff_id = above LEFT JOIN people b ON b.staff_id = a.boss
    GROUP BY person
),
teams AS (
    SELECT above AS staff_id, count(*) AS team_size, coalesce(sum(n), 0)::BIGINT AS team_order_rows
    FROM reaches LEFT JOIN (SELECT staff_id, count(*) AS n FROM store_orders GROUP BY ALL) o
        ON o.staff_id = person
    GROUP BY above
)
SELECT staff_id,
    CASE WHEN top_staff_id IS NULL THEN 'cyclic' WHEN rooted THEN 'rooted' ELSE 'broken' END
        AS status,
    top_staff_id, if(top_staff_id IS NULL, NULL, steps)::INTEGER AS depth,
    team_size, team_order_rows
FROM chains JOIN teams USING (staff_id)"""

DUPLICATE_CUSTOMER_CLUSTERS = r"""
WITH RECURSIVE normalised AS (
    SELECT customer_id, lower(regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g')) AS address,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customers WHERE customer_id IS NOT NULL
),
contacts AS (
    SELECT customer_id, address AS contact FROM normalised WHERE contains(address, '@')
    UNION SELECT customer_id, digits FROM normalised WHERE length(digits) >= 7
),
links AS (
    SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
    FROM contacts x JOIN contacts y USING (contact)
),
reaches(customer_id, other) AS (
    SELECT customer_id, customer_id FROM normalised
    UNION SELECT customer_id, b FROM reaches JOIN links ON a = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reaches GROUP BY ALL"""

_FIRST_ROWS = ",".join(f"""
first_{table} AS (
    SELECT *, concat_ws('/', '{table}', {", ".join(key)}) AS node FROM {table}
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)}
    QUALIFY row_number() OVER (
        PARTITION BY node
        ORDER BY {", ".join(f"{column} NULLS LAST" for column in RETAIL_SCHEMAS[table].names)}) = 1
)""" for table, key in PRIMARY_KEYS.items())
_REFERENCES = union(f"""SELECT node, '{fk.parent}/' || {fk.column} AS target,
        target NOT IN (SELECT node FROM first_{fk.parent}) AS is_orphan
    FROM first_{fk.dataset} WHERE {fk.column} IS NOT NULL""" for fk in FOREIGN_KEYS)
_ROW_OUTCOME_COUNTS = union(
    f"""
SELECT '{table}' AS table_name,
    (SELECT count(*) FROM {table} WHERE {" OR ".join(f"{column} IS NULL" for column in key)})
        AS null_key_rows,
    (SELECT count(*) FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)}) - count(*)
        AS duplicate_rows,
    count(*) FILTER (is_orphan) AS orphan_rows, count(*) FILTER (NOT is_orphan) AS dependent_rows,
    count(*) FILTER (is_orphan IS NULL) AS kept_rows
FROM first_{table}
LEFT JOIN (SELECT node, bool_or(is_orphan) AS is_orphan FROM rejected GROUP BY node) USING (node)"""
    for table, key in PRIMARY_KEYS.items()
)

ENFORCE_KEYS_AND_REFERENCES = f"""
WITH RECURSIVE {_FIRST_ROWS},
links AS ({_REFERENCES}),
rejected AS (
    SELECT node, is_orphan FROM links WHERE is_orphan
    UNION SELECT links.node, false FROM links JOIN rejected ON target = rejected.node
)
SELECT * FROM ({_ROW_OUTCOME_COUNTS})"""
