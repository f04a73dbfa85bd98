"""DuckDB SQL equivalents of the queries in ``loads``."""

from tallyhouse.queries.support_sql import (
    VALIDATED_LINES,
    ORDER_BY_LATEST_ARRIVAL,
    SPLIT_LINES,
    build_parse_ctes,
    union,
)
from tallyhouse.schemas import COUNTRY_CODES, PRIMARY_KEYS, RETAIL_SCHEMAS

_EXPECTED_COLUMNS = union(
    f"SELECT '{name}' AS dataset, {schema.names} AS expected"
    for name, schema in RETAIL_SCHEMAS.items()
)

WAREHOUSE_LOAD = f"""
WITH {VALIDATED_LINES},
counted AS (
    SELECT delivered_on, dataset, count(DISTINCT file_id) AS files,
        count(*) FILTER (is_record) AS records, count(reason) AS bad_records
    FROM judged_lines GROUP BY ALL
),
decided AS (
    SELECT *, sum(bad_records) OVER (PARTITION BY delivered_on) = 0 AS committed FROM counted
)
SELECT *, sum(if(committed, records, 0)) OVER (PARTITION BY dataset ORDER BY delivered_on)::BIGINT
    AS table_rows
FROM decided"""

LOAD_ORDERS_CSV = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("store_orders")}
SELECT * EXCLUDE (delivered_on) FROM good_store_orders"""

LOAD_CUSTOMERS_CSV = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("customers")}
SELECT * EXCLUDE (delivered_on) FROM good_customers"""

STRICT_LOAD_ORDER_ITEMS = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("order_items", strict=True)}
SELECT file_id, delivered_on, count(*) FILTER (is_record) AS records, count(reason) AS bad_records,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    if(bad_records = 0, records, 0) AS loaded_rows,
    if(bad_records = 0, sum(quantity) FILTER (is_record), NULL)::BIGINT AS loaded_quantity
FROM parsed_order_items GROUP BY file_id, delivered_on"""

CREATE_TABLE_FROM_COLUMNS = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("country_codes", COUNTRY_CODES, strict=True)}
SELECT * EXCLUDE (delivered_on, file_id, line_no) FROM good_country_codes
ANTI JOIN (FROM parsed_country_codes WHERE reason IS NOT NULL) USING (file_id, delivered_on)"""

QUARANTINE_BAD_RECORDS = f"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, dataset, reason,
    if(reason = 'bad_value', misfit, NULL) AS column_name, line
FROM judged_lines WHERE reason IS NOT NULL"""

INFER_CSV_TYPES = rf"""
WITH {SPLIT_LINES},
header_columns AS (
    SELECT file_id, dataset, delivered_on, len(texts) AS width, unnest(texts) AS column_name,
        generate_subscripts(texts, 1)::INTEGER AS position
    FROM split_lines WHERE line_no = 1 AND bare <> ''
),
cells AS (
    SELECT h.*, r.line_no,
        CASE WHEN r.texts[position] NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN')
            THEN r.texts[position] END AS v
    FROM header_columns h LEFT JOIN split_lines r
        ON r.file_id = h.file_id AND r.dataset = h.dataset AND r.delivered_on = h.delivered_on
        AND r.is_record AND len(r.texts) <= h.width
)
SELECT file_id, position, dataset, column_name,
    CASE WHEN count(v) = 0 THEN 'empty'
        WHEN count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, '-?[0-9]+')) = count(v)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(v) AS present_values, count(line_no) - count(v) AS missing_values
FROM cells GROUP BY file_id, position, dataset, column_name"""

HEADER_DRIFT = f"""
WITH {SPLIT_LINES},
headers AS (
    SELECT *, list_transform(texts, lambda name: lower(trim(name, ' '))) AS found
    FROM split_lines JOIN ({_EXPECTED_COLUMNS}) USING (dataset) WHERE line_no = 1
)
SELECT file_id, dataset, delivered_on,
    CASE WHEN found IS NULL THEN 'unreadable' WHEN found = expected THEN 'ok'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered' ELSE 'changed' END AS status,
    CASE WHEN found IS NOT NULL THEN coalesce(array_to_string(
        list_filter(expected, lambda name: NOT list_contains(found, name)), ','), '')
        END AS missing_columns,
    CASE WHEN found IS NOT NULL THEN coalesce(array_to_string(
        list_filter(found, lambda name: NOT list_contains(expected, name)), ','), '')
        END AS extra_columns
FROM headers"""

DELIVERY_VOLUME_DRIFT = f"""
WITH counted AS (
    SELECT delivered_on, dataset, count(line) AS lines,
        count(*) FILTER (line_no <> 1 AND line <> '') AS records
    FROM (
        SELECT delivered_on, unnest({list(RETAIL_SCHEMAS)}) AS dataset
        FROM (SELECT DISTINCT delivered_on FROM landing_lines)
    ) LEFT JOIN landing_lines USING (delivered_on, dataset) GROUP BY ALL
)
SELECT delivered_on, dataset, records,
    lag(records) OVER (PARTITION BY dataset ORDER BY delivered_on) AS previous_records,
    (records - previous_records) / nullif(previous_records, 0) AS change,
    CASE WHEN lines = 0 THEN 'missing' WHEN records = 0 THEN 'empty'
        WHEN abs(change) > 0.5 THEN 'drift' ELSE 'ok' END AS status
FROM counted"""

_MISSING_VALUES = union(f"""
SELECT delivered_on, '{name}' AS dataset, unnest({schema.names}) AS column_name,
    count(*) AS records,
    count(*) - unnest([{", ".join(f"count({column})" for column in schema.names)}]) AS missing
FROM good_{name} GROUP BY delivered_on""" for name, schema in RETAIL_SCHEMAS.items())
MISSING_VALUE_DRIFT = f"""
WITH {VALIDATED_LINES},
paired AS (
    SELECT *, lag(records) OVER timeline AS n, lag(missing) OVER timeline AS m,
        (missing + m) / (records + n) AS p
    FROM ({_MISSING_VALUES})
    WINDOW timeline AS (PARTITION BY dataset, column_name ORDER BY delivered_on)
)
SELECT * EXCLUDE (n, m, p), missing / records AS missing_share, m / n AS previous_share,
    (abs(missing_share - previous_share) > 4 * sqrt(p * (1 - p) * (1 / records + 1 / n))) IS TRUE
        AS shifted
FROM paired"""

ITEMS_AWAITING_ORDERS = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("order_items")}, {build_parse_ctes("store_orders")},
arrivals AS (SELECT order_id, min(delivered_on) AS came FROM good_store_orders GROUP BY ALL),
items AS (
    SELECT *,
        CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN order_id IN (SELECT order_id FROM store_orders) THEN 'present'
            WHEN came <= delivered_on THEN 'present'
            WHEN came IS NULL THEN 'never_came' ELSE 'came_later' END AS order_state
    FROM good_order_items LEFT JOIN arrivals USING (order_id)
)
SELECT delivered_on, order_state, count(*) AS item_rows, count(DISTINCT order_id) AS orders,
    max(came - delivered_on) FILTER (order_state = 'came_later')::INTEGER AS longest_wait_days
FROM items GROUP BY ALL"""

COMPACT_REPEATED_ROWS = union(
    f"""
SELECT '{name}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before,
    count(*) AS rows_after, count(*) FILTER (copies > 1) AS repeated_rows,
    coalesce(max(copies), 0) AS most_copies
FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL)"""
    for name in RETAIL_SCHEMAS
)

UPSERT_ORDERS = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("store_orders")},
winners AS (
    SELECT * EXCLUDE (file_id, line_no) FROM good_store_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id {ORDER_BY_LATEST_ARRIVAL}) = 1
)
FROM store_orders ANTI JOIN winners USING (order_id) UNION ALL BY NAME FROM winners"""

UPSERT_STOCKS = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("stocks")},
opening AS (
    SELECT store_id, product_id, max(quantity) AS opening_quantity, true AS opened
    FROM stocks GROUP BY store_id, product_id
),
winners AS (
    FROM good_stocks
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id {ORDER_BY_LATEST_ARRIVAL}) = 1
)
SELECT store_id, product_id, if(line_no IS NULL, opening_quantity, w.quantity) AS quantity,
    opening_quantity,
    CASE WHEN opened IS NULL THEN 'inserted'
        WHEN line_no IS NOT NULL AND w.quantity IS DISTINCT FROM opening_quantity THEN 'updated'
        ELSE 'unchanged' END AS change
FROM opening FULL JOIN winners w USING (store_id, product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL"""

_CUSTOMER_DETAIL_COLUMNS = (
    "first_name, last_name, phone, email, street, city, state, zip_code"
)
CUSTOMER_CHANGE_HISTORY = f"""
WITH {SPLIT_LINES}, {build_parse_ctes("customers")},
daily AS (
    FROM good_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_on {ORDER_BY_LATEST_ARRIVAL}) = 1
),
versions AS (
    FROM daily QUALIFY [{_CUSTOMER_DETAIL_COLUMNS}] IS DISTINCT FROM
        lag([{_CUSTOMER_DETAIL_COLUMNS}]) OVER (PARTITION BY customer_id ORDER BY delivered_on)
)
SELECT customer_id, {_CUSTOMER_DETAIL_COLUMNS}, delivered_on AS valid_from,
    lead(delivered_on) OVER (PARTITION BY customer_id ORDER BY delivered_on) AS valid_to
FROM versions"""


def _build_resent_rates_sql(name: str) -> str:
    key_columns = PRIMARY_KEYS[name]
    columns = ", ".join(RETAIL_SCHEMAS[name].names)
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    json_exprs = f"""CASE WHEN {key_not_null} THEN json_array({", ".join(key_columns)})::VARCHAR END AS k,
        json_array({columns})::VARCHAR AS cells"""
    return f"""
WITH stored AS (SELECT {json_exprs} FROM {name}),
sent AS (
    SELECT delivered_on, {json_exprs},
        row_number() OVER (PARTITION BY cells ORDER BY delivered_on, file_id, line_no) AS copy,
        k IS NOT NULL
            AND row_number() OVER (PARTITION BY k, delivered_on {ORDER_BY_LATEST_ARRIVAL}) = 1 AS counts,
        cells IN (SELECT cells FROM stored) AS is_stored
    FROM good_{name}
),
fates AS (
    SELECT *, lag(cells) OVER (PARTITION BY k, counts ORDER BY delivered_on) AS earlier,
        CASE WHEN NOT counts THEN NULL
            WHEN coalesce(earlier = cells, is_stored) THEN 'resent'
            WHEN earlier IS NOT NULL OR k IN (SELECT k FROM stored) THEN 'changed'
            ELSE 'new' END AS fate
    FROM sent
)
SELECT delivered_on, dataset, count(cells) AS good_records,
    count(cells) - count(k) AS keyless_records,
    count(*) FILTER (fate = 'new') AS new_keys, count(*) FILTER (fate = 'changed') AS changed_keys,
    count(*) FILTER (fate = 'resent') AS resent_keys,
    resent_keys / nullif(count(fate), 0) AS resent_share,
    count(*) FILTER (is_stored OR copy > 1) AS repeated_records
FROM (SELECT DISTINCT delivered_on, dataset FROM landing_lines WHERE dataset = '{name}')
LEFT JOIN fates USING (delivered_on) GROUP BY delivered_on, dataset"""


RESENT_RECORD_RATES = f"WITH {VALIDATED_LINES} SELECT * FROM ({union(map(_build_resent_rates_sql, RETAIL_SCHEMAS))})"
