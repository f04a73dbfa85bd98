"""DuckDB CTEs and SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tallyhouse.schemas import RETAIL_SCHEMAS

EMAIL_PATTERN = (
    r"'[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%+]+@[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%]+\.[A-Za-z]{2,4}'"
)
PHONE_PATTERN = (
    r"'((\+[0-9]{1,2}[\s\v])?\(?[0-9]{3}\)?[\s\v.-])?[0-9]{3}[\s\v.-][0-9]{4}'"
)
AMOUNT = "i.list_price::DECIMAL(28, 2) * i.quantity"

SPLIT_LINES = r"""
raw_fields AS (
    SELECT *, line_no <> 1 AND line <> '' AS is_record,
        CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS bare,
        CASE WHEN regexp_full_match(bare || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN regexp_extract_all(bare || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS fields
    FROM landing_lines
),
split_lines AS (
    SELECT *, list_transform(
        fields, lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS texts
    FROM raw_fields
)"""

# SQL templates that cast a string to each data type; ``@`` is the input placeholder.
_CASTS = {
    "string": "@",
    "int": "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN TRY_CAST(@ AS INTEGER) END",
    "bigint": "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN TRY_CAST(@ AS BIGINT) END",
    "decimal(18,2)": r"""CASE WHEN regexp_full_match(@, '-?[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST(@ AS DECIMAL(18, 2)) END""",
    "boolean": """CASE WHEN lower(@) IN ('1', 'true') THEN true
        WHEN lower(@) IN ('0', 'false') THEN false END""",
    "date": """CASE
        WHEN regexp_full_match(@, '0000.*|.*/0000') THEN NULL
        WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(@, '%Y-%m-%d')
        WHEN regexp_full_match(@, '[0-9]{8}') THEN try_strptime(@, '%Y%m%d')
        WHEN regexp_full_match(@, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(@, '%m/%d/%Y')
        END::DATE""",
}


def build_parse_ctes(
    dataset: str, schema: StructType | None = None, strict: bool = False
) -> str:
    """Build the CTEs that cast and validate a dataset's lines. They must follow ``SPLIT_LINES``.

    ``parsed_<dataset>`` has every line and any rejection reason; ``good_<dataset>`` has valid rows.
    """
    schema = schema or RETAIL_SCHEMAS[dataset]
    select_exprs, cast_failure_cases = [], []
    for position, column in enumerate(schema, 1):
        null_token_filter = "" if strict else f" AND texts[{position}] <> 'NULL'"
        text_expr = f"(CASE WHEN fields[{position}] <> ''{null_token_filter} THEN texts[{position}] END)"
        cast_expr = _CASTS[column.dataType.simpleString()].replace("@", text_expr)
        select_exprs.append(f"{cast_expr} AS {column.name}")
        cast_failure_cases.append(
            f"WHEN {text_expr} IS NOT NULL AND {column.name} IS NULL THEN '{column.name}'"
        )
    return f"""
typed_{dataset} AS (SELECT *, {", ".join(select_exprs)} FROM split_lines WHERE dataset = '{dataset}'),
parsed_{dataset} AS (
    SELECT *, CASE {" ".join(cast_failure_cases)} END AS misfit,
        CASE WHEN NOT is_record THEN NULL
            WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) > {len(schema)} THEN 'extra_fields'
            WHEN len(fields) < {len(schema)} AND {strict} THEN 'missing_fields'
            WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM typed_{dataset}
),
good_{dataset} AS (
    SELECT delivered_on, file_id, line_no, {", ".join(schema.names)}
    FROM parsed_{dataset} WHERE is_record AND reason IS NULL
)"""


def union(queries) -> str:
    """Combine SQL queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


_VALIDATED_COLUMNS = (
    "file_id, line_no, dataset, delivered_on, line, is_record, reason, misfit"
)
VALIDATED_LINES = f"""{SPLIT_LINES},
{",".join(build_parse_ctes(name) for name in RETAIL_SCHEMAS)},
judged_lines AS ({union(f"SELECT {_VALIDATED_COLUMNS} FROM parsed_{name}" for name in RETAIL_SCHEMAS)})"""

ORDER_BY_LATEST_ARRIVAL = "ORDER BY delivered_on DESC, file_id DESC, line_no DESC"
ORDER_BY_LATEST_FETCH = "ORDER BY exported_at DESC, page_id DESC, position DESC"


def _records(record_type: str) -> str:
    return f"""
{record_type}_documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM {record_type}_pages
),
usable_{record_type}_pages AS (
    SELECT *, json_extract(document, '$.content[*]') AS content
    FROM {record_type}_documents WHERE json_type(document, '$.content') = 'ARRAY'
),
{record_type}_records AS (
    SELECT *, r ->> 'id' AS id FROM (
        SELECT account_id, exported_at, page_id,
            (generate_subscripts(content, 1) - 1)::INTEGER AS position, unnest(content) AS r
        FROM usable_{record_type}_pages
    ) WHERE json_type(r) = 'OBJECT'
),
final_{record_type}s AS (
    SELECT *, r ->> 'evaluationStatus' AS status FROM {record_type}_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, exported_at, id {ORDER_BY_LATEST_FETCH}) = 1
)"""


DATASET_RECORDS = _records("dataset")
CHECK_RECORDS = _records("check")

CHECK_ATTRIBUTES = f"""{CHECK_RECORDS},
attribute_cells AS (
    SELECT page_id, position, upper(a.key) AS column_name, a.value ->> '$' AS value
    FROM check_records, json_each(r, '$.attributes') a
    WHERE json_type(r, '$.attributes') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY page_id, position, upper(a.key) ORDER BY a.id DESC) = 1
),
check_labels AS (
    SELECT page_id, position,
        max(value) FILTER (column_name = 'STAGE') AS stage,
        max(value) FILTER (column_name = 'DATA_QUALITY_DIMENSION') AS data_quality_dimension,
        max(value) FILTER (column_name = 'DATA_DOMAIN') AS data_domain,
        max(value) FILTER (column_name = 'WEIGHT') AS weight
    FROM attribute_cells GROUP BY ALL
)"""

MARTS = f"""
order_totals AS (
    SELECT o.store_id, o.order_id, sum({AMOUNT}) AS order_total,
        count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS total_customers
    FROM store_orders o LEFT JOIN order_items i ON i.order_id = o.order_id GROUP BY ALL
),
sales_summary AS (
    SELECT store_id, sum(order_total) AS total_sales,
        sum(order_total)::DOUBLE / count(order_total) AS average_order_value,
        sum(total_orders)::BIGINT AS total_orders, sum(total_customers)::BIGINT AS total_customers
    FROM order_totals GROUP BY ALL
),
product_popularity AS (
    SELECT product_id, product_name, category_id, brand_id,
        sum(quantity)::BIGINT AS total_quantity_sold, sum({AMOUNT}) AS total_sales
    FROM order_items i JOIN products USING (product_id) GROUP BY ALL
)"""

# Evaluates a check to pass, fail or error from its ``value`` and ``rule`` columns.
OUTCOME = """CASE WHEN value IS NULL THEN 'error'
    WHEN CASE rule WHEN '>' THEN value > 0 WHEN '>=' THEN value >= 0 ELSE value = 0 END THEN 'pass'
    ELSE 'fail' END"""


def mart_metrics(mart: str, key: str) -> str:
    """Build a query returning ``check_name``, ``rule`` and ``value`` for a mart's four checks."""
    return f"""
SELECT 'row_count' AS check_name, '>' AS rule, count(*)::DOUBLE AS value FROM {mart}
UNION ALL SELECT 'missing_key', '=', count(*) - count({key}) FROM {mart}
UNION ALL SELECT 'duplicate_key', '=', count({key})
    FROM (SELECT {key} FROM {mart} GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'min_total_sales', '>=', min(total_sales) FROM {mart}"""


_NOT_MISSING = "NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN')"

# (dataset, check name, rule, metric SQL) for each raw check; ``@name`` is a dataset placeholder.
RAW_METRICS = [
    ("brands", "Invalid row count", ">", "count(*) FROM @brands"),
    (
        "brands",
        "Brand must have ID",
        "=",
        "count(*) FROM @brands WHERE brand_id IS NULL",
    ),
    (
        "brands",
        "Unique brand",
        "=",
        f"""count(*) FROM (SELECT brand_name FROM @brands WHERE brand_name {_NOT_MISSING}
            GROUP BY ALL HAVING count(*) > 1)""",
    ),
    ("stores", "Invalid row count", ">", "count(*) FROM @stores"),
    (
        "stores",
        "Store must have ID",
        "=",
        "count(*) FROM @stores WHERE store_id IS NULL",
    ),
    (
        "stores",
        "Email validity",
        "=",
        f"count(*) FROM @stores WHERE email {_NOT_MISSING} AND NOT regexp_full_match(email, {EMAIL_PATTERN})",
    ),
    (
        "stores",
        "Phone number validity",
        "=",
        f"count(*) FROM @stores WHERE phone {_NOT_MISSING} AND NOT regexp_full_match(phone, {PHONE_PATTERN})",
    ),
    ("stocks", "Row count", ">", "count(*) FROM @stocks"),
    (
        "stocks",
        "Cross check Store ID",
        "=",
        """count(*) FROM @stocks WHERE store_id IS NOT NULL AND store_id NOT IN
            (SELECT store_id FROM @stores WHERE store_id IS NOT NULL)""",
    ),
    (
        "stocks",
        "Cross check Product ID",
        "=",
        """count(*) FROM @stocks WHERE product_id IS NOT NULL AND product_id NOT IN
            (SELECT product_id FROM @products WHERE product_id IS NOT NULL)""",
    ),
    ("stocks", "No negative quantities", ">=", "min(quantity) FROM @stocks"),
    ("products", "Row count", ">", "count(*) FROM @products"),
    (
        "customers",
        "Missing phone number",
        "=",
        f"count(*) FROM @customers WHERE (phone {_NOT_MISSING}) IS NOT TRUE",
    ),
    (
        "store_orders",
        "Shipment Late",
        "=",
        "count(*) FROM @store_orders WHERE shipped_date < required_date",
    ),
]
