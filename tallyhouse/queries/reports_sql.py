"""DuckDB SQL equivalents of the queries in ``reports``."""

from tallyhouse.queries.support_sql import (
    CHECK_ATTRIBUTES,
    CHECK_RECORDS,
    DATASET_RECORDS,
    MARTS,
)

_SNAPSHOT_TIMESTAMP = "strftime(exported_at, '%Y-%m-%d %H:%M:%S')"

DATASETS_REPORT = f"""
WITH {DATASET_RECORDS}
SELECT left(COLUMNS(*), 500) FROM (
    SELECT {_SNAPSHOT_TIMESTAMP} AS record_created, id, r ->> 'name' AS name, r ->> 'label' AS label,
        r ->> 'qualifiedName' AS qualifiedname, r ->> 'cloudUrl' AS cloudurl,
        r ->> 'lastUpdated' AS lastupdated, r ->> 'tags' AS tags,
        r ->> 'retentionDays' AS retentiondays, r ->> '$.datasource.type' AS datasource_type
    FROM dataset_records
)"""

_FLAT_CHECKS = f"""
flat_checks AS (
    SELECT page_id, position, {_SNAPSHOT_TIMESTAMP} AS record_created, id AS check_id,
        r ->> 'name' AS check_name, r ->> 'evaluationStatus' AS check_status,
        r ->> 'definition' AS check_definition, r ->> 'cloudUrl' AS check_url,
        r ->> 'column' AS check_column, r ->> 'group' AS check_group,
        r ->> '$.datasets[0].id' AS dataset_id, r ->> '$.datasets[0].name' AS dataset_name,
        r ->> '$.datasets[0].cloudUrl' AS dataset_url,
        CASE WHEN json_exists(r, '$.lastCheckResultValue.value')
                THEN r ->> '$.lastCheckResultValue.value'
            WHEN json_exists(r, '$.lastCheckResultValue.valueLabel')
                THEN r ->> '$.lastCheckResultValue.valueLabel'
            ELSE r ->> 'lastCheckResultValue' END AS lastcheckresultvalue,
        CASE WHEN json_type(r, '$.owner') = 'OBJECT'
            THEN concat(r ->> '$.owner.firstName', ' ', r ->> '$.owner.lastName')
            ELSE '' END AS check_owner,
        coalesce(r ->> '$.owner.email', '') AS owner_email
    FROM check_records
)"""

CHECKS_REPORT = f"""
WITH {CHECK_ATTRIBUTES}, {_FLAT_CHECKS}
SELECT left(COLUMNS(* EXCLUDE (page_id, position)), 500)
FROM (FROM flat_checks LEFT JOIN check_labels USING (page_id, position))"""

REPORT_HISTORY_EXPORT = f"""
WITH {DATASET_RECORDS}, {CHECK_ATTRIBUTES}, {_FLAT_CHECKS},
records AS (
    SELECT 'datasets_report' AS report, {_SNAPSHOT_TIMESTAMP} AS stamp, *, ['owners', 'datasource'] AS consumed
    FROM dataset_records
    UNION ALL
    SELECT 'checks_report', {_SNAPSHOT_TIMESTAMP}, *,
        ['id', 'name', 'evaluationStatus', 'definition', 'cloudUrl', 'column', 'group',
            'lastCheckResultValue', 'attributes', 'datasets', 'owner']
    FROM check_records
),
field_cells AS (
    SELECT report, page_id, position, lower(f.key) AS column_name, f.value ->> '$' AS value
    FROM records, json_each(r) f WHERE NOT list_contains(consumed, f.key)
    QUALIFY row_number() OVER (
        PARTITION BY report, page_id, position, lower(f.key) ORDER BY f.id DESC) = 1
    UNION ALL
    SELECT 'datasets_report', page_id, position, unnest(['record_created', 'datasource_type']),
        unnest([{_SNAPSHOT_TIMESTAMP}, r ->> '$.datasource.type'])
    FROM dataset_records
    UNION ALL
    SELECT 'checks_report', page_id, position, column_name, value FROM flat_checks
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (page_id, position))))
),
cells AS (
    FROM field_cells
    UNION ALL
    SELECT 'checks_report', page_id, position,
        if(lower(column_name) IN (
            SELECT column_name FROM field_cells WHERE report = 'checks_report'),
            'attr_', '') || lower(column_name), value
    FROM attribute_cells
)
SELECT report, column_name, count(*) AS filled_rows, min(stamp) AS first_filled, table_rows
FROM cells JOIN (SELECT *, count(*) OVER (PARTITION BY report) AS table_rows FROM records)
    USING (report, page_id, position)
WHERE value IS NOT NULL GROUP BY ALL"""

PRODUCTION_RUN = f"""
WITH {MARTS}, {DATASET_RECORDS}, {CHECK_RECORDS},
latest AS (
    SELECT max(exported_at) AS exported_at FROM (FROM dataset_pages UNION ALL FROM check_pages)
)
SELECT 'prod_sales_summary' AS table_name, count(*) AS row_count,
    count(DISTINCT store_id) AS distinct_keys, sum(total_sales) AS total_sales,
    NULL::VARCHAR AS record_created
FROM sales_summary
UNION ALL
SELECT 'prod_product_popularity', count(*), count(DISTINCT product_id), sum(total_sales), NULL
FROM product_popularity
UNION ALL
SELECT 'datasets_report', count(r), count(DISTINCT id), NULL, max({_SNAPSHOT_TIMESTAMP})
FROM latest LEFT JOIN dataset_records USING (exported_at)
UNION ALL
SELECT 'checks_report', count(r), count(DISTINCT id), NULL, max({_SNAPSHOT_TIMESTAMP})
FROM latest LEFT JOIN check_records USING (exported_at)"""

DATASET_PAGE_RECORDS = f"""
WITH {DATASET_RECORDS}
SELECT page_id, position, account_id, exported_at, id, r ->> 'name' AS name,
    r ->> '$.datasource.name' AS datasource_name,
    CASE WHEN json_type(r, '$.owners') = 'ARRAY' THEN json_array_length(r, '$.owners') END::INTEGER
        AS owner_count,
    r ->> 'retentionDays' AS retention_days
FROM dataset_records"""

CHECK_ATTRIBUTE_CELLS = (
    f"WITH {CHECK_ATTRIBUTES} FROM attribute_cells WHERE value IS NOT NULL"
)
