"""DuckDB SQL equivalents of the queries in ``listings``."""

from tallyhouse.queries.support_sql import (
    CHECK_ATTRIBUTES,
    CHECK_RECORDS,
    DATASET_RECORDS,
    ORDER_BY_LATEST_FETCH,
    union,
)

_CHECKED_DATASETS = (
    "('brands', 'stores', 'stocks', 'products', 'customers', 'store_orders')"
)

_LISTINGS = union(
    f"""
WITH usable AS (
    SELECT *, max(CASE WHEN json_type(document, '$.totalPages') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> 'totalPages' AS BIGINT) END)
            OVER (PARTITION BY account_id, exported_at) AS announced,
        count(*) OVER (PARTITION BY account_id, exported_at, page_no) AS copies,
        len(list_filter(content, lambda r: json_type(r) = 'OBJECT')) AS objects
    FROM usable_{kind}_pages
)
SELECT '{kind}_pages' AS source, p.account_id, p.exported_at, count(*) AS responses,
    count(*) - count(copies) AS unusable_responses, max(announced) AS total_pages,
    if(total_pages < 0, 0, total_pages)
        - count(DISTINCT u.page_no) FILTER (u.page_no >= 0 AND u.page_no < announced)
        AS missing_pages,
    count(DISTINCT u.page_no) FILTER (copies > 1) AS repeated_pages,
    coalesce(sum(objects), 0)::BIGINT AS records, coalesce(missing_pages = 0, false) AS complete
FROM {kind}_pages p LEFT JOIN usable u USING (page_id) GROUP BY p.account_id, p.exported_at"""
    for kind in ("dataset", "check")
)
PAGE_COMPLETENESS = (
    f"WITH {DATASET_RECORDS}, {CHECK_RECORDS} SELECT * FROM ({_LISTINGS})"
)

DATASET_LINKS = f"""
WITH {DATASET_RECORDS}
SELECT account_id, exported_at, r ->> 'name' AS table_name, r ->> '$.datasource.name' AS datasource,
    r ->> 'cloudUrl' AS cloud_url
FROM dataset_records WHERE table_name IN {_CHECKED_DATASETS} AND datasource = 'landing'"""

FIRST_DATASET_LINKS = f"""
WITH {DATASET_RECORDS}
SELECT account_id, exported_at, r ->> 'name' AS table_name, r ->> 'cloudUrl' AS cloud_url
FROM dataset_records WHERE table_name IN {_CHECKED_DATASETS}
QUALIFY row_number() OVER (
    PARTITION BY account_id, exported_at, table_name ORDER BY page_id, position) = 1"""

RESULTS_WITH_LINKS = f"""
WITH {DATASET_RECORDS}, {CHECK_RECORDS},
links AS (
    SELECT account_id, exported_at, lower(r ->> 'name') AS name, r ->> 'cloudUrl' AS dataset_link
    FROM dataset_records WHERE (r ->> '$.datasource.name') = 'landing'
    QUALIFY row_number() OVER (PARTITION BY account_id, exported_at, name {ORDER_BY_LATEST_FETCH}) = 1
),
results AS (
    SELECT *, r ->> '$.datasets[0].name' AS dataset, lower(dataset) AS name FROM final_checks
)
SELECT account_id, exported_at, id AS check_id, status AS check_status, dataset, dataset_link
FROM results LEFT JOIN links USING (account_id, exported_at, name)"""

SCAN_SUMMARY = f"""
WITH {CHECK_RECORDS}
SELECT account_id, exported_at, count(id) AS checks, count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned, count(*) FILTER (status = 'fail') AS failed,
    checks - passed - warned - failed AS other, passed = checks AS all_passed
FROM (SELECT DISTINCT account_id, exported_at FROM usable_check_pages)
LEFT JOIN final_checks USING (account_id, exported_at) GROUP BY account_id, exported_at"""

CHECK_CATALOG = rf"""
WITH {CHECK_ATTRIBUTES},
last_seen AS (
    SELECT *, r ->> 'name' AS check_name, r ->> '$.datasets[0].name' AS dataset,
        regexp_replace('ingestion_' || check_name || ' for checks for ' || dataset,
            '[^\pL\pN_]+', '_', 'g') AS slug
    FROM check_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, id {ORDER_BY_LATEST_FETCH}) = 1
)
SELECT account_id, id AS check_id, check_name, dataset, slug,
    count(*) OVER (PARTITION BY account_id, slug) > 1 AS slug_clashes,
    stage, data_quality_dimension AS dimensions, data_domain, weight
FROM last_seen LEFT JOIN check_labels USING (page_id, position) WHERE slug IS NOT NULL"""

THRESHOLD_DISAGREEMENTS = rf"""
WITH {CHECK_RECORDS},
rules AS (
    SELECT *, regexp_split_to_array(r ->> 'definition', '\r?\n')[1] AS rule,
        coalesce(r -> '$.lastCheckResultValue.value', r -> '$.lastCheckResultValue') AS measured
    FROM final_checks WHERE status IN ('pass', 'fail')
),
judged AS (
    SELECT account_id, exported_at, id AS check_id, status, split_part(rule, ' ', 1) AS metric,
        split_part(rule, ' ', 2) AS operator,
        TRY_CAST(split_part(rule, ' ', 3) AS DOUBLE) AS threshold,
        TRY_CAST(measured AS DOUBLE) AS value,
        if(CASE operator WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
            WHEN '=' THEN value = threshold WHEN '<=' THEN value <= threshold
            ELSE value < threshold END, 'pass', 'fail') AS outcome
    FROM rules WHERE regexp_full_match(rule, '[^\s\v\pZ]+ (>|>=|=|<=|<) -?[0-9]+(\.[0-9]+)?')
        AND json_type(measured) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT * EXCLUDE (status) FROM judged WHERE outcome <> status"""

CHECK_STATUS_CHANGES = f"""
WITH {CHECK_RECORDS}
SELECT account_id, id AS check_id, exported_at, status,
    lag(exported_at) OVER timeline AS previous_at, lag(status) OVER timeline AS previous_status
FROM final_checks WINDOW timeline AS (PARTITION BY account_id, id ORDER BY exported_at)
QUALIFY previous_at IS NOT NULL AND status IS DISTINCT FROM previous_status"""

FAILURE_STREAKS = f"""
WITH {CHECK_RECORDS},
failures AS (
    SELECT *, (
        SELECT min(exported_at) FROM final_checks n
        WHERE n.account_id = f.account_id AND n.id = f.id AND n.exported_at > f.exported_at
            AND n.status IS DISTINCT FROM 'fail'
    ) AS ended_at
    FROM final_checks f WHERE status = 'fail'
)
SELECT account_id, id AS check_id, min(exported_at) AS started_at,
    max(exported_at) AS last_failed_at, count(*) AS failures, ended_at,
    arg_max(coalesce(r ->> '$.owner.email', ''), exported_at) AS owner_email
FROM failures GROUP BY account_id, id, ended_at"""

QUALITY_SCORE_BY_DIMENSION = f"""
WITH {CHECK_ATTRIBUTES},
labelled AS (
    SELECT exported_at, data_domain, status,
        if(regexp_full_match(weight, '[0-9]{{1,9}}'), TRY_CAST(weight AS BIGINT), 1) AS w,
        list_distinct(list_filter(
            list_transform(string_split(data_quality_dimension, ','), lambda d: trim(d, ' ')),
            lambda d: d <> '')) AS pieces
    FROM final_checks LEFT JOIN check_labels USING (page_id, position)
    WHERE status IN ('pass', 'warn', 'fail')
)
SELECT exported_at, data_domain, dimension, count(*) AS checks,
    count(*) FILTER (status = 'pass') AS passed, sum(w)::BIGINT AS total_weight,
    sum(if(status = 'pass', w, 0)) / nullif(sum(w), 0) AS score
FROM (SELECT *, unnest(if(len(pieces) > 0, pieces, [NULL])) AS dimension FROM labelled)
GROUP BY ALL"""

DATASET_CHECK_COVERAGE = f"""
WITH {DATASET_RECORDS}, {CHECK_RECORDS},
covered AS (
    SELECT account_id, exported_at, id, count(*) AS n, count(*) FILTER (status = 'fail') AS failed
    FROM (
        SELECT account_id, exported_at, status,
            unnest(list_distinct(r ->> '$.datasets[*].id')) AS id
        FROM final_checks WHERE json_type(r, '$.datasets') = 'ARRAY'
    ) WHERE id IS NOT NULL GROUP BY ALL
)
SELECT account_id, exported_at, id AS dataset_id, r ->> 'name' AS dataset_name,
    coalesce(n, 0) AS checks, coalesce(failed, 0) AS failed_checks,
    CASE WHEN r IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'unchecked' ELSE 'checked' END
        AS coverage
FROM final_datasets FULL JOIN covered USING (account_id, exported_at, id)"""

_ADDED_OR_REMOVED_DATASETS = union(
    f"""
SELECT pairs.*, id AS dataset_id, '{change}' AS change, r ->> 'name' AS dataset_name,
    r ->> '$.datasource.name' AS datasource_name
FROM pairs JOIN final_datasets d ON d.account_id = pairs.account_id AND d.exported_at = pairs.{present_at}
WHERE previous_at IS NOT NULL AND NOT EXISTS (FROM final_datasets o
    WHERE o.account_id = d.account_id AND o.exported_at = pairs.{absent_at} AND o.id = d.id)"""
    for change, present_at, absent_at in (
        ("appeared", "exported_at", "previous_at"),
        ("vanished", "previous_at", "exported_at"),
    )
)

DATASET_LISTING_CHANGES = f"""
WITH {DATASET_RECORDS}, {CHECK_RECORDS},
pairs AS (
    SELECT account_id, exported_at,
        lag(exported_at) OVER (PARTITION BY account_id ORDER BY exported_at) AS previous_at
    FROM ({_LISTINGS}) WHERE source = 'dataset_pages' AND complete
)
SELECT * FROM ({_ADDED_OR_REMOVED_DATASETS})"""
