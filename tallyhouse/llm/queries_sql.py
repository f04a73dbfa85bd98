"""Naive DuckDB SQL reference implementations of the exact queries in ``queries``."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, words[first:first + 9] AS phrase
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark),
        generate_series(1, greatest(len(words) - 9, 1)) AS places(first)
    WHERE len(words) > 0
),
matches AS (
    SELECT doc, item, unnest(range(first, first + size)) AS position
    FROM docs, (SELECT DISTINCT len(phrase) AS size FROM windows),
        generate_series(1, len(words) - size + 1) AS places(first), windows
    WHERE phrase = words[first:first + size - 1]
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words,
    count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN matches USING (doc) GROUP BY doc"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads"""
