"""DuckDB reference SQL for the jobs in :mod:`pricelake.plans.ingestion`."""


def _json_int(doc: str, path: str, cast: str = "BIGINT") -> str:
    """An integer JSON value that fits the type, else NULL."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS {cast}) END"
    )


def _json_text(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string({doc}, '{path}') END"


TOKENS_CTE = """
toks AS (
    SELECT run_id, regexp_replace(t, '^\\s+|\\s+$', '', 'g') AS token
    FROM (SELECT run_id, unnest(tokens) AS t FROM crawl_runs)
),
resolved AS (
    SELECT DISTINCT * FROM (
        SELECT t.run_id, c.slug AS name, c.category_id, false AS rejected
        FROM toks t JOIN categories c ON lower(t.token) = 'all' AND c.slug IS NOT NULL
        UNION ALL
        SELECT run_id, token, TRY_CAST(token AS BIGINT), false FROM toks WHERE regexp_full_match(token, '[0-9]+')
        UNION ALL
        SELECT t.run_id, t.token, c.category_id, false
        FROM toks t JOIN categories c ON t.token = c.slug
        WHERE lower(t.token) <> 'all' AND NOT regexp_full_match(t.token, '[0-9]+')
        UNION ALL
        SELECT run_id, token, NULL, true FROM toks t
        WHERE lower(token) <> 'all' AND NOT regexp_full_match(token, '[0-9]+')
          AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.slug = t.token)
    )
)"""

RESOLVE_CATEGORIES_SQL = "WITH " + TOKENS_CTE + "\nSELECT run_id, name, category_id, rejected FROM resolved"

RAW_GATE_SQL = (
    "WITH "
    + TOKENS_CTE
    + """,
parts AS (SELECT dt, hour, category, count(*) AS n FROM landed_lines GROUP BY ALL),
per_time AS (SELECT dt, hour, sum(n) AS lines, count(DISTINCT category) AS seen FROM parts GROUP BY ALL),
expected AS (SELECT DISTINCT run_id, name AS category FROM resolved WHERE NOT rejected),
exp AS (SELECT e.run_id, r.dt, r.hour, e.category FROM expected e JOIN crawl_runs r USING (run_id)),
empties AS (
    SELECT run_id, count(*) AS n FROM exp e
    WHERE NOT EXISTS (SELECT 1 FROM parts p WHERE p.dt = e.dt AND p.hour = e.hour AND p.category = e.category)
    GROUP BY 1
),
expn AS (SELECT run_id, count(*) AS n FROM exp GROUP BY 1)
SELECT r.run_id, r.dt, r.hour, CAST(COALESCE(pt.lines, 0) AS BIGINT) AS lines,
    CAST(COALESCE(expn.n, 0) AS INTEGER) AS expected_categories,
    CAST(COALESCE(pt.seen, 0) AS INTEGER) AS seen_categories,
    CAST(COALESCE(empties.n, 0) AS INTEGER) AS empty_categories,
    COALESCE(pt.lines, 0) > 0 AND COALESCE(pt.lines, 0) >= 5000 AND COALESCE(empties.n, 0) <= 3 AS passed
FROM crawl_runs r
LEFT JOIN per_time pt ON pt.dt = r.dt AND pt.hour = r.hour
LEFT JOIN expn ON expn.run_id = r.run_id
LEFT JOIN empties ON empties.run_id = r.run_id"""
)

LABEL_PARTITIONS_SQL = """
WITH x AS (
    SELECT dt, hour, category, _crawled_at,
        TRY_STRPTIME(substr(_crawled_at, 1, 19), '%Y-%m-%dT%H:%M:%S') + INTERVAL 7 HOUR AS local_ts
    FROM listings
),
y AS (
    SELECT *, strftime(local_ts, '%Y-%m-%d') AS true_dt,
        lpad(CAST(hour(local_ts) // 6 * 6 AS VARCHAR), 2, '0') AS true_hour
    FROM x WHERE local_ts IS NOT NULL
)
SELECT dt, hour, category, _crawled_at, true_dt, true_hour, count(*) AS rows
FROM y WHERE dt <> true_dt OR hour <> true_hour
GROUP BY ALL"""

PAGES_CTE = """
r AS (
    SELECT response_id, crawled_at, category_id, page, status,
        CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract(payload, '$.data') END AS data_json
    FROM page_responses
),
r2 AS (
    SELECT *, CASE WHEN json_type(data_json) = 'ARRAY' THEN CAST(json_array_length(data_json) AS BIGINT) ELSE 0 END AS n FROM r
),
good AS (SELECT * FROM r2 WHERE status = 200 AND n > 0),
good_pages AS (SELECT DISTINCT crawled_at, category_id, page FROM good WHERE page >= 1),
pref AS (
    SELECT crawled_at, category_id, count(*) FILTER (WHERE page = rn) AS prefix FROM (
        SELECT *, row_number() OVER (PARTITION BY crawled_at, category_id ORDER BY page) AS rn FROM good_pages
    ) GROUP BY ALL
),
cut AS (
    SELECT g.crawled_at, g.category_id, CAST(COALESCE(p.prefix, 0) + 1 AS INTEGER) AS cutoff_page
    FROM (SELECT DISTINCT crawled_at, category_id FROM page_responses) g
    LEFT JOIN pref p ON p.crawled_at = g.crawled_at AND p.category_id = g.category_id
),
chosen AS (
    SELECT * FROM (
        SELECT g.*, row_number() OVER (PARTITION BY g.crawled_at, g.category_id, g.page ORDER BY g.response_id) AS k
        FROM good g JOIN cut c ON c.crawled_at = g.crawled_at AND c.category_id = g.category_id
        WHERE g.page < c.cutoff_page
    ) WHERE k = 1
),
items AS (
    SELECT crawled_at, category_id, page, i, json_extract(data_json, '$[' || i || ']') AS item
    FROM (SELECT *, unnest(range(n)) AS i FROM chosen)
),
flat AS (
    SELECT crawled_at, category_id, page, CAST(i + 1 AS INTEGER) AS item_no,
        """ + _json_int("item", "$.id") + """ AS id,
        """ + _json_int("item", "$.price") + """ AS price,
        """ + _json_text("item", "$.name") + """ AS name
    FROM items
)"""

FLATTEN_PAGES_SQL = "WITH " + PAGES_CTE + "\nSELECT * FROM flat"

CRAWL_COVERAGE_SQL = (
    "WITH "
    + PAGES_CTE
    + """,
req AS (
    SELECT crawled_at, category_id, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failed
    FROM page_responses GROUP BY ALL
),
it AS (SELECT crawled_at, category_id, count(*) AS items FROM flat GROUP BY ALL)
SELECT q.crawled_at, q.category_id, q.requests, q.failed, CAST(c.cutoff_page - 1 AS INTEGER) AS good_pages,
    CAST(COALESCE(it.items, 0) AS BIGINT) AS items, c.cutoff_page
FROM req q JOIN cut c ON c.crawled_at = q.crawled_at AND c.category_id = q.category_id
LEFT JOIN it ON it.crawled_at = q.crawled_at AND it.category_id = q.category_id"""
)

_INT_FIELDS = ("price", "list_price", "original_price", "discount")
_BAD_INT = " OR ".join(
    f"(json_type(line, '$.{f}') IS NOT NULL AND json_type(line, '$.{f}') <> 'NULL' "
    f"AND ({_json_int('line', '$.' + f)}) IS NULL)"
    for f in _INT_FIELDS
)

SCAN_LANDED_LINES_SQL = f"""
WITH c AS (
    SELECT *,
        CASE WHEN line IS NULL OR regexp_full_match(line, '\\s*') THEN 'blank'
             WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
             WHEN ({_json_int('line', '$.id')}) IS NULL OR {_BAD_INT} THEN 'mistyped'
             ELSE 'ok' END AS status
    FROM landed_lines
)
SELECT dt, hour, category, file_name, line_no, status,
    CASE WHEN status = 'ok' THEN {_json_int('line', '$.id')} END AS id,
    CASE WHEN status = 'ok' THEN {_json_int('line', '$.price')} END AS price,
    CASE WHEN status = 'ok' THEN {_json_int('line', '$._page', 'INTEGER')} END AS _page,
    CASE WHEN status = 'ok' THEN {_json_text('line', '$._crawled_at')} END AS _crawled_at
FROM c"""

SOURCE_FRESHNESS_SQL = """
WITH l AS (SELECT category, max(landed_at) AS latest_landed_at FROM landed_lines GROUP BY 1),
a AS (
    SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-09-30 00:00:00+00') - epoch_us(latest_landed_at)) / 3600000000.0) AS BIGINT) AS age_hours
    FROM l
)
SELECT category, latest_landed_at, age_hours,
    CASE WHEN age_hours > 24 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'ok' END AS status
FROM a"""
