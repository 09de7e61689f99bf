"""DuckDB reference SQL for the streaming jobs: the batch results they must end at."""

from pricelake.plans.ingestion_sql import SCAN_LANDED_LINES_SQL

STREAM_GATE_COUNTS_SQL = """
SELECT dt, hour, category, count(*) AS lines, max(landed_at) AS last_landed_at
FROM landed_lines GROUP BY ALL"""

STREAM_PRICE_CHANGES_SQL = (
    "WITH scanned AS ("
    + SCAN_LANDED_LINES_SQL
    + """
),
ok AS (SELECT * FROM scanned WHERE status = 'ok'),
readings AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id, dt, hour ORDER BY category ASC NULLS LAST, _page ASC NULLS LAST,
                price ASC NULLS LAST, _crawled_at ASC NULLS LAST, file_name ASC NULLS LAST, line_no ASC NULLS LAST
        ) AS rn FROM ok
    ) WHERE rn = 1
)
SELECT id AS product_id, dt, hour, old_price, price AS new_price FROM (
    SELECT *, lag(price) OVER (PARTITION BY id ORDER BY dt, hour) AS old_price FROM readings
) WHERE old_price IS NOT NULL AND price IS NOT NULL AND old_price <> price"""
)
