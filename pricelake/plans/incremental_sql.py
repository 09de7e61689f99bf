"""DuckDB reference SQL for the jobs in :mod:`pricelake.plans.incremental`.

Most incremental jobs obey a law: their result equals a full recomputation,
so the reference states the full recomputation.
"""

from pricelake.plans.ingestion_sql import _json_int
from pricelake.plans.prices_sql import CHANGES_CTE, READINGS_CTE, STATE_ORDER, TYPED_CTE

_READING_COLS = (
    "product_id, dt, hour, price, list_price, discount, discount_rate, rating_average, review_count, "
    "quantity_sold, inventory_status, badge_count, page, crawled_at"
)

INCREMENTAL_APPEND_SQL = "WITH " + READINGS_CTE + f"\nSELECT {_READING_COLS} FROM readings WHERE dt <= DATE '2026-09-15'"

INCREMENTAL_OVERWRITE_SQL = "WITH " + READINGS_CTE + f"\nSELECT {_READING_COLS} FROM readings"

INCREMENTAL_PRICE_CHANGES_SQL = "WITH " + CHANGES_CTE + "\nSELECT * FROM changes WHERE dt >= DATE '2026-09-15'"

LATE_READING_REPAIR_SQL = (
    "WITH "
    + CHANGES_CTE
    + "\nSELECT * FROM changes WHERE product_id IN (SELECT product_id FROM readings WHERE dt = DATE '2026-09-10')"
)

INCREMENTAL_SCHEMA_CHANGE_SQL = (
    "WITH "
    + READINGS_CTE
    + """
SELECT product_id, dt, hour, price, list_price, discount, discount_rate, rating_average, review_count,
    quantity_sold, inventory_status, page, crawled_at, CAST(NULL AS INTEGER) AS badge_count, CAST(NULL AS BIGINT) AS effective_price
FROM readings WHERE dt < DATE '2026-09-15'
UNION ALL
SELECT product_id, dt, hour, price, list_price, discount, discount_rate, rating_average, review_count,
    quantity_sold, inventory_status, CAST(NULL AS INTEGER), crawled_at, badge_count, CASE WHEN price <> 0 THEN price END
FROM readings WHERE dt >= DATE '2026-09-15'"""
)

DETAILS_CTE = f"""
details AS (
    SELECT fetch_id, {_json_int('payload', '$.id')} AS product_id, fetched_at,
        {_json_int('payload', '$.list_price')} AS list_price,
        {_json_int('payload', '$.current_seller.id')} AS seller_id
    FROM detail_responses WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
parsed AS (SELECT * FROM details WHERE product_id IS NOT NULL)"""

INCREMENTAL_DELETE_INSERT_SQL = (
    "WITH "
    + DETAILS_CTE
    + """,
target AS (SELECT * FROM parsed WHERE fetched_at < TIMESTAMPTZ '2026-09-01 00:00:00+00'),
batch AS (SELECT * FROM parsed WHERE fetched_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00')
SELECT * FROM target WHERE product_id NOT IN (SELECT product_id FROM batch)
UNION ALL
SELECT * FROM batch"""
)

_STATE_COLS = (
    "product_id, sku, name, url_key, url, brand_id, brand_name, seller_id, seller_name, "
    "category_id, category_name, is_authentic, thumbnail_url"
)

INCREMENTAL_MERGE_SQL = (
    "WITH "
    + TYPED_CTE
    + f""",
t AS (
    SELECT {_STATE_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {STATE_ORDER}) AS rn
        FROM typed WHERE dt < DATE '2026-09-01'
    ) WHERE rn = 1
),
b AS (
    SELECT {_STATE_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {STATE_ORDER}) AS rn
        FROM typed WHERE dt >= DATE '2026-09-01'
    ) WHERE rn = 1
)
SELECT t.product_id, t.sku, b.name, t.url_key, t.url, t.brand_id, t.brand_name, b.seller_id, t.seller_name,
    t.category_id, t.category_name, t.is_authentic, b.thumbnail_url
FROM t JOIN b USING (product_id)
UNION ALL
SELECT * FROM t WHERE product_id NOT IN (SELECT product_id FROM b)
UNION ALL
SELECT * FROM b WHERE product_id NOT IN (SELECT product_id FROM t)"""
)
