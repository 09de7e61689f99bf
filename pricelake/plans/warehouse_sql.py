"""DuckDB reference SQL for the jobs in :mod:`pricelake.plans.warehouse`.

The history is restated by brute force: the product state at every snapshot
time from every listing visible then, compared with the previous state.
"""

from pricelake.plans.ingestion_sql import _json_int, _json_text
from pricelake.plans.prices_sql import READINGS_CTE, STATE_ORDER, TYPED_CTE

TRACKED = (
    "name",
    "brand_id",
    "brand_name",
    "seller_id",
    "seller_name",
    "category_id",
    "is_authentic",
    "thumbnail_url",
    "url",
    "url_key",
)


def key_sql(expr: str) -> str:
    """Surrogate key: first 16 hex digits of MD5 as a signed 64-bit integer, made absolute."""
    h = f"CAST(CAST('0x' || substr(md5(CAST({expr} AS VARCHAR)), 1, 16) AS UBIGINT) AS HUGEINT)"
    return (
        f"CAST(abs(CASE WHEN {h} >= 9223372036854775808 "
        f"THEN {h} - 18446744073709551616 ELSE {h} END) AS BIGINT)"
    )


_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED)

HISTORY_CTE = (
    READINGS_CTE
    + f""",
snap_times AS (SELECT DISTINCT CAST(as_of AS TIMESTAMP) AS snap_ts FROM snapshot_runs WHERE as_of IS NOT NULL),
states AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT s.snap_ts, t.*, row_number() OVER (
            PARTITION BY s.snap_ts, t.product_id ORDER BY {STATE_ORDER}
        ) AS rn
        FROM snap_times s JOIN typed t ON t.dt <= CAST(s.snap_ts AS DATE)
        WHERE t.product_id IS NOT NULL
    ) WHERE rn = 1
),
marked AS (
    SELECT *, row_number() OVER w AS n, ({_CHANGED}) AS changed
    FROM states WINDOW w AS (PARTITION BY product_id ORDER BY snap_ts)
),
history AS (
    SELECT product_id, sku, name, url_key, url, brand_id, brand_name, seller_id, seller_name,
        category_id, category_name, is_authentic, thumbnail_url,
        md5(CAST(product_id AS VARCHAR) || '|' || strftime(snap_ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
        snap_ts AS updated_at, snap_ts AS valid_from_ts,
        lead(snap_ts) OVER (PARTITION BY product_id ORDER BY snap_ts) AS valid_to_ts
    FROM marked WHERE n = 1 OR changed
),
versions AS (
    SELECT product_id AS v_pid, {key_sql('scd_id')} AS product_key, category_id AS v_category_id,
        CAST(valid_from_ts AS DATE) AS v_from, CAST(valid_to_ts AS DATE) AS v_to,
        row_number() OVER (PARTITION BY product_id ORDER BY valid_from_ts, scd_id) = 1 AS v_first
    FROM history
),
in_force AS (
    SELECT r.*, v.product_key, v.v_category_id,
        CAST(strftime(r.dt, '%Y%m%d') AS INTEGER) AS date_key
    FROM readings r JOIN versions v
      ON r.product_id = v.v_pid AND (v.v_from <= r.dt OR v.v_first)
     AND (v.v_to IS NULL OR r.dt < v.v_to)
    WHERE r.dt BETWEEN DATE '2020-01-01' AND DATE '2035-12-31'
)"""
)

SCD2_REPLAY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM history"

FACT_PRICE_DAILY_SQL = (
    "WITH "
    + HISTORY_CTE
    + """
SELECT date_key, hour, product_key, price, list_price, discount, discount_rate, rating_average,
    review_count, quantity_sold, inventory_status, badge_count, page
FROM in_force"""
)

FACT_PRICE_CHANGE_SQL = (
    "WITH "
    + HISTORY_CTE
    + """,
chg AS (
    SELECT * FROM (
        SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt, hour) AS old_price FROM readings
    ) WHERE old_price IS NOT NULL AND price IS NOT NULL AND old_price <> price
)
SELECT CAST(strftime(c.dt, '%Y%m%d') AS INTEGER) AS date_key, v.product_key,
    c.crawled_at AS changed_at, c.old_price, c.price AS new_price
FROM chg c JOIN versions v
  ON c.product_id = v.v_pid AND (v.v_from <= c.dt OR v.v_first) AND (v.v_to IS NULL OR c.dt < v.v_to)
WHERE c.dt BETWEEN DATE '2020-01-01' AND DATE '2035-12-31'"""
)

DIM_CATEGORY_SQL = (
    "WITH "
    + READINGS_CTE
    + f"""
SELECT {key_sql('category_id')} AS category_key, category_id, category_name FROM (
    SELECT category_id, category_name, row_number() OVER (
        PARTITION BY category_id ORDER BY crawled_at DESC NULLS LAST, category_name ASC NULLS LAST
    ) AS rn FROM typed WHERE category_id IS NOT NULL
) WHERE rn = 1"""
)

_ATTR_ROWS = " UNION ALL ".join(
    f"SELECT product_id, valid_from_ts AS changed_at, '{c}' AS attribute, "
    f"CAST(lag({c}) OVER w AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value, "
    f"{c} IS DISTINCT FROM lag({c}) OVER w AS d, row_number() OVER w AS n "
    f"FROM history WINDOW w AS (PARTITION BY product_id ORDER BY valid_from_ts)"
    for c in TRACKED
)

ATTRIBUTE_CHANGES_SQL = (
    "WITH "
    + HISTORY_CTE
    + f"""
SELECT product_id, changed_at, attribute, old_value, new_value FROM ({_ATTR_ROWS}) WHERE n > 1 AND d"""
)

ATTRIBUTES_AS_OF_SQL = """
SELECT product_id, name, seller_id, category_id, is_authentic, thumbnail_url, scd_id
FROM product_history
WHERE valid_from_ts <= TIMESTAMP '2026-07-15 00:00:00'
  AND (valid_to_ts IS NULL OR TIMESTAMP '2026-07-15 00:00:00' < valid_to_ts)"""


_STATE = (
    "product_id, sku, name, url_key, url, brand_id, brand_name, seller_id, seller_name, "
    "category_id, category_name, is_authentic, thumbnail_url"
)
_HIST = _STATE + ", scd_id, updated_at, valid_from_ts, valid_to_ts"
_AS_OF = "TIMESTAMP '2026-08-01 23:59:59'"
_DISTINCT = " OR ".join(f"s.{c} IS DISTINCT FROM o.{c}" for c in TRACKED)


def _state_until(day: str, extra: str = "") -> str:
    return f"""
src AS (
    SELECT {_STATE}{extra} FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {STATE_ORDER}) AS rn
        FROM typed WHERE dt <= DATE '{day}'
    ) WHERE rn = 1
)"""


def _snapshot_sql(invalidate: bool = False, new_column: str | None = None) -> str:
    extra = f", {new_column}" if new_column else ""
    distinct = _DISTINCT + (f" OR s.{new_column} IS DISTINCT FROM o.{new_column}" if new_column else "")
    hist_extra = f", CAST(NULL AS INTEGER) AS {new_column}" if new_column else ""
    absent = (
        " OR (h.valid_to_ts IS NULL AND h.product_id NOT IN (SELECT product_id FROM src))" if invalidate else ""
    )
    return (
        "WITH "
        + TYPED_CTE
        + ","
        + _state_until("2026-08-01", extra)
        + f""",
h AS (SELECT {_HIST}{hist_extra} FROM product_history),
o AS (SELECT * FROM h WHERE valid_to_ts IS NULL),
chg AS (SELECT s.product_id FROM src s JOIN o ON s.product_id = o.product_id WHERE {distinct}),
opened AS (
    SELECT product_id FROM chg
    UNION SELECT product_id FROM src WHERE product_id NOT IN (SELECT product_id FROM o)
)
SELECT {_STATE}, scd_id, updated_at, valid_from_ts,
    CASE WHEN (h.valid_to_ts IS NULL AND h.product_id IN (SELECT product_id FROM chg)){absent}
         THEN {_AS_OF} ELSE h.valid_to_ts END AS valid_to_ts{extra}
FROM h
UNION ALL
SELECT {_STATE}, md5(CAST(product_id AS VARCHAR) || '|2026-08-01 23:59:59'), {_AS_OF}, {_AS_OF},
    CAST(NULL AS TIMESTAMP){extra}
FROM src WHERE product_id IN (SELECT product_id FROM opened)"""
    )


DAILY_SNAPSHOT_SQL = _snapshot_sql()
SCD2_HARD_DELETES_INVALIDATE_SQL = _snapshot_sql(invalidate=True)
SCD2_NEW_COLUMNS_SQL = _snapshot_sql(new_column="badge_count")

SCD2_TIMESTAMP_SQL = (
    "WITH "
    + TYPED_CTE
    + f""",
src AS (
    SELECT {_STATE}, crawled_at AS upd FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {STATE_ORDER}) AS rn FROM typed
    ) WHERE rn = 1
),
h AS (SELECT {_HIST} FROM product_history),
o AS (SELECT * FROM h WHERE valid_to_ts IS NULL),
newer AS (
    SELECT DISTINCT s.product_id, s.upd FROM src s LEFT JOIN o ON s.product_id = o.product_id
    WHERE o.product_id IS NULL OR s.upd > o.valid_from_ts
)
SELECT {_STATE}, scd_id, updated_at, valid_from_ts,
    CASE WHEN h.valid_to_ts IS NULL AND n.product_id IS NOT NULL THEN n.upd ELSE h.valid_to_ts END AS valid_to_ts
FROM h LEFT JOIN newer n USING (product_id)
UNION ALL
SELECT {_STATE}, md5(CAST(product_id AS VARCHAR) || '|' || strftime(upd, '%Y-%m-%d %H:%M:%S')), upd, upd,
    CAST(NULL AS TIMESTAMP)
FROM src WHERE product_id IN (SELECT product_id FROM newer)"""
)

_COMPOSITE_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ("name", "price_band", "thumbnail_url"))

SCD2_COMPOSITE_KEY_SQL = (
    "WITH "
    + TYPED_CTE
    + f""",
snap_times AS (SELECT DISTINCT CAST(as_of AS TIMESTAMP) AS snap_ts FROM snapshot_runs WHERE as_of IS NOT NULL),
states AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT s.snap_ts, t.product_id, t.seller_id, t.name, CAST(trunc(t.price / 100000) AS BIGINT) AS price_band,
            t.thumbnail_url, row_number() OVER (
                PARTITION BY s.snap_ts, t.product_id, t.seller_id ORDER BY {STATE_ORDER}
            ) AS rn
        FROM snap_times s JOIN typed t ON t.dt <= CAST(s.snap_ts AS DATE)
        WHERE t.product_id IS NOT NULL AND t.seller_id IS NOT NULL
    ) WHERE rn = 1
),
marked AS (
    SELECT *, row_number() OVER w AS n, ({_COMPOSITE_CHANGED}) AS changed
    FROM states WINDOW w AS (PARTITION BY product_id, seller_id ORDER BY snap_ts)
)
SELECT product_id, seller_id, name, price_band, thumbnail_url,
    md5(CAST(product_id AS VARCHAR) || '|' || CAST(seller_id AS VARCHAR) || '|' || strftime(snap_ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
    snap_ts AS valid_from_ts,
    COALESCE(lead(snap_ts) OVER (PARTITION BY product_id, seller_id ORDER BY snap_ts), TIMESTAMP '9999-12-31 00:00:00') AS valid_to_ts
FROM marked WHERE n = 1 OR changed"""
)

DETAILS_CTE = f"""
det AS (
    SELECT fetch_id, fetched_at, {_json_int('payload', '$.id')} AS id,
        {_json_int('payload', '$.brand.id')} AS d_brand_id,
        {_json_text('payload', '$.brand.name')} AS d_brand_name,
        {_json_int('payload', '$.current_seller.id')} AS d_seller_id,
        {_json_text('payload', '$.current_seller.name')} AS d_seller_name,
        CASE WHEN json_type(payload, '$.tracking_info.amplitude.is_authentic') = 'BOOLEAN'
             THEN CAST(json_extract_string(payload, '$.tracking_info.amplitude.is_authentic') AS BOOLEAN) END
            AS detail_is_authentic
    FROM detail_responses WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM det WHERE id IS NOT NULL
    ) WHERE rn = 1
),
enriched AS (
    SELECT c.product_id, c.dt, c.hour, c.category, c.crawled_at, CAST(d.d_brand_id AS INTEGER) AS brand_id,
        COALESCE(c.brand_name, d.d_brand_name) AS brand_name, c.seller_id,
        CASE WHEN d.d_seller_id = c.seller_id THEN d.d_seller_name END AS seller_name,
        c.is_authentic, d.detail_is_authentic
    FROM cleaned c LEFT JOIN latest d ON c.product_id = d.id
)"""

ENRICH_FROM_DETAIL_SQL = "WITH " + TYPED_CTE + "," + DETAILS_CTE + "\nSELECT * FROM enriched"


def _latest_name(id_col: str, name_col: str, key_col: str, source: str) -> str:
    return f"""
SELECT {key_sql(id_col)} AS {key_col}, {id_col}, {name_col} FROM (
    SELECT {id_col}, {name_col}, row_number() OVER (
        PARTITION BY {id_col} ORDER BY CAST(substr(crawled_at, 1, 19) AS TIMESTAMP) DESC NULLS LAST,
            {name_col} ASC NULLS LAST
    ) AS rn FROM {source} WHERE {id_col} IS NOT NULL
) WHERE rn = 1"""


DIM_BRAND_SQL = "WITH " + TYPED_CTE + "," + DETAILS_CTE + _latest_name("brand_id", "brand_name", "brand_key", "enriched")
DIM_SELLER_SQL = "WITH " + TYPED_CTE + "," + DETAILS_CTE + _latest_name("seller_id", "seller_name", "seller_key", "enriched")

DIM_PRODUCT_SQL = (
    "WITH "
    + HISTORY_CTE
    + ","
    + DETAILS_CTE
    + f""",
brands AS ({_latest_name("brand_id", "brand_name", "brand_key", "enriched")}),
sellers AS ({_latest_name("seller_id", "seller_name", "seller_key", "enriched")}),
cats AS (
    SELECT {key_sql('category_id')} AS category_key, category_id FROM (
        SELECT DISTINCT category_id FROM typed WHERE category_id IS NOT NULL
    )
)
SELECT {key_sql('h.scd_id')} AS product_key, h.product_id, h.name, b.brand_key, s.seller_key, c.category_key,
    h.url_key, h.url, h.is_authentic, h.thumbnail_url, CAST(h.valid_from_ts AS DATE) AS valid_from,
    CAST(h.valid_to_ts AS DATE) AS valid_to, h.valid_to_ts IS NULL AS is_current
FROM history h LEFT JOIN brands b ON b.brand_id = h.brand_id
LEFT JOIN sellers s ON s.seller_id = h.seller_id
LEFT JOIN cats c ON c.category_id = h.category_id"""
)

TABLE_DIFF_SQL = (
    "WITH "
    + TYPED_CTE
    + ","
    + _state_until("2026-08-01")
    + """,
l AS (SELECT DISTINCT product_id, name, seller_id, category_id, thumbnail_url FROM product_history WHERE valid_to_ts IS NULL),
r AS (SELECT DISTINCT product_id, name, seller_id, category_id, thumbnail_url FROM src)
SELECT 'left' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)"""
)

HISTORY_CHECKS_SQL = """
WITH h AS (SELECT product_id, scd_id, valid_from_ts, valid_to_ts FROM product_history),
v AS (
    SELECT *, COALESCE(valid_to_ts, TIMESTAMP '9999-12-31 23:59:59') AS e,
        row_number() OVER (PARTITION BY product_id ORDER BY valid_from_ts, scd_id NULLS LAST) AS pos
    FROM h WHERE product_id IS NOT NULL AND valid_from_ts IS NOT NULL
)
SELECT 'many_open' AS rule, product_id, CAST(NULL AS VARCHAR) AS scd_id
FROM h WHERE valid_to_ts IS NULL AND product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'overlap', b.product_id, b.scd_id FROM v a JOIN v b
  ON a.product_id = b.product_id AND a.pos < b.pos AND a.e > b.valid_from_ts AND a.valid_from_ts < b.e
UNION ALL
SELECT 'bad_interval', product_id, scd_id FROM h WHERE valid_to_ts IS NOT NULL AND valid_to_ts <= valid_from_ts
UNION ALL
SELECT 'null_key', product_id, scd_id FROM h WHERE product_id IS NULL OR valid_from_ts IS NULL"""
