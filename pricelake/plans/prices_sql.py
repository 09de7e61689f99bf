"""DuckDB reference SQL for the jobs in :mod:`pricelake.plans.prices`.

Each constant is a complete query over the stored tables registered as views
under their own names. They restate each job's result in plain SQL, so the
tests can compare the Spark plans with an independent formulation.
"""

# Cleaned rows: one per product, day, hour and category (smallest page first).
CLEANED_CTE = """
cleaned_all AS (
    SELECT
        id AS product_id, sku, name, url_key,
        'https://shop.example.test/' || url_key || '-p' || CAST(id AS VARCHAR) || '.html' AS url,
        price,
        COALESCE(NULLIF(list_price, 0), original_price, 0) AS list_price,
        discount, discount_rate, rating_average, review_count,
        quantity_sold.value AS quantity_sold,
        CAST(NULL AS INTEGER) AS brand_id, brand_name, seller_id,
        CAST(NULL AS VARCHAR) AS seller_name,
        _category_id AS category_id,
        visible_impression_info.amplitude.primary_category_name AS primary_category_name,
        inventory_status,
        COALESCE(len(list_filter(badges_new, lambda b: b.code = 'authentic_brand')) > 0, false) AS is_authentic,
        thumbnail_url,
        COALESCE(len(badges_new), 0) AS badge_count,
        _page AS page, _crawled_at AS crawled_at, dt, hour, category
    FROM listings
),
cleaned AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id, dt, hour, category
            ORDER BY page ASC NULLS LAST, sku ASC NULLS LAST, name ASC NULLS LAST,
                url_key ASC NULLS LAST, url ASC NULLS LAST, price ASC NULLS LAST,
                list_price ASC NULLS LAST, discount ASC NULLS LAST, discount_rate ASC NULLS LAST,
                rating_average ASC NULLS LAST, review_count ASC NULLS LAST,
                quantity_sold ASC NULLS LAST, brand_name ASC NULLS LAST, seller_id ASC NULLS LAST,
                category_id ASC NULLS LAST, primary_category_name ASC NULLS LAST,
                inventory_status ASC NULLS LAST, is_authentic ASC NULLS LAST,
                thumbnail_url ASC NULLS LAST, badge_count ASC NULLS LAST, crawled_at ASC NULLS LAST
        ) AS rn FROM cleaned_all
    ) WHERE rn = 1
)"""

TYPED_CTE = (
    CLEANED_CTE
    + """,
typed AS (
    SELECT product_id, sku, name, url_key, url, price, list_price, discount, discount_rate,
        rating_average, review_count, CAST(quantity_sold AS INTEGER) AS quantity_sold,
        brand_id, brand_name, seller_id, seller_name, category_id,
        primary_category_name AS category_name, inventory_status, is_authentic, thumbnail_url,
        badge_count, page,
        CAST(substr(crawled_at, 1, 19) AS TIMESTAMP) AS crawled_at,
        CAST(dt AS DATE) AS dt, CAST(hour AS INTEGER) AS hour, category AS category_slug
    FROM cleaned
)"""
)

READINGS_CTE = (
    TYPED_CTE
    + """,
readings AS (
    SELECT product_id, dt, hour, price, list_price, discount, discount_rate, rating_average,
        review_count, quantity_sold, inventory_status, badge_count, page, crawled_at, category_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id, dt, hour ORDER BY category_slug ASC NULLS LAST
        ) AS rn FROM typed
    ) WHERE rn = 1
)"""
)

CHANGES_CTE = (
    READINGS_CTE
    + """,
changes AS (
    SELECT product_id, dt, hour, crawled_at AS changed_at, old_price, price AS new_price FROM (
        SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt, hour) AS old_price
        FROM readings
    ) WHERE old_price IS NOT NULL AND price IS NOT NULL AND old_price <> price
)"""
)

# Product state: first category alphabetically, then the latest row.
STATE_ORDER = (
    "category_slug ASC NULLS LAST, crawled_at DESC NULLS LAST, dt DESC NULLS LAST, "
    "hour DESC NULLS LAST, page ASC NULLS LAST"
)

TYPED_LISTINGS_SQL = "WITH " + TYPED_CTE + "\nSELECT * FROM typed"

PRICE_READINGS_SQL = "WITH " + READINGS_CTE + "\nSELECT * EXCLUDE (category_id) FROM readings"

PRICE_CHANGES_SQL = "WITH " + CHANGES_CTE + "\nSELECT * FROM changes"

PRODUCT_STATE_SQL = (
    "WITH "
    + TYPED_CTE
    + f"""
SELECT product_id, sku, name, url_key, url, brand_id, brand_name, seller_id, seller_name,
    category_id, category_name, is_authentic, thumbnail_url
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {STATE_ORDER}) AS rn FROM typed)
WHERE rn = 1"""
)

CLEANED_LISTINGS_SQL = "WITH " + CLEANED_CTE + "\nSELECT * FROM cleaned"

PRICE_CUT_EFFECT_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
counted AS (SELECT product_id, dt, hour, quantity_sold AS sold FROM readings WHERE quantity_sold IS NOT NULL),
cuts AS (
    SELECT c.product_id, c.dt, c.hour, old_price, new_price, own.sold,
        (SELECT min({'dt': e.dt, 'hour': e.hour, 'sold': e.sold}) FROM counted e
         WHERE e.product_id = c.product_id AND e.dt BETWEEN c.dt - 7 AND c.dt - 1) AS before,
        (SELECT max({'dt': e.dt, 'hour': e.hour, 'sold': e.sold}) FROM counted e
         WHERE e.product_id = c.product_id AND e.dt BETWEEN c.dt + 1 AND c.dt + 7) AS later
    FROM changes c LEFT JOIN counted own USING (product_id, dt, hour)
    WHERE new_price > 0 AND new_price < old_price
)
SELECT product_id, dt, hour, old_price, new_price,
    CASE WHEN sold >= before.sold THEN (sold - before.sold) / (dt - before.dt) END AS daily_before,
    CASE WHEN later.sold >= sold THEN (later.sold - sold) / (later.dt - dt) END AS daily_after
FROM cuts"""
)
