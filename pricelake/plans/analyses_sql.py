"""DuckDB reference SQL for the jobs in :mod:`pricelake.plans.analyses`."""

from pricelake.plans.prices_sql import CHANGES_CTE, CLEANED_CTE, READINGS_CTE
from pricelake.plans.warehouse_sql import HISTORY_CTE

PERIOD_BUCKETS_SQL = (
    "WITH "
    + READINGS_CTE
    + """
SELECT product_id, dt, hour,
    CAST(date_trunc('week', dt) AS DATE) AS week_start,
    CAST(date_trunc('month', dt) AS DATE) AS month_start,
    CAST(last_day(dt) AS DATE) AS month_end,
    CAST(date_trunc('month', dt) + INTERVAL 1 MONTH AS DATE) AS next_month_start
FROM readings"""
)

ELAPSED_PERIODS_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
seq AS (
    SELECT *, lag(changed_at) OVER w AS prev_changed_at, row_number() OVER w AS n
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY changed_at, dt, hour)
)
SELECT product_id, dt, hour, prev_changed_at, changed_at,
    CAST(CAST(changed_at AS DATE) - CAST(prev_changed_at AS DATE) AS INTEGER) AS days,
    CAST(((CAST(changed_at AS DATE) - CAST(dayofweek(CAST(changed_at AS DATE)) AS INTEGER))
        - (CAST(prev_changed_at AS DATE) - CAST(dayofweek(CAST(prev_changed_at AS DATE)) AS INTEGER))) / 7 AS INTEGER) AS weeks,
    CAST((year(changed_at) * 12 + month(changed_at)) - (year(prev_changed_at) * 12 + month(prev_changed_at)) AS INTEGER) AS months
FROM seq WHERE n > 1"""
)

STOCK_STATUS_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
st AS (
    SELECT product_id, dt, hour, price, inventory_status,
        CASE WHEN price IS NULL THEN 'unknown'
             WHEN price = 0 AND inventory_status = 'available' THEN 'suspect_zero'
             WHEN price = 0 THEN 'out_of_stock'
             ELSE 'in_stock' END AS status
    FROM readings
)
SELECT *, CASE WHEN status = 'in_stock' THEN price END AS effective_price FROM st"""
)

STOCKOUT_SPELLS_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
st AS (
    SELECT product_id, dt, hour,
        COALESCE(price = 0 AND inventory_status IS DISTINCT FROM 'available', false) AS oos
    FROM readings
),
marked AS (
    SELECT *, oos AND NOT COALESCE(lag(oos) OVER w, false) AS start
    FROM st WINDOW w AS (PARTITION BY product_id ORDER BY dt, hour)
),
runs AS (
    SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY product_id ORDER BY dt, hour
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked
),
lens AS (SELECT product_id, run, count(*) AS len FROM runs WHERE oos GROUP BY 1, 2),
agg AS (
    SELECT product_id, count(*) AS readings, count(*) FILTER (WHERE oos) AS oos_readings,
        count(*) FILTER (WHERE start) AS spells
    FROM runs GROUP BY 1
)
SELECT a.product_id, a.readings, a.oos_readings,
    CAST(a.oos_readings AS DOUBLE) / a.readings AS oos_rate, a.spells,
    CASE WHEN a.spells > 0 THEN CAST(a.oos_readings AS DOUBLE) / a.spells END AS mean_spell_length,
    CAST(COALESCE((SELECT max(len) FROM lens l WHERE l.product_id = a.product_id), 0) AS BIGINT) AS longest_spell
FROM agg a"""
)

RATING_HISTORY_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
kept AS (
    SELECT product_id, dt, hour, rating_average, review_count FROM (
        SELECT *, row_number() OVER w AS n,
            (rating_average IS DISTINCT FROM lag(rating_average) OVER w
             OR review_count IS DISTINCT FROM lag(review_count) OVER w) AS changed
        FROM readings WINDOW w AS (PARTITION BY product_id ORDER BY dt, hour)
    ) WHERE n = 1 OR changed
)
SELECT product_id, dt AS from_dt, hour AS from_hour, rating_average, review_count,
    lead(dt) OVER w AS to_dt, lead(hour) OVER w AS to_hour
FROM kept WINDOW w AS (PARTITION BY product_id ORDER BY dt, hour)"""
)

PRODUCT_DIGEST_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
first_seen AS (
    SELECT product_id, price, min((dt, hour)) AS first FROM readings WHERE price IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY first, price) AS n FROM first_seen
),
prices AS (
    SELECT product_id, string_agg(CAST(price AS VARCHAR), ',' ORDER BY n) AS prices
    FROM ranked WHERE n <= 10 GROUP BY 1
),
stats AS (
    SELECT product_id, bool_or(COALESCE(inventory_status = 'out_of_stock', false)) AS ever_out_of_stock,
        count(*) AS readings
    FROM readings GROUP BY 1
),
names AS (SELECT product_id, min(name) AS any_name FROM typed GROUP BY 1)
SELECT s.product_id, p.prices, n.any_name, s.ever_out_of_stock, s.readings
FROM stats s LEFT JOIN prices p USING (product_id) LEFT JOIN names n USING (product_id)"""
)

TOP_PRICE_DROPS_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
drops AS (
    SELECT *, (old_price - new_price) * 100.0 / old_price AS drop_pct
    FROM changes WHERE old_price > 0 AND new_price < old_price
)
SELECT dt, CAST(rank AS INTEGER) AS rank, product_id, hour, old_price, new_price, CAST(drop_pct AS DOUBLE) AS drop_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY drop_pct DESC, product_id, hour) AS rank FROM drops
) WHERE rank <= 10"""
)

ALL_TIME_LOW_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
last AS (
    SELECT product_id, dt AS last_dt, hour AS last_hour, price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, hour DESC) AS n FROM readings
    ) WHERE n = 1
),
agg AS (
    SELECT product_id, min(price) FILTER (WHERE price > 0) AS min_pos, max(price) AS max_price
    FROM readings GROUP BY 1
)
SELECT l.product_id, l.last_dt, l.last_hour, l.price, a.max_price
FROM last l JOIN agg a USING (product_id)
WHERE l.price > 0 AND l.price = a.min_pos AND a.max_price > l.price"""
)


def _profile(bucket_sql: str, bucket_name: str) -> str:
    return (
        "WITH "
        + HISTORY_CTE
        + f"""
SELECT v_category_id AS category_id, {bucket_sql} AS {bucket_name}, count(*) AS readings,
    min(price) AS min_price, CAST(avg(price) AS DOUBLE) AS avg_price, max(price) AS max_price
FROM in_force WHERE price IS NOT NULL AND price <> 0
GROUP BY 1, 2"""
    )


WEEKLY_PRICE_TREND_SQL = _profile("CAST(date_trunc('week', dt) AS DATE)", "week_start")
MONTHLY_PRICE_TREND_SQL = _profile("CAST(date_trunc('month', dt) AS DATE)", "month_start")
WEEKDAY_PRICE_PROFILE_SQL = _profile("CAST(isodow(dt) AS INTEGER)", "iso_dow")

PROMOTION_SUMMARY_SQL = (
    "WITH "
    + HISTORY_CTE
    + """
SELECT v_category_id AS category_id, date_key, count(*) AS readings,
    count(*) FILTER (WHERE discount_rate > 0) AS discounted,
    CAST(count(*) FILTER (WHERE discount_rate > 0) AS DOUBLE) / count(*) AS discounted_share,
    CAST(avg(discount_rate) FILTER (WHERE discount_rate > 0) AS DOUBLE) AS mean_rate,
    max(discount_rate) AS max_rate
FROM in_force GROUP BY 1, 2"""
)

HEADLINE_COUNTS_SQL = (
    "WITH "
    + HISTORY_CTE
    + """,
chg AS (
    SELECT * FROM (
        SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt, hour) AS old_price FROM readings
    ) WHERE old_price IS NOT NULL AND price IS NOT NULL AND old_price <> price
),
chg_in_force AS (
    SELECT c.* FROM chg c JOIN versions v
      ON c.product_id = v.v_pid AND (v.v_from <= c.dt OR v.v_first) AND (v.v_to IS NULL OR c.dt < v.v_to)
    WHERE c.dt BETWEEN DATE '2020-01-01' AND DATE '2035-12-31'
)
SELECT (SELECT count(*) FROM in_force) AS observations,
    (SELECT count(*) FROM chg_in_force) AS changes,
    (SELECT count(DISTINCT product_id) FROM readings) AS products,
    (SELECT count(DISTINCT category_id) FROM typed) AS categories,
    (SELECT count(DISTINCT dt) FROM readings) AS days"""
)

CATEGORY_PRICE_INDEX_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
daily AS (
    SELECT category_id, product_id, dt, avg(price) AS p FROM readings WHERE price > 0 GROUP BY 1, 2, 3
),
rel AS (
    SELECT *, CASE WHEN lag(dt) OVER w = dt - INTERVAL 1 DAY THEN ln(p / lag(p) OVER w) END AS log_rel
    FROM daily WINDOW w AS (PARTITION BY category_id, product_id ORDER BY dt)
),
per_day AS (
    SELECT category_id, dt, count(*) AS products, count(log_rel) AS pairs, avg(log_rel) AS avg_log
    FROM rel GROUP BY 1, 2
)
SELECT category_id, dt, products, pairs, exp(avg_log) AS day_change,
    100.0 * exp(COALESCE(sum(avg_log) OVER (PARTITION BY category_id ORDER BY dt
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)) AS price_index
FROM per_day"""
)

SELLER_SHARE_SQL = (
    "WITH "
    + CLEANED_CTE
    + """,
per_seller AS (
    SELECT category_id, dt, seller_id, count(*) AS listings,
        count(*) FILTER (discount_rate > 0) AS discounted
    FROM cleaned GROUP BY ALL
)
SELECT *,
    listings / sum(listings) OVER w AS listing_share,
    discounted / nullif(sum(discounted) OVER w, 0) AS discounted_share
FROM per_seller WINDOW w AS (PARTITION BY category_id, dt)"""
)

SALES_ESTIMATE_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
priced AS (
    SELECT *, coalesce(last_value(CASE WHEN price > 0 THEN price END IGNORE NULLS) OVER (
        PARTITION BY product_id ORDER BY dt, hour ROWS UNBOUNDED PRECEDING), 0) AS unit_price
    FROM readings
),
grown AS (
    SELECT *, quantity_sold - lag(quantity_sold) OVER (PARTITION BY product_id ORDER BY dt, hour) AS growth
    FROM priced WHERE quantity_sold IS NOT NULL
)
SELECT category_id, dt, count(DISTINCT product_id) FILTER (growth > 0) AS selling_products,
    sum(greatest(growth, 0)) AS units, sum(greatest(growth, 0) * unit_price) AS revenue
FROM grown WHERE growth IS NOT NULL GROUP BY ALL"""
)

GENUINE_DISCOUNTS_SQL = (
    "WITH "
    + READINGS_CTE
    + """,
priced AS (
    SELECT product_id, dt, hour, price, discount_rate,
        row_number() OVER (PARTITION BY product_id ORDER BY dt, hour) AS n
    FROM readings WHERE price > 0
),
promoted AS (
    SELECT *, n - row_number() OVER (PARTITION BY product_id ORDER BY n) AS run
    FROM priced WHERE discount_rate > 0
),
promotions AS (
    SELECT product_id, arg_min(dt, n) AS start_dt, arg_min(hour, n) AS start_hour,
        arg_max(dt, n) AS end_dt, arg_max(hour, n) AS end_hour, count(*) AS readings,
        max(discount_rate) AS claimed_rate, min(price) AS promo_price, min(n) AS first_n
    FROM promoted GROUP BY product_id, run
)
SELECT * EXCLUDE (first_n), promo_price < prior_low AS genuine
FROM (
    SELECT p.*, (
        SELECT min(r.price) FROM priced r
        WHERE r.product_id = p.product_id AND r.n < p.first_n AND r.dt >= p.start_dt - 30
    ) AS prior_low
    FROM promotions p
)"""
)
