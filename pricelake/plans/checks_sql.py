"""DuckDB reference SQL for the column checks in :mod:`pricelake.plans.checks`."""

from pricelake.plans.prices_sql import CLEANED_CTE

LISTING_COLUMNS = (
    "id", "sku", "name", "url_key", "brand_name", "price", "list_price", "original_price", "discount",
    "discount_rate", "rating_average", "review_count", "quantity_sold", "seller_id", "inventory_status",
    "thumbnail_url", "badges_new", "visible_impression_info", "_category_id", "_page", "_crawled_at",
    "dt", "hour", "category",
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM listings"
    for c in LISTING_COLUMNS
)

CHECK_UNIQUE_SQL = (
    "WITH "
    + CLEANED_CTE
    + """
SELECT 'raw' AS stage, id, dt, hour, category, count(*) AS occurrences
FROM listings WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'cleaned', product_id, dt, hour, category, count(*)
FROM cleaned WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT inventory_status, count(*) AS occurrences FROM listings
WHERE inventory_status IS NOT NULL AND inventory_status NOT IN ('available', 'out_of_stock')
GROUP BY 1"""

CHECK_RELATIONSHIPS_SQL = """
SELECT _category_id, count(*) AS occurrences FROM listings l
WHERE _category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = l._category_id)
GROUP BY 1"""

DEDUPE_AUDIT_SQL = (
    "WITH "
    + CLEANED_CTE
    + """,
i AS (SELECT dt, count(*) AS rows_in, count(*) FILTER (WHERE id IS NULL) AS null_ids FROM listings GROUP BY 1),
o AS (SELECT dt, count(*) AS rows_out FROM cleaned GROUP BY 1)
SELECT i.dt, i.rows_in, CAST(COALESCE(o.rows_out, 0) AS BIGINT) AS rows_out,
    i.rows_in - COALESCE(o.rows_out, 0) AS removed, i.null_ids
FROM i LEFT JOIN o USING (dt)"""
)
