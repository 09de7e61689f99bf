"""DuckDB reference SQL for the jobs in :mod:`pricelake.plans.cleaning`."""

from pricelake.plans.prices_sql import CLEANED_CTE

BACKFILL_CLEAN_SQL = "WITH " + CLEANED_CTE + "\nSELECT * FROM cleaned"

CLEAN_DAY_SQL = "WITH " + CLEANED_CTE + "\nSELECT * FROM cleaned WHERE dt = '2026-08-15'"

COMPACT_MONTH_SQL = (
    "WITH "
    + CLEANED_CTE
    + """
SELECT '2026-08' AS month, category, count(*) AS rows, CAST(count(DISTINCT dt) AS INTEGER) AS days,
    CAST(count(DISTINCT (dt, hour)) AS INTEGER) AS hours
FROM cleaned WHERE starts_with(dt, '2026-08') GROUP BY category"""
)

PUBLISH_FULL_REFRESH_SQL = (
    "WITH "
    + CLEANED_CTE
    + """
SELECT count(*) AS source_rows, count(*) AS target_rows, count(*) > 0 AS ok FROM cleaned"""
)
