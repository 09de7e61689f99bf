"""Analyses against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from datasets import data_dir
from oracle import assert_same_rows, duck

from pricelake.plans import analyses
from pricelake.plans import analyses_sql as sql

CASES = [
    ("period_buckets", analyses.period_buckets, sql.PERIOD_BUCKETS_SQL),
    ("elapsed_periods", analyses.elapsed_periods, sql.ELAPSED_PERIODS_SQL),
    ("stock_status", analyses.stock_status, sql.STOCK_STATUS_SQL),
    ("stockout_spells", analyses.stockout_spells, sql.STOCKOUT_SPELLS_SQL),
    ("rating_history", analyses.rating_history, sql.RATING_HISTORY_SQL),
    ("product_digest", analyses.product_digest, sql.PRODUCT_DIGEST_SQL),
    ("top_price_drops", analyses.top_price_drops, sql.TOP_PRICE_DROPS_SQL),
    ("all_time_low", analyses.all_time_low, sql.ALL_TIME_LOW_SQL),
    ("weekly_price_trend", analyses.weekly_price_trend, sql.WEEKLY_PRICE_TREND_SQL),
    ("monthly_price_trend", analyses.monthly_price_trend, sql.MONTHLY_PRICE_TREND_SQL),
    ("weekday_price_profile", analyses.weekday_price_profile, sql.WEEKDAY_PRICE_PROFILE_SQL),
    ("promotion_summary", analyses.promotion_summary, sql.PROMOTION_SUMMARY_SQL),
    ("headline_counts", analyses.headline_counts, sql.HEADLINE_COUNTS_SQL),
    ("category_price_index", analyses.category_price_index, sql.CATEGORY_PRICE_INDEX_SQL),
    ("seller_share", analyses.seller_share, sql.SELLER_SHARE_SQL),
    ("sales_estimate", analyses.sales_estimate, sql.SALES_ESTIMATE_SQL),
    ("genuine_discounts", analyses.genuine_discounts, sql.GENUINE_DISCOUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, query):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root), query)
