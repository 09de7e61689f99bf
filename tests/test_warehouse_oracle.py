"""History, facts and dimensions against brute-force DuckDB reference SQL."""

from __future__ import annotations

import pytest
from datasets import data_dir
from oracle import assert_same_rows, duck

from pricelake.plans import warehouse, warehouse_sql

CASES = [
    ("scd2_replay", warehouse.scd2_replay, warehouse_sql.SCD2_REPLAY_SQL),
    ("fact_price_daily", warehouse.fact_price_daily, warehouse_sql.FACT_PRICE_DAILY_SQL),
    ("fact_price_change", warehouse.fact_price_change, warehouse_sql.FACT_PRICE_CHANGE_SQL),
    ("dim_category", warehouse.dim_category, warehouse_sql.DIM_CATEGORY_SQL),
    ("attribute_changes", warehouse.attribute_changes, warehouse_sql.ATTRIBUTE_CHANGES_SQL),
    ("attributes_as_of", warehouse.attributes_as_of, warehouse_sql.ATTRIBUTES_AS_OF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


MORE = [
    ("daily_snapshot", warehouse.daily_snapshot, warehouse_sql.DAILY_SNAPSHOT_SQL),
    ("scd2_hard_deletes_invalidate", warehouse.scd2_hard_deletes_invalidate, warehouse_sql.SCD2_HARD_DELETES_INVALIDATE_SQL),
    ("scd2_new_columns", warehouse.scd2_new_columns, warehouse_sql.SCD2_NEW_COLUMNS_SQL),
    ("scd2_timestamp", warehouse.scd2_timestamp, warehouse_sql.SCD2_TIMESTAMP_SQL),
    ("scd2_composite_key", warehouse.scd2_composite_key, warehouse_sql.SCD2_COMPOSITE_KEY_SQL),
    ("enrich_from_detail", warehouse.enrich_from_detail, warehouse_sql.ENRICH_FROM_DETAIL_SQL),
    ("dim_brand", warehouse.dim_brand, warehouse_sql.DIM_BRAND_SQL),
    ("dim_seller", warehouse.dim_seller, warehouse_sql.DIM_SELLER_SQL),
    ("dim_product", warehouse.dim_product, warehouse_sql.DIM_PRODUCT_SQL),
    ("table_diff", warehouse.table_diff, warehouse_sql.TABLE_DIFF_SQL),
    ("history_checks", warehouse.history_checks, warehouse_sql.HISTORY_CHECKS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_match_reference_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root), sql)
