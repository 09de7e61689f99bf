"""Cleaning, readings, changes and product state against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck

from pricelake.plans import prices, prices_sql

CASES = [
    ("typed_listings", prices.typed_listings, prices_sql.TYPED_LISTINGS_SQL),
    ("price_readings", prices.price_readings, prices_sql.PRICE_READINGS_SQL),
    ("price_changes", prices.price_changes, prices_sql.PRICE_CHANGES_SQL),
    ("product_state", prices.product_state, prices_sql.PRODUCT_STATE_SQL),
    ("price_cut_effect", prices.price_cut_effect, prices_sql.PRICE_CUT_EFFECT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    from datasets import data_dir

    root = data_dir(scale)
    n = assert_same_rows(job(spark, root), duck(root), sql)
    assert n > 0
