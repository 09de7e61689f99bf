"""Steps that jobs share give the same rows as the longer ways they stand for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rows import item, raw_frame

from pricelake.operators.cleaning import clean_listings, clean_partitions, clean_with_readings, typed_listings
from pricelake.operators.dimensions import latest_name_dimension
from pricelake.operators.enrich import enrich_from_detail, latest_per_name
from pricelake.operators.selection import price_readings
from pricelake.schemas import READING_COLUMNS


def listings(spark):
    rows = [
        item(id=p, category=c, _page=page, price=10 * (p or 0) + page, seller_id=s, brand_name=b, dt=f"2026-09-0{d}", _crawled_at=f"2026-09-0{d}T11:00:00+00:00")
        for p, c, page, s, b, d in [
            (1, "pots", 2, 7, "Ada", 1),
            (1, "pots", 1, 7, "Ada", 1),
            (1, "cups", 3, 8, None, 1),
            (1, "pots", 1, 7, "Bea", 2),
            (2, "pots", 5, 7, None, 2),
            (None, "cups", 1, None, "Ada", 2),
        ]
    ]
    return raw_frame(spark, rows)


def sorted_rows(df):
    return sorted(map(repr, df.collect()))


def test_marked_rows_are_the_readings(spark):
    raw = listings(spark)
    marked, cleaned = clean_with_readings(raw), clean_listings(raw)
    assert sorted_rows(marked.drop("is_reading")) == sorted_rows(cleaned)
    readings = typed_listings(marked.where("is_reading")).select(*READING_COLUMNS)
    assert sorted_rows(readings) == sorted_rows(price_readings(typed_listings(cleaned)))


def test_rows_move_once_to_be_cleaned_and_stored(spark):
    raw = listings(spark)
    placed = clean_partitions(raw)
    assert sorted_rows(placed) == sorted_rows(clean_listings(raw))
    stored_by = placed.groupBy("dt", "hour", "category").count()
    assert stored_by._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("kind", ["brand", "seller"])
def test_latest_names_need_one_row_per_name(spark, kind):
    # Product details made up for this test.
    payloads = [f'{{"id": {p}, "brand": {{"id": 4, "name": "Cem"}}, "current_seller": {{"id": 7, "name": "Shop {p}"}}}}' for p in (1, 2)]
    details = spark.createDataFrame(list(enumerate(payloads)), "fetch_id long, payload string").withColumn("fetched_at", F.lit("2026-09-03"))
    cleaned = clean_listings(listings(spark))
    every = enrich_from_detail(cleaned, details).withColumn("crawled_at", F.substring("crawled_at", 1, 19).cast("timestamp_ntz"))
    few = enrich_from_detail(latest_per_name(cleaned), details)
    names = [latest_name_dimension(rows, f"{kind}_id", f"{kind}_name", f"{kind}_key") for rows in (every, few)]
    assert sorted_rows(names[0]) == sorted_rows(names[1]) != []
