"""Each cleaning rule on the fewest fields that show it."""

from __future__ import annotations

import datetime as dt

import pytest
from rows import item, raw_frame

from pricelake.operators.cleaning import clean_listings, cleaned_rows, typed_listings
from pricelake.operators.selection import chosen_listings

OWN, FAST = {"code": "authentic_brand", "text": None}, {"code": "ships_today", "text": "today"}


def tracked(**amplitude):
    names = ("is_authentic", "primary_category_name", "category_l1_name", "category_l2_name", "seller_type")
    return {"amplitude": {n: amplitude.get(n) for n in names}}


@pytest.mark.parametrize(
    "given,expected",
    [
        # A real list price counts; 0 and NULL fall back to the price before the discount, then to 0.
        ({"list_price": 72_000, "original_price": 81_000}, {"list_price": 72_000}),
        ({"list_price": 0, "original_price": 81_000}, {"list_price": 81_000}),
        ({"original_price": 81_000}, {"list_price": 81_000}),
        ({}, {"list_price": 0}),
        # Only the badge says that goods are authentic, whatever the tracking block says.
        ({"badges_new": [FAST, OWN]}, {"is_authentic": True, "badge_count": 2}),
        ({"badges_new": [FAST], "visible_impression_info": tracked(is_authentic=1)}, {"is_authentic": False, "badge_count": 1}),
        ({"badges_new": [{"code": None, "text": None}]}, {"is_authentic": False, "badge_count": 1}),
        ({"badges_new": []}, {"is_authentic": False, "badge_count": 0}),
        ({}, {"is_authentic": False, "badge_count": 0}),
        # A page address needs the product's text key.
        ({"id": 88, "url_key": "am-dun"}, {"url": "https://shop.example.test/am-dun-p88.html"}),
        ({"id": 88}, {"url": None}),
        # Nested fields are lifted out; fields that listings lack are NULL.
        ({"quantity_sold": {"text": "12 sold", "value": 12}}, {"quantity_sold": 12}),
        ({"visible_impression_info": tracked(primary_category_name="Kettles")}, {"primary_category_name": "Kettles"}),
        ({}, {"primary_category_name": None, "quantity_sold": None, "brand_id": None, "seller_name": None}),
        # Prices of 0 mark stock-outs and stay; collection fields pass through.
        ({"price": 0}, {"price": 0}),
        ({"_category_id": 9, "_page": 17}, {"category_id": 9, "page": 17, "crawled_at": "2026-09-03T11:00:00+00:00"}),
    ],
)
def test_rule(spark, given, expected):
    (row,) = clean_listings(raw_frame(spark, [item(**given)])).collect()
    assert {name: row[name] for name in expected} == expected


def test_one_row_per_product_run_and_category(spark):
    rows = [item(_page=9, price=31), item(_page=5, price=32), item(_page=5, price=32), item(hour="00"), item(category="pots")]
    kept = clean_listings(raw_frame(spark, rows)).collect()
    assert sorted((r["hour"], r["category"], r["page"], r["price"]) for r in kept) == [
        ("00", "kettles", 4, None),
        ("18", "kettles", 5, 32),
        ("18", "pots", 4, None),
    ]


def test_types(spark):
    (row,) = typed_listings(clean_listings(raw_frame(spark, [item()]))).collect()
    assert (row["dt"], row["hour"], row["category_slug"]) == (dt.date(2026, 9, 3), 18, "kettles")
    assert row["crawled_at"] == dt.datetime(2026, 9, 3, 11)


def test_a_value_too_large_fails_only_in_a_row_that_is_used(spark):
    too_many = {"text": None, "value": 1 << 40}
    rows = [item(_page=1, price=5), item(_page=2, quantity_sold=too_many)]
    (row,) = chosen_listings(cleaned_rows(raw_frame(spark, rows))).collect()
    assert (row["page"], row["price"]) == (1, 5)
