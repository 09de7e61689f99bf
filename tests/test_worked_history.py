"""A small history worked by hand: versions, readings, facts, changes and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from rows import item, raw_frame

from pricelake.functions.keys import surrogate_key
from pricelake.operators import quality as q
from pricelake.operators.cleaning import clean_listings, typed_listings
from pricelake.operators.dimensions import dim_date
from pricelake.operators.facts import fact_price_change, fact_price_daily
from pricelake.operators.history import apply_snapshot, history_violations, replay_history
from pricelake.operators.selection import price_readings, product_state
from pricelake.schemas import HISTORY

# product, day of August 2026, category, price, seller
ROWS = [
    (1, 20, "laptop", 100, 1),
    (1, 21, "laptop", 100, 1),
    (1, 21, "phone", 95, 1),
    (1, 22, "laptop", 90, 2),
    (1, 24, "laptop", 0, 2),
    (2, 21, "phone", 50, None),
    (2, 22, "phone", None, None),
    (2, 24, "phone", 60, 3),
]
SNAPSHOTS = ["2026-08-21 23:59:59", "2026-08-22 23:59:59", "2026-08-24 23:59:59"]


def typed(spark):
    raw = [
        item(
            id=p,
            name=f"product {p}",
            url_key=f"product-{p}",
            dt=f"2026-08-{d}",
            hour="12",
            category=c,
            price=price,
            seller_id=s,
            _crawled_at=f"2026-08-{d}T05:00:00+00:00",
        )
        for p, d, c, price, s in ROWS
    ]
    return typed_listings(clean_listings(raw_frame(spark, raw)))


def snapshot_runs(spark, times=SNAPSHOTS):
    return spark.createDataFrame([(i, dt.datetime.fromisoformat(t)) for i, t in enumerate(times)], "snapshot_id bigint, as_of timestamp_ntz")


def test_versions(spark):
    h = replay_history(typed(spark), snapshot_runs(spark))
    got = sorted(
        (r["product_id"], r["valid_from_ts"].day, r["valid_to_ts"].day if r["valid_to_ts"] else None)
        for r in h.collect()
    )
    assert got == [(1, 21, 22), (1, 22, None), (2, 21, 24), (2, 24, None)]
    assert history_violations(h).count() == 0


def test_readings_facts_and_changes(spark):
    t = typed(spark)
    h = replay_history(t, snapshot_runs(spark))
    readings = price_readings(t)
    assert readings.count() == 7
    daily = fact_price_daily(readings, dim_date(spark), h)
    assert daily.count() == 7
    keys = {
        (r["product_id"], r["valid_from_ts"].day): r["k"]
        for r in h.select("product_id", "valid_from_ts", surrogate_key(F.col("scd_id")).alias("k")).collect()
    }
    by_day = {(r["date_key"], r["product_key"]) for r in daily.collect()}
    assert (20260820, keys[(1, 21)]) in by_day
    assert (20260822, keys[(1, 22)]) in by_day
    changes = fact_price_change(readings, dim_date(spark), h).orderBy("date_key").collect()
    assert [(c["old_price"], c["new_price"], c["date_key"], c["product_key"]) for c in changes] == [
        (100, 90, 20260822, keys[(1, 22)]),
        (90, 0, 20260824, keys[(1, 22)]),
    ]
    checks = q.not_null_check("fact_price_daily", daily, ["date_key", "hour", "product_key", "price"]).collect()
    assert {r["column_name"]: r["failures"] for r in checks} == {"date_key": 0, "hour": 0, "product_key": 0, "price": 1}


def test_same_day_versions_reach_back_once(spark):
    t = typed(spark)
    empty = spark.createDataFrame([], HISTORY)
    first = apply_snapshot(empty, product_state(t.where("dt <= '2026-08-21'")), "2026-08-21 23:00:00")
    renamed = product_state(t.where("dt <= '2026-08-21'")).withColumn(
        "name", F.when(F.col("product_id") == 1, F.lit("renamed")).otherwise(F.col("name"))
    )
    second = apply_snapshot(first, renamed, "2026-08-21 23:30:00")
    assert second.where("product_id = 1").count() == 2
    daily = fact_price_daily(price_readings(t), dim_date(spark), second)
    assert daily.count() == 7
    assert daily.groupBy("date_key", "hour", "product_key").count().where("count > 1").count() == 0


def test_snapshot_twice_changes_nothing(spark):
    t = typed(spark)
    empty = spark.createDataFrame([], HISTORY)
    src = product_state(t.where("dt <= '2026-08-22'"))
    once = apply_snapshot(empty, src, "2026-08-22 23:59:59")
    twice = apply_snapshot(once, src, "2026-08-22 23:59:59")
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_snapshot_rejects_earlier_time_and_null_key(spark):
    import pytest

    t = typed(spark)
    h = replay_history(t, snapshot_runs(spark))
    with pytest.raises(ValueError):
        apply_snapshot(h, product_state(t), "2026-08-01 00:00:00")
    bad = product_state(t).withColumn("product_id", F.lit(None).cast("long"))
    with pytest.raises(Exception):
        apply_snapshot(h, bad, "2026-08-30 00:00:00").collect()


def test_replay_equals_repeated_apply(spark):
    t = typed(spark)
    h = spark.createDataFrame([], HISTORY)
    for s in SNAPSHOTS:
        h = apply_snapshot(h, product_state(t.where(F.col("dt") <= F.lit(s[:10]))), s)
    replay = replay_history(t, snapshot_runs(spark))
    assert sorted(map(repr, h.collect())) == sorted(map(repr, replay.collect()))
