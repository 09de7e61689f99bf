"""Stored histories that continue on later days equal those built at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import item, raw_frame

from pricelake.config import HISTORY_COLUMNS
from pricelake.operators import history as hist
from pricelake.operators.cleaning import clean_listings, typed_listings
from pricelake.plans import snapshots, warehouse
from pricelake.schemas import HISTORY

# Product, first and last September day on which it is listed, and the day from which it has another seller.
LIVES = [(1, 1, 20, 9), (2, 1, 4, 99), (3, 6, 20, 12), (4, 1, 20, 99), (5, 2, 11, 3)]
TIMES = [dt.datetime(2026, 9, d, 23) for d in (2, 5, 9, 13, 20)]


def typed(spark, until: int = 20):
    rows = [
        item(id=p, dt=f"2026-09-{d:02d}", seller_id=7 + (d >= moved), _crawled_at=f"2026-09-{d:02d}T11:00:00+00:00")
        for p, first, last, moved in LIVES
        for d in range(first, min(last, until) + 1)
    ]
    return typed_listings(clean_listings(raw_frame(spark, rows)))


def runs(spark, times):
    return spark.createDataFrame(list(enumerate(times)), "snapshot_id long, as_of timestamp_ntz")


def loop(spark, folder, times, tombstones, until=20):
    start = spark.createDataFrame([], HISTORY)
    if tombstones:
        start = start.withColumn("is_deleted", F.lit(False))
    result = snapshots.run_loop(
        spark, start, typed(spark, until), runs(spark, times), folder, tombstones=tombstones, window_days=3
    )
    return sorted(map(repr, result.collect()))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
@pytest.mark.parametrize("tombstones", [False, True])
def test_later_days_continue_the_history(spark, tmp_path, mode, tombstones):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for n in (1, 3, 4, 5):
            continued = loop(spark, str(tmp_path / "continued"), TIMES[:n], tombstones, until=TIMES[n - 1].day)
        assert continued == loop(spark, str(tmp_path / "fresh"), TIMES, tombstones)
        assert len(continued) > len(LIVES)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_a_stopped_loop_resumes_and_a_late_snapshot_is_put_in_its_place(spark, tmp_path, monkeypatch):
    folder, apply = str(tmp_path / "stopped"), hist.apply_snapshot

    def stop_at_the_third(history, source, as_of, **options):
        if as_of == TIMES[2]:
            raise RuntimeError("stopped")
        return apply(history, source, as_of, **options)

    monkeypatch.setattr(hist, "apply_snapshot", stop_at_the_third)
    with pytest.raises(RuntimeError, match="stopped"):
        loop(spark, folder, TIMES, False)
    monkeypatch.setattr(hist, "apply_snapshot", apply)
    assert loop(spark, folder, TIMES, False) == loop(spark, str(tmp_path / "fresh"), TIMES, False)
    late = sorted([*TIMES, dt.datetime(2026, 9, 7, 12)])
    assert loop(spark, folder, late, False) == loop(spark, str(tmp_path / "late"), late, False)


def test_a_daily_snapshot_replaces_its_target_or_leaves_it(spark, small, tmp_path):
    target = str(tmp_path / "product_history")
    first = warehouse.daily_snapshot(spark, small, target=target).count()
    second = warehouse.daily_snapshot(spark, small, "2026-08-20 23:59:59", target=target)
    rows = sorted(map(repr, second.select(*HISTORY_COLUMNS).collect()))
    assert len(rows) > first
    with pytest.raises(ValueError, match="earlier"):
        warehouse.daily_snapshot(spark, small, "2026-08-10 23:59:59", target=target)
    assert sorted(map(repr, spark.read.parquet(target).select(*HISTORY_COLUMNS).collect())) == rows


@pytest.mark.parametrize("tombstones", [False, True])
def test_a_step_writes_only_the_products_that_change(spark, tmp_path, tombstones):
    loop(spark, str(tmp_path), TIMES, tombstones)
    steps = sorted((tmp_path / "steps").iterdir())
    written = [{r["product_id"] for r in spark.read.parquet(str(s)).select("product_id").collect()} for s in steps[:4]]
    # Products 1, 3 and 5 change their seller between snapshots; product 3 comes on the sixth day.
    # Product 2 has left by the third snapshot, which only tombstones record.
    assert written == [{1, 2, 4, 5}, {5}, {1, 2, 3} if tombstones else {1, 3}, {3}]
