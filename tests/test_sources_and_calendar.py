"""Landed-file scans, views, date spines and boundary-crossing differences."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelake.functions.calendar import periods_crossed
from pricelake.operators.calendar import EmptySpine, date_spine
from pricelake.operators.history import rename_history_columns
from pricelake.sources.files import publish_view


def test_publish_view(spark):
    publish_view(spark.range(3), "three_rows")
    assert spark.sql("SELECT count(*) AS n FROM three_rows").first()["n"] == 3


def test_date_spine_excludes_the_end_period(spark):
    days = [r[0] for r in date_spine(spark, "day", "2026-08-30", "2026-09-02").collect()]
    assert days == [dt.date(2026, 8, 30), dt.date(2026, 8, 31), dt.date(2026, 9, 1)]
    months = [r[0] for r in date_spine(spark, "month", "2026-01-31", "2026-03-01").collect()]
    assert months == [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    with pytest.raises(EmptySpine):
        date_spine(spark, "day", "2026-09-02", "2026-09-02")


@pytest.mark.parametrize(
    "part,a,b,n",
    [
        ("month", "2026-08-31", "2026-09-01", 1),
        ("year", "2025-12-31", "2026-01-01", 1),
        ("week", "2026-08-29", "2026-08-30", 1),
        ("week", "2026-08-30", "2026-09-05", 0),
        ("day", "2026-08-01", "2026-08-03", 2),
        ("quarter", "2026-03-31", "2026-04-01", 1),
    ],
)
def test_periods_crossed_is_antisymmetric(spark, part, a, b, n):
    df = spark.createDataFrame([(a, b)], "a string, b string").select(
        F.to_date("a").alias("a"), F.to_date("b").alias("b")
    )
    (r,) = df.select(
        periods_crossed(F.col("a"), F.col("b"), part).alias("f"), periods_crossed(F.col("b"), F.col("a"), part).alias("r")
    ).collect()
    assert (r["f"], r["r"]) == (n, -n)


def test_rename_history_columns(spark):
    h = spark.createDataFrame([(1, None)], "product_id bigint, valid_to_ts timestamp_ntz")
    assert rename_history_columns(h, {"valid_to_ts": "valid_to"}).columns == ["product_id", "valid_to"]
