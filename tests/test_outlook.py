"""Forecasts of cheaper prices."""

from __future__ import annotations

import datetime as dt
from math import log

from pyspark.sql import functions as F

from pricelake.operators.outlook import forecast_drops, price_outlook
from pricelake.plans import base, prices


def test_dropped_looks_seven_days_ahead(spark):
    # Made-up readings: product, day of September, hour, price.
    given = [(1, 1, 0, 50), (1, 1, 6, 40), (1, 8, 18, 39), (1, 9, 0, 38), (2, 1, 0, 10), (2, 9, 0, 5), (3, 1, 0, 7), (3, 2, 0, 7)]
    rows = [(p, dt.date(2026, 9, d), h, price) for p, d, h, price in given]
    readings = spark.createDataFrame(rows, "product_id long, dt date, hour int, price long")
    found = {(r["product_id"], r["dt"].day, r["hour"]): r["dropped"] for r in price_outlook(readings).collect()}
    assert found == {
        (1, 1, 0): True,
        (1, 1, 6): True,
        (1, 8, 18): True,
        (1, 9, 0): None,
        (2, 1, 0): None,
        (2, 9, 0): None,
        (3, 1, 0): False,
        (3, 2, 0): None,
    }
    nothing = forecast_drops(price_outlook(readings), F.lit("2026-08-01").cast("date")).first()
    assert nothing["base"] is None and nothing["probability"] is None


def test_forecast_beats_the_base_rate(spark, medium):
    rows = prices.price_drop_forecast(spark, medium).collect()
    readings = base.readings(spark, medium).where("price > 0")
    last = readings.agg(F.max("dt")).first()[0]
    assert len(rows) == readings.where(F.col("dt") > last - dt.timedelta(14)).count()
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert all((r["dropped"] is None) or r["dt"] <= last - dt.timedelta(7) for r in rows)
    known = [r for r in rows if r["dropped"] is not None]

    def loss(column):
        return -sum(log(r[column] if r["dropped"] else 1 - r[column]) for r in known) / len(known)

    assert len(known) >= 1000 and loss("probability") < loss("base")
