"""Jobs over cleaned listings, readings and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import outlook
from pricelake.operators.changes import price_changes as detect_price_changes
from pricelake.plans import base
from pricelake.sources.files import stored


def typed_listings(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned listings with warehouse types."""
    return base.typed(spark, root)


def price_readings(spark: SparkSession, root: str) -> DataFrame:
    """One price reading per product, day and hour."""
    return base.readings(spark, root)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which products changed price, when, and from what to what."""
    return detect_price_changes(base.readings(spark, root))


def product_state(spark: SparkSession, root: str) -> DataFrame:
    """Current tracked attributes per product over all history."""
    return base.state(spark, root)


def price_cut_effect(spark: SparkSession, root: str) -> DataFrame:
    """How fast each product sells in the week before and the week after a price cut."""
    return outlook.price_cut_effect(base.readings(spark, root))


def price_drop_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each price of the last two weeks gets cheaper within a week.

    The forecast learns from readings that were three weeks old or older on the
    last day, so that nothing after the first forecast day is known to it.
    """
    readings = base.readings(spark, root).where(F.col("price") > 0)
    rows = stored(outlook.price_outlook(readings), "price_drop_forecast")
    last = F.lit(rows.agg(F.max("dt").alias("last")).first()["last"]).cast("date")
    rows = outlook.forecast_drops(rows, F.date_sub(last, 21)).where(F.col("dt") > F.date_sub(last, 14))
    known = F.when(F.col("dt") <= F.date_sub(last, 7), F.col("dropped"))
    return rows.select("product_id", "dt", "hour", "price", known.alias("dropped"), "base", "probability")
