"""What price moves lead to: sales after a cut, and the chance of a cheaper price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS = 7


def _day(date: str = "dt") -> Column:
    return F.unix_date(date)


def price_cut_effect(readings: DataFrame, days: int = DAYS) -> DataFrame:
    """Units sold a day before and after each price cut.

    Sales are the growth of the sold counter between the cut's own reading and
    the furthest one with a counter up to ``days`` days away. Without such a
    reading, or if the counter fell, the rate is NULL.
    """
    near = Window.partitionBy("product_id").orderBy("day")
    counted = F.when(F.col("quantity_sold").isNotNull(), F.struct("dt", "hour", "quantity_sold"))
    around = (
        readings.withColumn("day", _day())
        .withColumn("first", F.min(counted).over(near.rangeBetween(-days, -1)))
        .withColumn("last", F.max(counted).over(near.rangeBetween(1, days)))
    )
    # Changes are found among all readings, those without a counter included.
    previous = F.lag("price").over(Window.partitionBy("product_id").orderBy("dt", "hour"))
    cuts = around.withColumn("old_price", previous).where((F.col("price") > 0) & (F.col("price") < F.col("old_price")))

    def rate(low: str, high: str, span: Column) -> Column:
        sold = F.col(high) - F.col(low)
        return F.when(sold >= 0, sold.cast("double") / span)

    return cuts.select(
        "product_id",
        "dt",
        "hour",
        "old_price",
        F.col("price").alias("new_price"),
        rate("first.quantity_sold", "quantity_sold", F.col("day") - _day("first.dt")).alias("daily_before"),
        rate("quantity_sold", "last.quantity_sold", _day("last.dt") - F.col("day")).alias("daily_after"),
    )


def price_outlook(readings: DataFrame, days: int = DAYS, memory_days: int = 28) -> DataFrame:
    """Each reading with ``dropped`` and with the ``signs`` that a forecast may use.

    ``dropped`` says whether the product got cheaper within ``days`` days, NULL
    without a later reading in them. Signs come from the product's readings of
    the last ``memory_days`` days up to this one: how often its price changed,
    and whether the price is its highest, its lowest, or in between.
    """
    product = Window.partitionBy("product_id")
    later_days = F.min("price").over(product.orderBy("day").rangeBetween(1, days))
    same_day = Window.partitionBy("product_id", "day").orderBy("hour")
    later_hours = F.min("price").over(same_day.rowsBetween(1, Window.unboundedFollowing))
    past = product.orderBy("at").rangeBetween(-24 * memory_days, 0)
    changed = F.lag("price").over(product.orderBy("at")) != F.col("price")
    timed = readings.withColumn("day", _day()).withColumn("at", F.col("day") * 24 + F.col("hour"))
    return (
        timed.withColumn("changed", changed)
        .withColumn("dropped", F.least(later_days, later_hours) < F.col("price"))
        .withColumn("changes", F.least(F.count_if("changed").over(past), F.lit(8)))
        .withColumn("highest", F.col("price") == F.max("price").over(past))
        .withColumn("lowest", F.col("price") == F.min("price").over(past))
        .select("product_id", "dt", "hour", "price", "dropped", F.struct("changes", "highest", "lowest").alias("signs"))
    )


def forecast_drops(outlook: DataFrame, learn_until: Column, weight: float = 20.0) -> DataFrame:
    """Add ``base``, the share of prices that dropped, and ``probability``, that share among equal signs.

    Both are learned from rows dated up to ``learn_until`` whose ``dropped`` is
    known. The share of rare signs is drawn towards the base, which counts as
    ``weight`` rows. With nothing to learn from, both are NULL.
    """
    known = outlook.where((F.col("dt") <= learn_until) & F.col("dropped").isNotNull())
    by_signs = known.groupBy("signs").agg(F.count(F.lit(1)).alias("seen"), F.count_if("dropped").alias("drops"))
    total = by_signs.agg((F.sum("drops") / F.sum("seen")).alias("base")).first()["base"]
    base = F.lit(total).cast("double")
    share = (F.coalesce("drops", F.lit(0)) + weight * base) / (F.coalesce("seen", F.lit(0)) + weight)
    return outlook.join(by_signs, "signs", "left").withColumn("base", base).withColumn("probability", share)
