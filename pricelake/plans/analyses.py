"""Jobs of the analyses: trends, promotions, stock-outs, ratings, digests and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import TRACKED_COLUMNS
from pricelake.functions import calendar as cal
from pricelake.operators import analytics as an
from pricelake.operators.changes import price_changes as detect_price_changes
from pricelake.operators.cleaning import clean_with_readings, typed_listings
from pricelake.operators.dimensions import dim_date
from pricelake.operators.facts import fact_price_change, readings_in_force
from pricelake.operators.history import replay_history
from pricelake.plans import base
from pricelake.plans.warehouse import scd2_replay
from pricelake.schemas import READING_COLUMNS
from pricelake.sources import tables
from pricelake.sources.files import stored


def _daily_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily-price fact rows with the category of the version in force.

    Carrying the version's category through the point-in-time join gives the
    same category as joining the fact to the product and category dimensions,
    without two more joins.
    """
    r = readings_in_force(base.readings(spark, root), dim_date(spark), scd2_replay(spark, root), carry=("category_id",))
    return r.withColumnRenamed("version_category_id", "category_id")


def period_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's week start, month start, month end and next month start."""
    return an.period_buckets(base.readings(spark, root))


def elapsed_periods(spark: SparkSession, root: str) -> DataFrame:
    """Days, weeks and months crossed between consecutive price changes."""
    return an.elapsed_periods(detect_price_changes(base.readings(spark, root)))


def weekly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Positive-price count, min, mean and max per category and week (Monday start)."""
    return an.price_profile(_daily_with_category(spark, root), "week_start", cal.week_start(F.col("dt")))


def monthly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Positive-price count, min, mean and max per category and month."""
    return an.price_profile(_daily_with_category(spark, root), "month_start", cal.month_start(F.col("dt")))


def weekday_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Positive-price count, min, mean and max per category and ISO weekday."""
    return an.price_profile(_daily_with_category(spark, root), "iso_dow", cal.iso_dow(F.col("dt")))


def promotion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Share of discounted readings and mean and max discount rate per category and day."""
    return an.promotion_summary(_daily_with_category(spark, root))


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Each reading classified as in stock, out of stock or suspect zero, with an effective price."""
    return an.stock_status(base.readings(spark, root))


def stockout_spells(spark: SparkSession, root: str) -> DataFrame:
    """Per product out-of-stock rate and the count, mean and longest out-of-stock runs."""
    return an.stockout_spells(an.stock_status(base.readings(spark, root)))


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Rating and review count as intervals between changes."""
    return an.rating_history(base.readings(spark, root))


def product_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per product: first ten distinct prices, a representative name, any stock-out, readings."""
    return an.product_digest(base.readings(spark, root), base.typed(spark, root))


def top_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest relative price drops of each day."""
    return an.top_price_drops(detect_price_changes(base.readings(spark, root)))


def all_time_low(spark: SparkSession, root: str) -> DataFrame:
    """Products whose latest price is their lowest positive price ever, after being higher."""
    return an.all_time_low(base.readings(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct products per category and day."""
    return an.approx_distinct_products(tables.listings(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile positive price per category and week."""
    return an.approx_price_quantiles(base.readings(spark, root, extra=("category_id",)))


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Chained daily price index per category (geometric mean of day-over-day price relatives)."""
    return an.category_price_index(base.readings(spark, root, extra=("category_id",)))


def headline_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observations, price changes, products, categories and days of the collected history.

    Each figure is one aggregate; they are stacked as (metric, value) rows and
    folded into one row, so no cross join is needed.
    """
    # All figures start from the cleaned listings, which are made once.
    cleaned = stored(clean_with_readings(tables.listings(spark, root)), "headline_counts")
    wide = typed_listings(cleaned.where("is_reading"))
    readings = wide.select(*READING_COLUMNS)
    dates = dim_date(spark)
    # Only tracked columns decide when versions begin and end.
    history = replay_history(
        wide, tables.snapshot_runs(spark, root), columns=("product_id", *TRACKED_COLUMNS), days=base.listing_days(spark, root)
    )
    parts = [
        readings_in_force(readings, dates, history).agg(F.count(F.lit(1)).alias("v")).select(F.lit("observations").alias("m"), "v"),
        fact_price_change(readings, dates, history).agg(F.count(F.lit(1)).alias("v")).select(F.lit("changes").alias("m"), "v"),
        readings.agg(F.count_distinct("product_id").alias("v")).select(F.lit("products").alias("m"), "v"),
        cleaned.agg(F.count_distinct("category_id").alias("v")).select(F.lit("categories").alias("m"), "v"),
        readings.agg(F.count_distinct("dt").alias("v")).select(F.lit("days").alias("m"), "v"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    names = ["observations", "changes", "products", "categories", "days"]
    return stacked.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).cast("long").alias(n) for n in names])


def seller_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of listings and of discounted listings per seller, category and day."""
    return an.seller_share(base.cleaned(spark, root))


def sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and revenue per category and day, estimated from sold counters."""
    return an.sales_estimate(base.readings(spark, root, extra=("category_id",)))


def genuine_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Every promotion compared with the lowest price of the 30 days before it."""
    return an.genuine_discounts(base.readings(spark, root))
