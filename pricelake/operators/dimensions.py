"""Dimensions of the star schema: date, brand, seller, category and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import CALENDAR_END, CALENDAR_START
from pricelake.functions.calendar import date_key, iso_dow
from pricelake.functions.keys import surrogate_key
from pricelake.operators.dedupe import first_per_key


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive: key yyyyMMdd, ISO week, month, ISO weekday."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    return days.select(
        date_key(F.col("d")).alias("date_key"),
        F.col("d").alias("calendar_date"),
        F.weekofyear("d").cast("int").alias("iso_week"),
        F.month("d").cast("int").alias("month"),
        iso_dow(F.col("d")).alias("iso_dow"),
    )


def latest_name_dimension(
    listings: DataFrame, id_col: str, name_col: str, key_col: str, id_type: str | None = None
) -> DataFrame:
    """One row per non-NULL id: the name of its latest row (ties: name ascending, NULLs last).

    A partial top-1 on the map side keeps a hot id (such as the platform's own
    store) from moving all of its rows through one shuffle partition.
    """
    rows = listings.where(F.col(id_col).isNotNull())
    top = first_per_key(
        rows,
        [id_col],
        [F.col("crawled_at").desc_nulls_last(), F.col(name_col).asc_nulls_last()],
    )
    idc = F.col(id_col) if id_type is None else F.col(id_col).cast(id_type)
    return top.select(surrogate_key(F.col(id_col)).alias(key_col), idc.alias(id_col), F.col(name_col))


def dim_product(history: DataFrame, brands: DataFrame, sellers: DataFrame, cats: DataFrame) -> DataFrame:
    """One row per product version, with keys to the brand, seller and category dimensions."""
    h = history.select(
        surrogate_key(F.col("scd_id")).alias("product_key"),
        "product_id",
        "name",
        "brand_id",
        "seller_id",
        "category_id",
        "url_key",
        "url",
        "is_authentic",
        "thumbnail_url",
        F.to_date("valid_from_ts").alias("valid_from"),
        F.to_date("valid_to_ts").alias("valid_to"),
        F.col("valid_to_ts").isNull().alias("is_current"),
    )
    # Most versions have no brand id. A NULL matches nothing, so its rows may go anywhere:
    # the second key spreads them over all tasks.
    spread = F.when(F.col("brand_id").isNull(), F.pmod(F.xxhash64("product_key"), F.lit(1024))).otherwise(F.lit(0))
    out = (
        h.withColumn("spread", spread)
        .join(brands.select("brand_id", "brand_key", F.lit(0).cast("long").alias("spread")), ["brand_id", "spread"], "left")
        .join(sellers.select("seller_id", "seller_key"), "seller_id", "left")
        .join(cats.select("category_id", "category_key"), "category_id", "left")
    )
    return out.select(
        "product_key",
        "product_id",
        "name",
        "brand_key",
        "seller_key",
        "category_key",
        "url_key",
        "url",
        "is_authentic",
        "thumbnail_url",
        "valid_from",
        "valid_to",
        "is_current",
    )
