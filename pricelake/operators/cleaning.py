"""From raw listing items to cleaned and typed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.config import DEFAULT_BASE_URL
from pricelake.functions.listing import (
    badge_count,
    crawl_time,
    has_badge,
    list_price_fallback,
    product_url,
)
from pricelake.operators.dedupe import ascending, first_per_key
from pricelake.schemas import CLEANED_COLUMNS

CLEANED_KEY = ("product_id", "dt", "hour", "category")


def cleaned_rows(raw: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Project raw items to the 27 cleaned columns, without removing any row.

    Zero prices stay; brand id and seller name are unknown on listing pages
    and left NULL; the tracking block's own authenticity flag is ignored in
    favour of the badges.
    """
    return raw.select(
        F.col("id").alias("product_id"),
        "sku",
        "name",
        "url_key",
        product_url(F.col("url_key"), F.col("id"), base_url).alias("url"),
        "price",
        list_price_fallback(F.col("list_price"), F.col("original_price")).alias("list_price"),
        "discount",
        "discount_rate",
        "rating_average",
        "review_count",
        F.col("quantity_sold").getField("value").alias("quantity_sold"),
        F.lit(None).cast("int").alias("brand_id"),
        "brand_name",
        "seller_id",
        F.lit(None).cast("string").alias("seller_name"),
        F.col("_category_id").alias("category_id"),
        F.col("visible_impression_info")
        .getField("amplitude")
        .getField("primary_category_name")
        .alias("primary_category_name"),
        "inventory_status",
        has_badge(F.col("badges_new")).alias("is_authentic"),
        "thumbnail_url",
        badge_count(F.col("badges_new")).alias("badge_count"),
        F.col("_page").alias("page"),
        F.col("_crawled_at").alias("crawled_at"),
        "dt",
        "hour",
        "category",
    )


def cleaned_order():
    """Tie-break among rows of one cleaned key: smallest page, then the other columns."""
    rest = [c for c in CLEANED_COLUMNS if c not in CLEANED_KEY and c != "page"]
    return [F.col("page").asc_nulls_last()] + ascending(rest)


def clean_listings(raw: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One cleaned row per product, day, hour and category.

    An item repeated on a later page, or copied exactly, collapses to the row
    with the smallest page (then the smallest remaining columns).
    """
    return first_per_key(cleaned_rows(raw, base_url), CLEANED_KEY, cleaned_order())


def clean_partitions(raw: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The rows of :func:`clean_listings`, placed and sorted by day, hour and category.

    All copies of a row share these three, so rows that are stored by them move
    once for both purposes. One such partition is a run's listings of a category.
    """
    stored_by = [k for k in CLEANED_KEY if k != "product_id"]
    placed = cleaned_rows(raw, base_url).repartition(*stored_by)
    return first_per_key(placed, [*stored_by, "product_id"], cleaned_order())


def clean_with_readings(raw: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Cleaned rows, with ``is_reading`` on the one that is its product's price reading of the day and hour.

    That is the row of the alphabetically first category. Rows are placed by
    product, day and hour once, which serves both choices; a product has at most
    a run's listings there.
    """
    key = ["product_id", "dt", "hour"]
    cleaned = first_per_key(cleaned_rows(raw, base_url).repartition(*key), CLEANED_KEY, cleaned_order())
    first = F.min("category").over(Window.partitionBy(*key))
    return cleaned.withColumn("is_reading", F.col("category").eqNullSafe(first))


def typed_listings(cleaned: DataFrame) -> DataFrame:
    """Warehouse types with strict casts: a value that does not fit fails the job.

    ``quantity_sold`` narrows to int, ``crawled_at`` becomes a zoneless
    timestamp of its first 19 characters, ``dt`` a date and ``hour`` an int;
    the category columns are renamed.
    """
    return cleaned.select(
        "product_id",
        "sku",
        "name",
        "url_key",
        "url",
        "price",
        "list_price",
        "discount",
        "discount_rate",
        "rating_average",
        "review_count",
        F.col("quantity_sold").cast("int").alias("quantity_sold"),
        "brand_id",
        "brand_name",
        "seller_id",
        "seller_name",
        "category_id",
        F.col("primary_category_name").alias("category_name"),
        "inventory_status",
        "is_authentic",
        "thumbnail_url",
        "badge_count",
        "page",
        crawl_time(F.col("crawled_at")).alias("crawled_at"),
        F.col("dt").cast("date").alias("dt"),
        F.col("hour").cast("int").alias("hour"),
        F.col("category").alias("category_slug"),
    )


TYPED_TIE_BREAK = [
    "sku",
    "name",
    "url_key",
    "url",
    "price",
    "list_price",
    "discount",
    "discount_rate",
    "rating_average",
    "review_count",
    "quantity_sold",
    "brand_id",
    "brand_name",
    "seller_id",
    "seller_name",
    "category_id",
    "category_name",
    "inventory_status",
    "is_authentic",
    "thumbnail_url",
    "badge_count",
    "crawled_at",
]
