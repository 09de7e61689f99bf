"""Enrichment of cleaned listings from stored product-detail responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.dedupe import first_per_key
from pricelake.schemas import DETAIL_PAYLOAD


def parse_details(detail_responses: DataFrame) -> DataFrame:
    """Parsed detail payloads that are JSON objects with an integer ``id``.

    Truncated JSON and error objects without an id are skipped.
    """
    d = F.from_json(F.col("payload"), DETAIL_PAYLOAD)
    return (
        detail_responses.select("fetch_id", "fetched_at", d.alias("d"))
        .where(F.col("d.id").isNotNull())
        .select("fetch_id", "fetched_at", "d.*")
    )


def latest_details(detail_responses: DataFrame) -> DataFrame:
    """The latest detail per product id (ties: larger fetch id)."""
    return first_per_key(
        parse_details(detail_responses),
        ["id"],
        [F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc_nulls_last()],
    )


def latest_per_name(cleaned: DataFrame) -> DataFrame:
    """When each product was last listed with each seller and brand name.

    These few rows, enriched, give the same latest names as all listings.
    """
    crawled_at = F.substring("crawled_at", 1, 19).cast("timestamp_ntz")
    others = [F.max(c).alias(c) for c in ("dt", "hour", "category", "is_authentic")]
    return cleaned.groupBy("product_id", "seller_id", "brand_name").agg(F.max(crawled_at).alias("crawled_at"), *others)


def enrich_from_detail(cleaned: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Fill brand ids and seller names from details and set both authenticity flags side by side.

    A hot product is one row on the detail side; AQE's skew-join handling
    splits its many listing rows across tasks.
    """
    d = latest_details(detail_responses).select(
        F.col("id").alias("__d_id"),
        F.col("brand.id").alias("__brand_id"),
        F.col("brand.name").alias("__brand_name"),
        F.col("current_seller.id").alias("__seller_id"),
        F.col("current_seller.name").alias("__seller_name"),
        F.col("tracking_info.amplitude.is_authentic").alias("detail_is_authentic"),
    )
    j = cleaned.join(d, F.col("product_id") == F.col("__d_id"), "left")
    return j.select(
        "product_id",
        "dt",
        "hour",
        "category",
        "crawled_at",
        F.col("__brand_id").cast("int").alias("brand_id"),
        F.coalesce(F.col("brand_name"), F.col("__brand_name")).alias("brand_name"),
        "seller_id",
        F.when(F.col("__seller_id") == F.col("seller_id"), F.col("__seller_name")).alias("seller_name"),
        "is_authentic",
        "detail_is_authentic",
    )
