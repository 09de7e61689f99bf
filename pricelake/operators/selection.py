"""Readings and product state: top-1 rows of typed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import STATE_COLUMNS
from pricelake.operators.cleaning import TYPED_TIE_BREAK, typed_listings
from pricelake.operators.dedupe import ascending, first_per_key
from pricelake.schemas import READING_COLUMNS


def price_readings(typed: DataFrame, extra=()) -> DataFrame:
    """One reading per product, day and hour: the alphabetically first category wins.

    Works on typed listings before or after the per-category dedupe: ordering
    by category, then page, then the other columns picks the same row, so the
    daily path can skip one shuffle of the raw rows.
    """
    order = [F.col("category_slug").asc_nulls_last(), F.col("page").asc_nulls_last()]
    order += ascending(TYPED_TIE_BREAK)
    cols = list(READING_COLUMNS) + [c for c in extra if c not in READING_COLUMNS]
    return first_per_key(typed, ["product_id", "dt", "hour"], order).select(*cols)


def chosen_listings(cleaned: DataFrame) -> DataFrame:
    """The cleaned row behind each reading, typed.

    The row is chosen before it is cast, so a value that does not fit its type
    fails the job only in a row that is used.
    """
    order = ["category", "page"] + ["primary_category_name" if c == "category_name" else c for c in TYPED_TIE_BREAK]
    return typed_listings(first_per_key(cleaned, ["product_id", "dt", "hour"], ascending(order)))


def state_order():
    """Which row describes a product: first category alphabetically, then the latest."""
    return [
        F.col("category_slug").asc_nulls_last(),
        F.col("crawled_at").desc_nulls_last(),
        F.col("dt").desc_nulls_last(),
        F.col("hour").desc_nulls_last(),
        F.col("page").asc_nulls_last(),
    ] + ascending(TYPED_TIE_BREAK)


def product_state(typed: DataFrame, extra_columns=()) -> DataFrame:
    """Current attributes per product over all given history.

    Once a product leaves its alphabetically first category its attributes
    stay as last seen there; this is the snapshot's defining order.
    """
    cols = list(STATE_COLUMNS) + [c for c in extra_columns if c not in STATE_COLUMNS]
    return first_per_key(typed, ["product_id"], state_order()).select(*cols)
