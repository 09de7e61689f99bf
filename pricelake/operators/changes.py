"""Price-change detection over ordered readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def detect_changes(
    readings: DataFrame,
    key: str = "product_id",
    order: Sequence[str] = ("dt", "hour"),
    value: str = "price",
    previous: str = "old_price",
) -> DataFrame:
    """Rows whose value differs from the previous reading of the same key.

    Both values must be non-NULL: a first reading is no change, and a NULL
    breaks the chain (100, NULL, 120 gives none). Moves to or from 0 count.
    The window runs over readings, whose count per key is bounded by the
    number of collection runs, not by raw volume.
    """
    w = Window.partitionBy(key).orderBy(*order)
    prev = F.lag(value).over(w)
    return readings.withColumn(previous, prev).where(
        F.col(previous).isNotNull() & F.col(value).isNotNull() & (F.col(previous) != F.col(value))
    )


def price_changes(readings: DataFrame) -> DataFrame:
    """product_id, dt, hour, changed_at, old_price, new_price."""
    return detect_changes(readings).select(
        "product_id",
        "dt",
        "hour",
        F.col("crawled_at").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
    )
