"""Shared building blocks of the jobs: the cleaned, typed and reading relations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import DEFAULT_BASE_URL, STATE_COLUMNS
from pricelake.operators.cleaning import clean_listings, cleaned_rows, typed_listings
from pricelake.operators.selection import chosen_listings, product_state
from pricelake.schemas import READING_COLUMNS
from pricelake.sources import tables


def next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def raw_listings(spark: SparkSession, root: str, since: str | None = None, before: str | None = None) -> DataFrame:
    """Raw listings, optionally of the days from ``since`` up to but not including ``before``.

    Days are compared with the text labels, so the scan skips other days.
    """
    raw = tables.listings(spark, root)
    if since is not None:
        raw = raw.where(F.col("dt") >= since)
    if before is not None:
        raw = raw.where(F.col("dt") < before)
    return raw


def cleaned(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """All cleaned rows: one per product, day, hour and category."""
    return clean_listings(raw_listings(spark, root), base_url)


def typed(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Typed listings of all days (cleaned, then cast)."""
    return typed_listings(cleaned(spark, root, base_url))


# Columns a reading carries so that product state and history can be derived from it.
STATE_CARRY = tuple(c for c in STATE_COLUMNS if c != "product_id") + ("category_slug", "badge_count")


def wide_readings(
    spark: SparkSession,
    root: str,
    base_url: str = DEFAULT_BASE_URL,
    since: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Readings that also carry the product's attributes and category slug.

    Computed straight from the raw rows: one top-1 window picks the same row
    as cleaning followed by the category choice, so the raw data is shuffled
    once. A product's state row (first category, then latest) is always one
    of its readings: the first category's row at any day and hour is the
    reading of that day and hour. So product state and the type-2 history
    can be built from these rows too, and readings, facts and history share
    the one shuffle of the raw rows.
    """
    chosen = chosen_listings(cleaned_rows(raw_listings(spark, root, since, before), base_url))
    return chosen.select(*READING_COLUMNS, *(c for c in STATE_CARRY if c not in READING_COLUMNS))


def readings(
    spark: SparkSession,
    root: str,
    base_url: str = DEFAULT_BASE_URL,
    extra=(),
    since: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """One reading per product, day and hour."""
    cols = list(READING_COLUMNS) + [c for c in extra if c not in READING_COLUMNS]
    return wide_readings(spark, root, base_url, since, before).select(*cols)


def state(spark: SparkSession, root: str, until=None, base_url: str = DEFAULT_BASE_URL, extra=()):
    """Product state (from readings, see :func:`wide_readings`), optionally only days up to ``until``."""
    before = next_day(until) if until is not None else None
    return product_state(wide_readings(spark, root, base_url, before=before), extra)


def listing_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listing days as dates, from a scan of the ``dt`` column alone."""
    return raw_listings(spark, root).select(F.col("dt").cast("date").alias("dt")).distinct()
