"""Jobs of the warehouse: product history, dimensions and facts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import FAR_FUTURE, HISTORY_COLUMNS, TRACKED_COLUMNS
from pricelake.operators import dimensions as dims
from pricelake.operators import facts
from pricelake.operators import history as hist
from pricelake.operators.cleaning import typed_listings
from pricelake.operators.enrich import enrich_from_detail as enrich
from pricelake.operators.enrich import latest_per_name
from pricelake.operators.selection import product_state
from pricelake.plans import base
from pricelake.sources import tables
from pricelake.sources.files import path_exists, swap_publish
from pricelake.session import work_dir

DEFAULT_AS_OF = "2026-08-01 23:59:59"


def scd2_replay(spark: SparkSession, root: str) -> DataFrame:
    """Product history as a snapshot after each recorded snapshot time would build it."""
    return hist.replay_history(
        base.wide_readings(spark, root), tables.snapshot_runs(spark, root), days=base.listing_days(spark, root)
    )


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich(base.cleaned(spark, root), tables.detail_responses(spark, root))


def enrich_from_detail(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned listings with brand ids and seller names from stored detail responses."""
    return enriched(spark, root)


def dim_date(spark: SparkSession, root: str | None = None) -> DataFrame:
    return dims.dim_date(spark)


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Latest leaf name per category id, with a hashed key."""
    return dims.latest_name_dimension(base.typed(spark, root), "category_id", "category_name", "category_key")


def dim_brand(spark: SparkSession, root: str) -> DataFrame:
    """Latest name per brand id (ids from detail responses), with a hashed key."""
    e = enriched(spark, root).withColumn("crawled_at", F.substring("crawled_at", 1, 19).cast("timestamp_ntz"))
    return dims.latest_name_dimension(e, "brand_id", "brand_name", "brand_key")


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Latest known name per seller id (names from detail responses), with a hashed key."""
    e = enriched(spark, root).withColumn("crawled_at", F.substring("crawled_at", 1, 19).cast("timestamp_ntz"))
    return dims.latest_name_dimension(e, "seller_id", "seller_name", "seller_key")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """One row per product version with keys to brand, seller and category."""
    # History and dimensions all start from the cleaned listings, which are made once.
    path = os.path.join(work_dir(spark, "dim_product"), "cleaned")
    base.cleaned(spark, root).write.parquet(path)
    cleaned = spark.read.parquet(path)
    typed = typed_listings(cleaned)
    details = enrich(latest_per_name(cleaned), tables.detail_responses(spark, root))
    return dims.dim_product(
        hist.replay_history(typed, tables.snapshot_runs(spark, root), days=base.listing_days(spark, root)),
        dims.latest_name_dimension(details, "brand_id", "brand_name", "brand_key"),
        dims.latest_name_dimension(details, "seller_id", "seller_name", "seller_key"),
        dims.latest_name_dimension(typed, "category_id", "category_name", "category_key"),
    )


def fact_price_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its date key, hour and the product version in force."""
    return facts.fact_price_daily(base.readings(spark, root), dims.dim_date(spark), scd2_replay(spark, root))


def fact_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Every price change with old and new price and the version then in force."""
    return facts.fact_price_change(base.readings(spark, root), dims.dim_date(spark), scd2_replay(spark, root))


def attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which tracked attributes changed between consecutive versions, with old and new values."""
    return hist.attribute_changes(scd2_replay(spark, root))


def history_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the stored history's invariants."""
    return hist.history_violations(tables.product_history(spark, root))


def attributes_as_of(spark: SparkSession, root: str, at: str = "2026-07-15 00:00:00") -> DataFrame:
    """Each product's attributes as they stood at a past time."""
    t = F.lit(at).cast("timestamp_ntz")
    h = tables.product_history(spark, root)
    return h.where(
        (F.col("valid_from_ts") <= t) & (F.col("valid_to_ts").isNull() | (t < F.col("valid_to_ts")))
    ).select("product_id", "name", "seller_id", "category_id", "is_authentic", "thumbnail_url", "scd_id")


def _source_at(spark: SparkSession, root: str, as_of: str, extra=()) -> DataFrame:
    day = dt.datetime.fromisoformat(as_of).date().isoformat()
    return base.state(spark, root, until=day, extra=extra)


def _stored_history(spark: SparkSession, root: str) -> DataFrame:
    return tables.product_history(spark, root).select(*HISTORY_COLUMNS)


def publish_history(spark: SparkSession, history: DataFrame, target: str) -> DataFrame:
    """Write the next history beside the stored one and swap it in; return the published table."""
    swap_publish(spark, history, target)
    return spark.read.parquet(target)


def daily_snapshot(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Apply one snapshot of current attributes to the stored history and publish the result.

    ``target`` is the history that is read and then replaced; the first run
    starts it from the folder's ``product_history``. Without a target the result
    goes to a new folder. A failed run leaves the target as it was.
    """
    target = target or os.path.join(work_dir(spark, "daily_snapshot"), "product_history")
    stored = spark.read.parquet(target) if path_exists(spark, target) else _stored_history(spark, root)
    nxt = hist.apply_snapshot(stored, _source_at(spark, root, as_of), as_of)
    return publish_history(spark, nxt, target)


def scd2_hard_deletes_invalidate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A snapshot that also closes open versions of products that left the source."""
    return hist.apply_snapshot(
        _stored_history(spark, root), _source_at(spark, root, as_of), as_of, hard_deletes="invalidate"
    )


def scd2_new_columns(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A snapshot whose source gained the tracked column ``badge_count``; the history widens."""
    src = _source_at(spark, root, as_of, extra=("badge_count",))
    return hist.apply_snapshot(
        _stored_history(spark, root), src, as_of, tracked=TRACKED_COLUMNS + ("badge_count",)
    )


def scd2_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """History by timestamp strategy: a later observation time opens a version."""
    src = product_state(base.wide_readings(spark, root), extra_columns=("crawled_at",)).withColumnRenamed(
        "crawled_at", "updated_at"
    )
    return hist.timestamp_snapshot(_stored_history(spark, root), src)


def scd2_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """History keyed by product and seller, open versions ending at a far-future sentinel."""
    t = base.typed(spark, root).withColumn("price_band", F.expr("price div 100000"))
    cols = ("product_id", "seller_id", "name", "price_band", "thumbnail_url")
    out = hist.replay_history(
        t,
        tables.snapshot_runs(spark, root),
        key=("product_id", "seller_id"),
        columns=cols,
        tracked=("name", "price_band", "thumbnail_url"),
        open_end=FAR_FUTURE,
        days=base.listing_days(spark, root),
    )
    return out.select(*cols, "scd_id", "valid_from_ts", "valid_to_ts")


def table_diff(spark: SparkSession, root: str, until: str = "2026-08-01") -> DataFrame:
    """Rows found on only one side: open stored versions against current product state."""
    cols = ["product_id", "name", "seller_id", "category_id", "thumbnail_url"]
    left = tables.product_history(spark, root).where(F.col("valid_to_ts").isNull()).select(*cols).distinct()
    right = base.state(spark, root, until=until).select(*cols).distinct()
    only_left = left.subtract(right).select(F.lit("left").alias("side"), *cols)
    only_right = right.subtract(left).select(F.lit("right").alias("side"), *cols)
    return only_left.unionByName(only_right)
