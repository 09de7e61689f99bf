"""Jobs that update stored tables incrementally instead of rebuilding them."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.listing import utc_instant
from pricelake.operators import incremental as inc
from pricelake.operators.changes import price_changes
from pricelake.operators.enrich import parse_details
from pricelake.operators.selection import product_state
from pricelake.plans import base
from pricelake.sources import tables
from pricelake.sources.files import path_exists, stored, swap_publish, write_partitions
from pricelake.session import work_dir

BATCH_DAY = "2026-09-15"
MERGE_DAY = "2026-09-01"
DETAIL_CUTOFF = "2026-09-01 00:00:00"
OVERWRITE_DAYS = ("2026-09-10", "2026-09-11")
LATE_DAY = "2026-09-10"


def _day(d: str):
    return F.to_date(F.lit(d))


def append_batch(spark: SparkSession, batch: DataFrame, target_path: str) -> DataFrame:
    """Append a batch to a stored table by column name; a missing target is a plain build."""
    if path_exists(spark, target_path):
        cols = spark.read.parquet(target_path).columns
        batch.select(*cols).write.mode("append").parquet(target_path)
    else:
        batch.write.mode("errorifexists").parquet(target_path)
    return spark.read.parquet(target_path)


def incremental_append(spark: SparkSession, root: str) -> DataFrame:
    """Append a new day's readings to the stored readings table."""
    target_path = os.path.join(work_dir(spark, "incremental_append"), "price_readings")
    append_batch(spark, base.readings(spark, root, before=BATCH_DAY), target_path)
    batch = base.readings(spark, root, since=BATCH_DAY, before=base.next_day(BATCH_DAY))
    shuffled = batch.select(*reversed(batch.columns))
    return append_batch(spark, shuffled, target_path)


def _details(spark: SparkSession, root: str) -> DataFrame:
    d = parse_details(tables.detail_responses(spark, root))
    return d.select(
        "fetch_id",
        F.col("id").alias("product_id"),
        "fetched_at",
        "list_price",
        F.col("current_seller.id").alias("seller_id"),
    )


def incremental_delete_insert(spark: SparkSession, root: str) -> DataFrame:
    """Refresh stored product details: drop every stored row of a product in the batch, insert the batch."""
    d = _details(spark, root)
    cut = utc_instant(DETAIL_CUTOFF)
    return inc.delete_insert(d.where(F.col("fetched_at") < cut), d.where(F.col("fetched_at") >= cut), ["product_id"])


def write_buckets(rows: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write rows under ``bucket=``, by a hash of their key, replacing only the buckets that they fall into."""
    write_partitions(rows.withColumn("bucket", _bucket(key, buckets)), path, ["bucket"])


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    buckets: int,
    update_columns: Sequence[str] | None = None,
) -> None:
    """Merge a batch into a table that :func:`write_buckets` wrote, by the rules of :func:`inc.merge`.

    Only buckets that hold a key of the batch are read and written; all other
    files stay. The merged rows are stored first, so a write that fails can be
    repeated: merging the same batch again gives the same table.
    """
    touched = [r[0] for r in batch.select(_bucket(key, buckets)).distinct().collect()]
    target = spark.read.parquet(path).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = stored(inc.merge(target, batch, key, update_columns=update_columns), "merge_into")
    write_buckets(merged, path, key, buckets)


def incremental_merge(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    """Upsert product state: known products take the batch's name, seller and thumbnail."""
    out, key = os.path.join(work_dir(spark, "incremental_merge"), "product_state"), ["product_id"]
    target = product_state(base.wide_readings(spark, root, before=MERGE_DAY))
    write_buckets(target, out, key, buckets)
    batch = product_state(base.wide_readings(spark, root, since=MERGE_DAY))
    merge_into(spark, out, batch, key, buckets, update_columns=["name", "seller_id", "thumbnail_url"])
    return spark.read.schema(target.schema).parquet(out).select(*target.columns)


def incremental_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored readings of chosen days with a recomputed batch, other days untouched."""
    out = os.path.join(work_dir(spark, "incremental_overwrite"), "price_readings")
    readings = base.readings(spark, root)
    days = [_day(d) for d in OVERWRITE_DAYS]
    in_days = F.col("dt").isin(*days)
    stale = readings.where(~in_days | (F.col("hour") == 0))
    stale.hint("rebalance", "dt").write.partitionBy("dt").parquet(out)
    batch = base.readings(spark, root, since=min(OVERWRITE_DAYS), before=base.next_day(max(OVERWRITE_DAYS))).where(in_days)
    (
        batch.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(out)
    )
    return spark.read.schema(readings.schema).option("basePath", out).parquet(out).select(*readings.columns)


def incremental_schema_change(spark: SparkSession, root: str) -> DataFrame:
    """Append a drifted batch, adding its new columns to the stored table."""
    out = os.path.join(work_dir(spark, "incremental_schema_change"), "price_readings")
    target = base.readings(spark, root, before=BATCH_DAY).drop("badge_count")
    target.write.parquet(out)
    batch = (
        base.readings(spark, root, since=BATCH_DAY)
        .withColumn("effective_price", F.when(F.col("price") != 0, F.col("price")))
        .drop("page")
    )
    _, aligned = inc.align_schema(spark.read.parquet(out), batch, "append_new_columns")
    aligned.write.mode("append").parquet(out)
    cols = aligned.columns
    return spark.read.option("mergeSchema", "true").parquet(out).select(*cols)


def incremental_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price changes of a new batch against each product's stored last reading."""
    state_dir = work_dir(spark, "incremental_price_changes")
    carried_path = os.path.join(state_dir, "last_reading_before")
    inc.last_reading(base.readings(spark, root, before=BATCH_DAY)).write.parquet(carried_path)
    carried = spark.read.parquet(carried_path)
    batch = base.readings(spark, root, since=BATCH_DAY)
    inc.last_reading(carried.unionByName(batch)).write.parquet(os.path.join(state_dir, "last_reading_after"))
    return inc.changes_since(carried, batch)


def late_reading_repair(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the price changes of products touched by a late day and patch the stored table."""
    out = os.path.join(work_dir(spark, "late_reading_repair"), "price_changes")
    readings = base.readings(spark, root)
    late = _day(LATE_DAY)
    price_changes(readings.where(F.col("dt") != late)).write.parquet(out)
    late_batch = base.readings(spark, root, since=LATE_DAY, before=base.next_day(LATE_DAY))
    affected = late_batch.select("product_id").distinct()
    repaired = price_changes(readings.join(affected, "product_id", "left_semi"))
    patched = spark.read.parquet(out).join(affected, "product_id", "left_anti").unionByName(repaired)
    swap_publish(spark, patched, out)
    return repaired
