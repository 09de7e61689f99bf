"""Streams over landed raw JSON lines.

Landed lines arrive as Parquet files of ``(dt, hour, category, file_name,
line_no, line, landed_at)``. Each stream keeps a checkpoint, and every
micro-batch writes idempotently (its own folder, or whole partitions), so a
batch replayed after a failure rewrites the same files: a restart neither
loses nor repeats lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.changes import detect_changes
from pricelake.operators.cleaning import cleaned_order, cleaned_rows
from pricelake.operators.dedupe import ascending, first_per_key
from pricelake.operators.ingest import classify_lines
from pricelake.schemas import RAW_LISTING
from pricelake.sources.files import path_exists, swap_publish

LANDED_LINES = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LABELS = ["dt", "hour", "category"]

BRONZE = T.StructType(
    RAW_LISTING.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("batch", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)


def landed_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Landed lines as a stream, file by file in arrival order.

    ``source`` is the landing folder; ``file_glob`` restricts which file
    names in it are read.
    """
    reader = spark.readStream.schema(LANDED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_bronze(batch: DataFrame, batch_id: int, bronze: str, quarantine: str, partition_by) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch into parsed ok lines and quarantined bad lines, each in the batch's own folder.

    Returns the distinct touched partition keys and the cached classified
    batch (to be unpersisted by the caller once the batch is processed).
    """
    c = classify_lines(batch).persist()
    bad = c.where(F.col("status") != "ok").select(*LABELS, "file_name", "line_no", F.col("status").alias("reason"), "line", "landed_at")
    bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
    extra = [k for k in partition_by if k not in LABELS]
    ok = c.where(F.col("status") == "ok").select("__item.*", *LABELS, "file_name", "line_no", *extra)
    ok.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(bronze, f"batch={batch_id}"))
    return ok.select(*partition_by).distinct(), c


class StreamIngest:
    """Clean whatever raw lines have landed since the last run.

    Each micro-batch stores its ok lines (bronze, one folder per batch id),
    quarantines the rest, and rewrites every (dt, hour, category) partition it
    touched from all ok lines of that partition seen so far, so late files end
    up exactly where a batch run would put them.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.bronze = os.path.join(out_dir, "bronze")
        self.quarantine = os.path.join(out_dir, "quarantine")
        self.cleaned = os.path.join(out_dir, "cleaned")
        self.checkpoint = os.path.join(out_dir, "checkpoint")

    def bronze_rows(self) -> DataFrame:
        return self.spark.read.schema(BRONZE).option("basePath", self.bronze).parquet(self.bronze)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        keys, cached = _write_bronze(batch, batch_id, self.bronze, self.quarantine, LABELS)
        if keys.isEmpty():
            cached.unpersist()
            return
        # A backfill batch can touch every partition, so the key set has no fixed bound:
        # AQE broadcasts it (and prunes the bronze scan) only when it measures it small.
        raw = self.bronze_rows().join(keys, LABELS, "left_semi")
        cleaned = first_per_key(cleaned_rows(raw), ["product_id", *LABELS], cleaned_order())
        (
            cleaned.hint("rebalance", *LABELS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*LABELS)
            .parquet(self.cleaned)
        )
        cached.unpersist()

    def run(self, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
        stream = landed_stream(self.spark, source, max_files_per_trigger, file_glob)
        _run(stream.writeStream.foreachBatch(self.process), self.checkpoint)

    def result(self) -> DataFrame:
        from pricelake.schemas import CLEANED

        df = self.spark.read.schema(CLEANED).option("basePath", self.cleaned).parquet(self.cleaned)
        return df.select("product_id", "dt", "hour", "category", "price", "list_price", "page", "crawled_at")


READING_ORDER = ("category", "_page", "price", "_crawled_at", "file_name", "line_no")
READINGS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("_page", T.IntegerType()),
        T.StructField("price", T.LongType()),
        T.StructField("_crawled_at", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


class StreamPriceChanges:
    """Price changes kept up to date as raw lines land, late files included.

    Each micro-batch keeps its ok lines (bronze) and reduces them to one
    reading per product, day and hour; the readings are merged into a stored
    readings table partitioned by product bucket, and the changes of every
    bucket the batch touched are recomputed from those readings and replace
    that bucket's rows. A late reading therefore also corrects its
    successor's previous price, and a hot product costs its readings (one per
    run), never a rescan of its raw lines.
    """

    def __init__(self, spark: SparkSession, out_dir: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.bronze = os.path.join(out_dir, "bronze")
        self.quarantine = os.path.join(out_dir, "quarantine")
        self.readings = os.path.join(out_dir, "readings")
        self.changes = os.path.join(out_dir, "changes")
        self.checkpoint = os.path.join(out_dir, "checkpoint")

    def _best(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, ["product_id", "dt", "hour"], ascending(list(READING_ORDER)))

    def _stored_readings(self, keys: DataFrame) -> DataFrame:
        if not path_exists(self.spark, self.readings):
            return self.spark.createDataFrame([], READINGS)
        stored = self.spark.read.schema(READINGS).parquet(self.readings)
        # Touched buckets of one micro-batch: at most ``buckets`` keys, broadcast to prune the scan.
        return stored.join(F.broadcast(keys), "bucket", "left_semi")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        from pricelake.session import ensure_spark_checkpoint

        bucket = F.pmod(F.xxhash64(F.get_json_object("line", "$.id")), F.lit(self.buckets)).cast("int")
        keys, cached = _write_bronze(batch.withColumn("bucket", bucket), batch_id, self.bronze, self.quarantine, ["bucket"])
        if keys.isEmpty():
            cached.unpersist()
            return
        ok = cached.where(F.col("status") == "ok").select(
            F.col("__item.id").alias("product_id"),
            "dt",
            "hour",
            "category",
            F.col("__item._page").alias("_page"),
            F.col("__item.price").alias("price"),
            F.col("__item._crawled_at").alias("_crawled_at"),
            "file_name",
            "line_no",
            "bucket",
        )
        merged = self._best(self._stored_readings(keys).unionByName(self._best(ok)))
        # Materialise the merged readings in the shared checkpoint folder before
        # their buckets are replaced, as the plan reads the table it rewrites.
        ensure_spark_checkpoint(self.spark)
        merged = merged.checkpoint(eager=True)
        (
            merged.hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.readings)
        )
        ch = detect_changes(merged).select(
            "product_id", "dt", "hour", "old_price", F.col("price").alias("new_price"), "bucket"
        )
        # One marker row per touched bucket, so a bucket left without changes is still replaced.
        markers = keys.select(
            F.lit(None).cast("long").alias("product_id"),
            F.lit(None).cast("string").alias("dt"),
            F.lit(None).cast("string").alias("hour"),
            F.lit(None).cast("long").alias("old_price"),
            F.lit(None).cast("long").alias("new_price"),
            "bucket",
        )
        (
            ch.unionByName(markers)
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.changes)
        )
        cached.unpersist()

    def run(self, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
        stream = landed_stream(self.spark, source, max_files_per_trigger, file_glob)
        _run(stream.writeStream.foreachBatch(self.process), self.checkpoint)

    def result(self) -> DataFrame:
        schema = "product_id bigint, dt string, hour string, old_price bigint, new_price bigint, bucket int"
        if not path_exists(self.spark, self.changes):
            # No line has landed yet.
            return self.spark.createDataFrame([], schema).drop("bucket")
        df = self.spark.read.schema(schema).parquet(self.changes)
        return df.where(F.col("product_id").isNotNull()).drop("bucket")


class StreamGateCounts:
    """Running line counts per landed partition, readable at any time.

    A complete-mode aggregation keeps one row per partition in the state
    store; each micro-batch replaces the published table with the current
    counts. Late files add to their own partition's count.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.table = os.path.join(out_dir, "gate_counts")
        self.checkpoint = os.path.join(out_dir, "checkpoint")

    def run(self, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
        counts = landed_stream(self.spark, source, max_files_per_trigger, file_glob).groupBy(*LABELS).agg(
            F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("last_landed_at")
        )

        def publish(df: DataFrame, batch_id: int) -> None:
            # Readers see the counts before or after this batch, never a half-written table.
            swap_publish(self.spark, df, self.table)

        _run(counts.writeStream.outputMode("complete").foreachBatch(publish), self.checkpoint)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table)
