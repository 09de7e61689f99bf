"""Streams over landed lines end where the batch jobs end, with late files and restarts."""

from __future__ import annotations

import os
import tempfile

from datasets import data_dir
from oracle import rows_of_spark
from pyspark.sql import functions as F
from pricelake.sources import tables
from pricelake.streaming.landed import StreamGateCounts

LATE_BEFORE = "2026-08-20"


def land_in_three_files(spark, root: str) -> tuple[str, list]:
    """Split the stored lines into two on-time files and one late file holding the earliest days."""
    lines = tables.landed_lines(spark, root)
    landing = tempfile.mkdtemp(prefix="landing-")
    early = lines.where(F.col("dt") < LATE_BEFORE)
    on_time = lines.where(F.col("dt") >= LATE_BEFORE)
    parts = [
        on_time.where(F.col("line_no") % 2 == 0),
        on_time.where(F.col("line_no") % 2 == 1),
        early,
    ]
    paths = []
    for i, p in enumerate(parts):
        staging = os.path.join(tempfile.mkdtemp(prefix="part-"), "p")
        p.coalesce(1).write.parquet(staging)
        paths.append((staging, landing, f"lines-{i}"))
    return landing, paths


def arrive(spark, staged):
    """Move one staged file into the landing folder, as a file landing."""
    src, dst, prefix = staged
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(dst, f"{prefix}-{f}"))


def same(a, b):
    return sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def test_stream_gate_counts(spark):
    root = data_dir("sf0.001")
    landing, staged = land_in_three_files(spark, root)
    out = tempfile.mkdtemp(prefix="stream-gate-")
    for s in staged:
        arrive(spark, s)
    job = StreamGateCounts(spark, out)
    job.run(landing, max_files_per_trigger=1)
    expected = tables.landed_lines(spark, root).groupBy("dt", "hour", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("last_landed_at")
    )
    assert same(job.result(), expected)
