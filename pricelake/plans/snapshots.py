"""Snapshot loops: bring a stored history up to date one recorded snapshot time at a time.

What the listings say about each snapshot time is derived once, so it is known
when each product changes next. An open version is stored with that time. A step
reads the versions that wait for its time and writes them anew into its own
folder, closed or still open, with those it opened. All other versions stay where
they are. So a step writes what it changes, however many products and steps there
are, and a stopped loop resumes from its last finished step. Only the first step
of a call writes all open versions, as it compares them with listings that may be new.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.config import HISTORY_COLUMNS, STATE_COLUMNS, TRACKED_COLUMNS
from pricelake.operators import history as hist
from pricelake.plans import base
from pricelake.sources import tables
from pricelake.sources.files import partition_folders, path_exists
from pricelake.session import work_dir

DONE = "_SUCCESS"
# Whether a step wrote all versions that were open after it.
WHOLE = "whole"


def step_dirs(loop_dir: str, times: list[dt.datetime]) -> list[str]:
    """A folder per snapshot time, named for the time and for all times before it.

    A snapshot builds on those before it. One that is recorded late therefore
    gives every later step a new folder, and they are applied again.
    """
    out, chain = [], "by next change"
    for t in times:
        chain = hashlib.md5(f"{chain}|{t.isoformat()}".encode()).hexdigest()
        out.append(os.path.join(loop_dir, "steps", f"step={t:%Y%m%dT%H%M%S}-{chain[:12]}"))
    return out


def finished_steps(spark: SparkSession, steps: list[str]) -> int:
    """How many steps, from the first on, were written completely."""
    for i, step in enumerate(steps):
        if not path_exists(spark, os.path.join(step, DONE)):
            return i
    return len(steps)


def snapshot_times(snapshot_runs: DataFrame) -> list[dt.datetime]:
    """Recorded snapshot times in order (one small column collected to the driver)."""
    return [r[0] for r in snapshot_runs.select(F.col("as_of").cast("timestamp_ntz")).where(F.col("as_of").isNotNull()).distinct().orderBy(1).collect()]


def run_loop(
    spark: SparkSession,
    start: DataFrame,
    typed: DataFrame,
    snapshot_runs: DataFrame,
    loop_dir: str,
    tombstones: bool = False,
    window_days: int = 7,
    times: list | None = None,
) -> DataFrame:
    """Apply the snapshot at every recorded time in order, persisting after each one.

    Called again with the same ``loop_dir``, it continues after the last
    finished snapshot, on the listings given now; its first step then compares
    every open version with them, later steps only those that change. With
    ``tombstones`` a key counts as absent at time t when it has no listing in the
    ``window_days`` days ending on t's day. Returns the history after the last time.
    """
    times = times if times is not None else snapshot_times(snapshot_runs)
    if not times:
        return start
    steps = step_dirs(loop_dir, times)
    done = finished_steps(spark, steps)
    schema = T.StructType([*start.schema, T.StructField(hist.NEXT, T.StringType()), T.StructField(WHOLE, T.BooleanType())])

    def written(first: int, end: int) -> DataFrame:
        return spark.read.schema(schema).option("basePath", os.path.join(loop_dir, "steps")).parquet(*steps[first:end])

    def opened(first: int, end: int) -> DataFrame:
        """The versions that are open after step ``end - 1``, if step ``first`` wrote all that were open after it."""
        waiting = F.col(hist.NEXT).isNull() | (F.col(hist.NEXT) > hist.time_text(times[end - 1]))
        return written(first, end).where(F.col("valid_to_ts").isNull() & waiting).select(*start.columns)

    def last_whole(end: int) -> int:
        return next((i for i in reversed(range(end)) if partition_folders(spark, steps[i], WHOLE).get("true")), 0)

    if done < len(times):
        # What the listings given now say about each snapshot time, stored for this call only.
        inputs = os.path.join(loop_dir, "inputs", uuid.uuid4().hex)
        needed = dict.fromkeys(["product_id", *STATE_COLUMNS, "category_slug", "crawled_at", "dt", "hour"])
        typed.select(*needed).write.parquet(os.path.join(inputs, "listings"))
        typed = spark.read.parquet(os.path.join(inputs, "listings"))
        events, compared = hist.state_changes(typed, hist.snapshot_schedule(snapshot_runs)), TRACKED_COLUMNS
        if tombstones:
            events = hist.with_presence(events, typed.select("product_id", "dt").distinct(), times, window_days)
            compared = (*TRACKED_COLUMNS, "present")
        path = os.path.join(inputs, "changes")
        changes = hist.changes_between(events, times[done:], compared)
        changes.hint("rebalance", hist.VIS).write.partitionBy(hist.VIS).parquet(path)
        changes = spark.read.schema(changes.schema).parquet(path)
    for i in range(done, len(times)):
        at = F.lit(times[i]).cast("timestamp_ntz")
        changing = changes.where(F.col(hist.VIS) == at).drop(hist.VIS)
        if i == done:
            before = opened(last_whole(done), done) if done else start.where(F.col("valid_to_ts").isNull())
            coming = changes.where(F.col(hist.VIS) > at).groupBy("product_id").agg(F.min(F.col(hist.VIS).cast("string")).alias(hist.NEXT))
            before = before.join(coming, "product_id", "left")
        else:
            due = F.col("valid_to_ts").isNull() & (F.col(hist.NEXT) == hist.time_text(times[i]))
            before = written(done, i).where(due).select(*start.columns)
            before = before.join(changing.select("product_id", hist.NEXT), "product_id")
        before = before.select(*start.columns, hist.NEXT)
        if tombstones:
            after = hist.apply_snapshot_tombstones(before, changing.where("present").drop("present"), times[i])
        else:
            after = hist.apply_snapshot(before, changing, times[i], check_as_of=False)
        # Sorted by the time of their next change, versions are found by the statistics of their files.
        after = after.withColumn(WHOLE, F.lit(i == done)).sortWithinPartitions(WHOLE, hist.NEXT)
        after.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(WHOLE).parquet(steps[i])

    # A version closes once, so it stands closed in one step only.
    closed = start.unionByName(written(0, len(steps)).select(*start.columns)).where(F.col("valid_to_ts").isNotNull())
    return closed.unionByName(opened(last_whole(len(steps)), len(steps)))


def _start(spark: SparkSession, root: str, tombstones: bool) -> DataFrame:
    h = tables.product_history(spark, root).select(*HISTORY_COLUMNS)
    if tombstones:
        h = h.withColumn("is_deleted", F.lit(False))
    return h


def snapshot_loop(spark: SparkSession, root: str, loop_dir: str | None = None) -> DataFrame:
    """The stored history brought up to date by the snapshot at every recorded time."""
    loop_dir = loop_dir or work_dir(spark, "snapshot_loop")
    return run_loop(
        spark, _start(spark, root, False), base.wide_readings(spark, root), tables.snapshot_runs(spark, root), loop_dir
    )


def scd2_hard_deletes_new_record(spark: SparkSession, root: str, loop_dir: str | None = None) -> DataFrame:
    """The snapshot loop recording departures as tombstones and reopening returning products."""
    loop_dir = loop_dir or work_dir(spark, "scd2_hard_deletes_new_record")
    return run_loop(
        spark,
        _start(spark, root, True),
        base.wide_readings(spark, root),
        tables.snapshot_runs(spark, root),
        loop_dir,
        tombstones=True,
    )
