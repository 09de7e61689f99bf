"""The daily run: gate, clean, compact, snapshot, build the marts and check them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricelake.config import GATE_MAX_EMPTY_CATEGORIES, GATE_MIN_ROWS, STATE_COLUMNS
from pricelake.operators import history as hist
from pricelake.operators.cleaning import typed_listings
from pricelake.operators.dedupe import first_per_key
from pricelake.operators.incremental import changes_since, last_reading
from pricelake.operators.ingest import classify_lines, raw_gate
from pricelake.operators.selection import chosen_listings, state_order
from pricelake.plans import base
from pricelake.plans.checks import build_warehouse, run_suite
from pricelake.plans.cleaning import PARTITIONS, clean_batch, clean_day_into, compact_cleaned, read_cleaned
from pricelake.plans.ingestion import keep_aside
from pricelake.plans.snapshots import _start, run_loop, snapshot_times
from pricelake.schemas import HISTORY, READING_COLUMNS
from pricelake.sources import tables
from pricelake.sources.files import path_exists, swap_publish
from pricelake.session import work_dir

REPORT = (
    "dt string, gate_passed boolean, rows_in bigint, rows_out bigint, versions_opened bigint, "
    "daily_rows bigint, change_rows bigint, failed_checks bigint"
)


def run_day(
    spark: SparkSession,
    root: str,
    day: str = "2026-08-15",
    as_of: str = "2026-08-15 23:59:59",
    warehouse_dir: str | None = None,
    min_rows: int = GATE_MIN_ROWS,
    max_empty: int = GATE_MAX_EMPTY_CATEGORIES,
) -> DataFrame:
    """Run one day end to end and report it in one row.

    A failed gate stops everything after it: nothing is written and the
    later fields are NULL. Otherwise the day is cleaned and its month
    compacted, the stored history is brought up to the day and snapshotted
    before the marts are built and published, and the 32 checks run on the
    published tables. Every write replaces whole partitions or tables, so a
    rerun of the day changes nothing.
    """
    gate = raw_gate(
        tables.landed_lines(spark, root).where(F.col("dt") == day),
        tables.crawl_runs(spark, root).where(F.col("dt") == day),
        tables.categories(spark, root),
        min_rows,
        max_empty,
    )
    summary = gate.agg(F.count(F.lit(1)).alias("runs"), F.bool_and("passed").alias("ok")).first()
    passed = bool(summary["runs"]) and bool(summary["ok"])
    if not passed:
        return spark.createDataFrame([(day, False, None, None, None, None, None, None)], REPORT)

    wh = warehouse_dir or work_dir(spark, "run_day")
    cleaned_dir = os.path.join(wh, "cleaned")
    report = clean_day_into(spark, root, day, cleaned_dir)
    compact_cleaned(spark, read_cleaned(spark, cleaned_dir), day[:7], os.path.join(wh, "compacted"))

    # Snapshot before the marts: bring the history up to the day, then apply the day's snapshot.
    typed = base.wide_readings(spark, root, before=base.next_day(day))
    runs = tables.snapshot_runs(spark, root)
    before = [t for t in snapshot_times(runs) if t.date() < dt.date.fromisoformat(day)]
    history = run_loop(spark, _start(spark, root, False), typed, runs, os.path.join(wh, "snapshot_loop"), times=before)
    source = hist.product_state_source(typed)
    nxt = hist.apply_snapshot(history, source, as_of)
    history_path = os.path.join(wh, "product_history")
    swap_publish(spark, nxt, history_path)
    history = spark.read.parquet(history_path)
    opened = history.where(F.col("valid_from_ts") == F.lit(as_of).cast("timestamp_ntz")).count()

    paths = build_warehouse(spark, root, os.path.join(wh, "marts"), until=day, history=history)
    key = int(day.replace("-", ""))
    daily_rows = spark.read.parquet(paths["fact_price_daily"]).where(F.col("date_key") == key).count()
    change_rows = spark.read.parquet(paths["fact_price_change"]).where(F.col("date_key") == key).count()
    checks = run_suite(spark, paths, os.path.join(wh, "check_failures"))
    failed = checks.where(~F.col("passed")).count()
    row = (day, True, report.rows_in, report.rows_out, opened, daily_rows, change_rows, failed)
    return spark.createDataFrame([row], REPORT)


LANDED_REPORT = (
    "dt string, lines bigint, empty_categories int, passed boolean, quarantined bigint, cleaned bigint, "
    "versions_opened bigint, versions_closed bigint, price_changes bigint"
)


def landed_gate(landed: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines and categories without a line, per landed day."""
    slugs = categories.select(F.col("slug").alias("category")).where(F.col("category").isNotNull()).distinct()
    per_category = landed.groupBy("dt", "category").agg(F.count(F.lit(1)).alias("lines"))
    listed = per_category.join(slugs.withColumn("listed", F.lit(True)), "category", "left")
    empty = F.lit(slugs.count()) - F.count_if("listed")
    return listed.groupBy("dt").agg(F.sum("lines").alias("lines"), empty.cast("int").alias("empty_categories"))


def run_landed_days(
    spark: SparkSession,
    root: str,
    state_dir: str | None = None,
    min_rows: int = GATE_MIN_ROWS,
    max_empty: int = GATE_MAX_EMPTY_CATEGORIES,
) -> DataFrame:
    """Run every landed day in order, each on the state that the days before it left.

    Returns one row per day. With the same ``state_dir``, days that are finished
    are not run again, unless lines have landed for them since: such a day and all
    days after it start again from the state before it. A day that fails its gate
    leaves no trace but its row.
    """
    state_dir = state_dir or work_dir(spark, "run_landed_days")
    landed = tables.read_table(spark, root, "noon_landings")
    reports = os.path.join(state_dir, "reports")
    days = landed_gate(landed, tables.categories(spark, root)).orderBy("dt").collect()
    # ``again`` is the first day whose later versions the stored history must forget.
    before, current, again = None, True, None
    for day in days:
        report = os.path.join(reports, day["dt"])
        current = current and finished_with(spark, report) == day["lines"]
        passed = day["lines"] >= min_rows and day["empty_categories"] <= max_empty
        if not current:
            results = (None,) * 5
            again = again or day["dt"]
            if passed:
                of_day = landed.where(F.col("dt") == day["dt"])
                results = run_landed_day(spark, root, of_day, day, state_dir, before, again)
                again = None
            row = (day["dt"], day["lines"], day["empty_categories"], passed, *results)
            spark.createDataFrame([row], LANDED_REPORT).coalesce(1).write.mode("overwrite").parquet(report)
        before = day["dt"] if passed else before
    if not days:
        return spark.createDataFrame([], LANDED_REPORT)
    return spark.read.schema(LANDED_REPORT).parquet(*(os.path.join(reports, day["dt"]) for day in days))


def finished_with(spark: SparkSession, report: str) -> int | None:
    """How many lines a finished day had; None if the day was not finished."""
    if not path_exists(spark, os.path.join(report, "_SUCCESS")):
        return None
    return spark.read.schema(LANDED_REPORT).parquet(report).first()["lines"]


def run_landed_day(
    spark: SparkSession, root: str, landed: DataFrame, gate: Row, state_dir: str, before: str | None, again: str
) -> tuple[int, int, int, int, int]:
    """Clean one day's lines, carry the state on and publish the warehouse.

    What is known of each product after a day, the row that describes it and its
    last reading, is stored under that day. A day that is run again therefore
    starts from the same state and stores the same. The history forgets what
    snapshots from the day ``again`` on had brought.
    """
    day = gate["dt"]
    as_of = dt.datetime.fromisoformat(f"{day} 23:59:59")
    lines = classify_lines(landed)
    keep_aside(lines, os.path.join(state_dir, "quarantine"))
    cleaned_dir = os.path.join(state_dir, "cleaned")
    report = clean_batch(lines.where(F.col("status") == "ok").select("__item.*", *PARTITIONS), cleaned_dir)
    cleaned = read_cleaned(spark, cleaned_dir).where(F.col("dt") <= day)
    compact_cleaned(spark, cleaned, day[:7], os.path.join(state_dir, "compacted"))

    def carried(name: str, today: DataFrame, reduce) -> tuple[DataFrame, DataFrame]:
        """The table as the day before left it, and with today's rows, which is stored."""
        earlier = spark.read.parquet(os.path.join(state_dir, name, before)) if before else today.limit(0)
        path = os.path.join(state_dir, name, day)
        reduce(earlier.unionByName(today)).write.mode("overwrite").parquet(path)
        return earlier, spark.read.parquet(path)

    of_day = cleaned.where(F.col("dt") == day)
    _, products = carried(
        "products", typed_listings(of_day), lambda rows: first_per_key(rows, ["product_id"], state_order())
    )
    readings = chosen_listings(of_day).select(*READING_COLUMNS)
    last, _ = carried("last_readings", readings, last_reading)
    changes = changes_since(last, readings).count()

    target = os.path.join(state_dir, "product_history")
    stored = spark.read.parquet(target) if path_exists(spark, target) else spark.createDataFrame([], HISTORY)
    stored = hist.history_before(stored, dt.datetime.fromisoformat(again))
    swap_publish(spark, hist.apply_snapshot(stored, products.select(*STATE_COLUMNS), as_of), target)
    history = spark.read.parquet(target)
    at = F.lit(as_of).cast("timestamp_ntz")
    versions = history.agg(F.count_if(F.col("valid_from_ts") == at), F.count_if(F.col("valid_to_ts") == at)).first()

    paths = build_warehouse(spark, root, os.path.join(state_dir, "marts"), history=history, cleaned=cleaned)
    run_suite(spark, paths, os.path.join(state_dir, "check_failures"))
    return gate["lines"] - report.rows_in, report.rows_out, versions[0], versions[1], changes
