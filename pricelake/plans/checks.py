"""Data-quality jobs: column checks on the raw listings and the daily warehouse suite."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import INVENTORY_STATES
from pricelake.operators import quality as q
from pricelake.operators.cleaning import clean_listings, clean_with_readings, typed_listings
from pricelake.operators.dimensions import dim_date, dim_product, latest_name_dimension
from pricelake.operators.enrich import enrich_from_detail, latest_per_name
from pricelake.operators.facts import fact_price_change, fact_price_daily
from pricelake.operators.history import replay_history
from pricelake.operators.selection import price_readings
from pricelake.schemas import READING_COLUMNS
from pricelake.sources import tables
from pricelake.sources.files import swap_publish
from pricelake.sources.versions import new_version, publish_version
from pricelake.session import work_dir

LISTING_KEY = ["id", "dt", "hour", "category"]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a missing value in each column of the raw listings."""
    return q.null_counts(tables.listings(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Listing keys seen more than once, raw and after cleaning (which must give none)."""
    raw = tables.listings(spark, root)
    raw_dups = q.duplicate_keys(raw, LISTING_KEY, non_null=["id"]).select(F.lit("raw").alias("stage"), *LISTING_KEY, "occurrences")
    cleaned = clean_listings(raw).withColumnRenamed("product_id", "id")
    clean_dups = q.duplicate_keys(cleaned, LISTING_KEY, non_null=["id"]).select(
        F.lit("cleaned").alias("stage"), *LISTING_KEY, "occurrences"
    )
    return raw_dups.unionByName(clean_dups)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Inventory states outside the accepted set, with counts."""
    return q.unaccepted_values(tables.listings(spark, root), "inventory_status", INVENTORY_STATES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Requested category ids of listings that are missing from the category list."""
    return q.orphans(tables.listings(spark, root), "_category_id", tables.categories(spark, root), "category_id")


def dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per day: raw rows, cleaned rows, rows removed by cleaning and rows with a NULL id."""
    raw = tables.listings(spark, root)
    rows_in = raw.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("id").isNull()).alias("null_ids")
    )
    rows_out = clean_listings(raw).groupBy("dt").agg(F.count(F.lit(1)).alias("rows_out"))
    out = rows_in.join(rows_out, "dt", "left").withColumn("rows_out", F.coalesce("rows_out", F.lit(0)).cast("long"))
    return out.select("dt", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed"), "null_ids")


# The daily suite: (relation, not-null columns, unique columns).
SUITE = (
    ("dim_date", ("date_key", "calendar_date"), ("date_key", "calendar_date")),
    ("dim_brand", ("brand_key", "brand_id"), ("brand_key", "brand_id")),
    ("dim_seller", ("seller_key", "seller_id"), ("seller_key", "seller_id")),
    ("dim_category", ("category_key", "category_id"), ("category_key", "category_id")),
    ("dim_product", ("product_key", "product_id"), ("product_key",)),
    ("fact_price_daily", ("date_key", "hour", "product_key", "price"), ()),
    ("fact_price_change", ("date_key", "product_key", "changed_at", "new_price"), ()),
    ("price_readings", ("product_id", "dt", "hour"), ()),
    ("scd2_replay", ("product_id", "valid_from_ts"), ()),
)


def build_warehouse(
    spark: SparkSession,
    root: str,
    out_dir: str,
    until: str | None = None,
    history: DataFrame | None = None,
    cleaned: DataFrame | None = None,
) -> dict[str, str]:
    """Build and publish every relation the suite checks; returns their paths.

    ``until`` limits the listings to days up to it; ``history`` replaces the
    replayed product history (a daily run passes the history it maintains), and
    ``cleaned`` the folder's listings and product details.
    Readings and history are written once and read back for the facts, so
    the raw listings are not recomputed for each consumer.
    """
    paths = {name: os.path.join(out_dir, name) for name, _, _ in SUITE}

    def publish(name: str, df: DataFrame) -> DataFrame:
        swap_publish(spark, df, paths[name])
        return spark.read.parquet(paths[name])

    if cleaned is not None:
        enriched = cleaned.withColumn("crawled_at", F.substring("crawled_at", 1, 19).cast("timestamp_ntz"))
        readings = price_readings(typed_listings(cleaned))
    else:
        raw = tables.listings(spark, root)
        if until is not None:
            raw = raw.where(F.col("dt") <= F.lit(until))
        cleaned_path = os.path.join(out_dir, "cleaned")
        swap_publish(spark, clean_with_readings(raw), cleaned_path)
        cleaned = spark.read.parquet(cleaned_path)
        enriched = enrich_from_detail(latest_per_name(cleaned), tables.detail_responses(spark, root))
        readings = typed_listings(cleaned.where("is_reading")).select(*READING_COLUMNS)
    typed = typed_listings(cleaned)
    readings = publish("price_readings", readings)
    if history is None:
        history = replay_history(typed, tables.snapshot_runs(spark, root))
    history = publish("scd2_replay", history)
    dates = publish("dim_date", dim_date(spark))
    brands = publish("dim_brand", latest_name_dimension(enriched, "brand_id", "brand_name", "brand_key"))
    sellers = publish("dim_seller", latest_name_dimension(enriched, "seller_id", "seller_name", "seller_key"))
    cats = publish("dim_category", latest_name_dimension(typed, "category_id", "category_name", "category_key"))
    publish("dim_product", dim_product(history, brands, sellers, cats))
    publish("fact_price_daily", fact_price_daily(readings, dates, history))
    publish("fact_price_change", fact_price_change(readings, dates, history))
    return paths


def run_suite(
    spark: SparkSession,
    paths: dict[str, str],
    failures_dir: str,
    where: dict[str, str] | None = None,
) -> DataFrame:
    """Run the checks on published relations; store all failing rows of each failed check.

    ``where`` gives a relation's checks a row filter (SQL text).
    """
    where = where or {}
    rows = {name: q.filtered(spark.read.parquet(paths[name]), where.get(name)) for name, _, _ in SUITE}
    counts = reduce(DataFrame.unionByName, (q.column_counts(name, rows[name], *columns) for name, *columns in SUITE))
    # One row per checked column.
    found = {(r["relation"], r["column_name"]): r for r in counts.collect()}
    report = []
    for name, *columns in SUITE:
        for kind, measure, checked in zip(("not_null", "unique"), ("nulls", "repeated"), columns):
            for c in checked:
                failures = found[name, c][measure] if (name, c) in found else 0
                report.append((name, c, kind, failures, failures == 0))
    report = spark.createDataFrame(
        report, "relation string, column_name string, check_name string, failures bigint, passed boolean"
    )
    report_path = os.path.join(failures_dir, "_report")
    report.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    for r in report.where(~F.col("passed")).collect():
        q.failing_rows(rows[r["relation"]], r["check_name"], r["column_name"]).write.mode("overwrite").parquet(
            os.path.join(failures_dir, f"{r['relation']}.{r['column_name']}.{r['check_name']}")
        )
    return report


def data_checks(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the warehouse, then run the 32 daily checks and report each."""
    base = work_dir(spark, "data_checks")
    paths = build_warehouse(spark, root, os.path.join(base, "warehouse"))
    return run_suite(spark, paths, os.path.join(base, "failures"))


def audited_publish(
    spark: SparkSession, root: str, target: str | None = None, warn_over: int = 0, error_over: int = 10
) -> DataFrame:
    """Build the whole warehouse beside the published one, check it, and publish it unless a check is an error.

    Returns the 32 checks with their grades and whether the build was
    published. All tables change at once, or none; see
    :mod:`pricelake.sources.versions`. Failing rows of failed checks are stored
    under ``failures`` in ``target``, in a folder named like the version.
    """
    target = target or work_dir(spark, "audited_publish")
    version = new_version(target)
    paths = build_warehouse(spark, root, version)
    report = run_suite(spark, paths, os.path.join(target, "failures", os.path.basename(version)))
    failures = F.col("failures")
    graded = report.withColumn("should_warn", failures > warn_over).withColumn("should_error", failures > error_over)
    published = graded.where("should_error").isEmpty()
    if published:
        publish_version(spark, target, version)
    return graded.drop("passed").withColumn("published", F.lit(published))


class SourceChecksFailed(RuntimeError):
    """A source check has more failures than a build may start with."""


def graded_source_checks(
    spark: SparkSession, root: str, warn_over: int = 0, error_over: int = 10, failures_dir: str | None = None
) -> DataFrame:
    """Check the source tables and grade each check by its number of failures.

    All failing rows of a failed check are stored under ``failures_dir``.
    """
    failures_dir = failures_dir or os.path.join(work_dir(spark, "graded_source_checks"), "failures")
    listings, categories = tables.listings(spark, root), tables.categories(spark, root)
    history = tables.product_history(spark, root)
    suite = [
        ("listings", listings, "url_key", "not_null", None),
        ("listings", listings, "seller_id", "not_null", None),
        ("listings", listings, "inventory_status", "not_null", None),
        ("categories", categories, "slug", "unique", None),
        ("product_history", history.where(F.col("valid_to_ts").isNull()), "product_id", "unique", None),
        ("listings", listings, "inventory_status", "accepted_values", INVENTORY_STATES),
        ("page_responses", tables.page_responses(spark, root), "status", "accepted_values", (200,)),
        ("listings", listings, "_category_id", "relationships", categories.select("category_id")),
        ("listings", listings, "id", "relationships", history.select("product_id")),
    ]
    report = []
    for relation, rows, column, kind, against in suite:
        failing, counted = q.failures_of(kind, rows, column, against)
        failures = counted.first()["failures"]
        if failures:
            failing.write.parquet(os.path.join(failures_dir, f"{relation}.{column}.{kind}"))
        report.append((relation, column, kind, failures, failures > warn_over, failures > error_over))
    return spark.createDataFrame(
        report,
        "relation string, column_name string, check_name string, failures bigint, "
        "should_warn boolean, should_error boolean",
    )


def checked_build(
    spark: SparkSession, root: str, out_dir: str, warn_over: int = 0, error_over: int = 10
) -> dict[str, str]:
    """Build the warehouse unless a source check is graded an error; warnings do not stop it."""
    report = graded_source_checks(spark, root, warn_over, error_over)
    errors = [f"{r['relation']}.{r['column_name']} {r['check_name']}: {r['failures']}" for r in report.where("should_error").collect()]
    if errors:
        raise SourceChecksFailed("; ".join(errors))
    return build_warehouse(spark, root, out_dir)
