"""Readers for the stored input tables of a data folder.

The folder holds one Parquet dataset per table (``<root>/<name>.parquet``). Only
the columns a job uses are selected, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import RAW_LISTING_WITH_LABELS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(root, name))


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing items, one row per item on a page, with the fixed fields and string path labels."""
    return spark.read.schema(RAW_LISTING_WITH_LABELS).parquet(table_path(root, "listings"))


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines")


def page_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_responses")


def detail_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detail_responses")


def product_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_history")


def categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "categories")


def crawl_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_runs")


def snapshot_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_runs")
