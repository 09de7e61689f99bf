"""Streaming jobs over the landed raw lines of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelake.session import work_dir
from pricelake.sources.files import is_folder
from pricelake.sources.tables import table_path
from pricelake.streaming.landed import StreamGateCounts, StreamIngest, StreamPriceChanges


def _landing(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """The landing folder of the stored lines, and a file-name filter when they are one file."""
    path = table_path(root, "landed_lines")
    if is_folder(spark, path):
        return path, None
    return root, os.path.basename(path)


def stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean landed lines as they arrive, restartable from a checkpoint; same rows as the batch job."""
    job = StreamIngest(spark, out_dir or work_dir(spark, "stream_ingest"))
    source, glob = _landing(spark, root)
    job.run(source, file_glob=glob)
    return job.result()


def stream_price_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Price changes maintained as lines land, corrected when late files arrive."""
    job = StreamPriceChanges(spark, out_dir or work_dir(spark, "stream_price_changes"))
    source, glob = _landing(spark, root)
    job.run(source, file_glob=glob)
    return job.result()


def stream_gate_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running line counts per landed partition."""
    job = StreamGateCounts(spark, out_dir or work_dir(spark, "stream_gate_counts"))
    source, glob = _landing(spark, root)
    job.run(source, file_glob=glob)
    return job.result()
