"""Passing text columns through numpy code inside Spark tasks, and storing what is read twice."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import work_dir
from pricelake.sources.files import delete_folder

# Has Spark delete the rows that a query moved between tasks once the query has ended.
DELETE_MOVED_ROWS = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Text bytes that numpy code sees at once, unless one text alone is longer.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    low = total = 0
    for row, size in enumerate(sizes.tolist()):
        if row > low and total + size > limit:
            yield batch.slice(low, row - low)
            low, total = row, 0
        total += size
    if low < len(sizes):
        yield batch.slice(low)


def map_texts(
    rows: DataFrame,
    columns: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``function`` to bounded batches of the named columns only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                out = function(part)
                if out is not None and out.num_rows:
                    yield out

    return rows.select(*columns).mapInArrow(run, schema)


def text_column(function: Callable[[pa.Array], np.ndarray], kind: str) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to bounded batches of texts.

    Only the texts leave the JVM; the other columns of a row stay where they are.
    """

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [pa.array(function(part["text"])) for part in slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else pa.array(function(texts))

    return F.arrow_udf(run, kind)


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to a new table in the shared work folder and read it back.

    Later steps then start from files that outlive any executor instead of
    computing the rows again.
    """
    spark: SparkSession = rows.sparkSession
    path = work_dir(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores tables like :func:`stored`, which are deleted when the block ends.

    The rows moved between tasks to make a table are deleted as soon as it is written.
    """
    folder, numbers = work_dir(spark, job), count()

    def store(rows: DataFrame) -> DataFrame:
        path, before = f"{folder}/{next(numbers)}", spark.conf.get(DELETE_MOVED_ROWS, "false")
        spark.conf.set(DELETE_MOVED_ROWS, "true")
        try:
            rows.write.parquet(path)
        finally:
            spark.conf.set(DELETE_MOVED_ROWS, before)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield store
    finally:
        delete_folder(spark, folder)
