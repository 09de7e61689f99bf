"""File sinks: partition-replacing writes and build-beside-then-swap publishing."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def partition_folders(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """The folder of each value of a stored table's first partition column."""
    fs, p = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return {name.split("=", 1)[1]: f"{path}/{name}" for name in names if name.startswith(f"{column}=")}


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run, if it exists."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to a new table in the shared work folder and read them back."""
    path = work_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Rows are first clustered by the partition columns, so that small partitions
    become one file each and large ones are split over several tasks.
    """
    writer = (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[dict[str, str]]) -> None:
    """Leave each given partition of a stored table without rows.

    Overwriting a table's partitions replaces only those that the new rows fall
    into, so one that lost all its rows needs a file without rows of its own.
    """
    names = {name for partition in partitions for name in partition}
    nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name not in names]))
    for partition in partitions:
        folder = "/".join(f"{name}={escaped_partition_value(spark, value)}" for name, value in partition.items())
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def escaped_partition_value(spark: SparkSession, value: str) -> str:
    """A partition value as it stands in folder names."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)


def swap_publish(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet", partition_by=()) -> str:
    """Publish ``df`` at ``target`` by building it beside the old table, then swapping.

    A failed build leaves the old table untouched. The two renames are not
    atomic together: one writer per table is assumed, and the backup is kept
    until the new table is in place.
    """
    staging = f"{target}.__building-{uuid.uuid4().hex}"
    # Clustered rows make few files for each partition, whatever the number of tasks.
    clustered = df.hint("rebalance", *partition_by) if partition_by else df
    writer = clustered.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, t = _fs(spark, target)
    _, s = _fs(spark, staging)
    backup = None
    if fs.exists(t):
        _, backup = _fs(spark, f"{target}.__previous-{uuid.uuid4().hex}")
        if not fs.rename(t, backup):
            raise RuntimeError(f"could not move {target} aside")
    if not fs.rename(s, t):
        if backup is not None:
            fs.rename(backup, t)
        raise RuntimeError(f"could not publish {staging} as {target}")
    if backup is not None:
        # The backup was made by this call; it is removed once the swap is done.
        fs.delete(backup, True)
    return target


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query by name without storing rows (a session view)."""
    df.createOrReplaceTempView(name)
    return df
