"""Publishing several tables at once: each build has a folder of its own, and one marker says which counts.

A version is published by creating a single empty file, so readers see either
all tables of the old version or all of the new one, and never none. Older
versions stay for readers that still use them; whoever owns the folder decides
when to delete them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.files import _fs, path_exists


def new_version(target: str) -> str:
    """A new folder under ``target`` to build the tables of one version in."""
    return f"{target.rstrip('/')}/versions/{uuid.uuid4().hex}"


def _markers(spark: SparkSession, target: str) -> list[str]:
    folder = f"{target.rstrip('/')}/published"
    if not path_exists(spark, folder):
        return []
    fs, path = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def publish_version(spark: SparkSession, target: str, version: str) -> None:
    """Make a finished version folder the one that readers see."""
    before = _markers(spark, target)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    fs, path = _fs(spark, f"{target.rstrip('/')}/published/{number:012d}-{version.rstrip('/').rsplit('/', 1)[-1]}")
    fs.create(path, False).close()


def published_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the published version, or None before the first one."""
    markers = _markers(spark, target)
    return f"{target.rstrip('/')}/versions/{markers[-1].split('-')[1]}" if markers else None


def read_published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table as of the published version."""
    version = published_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {target}")
    return spark.read.parquet(f"{version}/{table}")
