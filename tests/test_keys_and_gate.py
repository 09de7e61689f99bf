"""Surrogate-key vectors, local labels and the raw gate's thresholds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake.functions.keys import surrogate_key, version_id, ts_text

VECTORS = [(1, 4266524885998034046), (7, 8136627526607169926), (1846, 839340268695888409), (279225805, 6230253630266817949)]


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([(v,) for v, _ in VECTORS] + [(None,)], "v bigint")
    got = {r["v"]: r["k"] for r in df.select("v", surrogate_key(F.col("v")).alias("k")).collect()}
    assert got == {**dict(VECTORS), None: None}


def test_version_id_text(spark):
    import hashlib

    df = spark.createDataFrame([(5, dt.datetime(2026, 8, 1, 23, 59, 59))], "p bigint, t timestamp_ntz")
    (r,) = df.select(version_id(F.col("p"), ts_text(F.col("t"))).alias("v")).collect()
    assert r["v"] == hashlib.md5(b"5|2026-08-01 23:59:59").hexdigest()
