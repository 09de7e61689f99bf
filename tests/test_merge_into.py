"""Merging a batch into a stored table by buckets."""

from __future__ import annotations

import os

import pytest

from pricelake.operators.incremental import DuplicateKeys
from pricelake.plans.incremental import merge_into, write_buckets

KEY, BUCKETS = ["id"], 8


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_one_key_leaves_all_other_files(spark, tmp_path):
    path = str(tmp_path / "products")
    rows = [(i, f"pan {i}", i) for i in range(100)]
    schema = "id long, name string, seller long"
    write_buckets(spark.createDataFrame(rows, schema), path, KEY, BUCKETS)
    before = files(path)
    merge_into(spark, path, spark.createDataFrame([(7, None, 70)], schema), KEY, BUCKETS, update_columns=["name"])
    assert len(before - files(path)) == 1 and len(files(path)) == len(before) == BUCKETS
    merge_into(spark, path, spark.createDataFrame([(500, "pot", 5)], schema), KEY, BUCKETS)
    found = spark.read.parquet(path).select("id", "name", "seller").collect()
    rows[7] = (7, None, 7)
    assert sorted(map(tuple, found)) == [*rows, (500, "pot", 5)]


def test_repeated_keys_change_nothing(spark, tmp_path):
    path = str(tmp_path / "products")
    write_buckets(spark.createDataFrame([(1, "a")], "id long, name string"), path, KEY, BUCKETS)
    before = files(path)
    with pytest.raises(DuplicateKeys):
        merge_into(spark, path, spark.createDataFrame([(1, "b"), (1, "c")], "id long, name string"), KEY, BUCKETS)
    assert files(path) == before
