"""Options of the history, merge, checks, freshness and labelling operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake.operators import incremental as inc
from pricelake.operators import quality as q
from pricelake.operators.history import apply_snapshot, initial_history


def test_initial_history_equals_apply_on_empty(spark):
    src = spark.createDataFrame([(1, "a", 10), (2, None, None)], "product_id bigint, name string, seller_id bigint")
    first = initial_history(src, "2026-08-01 23:59:59")
    assert first.where("valid_to_ts IS NULL").count() == 2
    again = apply_snapshot(first, src, "2026-08-02 23:59:59", tracked=("name", "seller_id"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))


def test_merge_options(spark):
    t = spark.createDataFrame([(1, "a", 1), (None, "n", 2)], "k bigint, v string, w int")
    b = spark.createDataFrame([(1, None, 9), (None, "m", 8), (3, "c", 7)], "k bigint, v string, w int")
    plain = {(r["k"], r["v"], r["w"]) for r in inc.merge(t, b, ["k"], update_columns=["v"]).collect()}
    assert plain == {(1, None, 1), (None, "n", 2), (None, "m", 8), (3, "c", 7)}
    safe = {(r["k"], r["v"], r["w"]) for r in inc.merge(t, b, ["k"], update_columns=["v"], null_safe=True).collect()}
    assert safe == {(1, None, 1), (None, "m", 2), (3, "c", 7)}
    assert inc.merge(t, b, []).count() == 5
    with pytest.raises(ValueError):
        inc.merge(t, b, ["k"], update_columns=["v"], exclude_columns=["w"])
    dup = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], "k bigint, v string, w int")
    with pytest.raises(inc.DuplicateKeys):
        inc.merge(t, dup, ["k"])


def test_schema_change_modes(spark):
    t = spark.createDataFrame([(1, "a")], "k bigint, v string")
    b = spark.createDataFrame([(2, 5)], "k int, x int")
    _, ignored = inc.align_schema(t, b, "ignore")
    assert ignored.columns == ["k", "v"] and dict(ignored.dtypes)["k"] == "bigint"
    tt, added = inc.align_schema(t, b, "append_new_columns")
    assert tt.columns == added.columns == ["k", "v", "x"]
    ts, synced = inc.align_schema(t, b, "sync_all_columns")
    assert ts.columns == synced.columns == ["k", "x"]
    with pytest.raises(ValueError):
        inc.align_schema(t, b, "fail")


def test_delete_insert_predicate_and_null_keys(spark):
    t = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "k bigint, d int")
    b = spark.createDataFrame([(1, 9), (None, 9)], "k bigint, d int")
    out = {(r["k"], r["d"]) for r in inc.delete_insert(t, b, ["k"], F.col("d") > 1).collect()}
    assert out == {(1, 1), (None, 3), (1, 9), (None, 9)}


def test_check_grading_and_filter(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y"), (1, "z")], "a bigint, b string")
    rep = q.not_null_check("r", q.filtered(df, "b != 'y'"), ["a"])
    graded = q.grade_checks(rep, warn_over=0, error_over=5).first()
    assert (graded["failures"], graded["warn"], graded["error"]) == (1, True, False)
    assert q.failing_rows(df, "not_null", "a").count() == 2
