"""Streams from any kind of path, line scanning, filters that reach the scan, and checks on broken tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pricelake.operators import quality as q
from pricelake.operators.history import history_violations
from pricelake.plans import base, checks, streams
from pricelake.schemas import HISTORY


def test_streams_read_files_and_folders_by_path_and_uri(spark, small, tmp_path):
    folder = tmp_path / "folder"
    spark.read.parquet(f"{small}/landed_lines.parquet").repartition(3).write.parquet(str(folder / "landed_lines.parquet"))
    found = [
        sorted(map(tuple, streams.stream_price_changes(spark, root, str(tmp_path / f"out{i}")).collect()))
        for i, root in enumerate([small, f"file://{small}", str(folder), f"file://{folder}"])
    ]
    assert found[0] and all(rows == found[0] for rows in found)


def test_day_filters_reach_the_scan(spark, small):
    readings = base.readings(spark, small, since="2026-08-09", before="2026-08-10")
    plan = readings._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(dt,2026-08-09)" in plan and "LessThan(dt,2026-08-10)" in plan
    assert {str(r["dt"]) for r in readings.select("dt").distinct().collect()} == {"2026-08-09"}


def test_empty_versions_overlap_nothing(spark):
    def day(d):
        return dt.datetime(2026, 9, d)

    rows = [(1, "a", day(1), day(9)), (1, "b", day(5), day(5)), (2, "c", day(1), day(6)), (2, "d", day(5), day(9))]
    names = [f.name for f in HISTORY.fields]
    full = [
        tuple({"product_id": p, "scd_id": s, "valid_from_ts": a, "valid_to_ts": b}.get(n) for n in names)
        for p, s, a, b in rows
    ]
    found = history_violations(spark.createDataFrame(full, HISTORY))
    assert sorted((r["rule"], r["scd_id"]) for r in found.collect()) == [("bad_interval", "b"), ("overlap", "d")]


def test_each_kind_of_check_finds_its_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b"), (None, "c"), (4, "c")], "id long, kind string")
    known = spark.createDataFrame([(1,), (3,), (None,)], "known long")
    cases = {
        ("not_null", "kind", None): (1, 1),
        ("unique", "kind", None): (2, 4),
        ("accepted_values", "kind", ("a",)): (2, 3),
        ("relationships", "id", known): (2, 2),
    }
    for (kind, column, against), (failures, stored) in cases.items():
        failing, counted = q.failures_of(kind, rows, column, against)
        assert (counted.first()["failures"], failing.count()) == (failures, stored), kind


def test_errors_stop_the_build_and_warnings_do_not(spark, small, tmp_path, monkeypatch):
    failures = str(tmp_path / "failures")
    report = checks.graded_source_checks(spark, small, failures_dir=failures).collect()
    assert len(report) == 9
    for r in report:
        assert r["should_warn"] == (r["failures"] > 0) and r["should_error"] == (r["failures"] > 10)
        stored = f"{failures}/{r['relation']}.{r['column_name']}.{r['check_name']}"
        assert os.path.exists(stored) == (r["failures"] > 0)
    monkeypatch.setattr(checks, "build_warehouse", lambda *a: {"built": "yes"})
    with pytest.raises(checks.SourceChecksFailed):
        checks.checked_build(spark, small, str(tmp_path))
    assert checks.checked_build(spark, small, str(tmp_path), error_over=10**9) == {"built": "yes"}


def test_suite_reports_and_stores_failing_rows(spark, small, tmp_path):
    paths = {}
    for name, not_null, unique in checks.SUITE:
        columns = sorted({*not_null, *unique})
        table = spark.range(3).select(*(F.when(F.col("id") != 2, F.lit(7)).alias(c) for c in columns))
        paths[name] = str(tmp_path / name)
        table.write.parquet(paths[name])
    report = checks.run_suite(spark, paths, str(tmp_path / "failures")).collect()
    # One NULL per column, and the value 7 twice.
    assert len(report) == 32 and all(r["failures"] == 1 and not r["passed"] for r in report)
    assert spark.read.parquet(str(tmp_path / "failures" / "dim_brand.brand_id.not_null")).count() == 1
    assert spark.read.parquet(str(tmp_path / "failures" / "dim_brand.brand_id.unique")).count() == 2
