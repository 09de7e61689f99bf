"""File-writing jobs (reruns, dry runs, landing), the daily run, and physical-plan properties."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from datasets import data_dir
from pyspark.sql import functions as F
from pricelake.plans import daily, prices, warehouse
from pricelake.sources import tables


def test_run_day_stops_after_failed_gate(spark):
    (r,) = daily.run_day(spark, data_dir("sf0.001")).collect()
    assert r["gate_passed"] is False and r["rows_in"] is None


def test_run_day_end_to_end_and_rerun(spark):
    root = data_dir("sf0.001")
    wh = tempfile.mkdtemp(prefix="run-day-")
    day = dict(day="2026-08-16", as_of="2026-08-16 23:59:59")
    (a,) = daily.run_day(spark, root, warehouse_dir=wh, min_rows=1, max_empty=100, **day).collect()
    assert a["gate_passed"] is True
    assert a["rows_in"] >= a["rows_out"] > 0
    assert a["daily_rows"] > 0 and a["failed_checks"] >= 0
    (b,) = daily.run_day(spark, root, warehouse_dir=wh, min_rows=1, max_empty=100, **day).collect()
    assert (b["rows_in"], b["rows_out"], b["daily_rows"], b["change_rows"], b["failed_checks"]) == (
        a["rows_in"],
        a["rows_out"],
        a["daily_rows"],
        a["change_rows"],
        a["failed_checks"],
    )
    assert b["versions_opened"] == a["versions_opened"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_no_nested_loops(spark):
    root = data_dir("sf0.001")
    for job in (prices.price_changes, warehouse.fact_price_daily, warehouse.fact_price_change, warehouse.scd2_replay):
        plan = plan_text(job(spark, root))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan, (job.__name__, bad)


def test_top1_is_reduced_before_the_shuffle(spark):
    plan = prices.price_readings(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns_and_pushes_day_filter(spark):
    raw = tables.listings(spark, data_dir("sf0.001")).where(F.col("dt") == "2026-08-15").select("id", "dt")
    text = plan_text(raw)
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-08-15)]" in text
    assert "ReadSchema: struct<id:bigint,dt:string>" in text
