"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from datasets import data_dir

from pricelake.__main__ import main


def test_cli_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "drops")
    assert main(["analyses.top_price_drops", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_passes_parameters(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "day")
    assert main(["cleaning.clean_day", data_dir("sf0.001"), "--set", "day=2026-08-20", "--out", out]) == 0
    assert {r["dt"] for r in spark.read.parquet(out).select("dt").distinct().collect()} == {"2026-08-20"}
