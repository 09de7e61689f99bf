"""Successive landed days, run at once or with a stop between them."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pricelake.plans import daily
from pricelake.streaming.landed import LANDED_LINES

# Day of September, and each product's price and seller on it. The third day lands too few lines.
DAYS = {1: {11: (50, 1), 12: (60, 1)}, 2: {11: (45, 1), 12: (60, 2), 13: (9, 1)}, 3: {11: (1, 9)}, 4: {11: (45, 3), 13: (8, 1)}}


def lines():
    for day, products in DAYS.items():
        label, at = f"2026-09-{day:02d}", dt.datetime(2026, 9, day, 6)
        items = [
            {"id": i, "name": f"pan {i}", "price": price, "seller_id": seller, "_category_id": 3, "_page": 1,
             "_crawled_at": f"{label}T05:00:00+00:00"}
            for i, (price, seller) in products.items()
        ]
        for n, line in enumerate([*map(json.dumps, items), *["{"] * (day == 2)]):
            yield label, "12", "pans", "part", n, line, at


def test_days_build_on_each_other(spark, tmp_path):
    all_days, first_days = str(tmp_path / "all"), str(tmp_path / "first")
    landed = spark.createDataFrame(list(lines()), LANDED_LINES)
    for root, rows in ((all_days, landed), (first_days, landed.where(F.col("dt") < "2026-09-03"))):
        rows.write.parquet(f"{root}/noon_landings.parquet")
        spark.createDataFrame([(3, "pans")], "category_id long, slug string").write.parquet(f"{root}/categories.parquet")
        spark.createDataFrame([], "snapshot_id long, as_of timestamp_ntz").write.parquet(f"{root}/snapshot_runs.parquet")

    def run(root, state):
        report = daily.run_landed_days(spark, root, str(tmp_path / state), min_rows=2)
        return [tuple(r) for r in report.orderBy("dt").collect()]

    expected = [
        ("2026-09-01", 2, 0, True, 0, 2, 2, 0, 0),
        ("2026-09-02", 4, 0, True, 1, 3, 2, 1, 1),
        ("2026-09-03", 1, 0, False, None, None, None, None, None),
        ("2026-09-04", 2, 0, True, 0, 2, 1, 1, 1),
    ]
    assert run(first_days, "stopped") == expected[:2]
    assert run(all_days, "stopped") == expected
    history = spark.read.parquet(str(tmp_path / "stopped" / "product_history"))
    assert history.count() == 5 and history.where(F.col("valid_to_ts").isNull()).count() == 3


def test_late_lines_run_their_day_and_later_ones_again(spark, tmp_path):
    landed = spark.createDataFrame(list(lines()), LANDED_LINES)
    # On the second day the line of product 12, which changes hands then, lands late.
    late = (F.col("dt") == "2026-09-02") & F.col("line").contains('"id": 12')
    roots = [str(tmp_path / name) for name in ("part", "all")]
    for root, rows in zip(roots, (landed.where(~late), landed)):
        rows.write.parquet(f"{root}/noon_landings.parquet")
        spark.createDataFrame([(3, "pans")], "category_id long, slug string").write.parquet(f"{root}/categories.parquet")
        spark.createDataFrame([], "snapshot_id long, as_of timestamp_ntz").write.parquet(f"{root}/snapshot_runs.parquet")

    def run(root, state):
        report = daily.run_landed_days(spark, root, str(tmp_path / state), min_rows=2)
        stored = [spark.read.parquet(str(tmp_path / state / name)) for name in ("product_history", "marts/fact_price_change")]
        return [sorted(map(str, rows.collect())) for rows in (report, *stored)]

    first = run(roots[0], "late")
    again, fresh = run(roots[1], "late"), run(roots[1], "fresh")
    assert again == fresh and again[0] != first[0] and again[1] != first[1]
