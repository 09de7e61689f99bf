"""Sketch-based queries stay within their stated error bounds."""

from __future__ import annotations

import pytest
from datasets import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.functions.calendar import week_start
from pricelake.plans import analyses, base
from pricelake.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_products_exact_when_small_and_close_when_large(spark, scale):
    root = data_dir(scale)
    est = analyses.approx_distinct_products(spark, root)
    exact = tables.listings(spark, root).where("id IS NOT NULL").groupBy("category", "dt").agg(
        F.count_distinct("id").alias("exact")
    )
    j = est.join(exact, ["category", "dt"], "full_outer")
    assert j.where("products IS NULL OR exact IS NULL").count() == 0
    assert j.where("(exact < 100 AND products != exact) OR abs(products - exact) > 0.05 * exact").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_fall_within_rank_tolerance(spark, scale):
    root = data_dir(scale)
    q = analyses.approx_price_quantiles(spark, root)
    r = base.readings(spark, root, extra=("category_id",)).where("price IS NOT NULL AND price != 0")
    r = r.withColumn("week_start", week_start(F.col("dt")))
    g = Window.partitionBy("category_id", "week_start")
    ranks = (
        r.withColumn("rk", F.row_number().over(g.orderBy("price")))
        .withColumn("n", F.count(F.lit(1)).over(g))
        .groupBy("category_id", "week_start", "price", "n")
        .agg(F.min("rk").alias("lo"), F.max("rk").alias("hi"))
    )
    tol = F.greatest(F.lit(1.0), F.col("n") * 0.01)
    for col, share in (("p50", 0.5), ("p90", 0.9)):
        target = F.ceil(F.col("n") * share)
        t = q.join(ranks.withColumnRenamed("price", col), ["category_id", "week_start", col], "left")
        bad = t.where(F.col("lo").isNull() | ~((F.col("lo") - tol <= target) & (target <= F.col("hi") + tol)))
        assert bad.count() == 0
        assert t.where(F.col("n") != F.col("readings")).count() == 0
