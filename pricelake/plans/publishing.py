"""Publishing rebuilt tables safely."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.dimensions import latest_name_dimension
from pricelake.plans import base
from pricelake.sources.files import swap_publish as publish
from pricelake.session import work_dir


def swap_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the category dimension and publish it by building beside the old table and swapping.

    A rebuild that fails part-way leaves the published table as it was.
    """
    target = target or os.path.join(work_dir(spark, "swap_publish"), "dim_category")
    dim = latest_name_dimension(base.typed(spark, root), "category_id", "category_name", "category_key")
    publish(spark, dim, target)
    return spark.read.parquet(target)
