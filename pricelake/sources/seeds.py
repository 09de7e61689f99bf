"""Small CSV reference tables ("seeds") loaded into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.files import swap_publish


def read_seed(spark: SparkSession, csv_path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV with a header, inferring types, then apply per-column type overrides.

    Inference needs one extra pass over the file, which is fine for small
    reference tables; override columns are cast strictly.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(csv_path)
    for c, t in (column_types or {}).items():
        df = df.withColumn(c, F.col(c).cast(t))
    return df


def load_seed_csv(spark: SparkSession, csv_path: str, target: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Replace a table's rows with a CSV file's rows, published by swap."""
    swap_publish(spark, read_seed(spark, csv_path, column_types), target)
    return spark.read.parquet(target)
