"""Calendar tables built as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.calendar import add_periods, periods_crossed


class EmptySpine(ValueError):
    """A spine must hold at least one period."""


def date_spine(spark: SparkSession, part: str, start: str, end: str) -> DataFrame:
    """One row per period from ``start``, as many as the boundaries crossed up to ``end``.

    The end's own period is excluded; fewer than one period is an error. The
    count is one summary value; the rows are generated by ``spark.range``, so
    a long spine is produced in parallel.
    """
    s, e = F.lit(start), F.lit(end)
    if part.lower() in ("year", "quarter", "month", "week", "day"):
        s, e = F.to_date(s), F.to_date(e)
    else:
        s, e = F.to_timestamp(s), F.to_timestamp(e)
    n = spark.range(1).select(periods_crossed(s, e, part).alias("n")).first()["n"]
    if n is None or n < 1:
        raise EmptySpine(f"no {part} between {start} and {end}")
    return spark.range(n).select(add_periods(s, F.col("id"), part).alias(f"date_{part.lower()}"))
