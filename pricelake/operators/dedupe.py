"""One row per key by a total order.

``row_number() == 1`` over a window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so repeated rows of a hot key are
reduced on the map side and only one candidate per key and map task moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; ``order`` should be total."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last (the engine's tie-break order)."""
    return [F.col(c).asc_nulls_last() for c in columns]
