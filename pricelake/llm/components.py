"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every linked node that is not a root.

    ``links`` has two long columns, ``a`` and ``b``. Every round ties each
    node's larger neighbours to its smallest one, then its smaller neighbours
    and itself to the smallest, until all components are stars; the number of
    rounds grows with the logarithm of a component's size.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges, before = stored(edges.distinct(), "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.join(smallest(both), "a")
        large = hubs.where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        )
        # Each link now leads from a larger to a smaller node.
        large = large.distinct()
        small = large.join(smallest(large), "a")
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(small.where(F.col("a") != F.col("b")).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
