"""Nearest neighbours by inner product through a tree of k-means clusters.

The tree is grown on a bounded sample; every vector is then filed under one
leaf. A query opens the most promising node first, taken from a priority queue
of nodes seen so far, and so meets the leaves in the order in which they are
likely to hold neighbours. How many leaves it searches is calibrated: for some
queries the true neighbours are found by comparing with every vector, and the
number grows until the leaves searched hold the wanted share of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.frames import stored

# Vectors and queries of a leaf that one task compares at once.
BLOCK = 2048


@dataclass
class Node:
    children: list[Node] = field(default_factory=list)
    centers: np.ndarray | None = None
    leaf: int = -1


def k_means(vectors: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres and each vector's cluster; empty clusters are left out."""
    centers = vectors[random.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        own = nearest_center(vectors, centers)
        used, own = np.unique(own, return_inverse=True)
        order = np.argsort(own, kind="stable")
        sums = np.add.reduceat(vectors[order], np.searchsorted(own[order], np.arange(len(used))))
        centers = sums / np.bincount(own)[:, None]
    own = nearest_center(vectors, centers)
    used, own = np.unique(own, return_inverse=True)
    return centers[used], own


def nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (vectors @ centers.T - (centers**2).sum(1) / 2).argmax(1)


class ClusterTree:
    """A tree of cluster centres; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_size: int, branches: int = 8, seed: int = 0):
        self.leaves = 0
        self.root = self._grow(sample, leaf_size, branches, np.random.default_rng(seed))

    def _grow(self, vectors: np.ndarray, leaf_size: int, branches: int, random: np.random.Generator) -> Node:
        if len(vectors) > leaf_size:
            centers, own = k_means(vectors, branches, random)
            if len(centers) > 1:
                parts = [vectors[own == i] for i in range(len(centers))]
                return Node([self._grow(p, leaf_size, branches, random) for p in parts], centers)
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.zeros(len(vectors), np.int32)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node.centers is None:
                out[rows] = node.leaf
            else:
                own = nearest_center(vectors[rows], node.centers)
                todo += [(child, rows[own == i]) for i, child in enumerate(node.children)]
        return out

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves, most promising node first."""
        found, ties = [], 1
        queue = [(0.0, 0, self.root)]
        while queue and len(found) < leaves:
            _, _, node = heapq.heappop(queue)
            if node.centers is None:
                found.append(node.leaf)
                continue
            for child, score in zip(node.children, node.centers @ query):
                heapq.heappush(queue, (-float(score), ties, child))
                ties += 1
        return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` best per query: highest score, then smallest vector id."""
    order = np.lexsort((vec, -score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < k]


def _top(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest of some vectors for each of some queries, without the query itself."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == vec_ids] = -np.inf
    n = min(k, len(vec_ids))
    least = np.partition(rough, len(vec_ids) - n, axis=1)[:, len(vec_ids) - n, None]
    # A matrix product rounds by its shape. All that may tie with the n-th best is scored
    # again pair by pair, so that equal vectors score alike in every task.
    slack = 1e-12 * np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    q, v = np.nonzero((rough >= least - slack) & (rough > -np.inf))
    score = (queries[q] * vectors[v]).sum(1)
    keep = _best(q, vec_ids[v], score, k)
    q, v, score = q[keep], v[keep], score[keep]
    return pa.table({"query_id": query_ids[q], "vec_id": vec_ids[v], "score": score})


FOUND = "query_id long, vec_id long, score double"
NONE_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are vectors that are null, zero or hold a null or non-finite
    number, and vectors of another length than most. Of rows with the same id
    the smallest vector counts.
    """
    vector = F.col(embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = rows.select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    fit = fit.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return fit


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    k: int = 20,
    min_recall: float = 0.95,
    max_sample: int = 50_000,
    calibration_queries: int = 256,
    leaf_size: int = 1024,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` chooses queries by
    ``vec_id``. The tree is grown on at most about ``max_sample`` vectors, with
    leaves for about ``leaf_size`` of all vectors each: small enough to skip most
    vectors, and large enough that a query is sent to few places.
    Of vectors that are equal in every number only the ``k + 1`` smallest ids are
    filed: no others can be among ``k`` nearest that prefer smaller ids.
    """
    spark = rows.sparkSession
    fit = stored(usable_vectors(rows), "neighbours")
    lengths = fit.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fit = fit.where(F.size("vector") == lengths["n"])
    total = lengths["count"]
    draw = F.pmod(F.xxhash64("vec_id", F.lit("tree")), F.lit(1 << 30)) / float(1 << 30)
    sample = _matrix(fit.where(draw < max_sample / total).select("vector").toArrow()["vector"])
    tree = ClusterTree(sample, max(leaf_size * len(sample) // total, 16))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.file(_matrix(batch["vector"])), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], leaf], names=["vec_id", "vector", "leaf"])

    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = fit.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    filed = stored(distinct.mapInArrow(file, "vec_id long, vector array<double>, leaf int"), "neighbours")
    queries = fit.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    leaves = calibrate(filed, queries, tree, k, min_recall, calibration_queries)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = [tree.visit(q, leaves) for q in _matrix(batch["vector"])]
            yield pa.RecordBatch.from_arrays(
                [batch["query_id"], batch["vector"], pa.array(visits, pa.list_(pa.int32()))],
                names=["query_id", "vector", "leaves"],
            )

    routed = queries.mapInArrow(route, "query_id long, vector array<double>, leaves array<int>")
    routed = stored(routed.select("query_id", "vector", F.explode("leaves").alias("leaf")), "neighbours")

    # A leaf with many vectors or many queries is compared block by block.
    held_blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("held_blocks"))
    asked_blocks = routed.groupBy("leaf").agg(F.ceil(F.count("*") / (8 * BLOCK)).cast("int").alias("asked_blocks"))
    blocks = stored(held_blocks.join(asked_blocks, "leaf"), "neighbours")
    keys = ["leaf", "held_block", "asked_block"]

    def in_blocks(side: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        """Each row once per block of the other side, within one block of its own."""
        return side.join(blocks, "leaf").select(
            row_id,
            "vector",
            "leaf",
            F.pmod(F.xxhash64(row_id), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
        )

    asking_side = in_blocks(routed, "query_id", "asked", "held").groupBy(*keys)
    held_side = in_blocks(filed, "vec_id", "held", "asked").groupBy(*keys)

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not asking.num_rows or not held.num_rows:
            return NONE_FOUND
        vec_ids, matrix = held["vec_id"].to_numpy(), _matrix(held["vector"])
        ids, asked_for = asking["query_id"].to_numpy(), _matrix(asking["vector"])
        return pa.concat_tables(
            _top(ids[i : i + BLOCK], asked_for[i : i + BLOCK], vec_ids, matrix, k) for i in range(0, len(ids), BLOCK)
        )

    found = asking_side.cogroup(held_side).applyInArrow(compare, FOUND)
    return _nearest(found, k).select("query_id", "rank", "vec_id", "score")


def calibrate(
    filed: DataFrame, queries: DataFrame, tree: ClusterTree, k: int, min_recall: float, how_many: int
) -> int:
    """The number of leaves that hold ``min_recall`` of the true neighbours of some queries."""
    chosen = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(how_many).toArrow()
    if not chosen.num_rows:
        return 1
    ids, matrix = chosen["query_id"].to_numpy(), _matrix(chosen["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"])
            for i in range(0, len(held), BLOCK):
                top = _top(ids, matrix, held[i : i + BLOCK], vectors[i : i + BLOCK], k)
                yield from top.to_batches()

    true = _nearest(filed.select("vec_id", "vector").mapInArrow(compare, FOUND), k)
    held = true.join(filed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    position = []
    order = {q: {leaf: i for i, leaf in enumerate(tree.visit(v, tree.leaves))} for q, v in zip(ids.tolist(), matrix)}
    for query, leaf in held.itertuples(index=False):
        position.append(order[query][leaf])
    return int(np.quantile(position, min_recall, method="higher")) + 1 if position else 1
