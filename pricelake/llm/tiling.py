"""Find benchmark items in documents, also when their passages were reordered.

Greedy string tiling: a document and an item are compared by their words. Of all
passages the two share, the longest is marked as a tile first, then the longest
among what is still unmarked in both, down to a least length. An item counts as
leaked if tiles cover enough of its words, in whatever order they stand.

Shared passages are found by Karp-Rabin hashes of a few words in a row: the
items' hashes are looked up for every document in one scan, and only pairs that
share enough of them are tiled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, text_column
from pricelake.llm.spans import BASE, IS_PUNCTUATION, Pieces, mix, words

# Benchmark text that tasks hold at once; a larger benchmark is compared in several scans.
BLOCK_CHARS = 64_000_000
_SIEVE_BITS = 22

LEAKS = "doc_id long, item_id long, item_words long, matched_words long, tiles int, coverage double"


def runs_of_words(found: Pieces, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The rolling hash of every ``length`` words in a row, and each run's first word."""
    n = max(len(found) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * BASE + found.hash[i : i + n]
    start = np.flatnonzero(found.text[:n] == found.text[length - 1 : length - 1 + n])
    return mix(total[start]), start


def tile(item_at: np.ndarray, doc_at: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles as (item word, document word, length).

    ``item_at`` and ``doc_at`` are the places of all shared runs of ``least``
    words.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    p, t = item_at[order], doc_at[order]
    new = np.ones(len(p), bool)
    new[1:] = (p[1:] != p[:-1] + 1) | (t[1:] != t[:-1] + 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(p))) + least - 1
    queue = [(-n, a, b) for n, a, b in zip(length.tolist(), p[first].tolist(), t[first].tolist())]
    heapq.heapify(queue)
    in_item, in_doc, tiles = set(), set(), []
    while queue:
        n, a, b = heapq.heappop(queue)
        free = [a + i not in in_item and b + i not in in_doc for i in range(-n)]
        if all(free):
            tiles.append((a, b, -n))
            in_item.update(range(a, a - n))
            in_doc.update(range(b, b - n))
            continue
        # Part of it was marked before: the rest competes again by its own length.
        low = 0
        for i, is_free in enumerate([*free, False]):
            if not is_free:
                if i - low >= least:
                    heapq.heappush(queue, (low - i, a + low, b + low))
                low = i + 1
    return tiles


class Benchmark:
    """The items' runs of words, sorted by hash."""

    def __init__(self, ids: list[int], texts: pa.Array, least: int):
        found = words(texts, IS_PUNCTUATION)
        runs, start = runs_of_words(found, least)
        order = np.argsort(runs, kind="stable")
        self.least, self.ids, self.size = least, np.array(ids, np.int64), np.diff(found.first)
        self.run, start = runs[order], start[order]
        self.item = found.text[start]
        self.at = start - found.first[self.item]
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.run >> np.uint64(64 - _SIEVE_BITS)] = True

    def leaks(self, texts: pa.Array, min_coverage: float) -> list[tuple]:
        """(row, item id, item words, matched words, tiles, coverage) of each leak."""
        found = words(texts, IS_PUNCTUATION)
        runs, start = runs_of_words(found, self.least)
        maybe = np.flatnonzero(self.sieve[runs >> np.uint64(64 - _SIEVE_BITS)])
        low, high = (np.searchsorted(self.run, runs[maybe], side=s) for s in ("left", "right"))
        many = high - low
        place = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(start[maybe], many)
        pair = found.text[at] * len(self.ids) + self.item[place]
        order = np.argsort(pair, kind="stable")
        pair, place, at = pair[order], place[order], at[order]
        out = []
        borders = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, int)
        for a, b in zip(borders.tolist(), [*borders[1:].tolist(), len(pair)]):
            row, item = divmod(int(pair[a]), len(self.ids))
            size, here = int(self.size[item]), self.at[place[a:b]]
            # Tiles lie within the words that shared runs cover.
            if len(np.unique(here[:, None] + np.arange(self.least))) < min_coverage * size:
                continue
            tiles = tile(here, at[a:b], self.least)
            matched = sum(n for _, _, n in tiles)
            if matched >= min_coverage * size:
                out.append((row, int(self.ids[item]), size, matched, len(tiles), matched / size))
        return out


def read_benchmark(benchmark: DataFrame, least_words: int) -> Iterator[Benchmark]:
    """The benchmark in parts that a task can hold."""
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_CHARS) or 1
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        yield Benchmark(held["item_id"].to_pylist(), held["text"], least_words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, least_words: int = 5
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Takes ``doc_id``, ``text`` and ``item_id``, ``text``. Words are compared in
    lower case without punctuation. Rows with a null text or item id leak
    nothing; nor do items of fewer than ``least_words`` words, which turn up in
    any text. Repeated rows give repeated results.
    """
    out = None
    for known in read_benchmark(benchmark, least_words):

        def run(part: pa.RecordBatch, known: Benchmark = known) -> pa.RecordBatch | None:
            leaks = known.leaks(part["text"], min_coverage)
            if not leaks:
                return None
            columns = [pa.array(c) for c in zip(*leaks)]
            columns[0] = part["doc_id"].take(columns[0])
            columns[4] = columns[4].cast(pa.int32())
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in LEAKS.split(", ")])

        found = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"], run, LEAKS)
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, least_words: int = 5
) -> DataFrame:
    """``docs`` without the rows in which :func:`find_leaks` finds an item."""
    for known in read_benchmark(benchmark, least_words):

        def leaks(texts: pa.Array, known: Benchmark = known) -> np.ndarray:
            out = np.zeros(len(texts), bool)
            out[[row for row, *_ in known.leaks(texts, min_coverage)]] = True
            return out

        docs = docs.where(~text_column(leaks, "boolean")("text"))
    return docs
