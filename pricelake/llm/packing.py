"""Pack documents into token sequences of a fixed length with little room left over.

Documents become token ids, closed by an end id; only those longer than a
sequence are cut. Pieces above a third of a sequence are large: at most two
share a sequence, and the longest is matched with the longest that still fits.
Smaller pieces then go where the least room is left (best fit), and open new
sequences only when no gap takes them.

How pieces match depends on their lengths alone, so the matching runs on the
number of pieces per length, at most ``capacity`` numbers however large the
corpus. Its result says where the k-th piece of a length goes. Tasks number
their own pieces per length while tokenizing; a running sum over tasks turns
that into k.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.frames import slices, stored
from pricelake.llm.spans import IS_WHITE, pieces, text_bytes

# Words whose ids a worker remembers, at roughly 50 bytes each.
REMEMBERED = 2_000_000

_LETTERS = re.compile(r"([a-z]+)([!-&(-/:;=?-@\[-`{}~]*)", re.IGNORECASE | re.ASCII)


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Holds for tokenizers that split at white space before anything else and
    drop it: the ids of a text are then those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hash, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; runs of ASCII letters, alone or before marks, need no normalizing."""
        out: list = [None] * len(words)
        rest = []
        for i, word in enumerate(words):
            if m := _LETTERS.fullmatch(word):
                out[i] = [t.id for part in m.groups() if part for t in self.full.model.tokenize(part.lower())]
            else:
                rest.append(i)
        for i, found in zip(rest, self.full.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def _learn(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = data.tobytes()
        ids = self._encode([raw[s:e].decode("utf-8", "replace") for s, e in zip(start.tolist(), end.tolist())])
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((x for w in ids for x in w), np.uint32, int(size.sum()))])
        order = np.argsort(np.concatenate([self.hash, hashes]), kind="stable")
        self.hash = np.concatenate([self.hash, hashes])[order]
        self.at, self.size = np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text closed by ``end_id``, and the texts' borders."""
        data, borders = text_bytes(texts)
        found = pieces(data, borders, IS_WHITE)
        distinct, first, place = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.hash) > REMEMBERED:
            self._forget()
        new = np.isin(distinct, self.hash, assume_unique=True, invert=True)
        if new.any():
            self._learn(data, distinct[new], found.start[first[new]], found.end[first[new]])
        entry = np.searchsorted(self.hash, distinct)[place]
        size = self.size[entry]
        before = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.repeat(self.at[entry] - before[:-1], size) + np.arange(before[-1])]
        per_text = np.diff(before[found.first])
        ends = np.cumsum(per_text + 1)
        ids = np.full(int(before[-1]) + len(per_text), end_id, np.uint32)
        ids[np.arange(before[-1]) + np.repeat(np.arange(len(per_text)), per_text)] = flat
        return ids, np.concatenate([[0], ends])


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, task int, rank_in_task long"
)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = True
) -> DataFrame:
    """Each document's token ids in pieces of at most ``capacity``, numbered per length within the task.

    ``ids`` is null unless ``keep_ids``; ``ids_crc32`` covers the piece's ids
    as little-endian 32-bit numbers. A null text counts as empty: its only
    token is the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, borders = tokenizer(tokenizer_path)(part["text"], end_id)
                total = np.diff(borders)
                count = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(capacity, total[doc] - start)
                low = borders[doc] + start
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(low.tolist(), length.tolist())]
                if keep_ids:
                    kept = pa.ListArray.from_arrays(pa.array(np.append(low, len(ids)), pa.int32()), ids.astype(np.int32))
                else:
                    kept = pa.nulls(len(doc), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(crc, pa.int64()),
                        kept,
                        pa.array(np.full(len(doc), task), pa.int32()),
                        pa.array(rank),
                    ],
                    names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


@dataclass
class Places:
    """Where pieces go. Row i: from the ``rank``-th piece of ``length`` on, each of the
    sequences ``sequence``, ``sequence + 1``, ... takes ``each`` pieces, the first at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its length and its number among pieces of that length."""
        first = np.searchsorted(self.length, length)
        last = np.searchsorted(self.length, length, side="right")
        while (open_ := last - first > 1).any():
            middle = (first + last) // 2
            after = open_ & (self.rank[np.minimum(middle, len(self.rank) - 1)] <= rank)
            first, last = np.where(after, middle, first), np.where(open_ & ~after, middle, last)
        k = rank - self.rank[first]
        return self.sequence[first] + k // self.each[first], self.offset[first] + k % self.each[first] * length


def match_lengths(counts: dict[int, int], capacity: int) -> Places:
    """Match large pieces in pairs, then fit small ones into the tightest gaps.

    ``counts`` holds the number of pieces per length. Runs of sequences with
    the same filling are handled together, so the work depends on the number
    of distinct lengths.
    """
    left = {n: c for n, c in counts.items() if c}
    taken = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    sequences = 0

    def place(length: int, sequence: int, count: int, each: int, offset: int) -> None:
        rows.append((length, taken[length], sequence, each, offset))
        taken[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((sequence, count))

    def fill(length: int, gap: int, sequence: int, count: int) -> None:
        """Put pieces of one length into ``count`` equal sequences, as many as fit in each."""
        each = gap // length
        full = min(count, left[length] // each)
        offset = capacity - gap
        if full:
            place(length, sequence, full * each, each, offset)
            leave(gap - each * length, sequence, full)
        if full < count and (rest := left[length]):
            place(length, sequence + full, rest, rest, offset)
            leave(gap - rest * length, sequence + full, 1)
            full += 1
        leave(gap, sequence + full, count - full)

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and (not left[large[at]] or (large[at] == length and left[length] < 2)):
            at -= 1
        if at < 0:
            count = left[length]
            place(length, sequences, count, 1, 0)
            leave(capacity - length, sequences, count)
        elif large[at] == length:
            count = left[length] // 2
            place(length, sequences, 2 * count, 2, 0)
            leave(capacity - 2 * length, sequences, count)
        else:
            partner = large[at]
            count = min(left[length], left[partner])
            place(length, sequences, count, 1, 0)
            place(partner, sequences, count, 1, length)
            leave(capacity - length - partner, sequences, count)
        sequences += count

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length] and (at := bisect_left(open_gaps, length)) < len(open_gaps):
            gap = open_gaps[at]
            sequence, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            fill(length, gap, sequence, count)
        if left[length]:
            count = -(-left[length] // (capacity // length))
            fill(length, capacity, sequences, count)
            sequences += count
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return Places(*columns, sequences=sequences)


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = True
) -> DataFrame:
    """Place every piece of every document in a sequence.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns the
    piece's ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and ``ids``. Repeated documents are packed as
    often as they occur; an empty table gives no rows.
    """
    cut = stored(token_pieces(docs, tokenizer_path, capacity, end_id, keep_ids), "packing")
    per_task = cut.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(per_task.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "packing")
    # At most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = match_lengths(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    at = place("length", F.col("rank_in_task") + F.col("earlier"))
    return (
        cut.join(before.select("task", "length", "earlier"), ["task", "length"])
        .withColumn("at", at)
        .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", "ids")
    )
