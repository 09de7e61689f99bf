"""Remove every byte of a long passage that the corpus holds more than once.

A passage is ``length`` bytes that also start somewhere else, in another text or
in the same one. Sorting all suffixes of a corpus would show them, but most
suffixes match nothing. So each passage names an anchor, the place of the least
hash of a few bytes within it; equal passages have equal anchors, and about one
place in a hundred is one. Passages in a row with the same anchor form a region.

* An anchor whose bytes occur once has no repeated passage.
* A region that occurs twice as a whole is repeated as a whole.
* The rest, mostly where copies begin or end, is settled by sorting: regions with
  equal anchors are merge-sorted by what follows the anchor and by what precedes
  it. Prefix hashes and binary search find how far two of them agree, so that
  comparing long suffixes takes a few steps; matches are verified byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, stored
from pricelake.llm.spans import _DOWN, _UP, BASE, BLOCK, mix, powers, text_bytes

ANCHOR_BYTES = 24
# Different regions of one anchor that one task sorts; more are compared passage by passage.
SORTED_TOGETHER = 4096

REGIONS = "text_hash long, anchor long, region long, at int, low int, high int"


def find_regions(data: np.ndarray, borders: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Regions of all texts: text, anchor hash, region hash, and places within the text.

    ``low`` and ``high`` are the first and last passage start that name the anchor
    at ``at``.
    """
    found: list[tuple[np.ndarray, ...]] = []
    step = BLOCK - length
    for base in range(0, max(len(data) - length + 1, 0), step):
        part = data[base : base + BLOCK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[: len(part)], out=sums[1:])
        count = len(part) - ANCHOR_BYTES + 1
        anchor = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * _DOWN[:count])
        # The hash's high bits with the place below them: the least is the first of equals.
        key = (anchor & ~np.uint64(BLOCK - 1)) | np.arange(count, dtype=np.uint64)
        width = length - ANCHOR_BYTES + 1
        padded = np.full(-(-count // width) * width, np.iinfo(np.uint64).max)
        padded[:count] = key
        tiles = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(tiles, axis=1).ravel()
        behind = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = min(len(part) - length + 1, step)
        at = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & np.uint64(BLOCK - 1)
        at = at.astype(np.int64)
        text = np.searchsorted(borders, base + np.arange(starts), side="right") - 1
        start = np.flatnonzero(base + np.arange(starts) + length <= borders[text + 1])
        if not len(start):
            continue
        new = np.ones(len(start), bool)
        new[1:] = (at[start[1:]] != at[start[:-1]]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        low, high = start[first], start[np.append(first[1:], len(start)) - 1]
        region = mix((sums[high + length] - sums[low]) * _DOWN[low] + (high - low).astype(np.uint64))
        own = text[low]
        shift = base - borders[own]
        found.append((own, anchor[at[low]], region, at[low] + shift, low + shift, high + shift))
    names = ("text", "anchor", "region", "at", "low", "high")
    return {n: np.concatenate(c) for n, c in zip(names, zip(*found))} if found else {}


def regions(docs: DataFrame, length: int) -> DataFrame:
    """The regions of every text."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch | None:
        found = find_regions(*text_bytes(part["text"]), length)
        if not found:
            return None
        arrays = [part["text_hash"].take(pa.array(found["text"]))]
        arrays += [pa.array(found[c].view(np.int64)) for c in ("anchor", "region")]
        arrays += [pa.array(found[c].astype(np.int32)) for c in ("at", "low", "high")]
        return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in REGIONS.split(", ")])

    return map_texts(docs, ["text_hash", "text"], run, REGIONS)


class Suffixes:
    """Short byte strings that can be compared by prefix hashes."""

    def __init__(self, strings: list[bytes]):
        self.size = np.array([len(s) for s in strings], np.int64)
        width = int(self.size.max()) + 1
        self.bytes = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
        self.hash = np.zeros((len(strings), width + 1), np.uint64)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * powers(BASE, width), axis=1, out=self.hash[:, 1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes strings ``a`` and ``b`` share from their start."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.hash[a, middle] == self.hash[b, middle]
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``a`` sorts before ``b``; of equal strings the smaller index does."""
        n = self.common(a, b)
        ends = (n == self.size[a]) | (n == self.size[b])
        by_end = np.where(self.size[a] == self.size[b], a < b, self.size[a] < self.size[b])
        return np.where(ends, by_end, self.bytes[a, n] < self.bytes[b, n])

    def sort(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge-sort the strings within each group, all groups side by side.

        ``first`` and ``size`` give every string its group. In each round, a
        string's place in the merged run is its place in its own run plus the
        number of strings in the other run that sort before it.
        """
        order, place, width = np.arange(len(first)), np.arange(len(first)) - first, 1
        while width < size.max():
            run = place // width
            other = first + np.minimum((run ^ 1) * width, size)
            low, high = other.copy(), first + np.minimum((run ^ 1) * width + width, size)
            while (open_ := low < high).any():
                middle = (low + high) // 2
                before = np.zeros(len(order), bool)
                before[open_] = self.less(order[middle[open_]], order[open_])
                low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
            to = first + (run // 2) * 2 * width + place % width + low - other
            merged = np.empty_like(order)
            merged[to] = order
            order, width = merged, 2 * width
        return order


def match_regions(
    group: np.ndarray, before: list[bytes], after: list[bytes], length: int
) -> list[tuple[int, int, int]]:
    """Repeated stretches as (region, bytes before its anchor, bytes from its anchor on).

    Regions of one group have equal anchors and are not all equal; ``before``
    is reversed. Each region walks outwards from its place in both sorted
    orders. What it has not met agrees no further than its neighbours do, so it
    stops once that is too short for a passage, or no longer than a match it has.
    """
    order = np.argsort(group, kind="stable")
    _, first, size = np.unique(group[order], return_index=True, return_counts=True)
    first, size = np.repeat(first, size), np.repeat(size, size)
    sides = [Suffixes([strings[i] for i in order]) for strings in (after, before)]
    ranks, orders, steps = [], [], []
    for side in sides:
        sorted_ = side.sort(first, size)
        rank = np.empty_like(sorted_)
        rank[sorted_] = np.arange(len(sorted_))
        step = np.zeros(len(sorted_) + 1, np.int64)
        step[1:-1] = side.common(sorted_[:-1], sorted_[1:])
        orders.append(sorted_), ranks.append(rank), steps.append(step)
    out: list[tuple[int, int, int]] = []
    own = np.arange(len(order))
    # How far the next string in each order and direction can still agree.
    reach = {(s, d): np.full(len(order), 1 << 30) for s in (0, 1) for d in (-1, 1)}
    best = np.zeros((3, 2, len(order)), np.int64)
    distance = 0
    while len(own):
        distance += 1
        for (s, d), limit in reach.items():
            place = ranks[s][own] + d * distance
            inside = (place >= first[own]) & (place < first[own] + size[own])
            step = steps[s][np.clip(np.where(d > 0, place, place + 1), 0, len(order))]
            limit[own] = np.where(inside, np.minimum(limit[own], step), 0)
            mine, other = own[inside], orders[s][place[inside]]
            from_, to = sides[1].common(mine, other), sides[0].common(mine, other)
            for i, score in enumerate((from_, to, from_ + to)):
                held = best[i, 0, mine] + best[i, 1, mine] if i == 2 else best[i, i, mine]
                better = score > held
                best[i][:, mine[better]] = np.stack([from_, to])[:, better]
            long_ = from_ + to >= length
            for a, b, x, y in zip(*(v[long_].tolist() for v in (mine, other, from_, to))):
                if all(np.array_equal(t.bytes[a, :n], t.bytes[b, :n]) for t, n in zip(sides, (y, x))):
                    out.append((int(order[a]), x, y))
        after_left = np.maximum(reach[0, -1], reach[0, 1])[own]
        before_left = np.maximum(reach[1, -1], reach[1, 1])[own]
        beaten = ((best[:, 0, own] >= before_left) & (best[:, 1, own] >= after_left)).any(0)
        own = own[(after_left + before_left >= length) & ~beaten]
    return out


SPANS = "text_hash long, start long, end long"


def _sorted_spans(rows: DataFrame, length: int) -> DataFrame:
    def resolve(table: pa.Table) -> pa.Table:
        text, at, low = table["text"].to_pylist(), table["at"].to_numpy(), table["low"].to_numpy()
        cut = (at - low).tolist()
        found = match_regions(
            table["anchor"].to_numpy(), [t[:c][::-1] for t, c in zip(text, cut)], [t[c:] for t, c in zip(text, cut)], length
        )
        row, before, after = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"text_hash": table["text_hash"].take(pa.array(row)), "start": at[row] - before, "end": at[row] + after})

    return rows.groupBy("batch").applyInArrow(resolve, SPANS)


def _passage_spans(rows: DataFrame, length: int) -> DataFrame:
    """The same by counting each passage: linear, and no anchor's regions need to meet."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        sums = [np.append(np.uint64(0), np.cumsum((np.frombuffer(t, np.uint8).astype(np.uint64) + np.uint64(1)) * _UP[: len(t)])) for t in part["text"].to_pylist()]
        hashes = [mix((s[length:] - s[:-length]) * _DOWN[: len(s) - length]) for s in sums]
        row = np.repeat(np.arange(len(sums)), [len(h) for h in hashes])
        start = part["low"].to_numpy()[row] + np.concatenate([np.arange(len(h)) for h in hashes])
        arrays = [part[c].take(pa.array(row)) for c in ("text_hash", "copies")]
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array(start.astype(np.int64)), pa.array(np.concatenate(hashes).view(np.int64))],
            names=["text_hash", "copies", "start", "passage"],
        )

    schema = "text_hash long, copies long, start long, passage long"
    passages = map_texts(rows, ["text_hash", "copies", "low", "text"], run, schema)
    repeated = passages.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1")
    found = passages.join(repeated, "passage", "left_semi")
    return found.select("text_hash", "start", (F.col("start") + length).alias("end"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``text_hash``, ``start`` and ``end`` of stretches made of repeated passages; they may overlap."""
    every = regions(texts, length)
    anchors = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(every.join(anchors, "anchor", "left_semi"), "repeats")
    counted = stored(
        shared.groupBy("anchor", "region").agg(
            F.count("*").alias("copies"), F.min(F.struct("text_hash", "at", "low", "high")).alias("one")
        ),
        "repeats",
    )
    # Copies of a text have the same regions, which are needed once.
    whole = (
        shared.join(counted.where("copies > 1").select("anchor", "region"), ["anchor", "region"], "left_semi")
        .select("text_hash", F.col("low").cast("long").alias("start"), (F.col("high") + length).cast("long").alias("end"))
        .distinct()
    )
    mixed = counted.groupBy("anchor").agg(F.count("*").alias("regions")).where("regions > 1")
    unsettled = counted.join(mixed, "anchor").select("anchor", "regions", "copies", "one.*")
    wanted = unsettled.groupBy("text_hash").agg(
        F.collect_list(F.struct("anchor", "regions", "copies", "at", "low", "high")).alias("wanted")
    )

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = part["wanted"].flatten()
        of = np.repeat(np.arange(part.num_rows), part["wanted"].value_lengths().to_numpy())
        fields = {name: rows.field(i) for i, name in enumerate(("anchor", "regions", "copies", "at", "low", "high"))}
        data, borders = text_bytes(part["text"])
        start = borders[of] + fields["low"].to_numpy()
        end = borders[of] + fields["high"].to_numpy() + length
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
        arrays = [part["text_hash"].take(pa.array(of)), *fields.values(), pa.array(pieces, pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names=["text_hash", *fields, "text"])

    # The texts wanted are a share of the corpus, so they are never few enough to broadcast.
    one_of_each = texts.join(wanted.hint("merge"), "text_hash").dropDuplicates(["text_hash"])
    schema = "text_hash long, anchor long, regions long, copies long, at int, low int, high int, text binary"
    pieces = stored(map_texts(one_of_each, ["text_hash", "wanted", "text"], cut, schema), "repeats")
    few = pieces.where(F.col("regions") <= SORTED_TOGETHER)
    batches = -(-few.count() // (2 * SORTED_TOGETHER)) or 1
    few = few.withColumn("batch", F.pmod(F.xxhash64("anchor"), F.lit(batches)))
    many = pieces.where(F.col("regions") > SORTED_TOGETHER)
    return whole.unionByName(_sorted_spans(few, length)).unionByName(_passage_spans(many, length))


REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame, length: int = 200, keep_bytes: bool = True) -> DataFrame:
    """Every document without its repeated passages of ``length`` bytes.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs of bytes), ``kept_sha256`` and, if
    ``keep_bytes``, the bytes ``kept`` (a cut may fall within a character). No
    copy of a repeated passage stays. A null text counts as empty; repeated rows
    are copies of each other.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash")
    )
    spans = (
        repeated_spans(texts.select("text_hash", "text"), length)
        .groupBy("text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        data, borders = text_bytes(part["text"])
        rows = []
        for i, found in enumerate(part["spans"]):
            text = data[borders[i] : borders[i + 1]]
            gone = np.zeros(len(text) + 1, np.int32)
            if found.is_valid:
                for field, change in ((0, 1), (1, -1)):
                    np.add.at(gone, found.values.field(field).to_numpy(), change)
            out = np.cumsum(gone) > 0
            kept = text[~out[:-1]].tobytes()
            runs = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(out[0])
            rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept if keep_bytes else None))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        arrays = [part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
        return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in REMOVED.split(", ")])

    return map_texts(texts.join(spans.hint("merge"), "text_hash", "left"), ["doc_id", "text", "spans"], run, REMOVED)
