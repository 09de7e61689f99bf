"""Groups of near-duplicate documents by MinHash signatures posted in an inverted index.

Documents with equal sets of shingles form one class, and classes are what is
compared. A class is posted under pairs of neighbouring coordinates of its
signature together with the values there; texts that share little but common
words often agree in one coordinate, but seldom in two. Similar classes agree in
a least number of postings, so they also meet among the rarest few of both; only
that prefix of each class's postings is joined, and all coordinates are counted
for the pairs that met. What passes is confirmed on the full sets.

A posting list of n near copies has n * n / 2 pairs. So every member is first
compared with one hub, the member whose values are the most common, which
usually is the text that the others were made from. The members that this joins
need no further comparison with each other; only the rest are compared with all
that met the same hub, in blocks, and only links between still separate parts
are reported.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.frames import map_texts, stored
from pricelake.llm.spans import BASE, mix, words

COORDINATES = 64
# Coordinates that one posting holds.
POSTED = 2
# Members of a hub that one task compares with as many others.
BLOCK = 1024

SIGNATURES = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, signature array<int>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, in one array with the texts' borders.

    A text with fewer words than ``size`` has its whole sequence as its only
    shingle; one without words has none.
    """
    found = words(texts)
    many = np.diff(found.first)
    n = max(len(found) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * BASE + found.hash[i : i + n]
    start = np.flatnonzero(found.text[:n] == found.text[size - 1 : size - 1 + n])
    hashes, text = mix(total[start]), found.text[start]
    short = np.flatnonzero((many > 0) & (many < size))
    if len(short):
        whole = []
        for row in short.tolist():
            value = int(many[row])
            for word in found.hash[found.first[row] : found.first[row + 1]].tolist():
                value = (value * int(BASE) + word) % (1 << 64)
            whole.append(value)
        at = np.searchsorted(text, short)
        hashes, text = np.insert(hashes, at, mix(np.array(whole, np.uint64))), np.insert(text, at, short)
    borders = np.searchsorted(text, np.arange(len(many) + 1))
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(many) + 1))


def _multipliers(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every document's number of shingles, 128-bit hash of their set, and MinHash signature."""
    multipliers = _multipliers(COORDINATES)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, borders = shingle_sets(part["text"], shingle_words)
        count = np.diff(borders)
        some = count > 0
        start = borders[:-1][some]
        values = np.zeros((part.num_rows, COORDINATES), np.uint32)
        sums = np.zeros((2, part.num_rows), np.uint64)
        if len(start):
            high, low = (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32)
            for i, m in enumerate(multipliers):
                values[some, i] = np.minimum.reduceat(high * m + low, start)
            sums[:, some] = np.add.reduceat(np.stack([hashes, mix(hashes ^ BASE)]), start, axis=1)
        signature = pa.ListArray.from_arrays(
            pa.array(np.arange(part.num_rows + 1) * COORDINATES, pa.int32()), pa.array(values.ravel().view(np.int32))
        )
        both = (pa.array(s.view(np.int64)) for s in sums)
        arrays = [part["doc_id"], part["text_hash"], pa.array(count), *both, signature]
        return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in SIGNATURES.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return map_texts(rows, ["doc_id", "text_hash", "text"], run, SIGNATURES)


def similar(shared: np.ndarray, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are similar enough."""
    return 100 * shared >= percent * (a + b - shared)


def _members(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def _postings(classes: DataFrame, percent: int) -> DataFrame:
    """The rarest postings of each class, with how common all its values are (``weight``).

    Values that no other class has are rarest of all and need no row.
    """
    count = COORDINATES // POSTED
    least = least_matches(percent / 100, count, POSTED)
    values = F.array(*(F.xxhash64(*(F.col("signature")[POSTED * i + j] for j in range(POSTED))) for i in range(count)))
    every = classes.select("class", F.posexplode(values).alias("coordinate", "value"))
    common = every.groupBy("coordinate", "value").agg(F.count("*").alias("classes")).where("classes > 1")
    shared = every.join(common, ["coordinate", "value"])
    by_class = Window.partitionBy("class")
    rarest = F.row_number().over(by_class.orderBy("classes", "coordinate"))
    own = count - F.count("*").over(by_class)
    prefix = shared.select(
        "*", rarest.alias("rarity"), own.alias("own"), F.sum("classes").over(by_class).alias("weight")
    ).where(F.col("rarity") + F.col("own") <= count - least + 1)
    return prefix.select("coordinate", "value", "class", "weight")


def _confirm(
    pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int, min_matches: int
) -> DataFrame:
    """The pairs that agree in enough coordinates and whose full sets are similar."""

    def side(name: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.col("class").alias(name), F.col(column).alias(f"{column}_{name}"))

    agree = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda x: x))
    signed = pairs.join(side("a", classes, "signature"), "a").join(side("b", classes, "signature"), "b")
    matched = signed.where(agree >= min_matches)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        (a, at_a), (b, at_b) = (shingle_sets(part[c], shingle_words) for c in ("text_a", "text_b"))
        keep = [
            bool(similar(_members(a[i:j], b[k:m]).sum(), j - i, m - k, percent))
            for i, j, k, m in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:])
        ]
        return pa.RecordBatch.from_arrays([part["a"], part["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = matched.select("a", "b").join(side("a", texts, "text"), "a").join(side("b", texts, "text"), "b")
    return map_texts(both, ["a", "b", "text_a", "text_b"], run, "a long, b long", text="text_a")


def _compare_members(
    members: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int, min_matches: int
) -> DataFrame:
    """Links between members of a hub that are in different parts so far.

    ``members`` has ``hub``, ``second``, ``class``, ``part`` and ``joined``, whether the
    member is in the hub's own part. Joined members are in one part, so every
    pair to compare has one that is not.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, part, asks = (table[c].to_numpy() for c in ("class", "part", "asks"))
        part, held = part.copy(), np.flatnonzero(~asks)
        signature = table["signature"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        hashes, borders = shingle_sets(table["text"], shingle_words)
        size = np.diff(borders)
        links = []
        for i in np.flatnonzero(asks):
            others = held[part[held] != part[i]]
            others = others[(signature[others] == signature[i]).sum(axis=1) >= min_matches]
            if not len(others):
                continue
            before = np.cumsum(size[others]) - size[others]
            flat = np.repeat(borders[others] - before, size[others]) + np.arange(size[others].sum())
            own = hashes[borders[i] : borders[i + 1]]
            shared = np.add.reduceat(_members(hashes[flat], own), before, dtype=np.int64)
            for j in others[similar(shared, size[i], size[others], percent)].tolist():
                if part[j] != part[i]:
                    links.append((ids[i], ids[j]))
                    part[part == part[j]] = part[i]
        columns = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": columns[:, 0], "b": columns[:, 1]})

    def blocks(of: str) -> Column:
        return F.ceil(F.count_if(F.expr(of)) / BLOCK).cast("int")

    # Hubs that joined all their members, or have one member only, are done.
    group = ["hub", "second"]
    sizes = members.groupBy(*group).agg(
        blocks("not joined").alias("asking"), blocks("true").alias("held"), F.count("*").alias("n")
    )
    open_members = members.join(sizes.where("asking > 0 and n > 1"), group)

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(
            *group,
            "class",
            "part",
            F.lit(own == "asking").alias("asks"),
            F.pmod(F.xxhash64("class"), F.col(own)).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"),
        )

    both = side(open_members.where("not joined"), "asking", "held").unionByName(side(open_members, "held", "asking"))
    full = both.join(classes.select("class", "signature"), "class").join(texts, "class")
    return full.groupBy(*group, "asking_block", "held_block").applyInArrow(compare, "a long, b long")


def least_matches(similarity: float, count: int, coordinates: int = 1, deviations: float = 6.0) -> int:
    """How many of ``count`` postings sets of this similarity share, but for a chance of that many standard deviations."""
    p = similarity**coordinates
    return max(1, math.floor(count * p - deviations * math.sqrt(count * p * (1 - p))))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, ``text_hash``
    (``xxhash64`` of the text), ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept`` (whether that is the document
    itself), one row per row of ``docs``. Two documents are linked if the words
    in a row that they share make up ``percent`` of those in either. Texts
    without words and null texts are linked with nothing. Rows with a null id
    join groups but never name one, and are kept only if alone.
    """
    min_matches = least_matches(percent / 100, COORDINATES)
    signed = stored(signatures(docs, shingle_words), "near_duplicates")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.where("n_shingles > 0")
        .groupBy(*same_set)
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("text_hash").alias("text_hash"),
            F.first("signature").alias("signature"),
        )
    )
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "near_duplicates")
    postings = stored(_postings(classes.select("class", "signature"), percent), "near_duplicates")

    key = ["coordinate", "value"]
    hubs = postings.groupBy(*key).agg(
        F.max(F.struct("weight", "class"))["class"].alias("hub"), F.count("*").alias("members")
    )
    others = postings.join(hubs.where("members > 1"), key).where("class != hub")
    # Lists of the same copies have the same two commonest members, and are then compared as one.
    second = others.groupBy(*key).agg(F.max(F.struct("weight", "class"))["class"].alias("second"))
    met = stored(others.join(second, key).select("hub", "second", "class").distinct(), "near_duplicates")
    pairs = met.select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct()

    # One text of each class that met another.
    needed = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class", "left_semi")
    # These are a share of the corpus, so they are never few enough to broadcast.
    texts = (
        docs.select(F.xxhash64("text").alias("text_hash"), "text")
        .join(needed.select("class", "text_hash").hint("merge"), "text_hash")
        .groupBy("class")
        .agg(F.first("text").alias("text"))
    )
    texts = stored(texts, "near_duplicates")
    links = stored(_confirm(pairs, classes, texts, shingle_words, percent, min_matches), "near_duplicates")
    parts = connected_components(links)

    # Members that the hub did not join have yet to be compared with the others.
    def part_of(column: str, name: str) -> DataFrame:
        return parts.select(F.col("node").alias(column), F.col("root").alias(name))

    members = met.join(part_of("class", "root"), "class", "left").join(part_of("hub", "hub_root"), "hub", "left")
    part = F.coalesce("root", "class")
    joined = part == F.coalesce("hub_root", "hub")
    members = members.select("hub", "second", "class", part.alias("part"), joined.alias("joined"))
    more = _compare_members(members, classes, texts, shingle_words, percent, min_matches)
    parts = connected_components(
        parts.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more)
    )

    rooted = classes.join(parts.withColumnRenamed("node", "class"), "class", "left").select(
        *same_set, "first_id", F.coalesce("root", "class").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select(*same_set, "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.drop("signature")
        .join(named, same_set, "left")
        .withColumn("component_id", component)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "text_hash", "n_shingles", "component_id", "kept")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Texts without words belong to no group and all stay. Of repeated rows with
    the same id and text one stays.
    """
    groups = near_duplicates(docs, shingle_words, percent).where("kept").select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.xxhash64("d.text") == F.col("g.text_hash"))
    # Most documents are kept, so their ids are never few enough to broadcast.
    kept = docs.alias("d").join(groups.alias("g").hint("merge"), same, "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
