"""Find phrases whose words occur together far more often than apart.

Phrases are counted as in dynamic itemset counting. The corpus is read shard by
shard, in a circle. Single words are counted from the start; a longer phrase
joins in as soon as both phrases that are one word shorter have been seen often
enough, and stops when it has met every shard once. Counting of all lengths thus
overlaps, and every frequent phrase gets its exact count.

Tasks know phrases by 64-bit keys. Which of them are frequent so far reaches the
tasks as a Bloom filter of bounded size. Its false positives only make tasks count
some phrases in vain; no phrase is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.frames import slices, stored
from pricelake.llm.marked_words import ranges
from pricelake.llm.spans import LOWER, byte_table, mix, pieces, text_bytes

BREAK = byte_table(b".,;:!?\n\x0b\x0c\r")
APART = BREAK | byte_table(b" \t")
UNKNOWN = "und"

# Text bytes that a task looks at together; the numbers of their phrases take many times as much.
PART_BYTES = 1 << 20
# Counts that a task gathers before it hands them on.
GATHERED = 2_000_000
# A filter has 2**27 bits (16 MB) at most.
FILTER_BITS = 27
# The last bit of a key tells the longest phrases from the others.
LONGEST = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class KeyFilter:
    """A Bloom filter over 64-bit keys. A key sets three bits, each named by some of its own bits.

    What a filter lets through, a later one of the same size with more keys does too.
    """

    def __init__(self, bits: int, words: np.ndarray, values: np.ndarray):
        self.bits = bits
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[words] = values

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.arange(len(keys))
        for shift in key_shifts(self.bits):
            place = (keys[found] >> np.uint64(shift)) & np.uint64((1 << self.bits) - 1)
            found = found[(self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0]
        out = np.zeros(len(keys), bool)
        out[found] = True
        return out


def key_shifts(bits: int) -> tuple[int, ...]:
    return 1, 19, 64 - bits


def filter_bits(texts: int) -> int:
    """The size of all filters for a number of texts: 128 bits for each, within bounds."""
    return min(max(texts.bit_length() + 7, 16), FILTER_BITS)


def key_filter(keys: DataFrame, bits: int) -> KeyFilter:
    """A filter of the column ``key``, put together by Spark; only its bits reach the driver."""
    mask = F.lit((1 << bits) - 1)
    places = F.array(*(F.shiftrightunsigned("key", shift).bitwiseAND(mask) for shift in key_shifts(bits)))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    words = (
        keys.select(F.explode(places).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(bit).alias("value"))
        .toArrow()
    )
    return KeyFilter(bits, words["word"].to_numpy(), words["value"].to_numpy().view(np.uint64))


class Phrases:
    """The phrases of some texts: where words lie and the key of the phrase of each length that begins there."""

    def __init__(self, texts: pa.Array, lang_key: pa.Array, longest: int):
        raw, borders = text_bytes(texts)
        self.data = LOWER[raw]
        self.words = pieces(self.data, borders, APART)
        self.lang = lang_key.to_numpy().view(np.uint64)
        word = mix(self.words.hash + mix(self.lang + _STEP)[self.words.text]) & ~LONGEST
        # Two words are neighbours if neither a break nor the end of a text lies between them.
        part = np.cumsum(BREAK[self.data], dtype=np.int32)[self.words.start] + self.words.text
        self.keys = [word]
        self.whole = [np.ones(len(word), bool)]
        for length in range(2, longest + 1):
            last = np.minimum(np.arange(len(word)) + length - 1, max(len(word) - 1, 0))
            key = mix(self.keys[-1] * _STEP + word[last])
            self.keys.append(key | LONGEST if length == longest else key & ~LONGEST)
            fits = np.arange(len(word)) + length <= len(word)
            self.whole.append(fits & (part == part[last]))

    def active(self, frequent: KeyFilter | None) -> list[np.ndarray]:
        """Per length from two on: where a phrase begins both of whose shorter parts are frequent."""
        if frequent is None:
            return [np.zeros(len(w), bool) for w in self.whole[1:]]
        out, likely = [], self.whole[0]
        for keys, whole in zip(self.keys, self.whole[1:]):
            known = np.zeros(len(keys), bool)
            known[likely] = frequent.has(keys[likely])
            likely = whole & known & np.append(known[1:], False)
            out.append(likely)
        return out


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs. Sorts ``keys`` in place, as a copy would take as much memory again."""
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(first, append=len(keys))


def _count_shard(texts: DataFrame, step: int, filters: list[KeyFilter | None], first_visit: bool, longest: int) -> DataFrame:
    """Counts of all phrases that are active now and were not at the last visit to these texts.

    ``filters`` holds the frequent phrases as known at the last visit and at each
    step since; ``since`` is the step at which a phrase became active. The first
    visit also counts single words and, under the key of a language itself, all
    its words together.
    """

    def count(part: pa.RecordBatch) -> list[np.ndarray]:
        """For each step since the last visit: the keys that became active then."""
        found = Phrases(part["text"], part["lang_key"], longest)
        before, out = found.active(filters[0]), []
        for later in filters[1:]:
            now = before if later is None else found.active(later)
            out.append(np.concatenate([k[a & ~b] for k, a, b in zip(found.keys[1:], now, before)]))
            before = now
        if first_visit:
            # These have been active since the first step.
            i = len(out) - 1 - step
            out[i] = np.concatenate([out[i], found.keys[0], np.repeat(found.lang, np.diff(found.words.first))])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new: list[list[np.ndarray]] = [[] for _ in filters[1:]]

        def hand_on(i: int) -> pa.RecordBatch:
            keys = np.concatenate(new[i])
            new[i].clear()
            keys, n = count_keys(keys)
            since = np.full(len(keys), step - len(new) + 1 + i)
            columns = [pa.array(keys.view(np.int64)), pa.array(n), pa.array(since, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, names=["key", "n", "since"])

        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                for i, keys in enumerate(count(part)):
                    new[i].append(keys)
                    if sum(map(len, new[i])) > GATHERED:
                        yield hand_on(i)
        yield from (hand_on(i) for i in range(len(new)) if new[i])

    return texts.select("text", "lang_key").mapInArrow(run, "key long, n long, since int")


def count_frequent(texts: DataFrame, least: int, longest: int = 4, shards: int = 2) -> DataFrame:
    """``key`` and ``n`` of every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    Each step reads one shard. A phrase that is still rare after ``shards`` steps
    has met them all, and its count is dropped. The search ends when no phrase
    that could make a longer one active was found for a whole circle.
    """
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards))
    bits = filter_bits(texts.count())
    totals: DataFrame | None = None
    filters: list[KeyFilter | None] = [None]
    found: list[int] = []
    while len(found) <= shards or found[-1] != found[-1 - shards]:
        step = len(found)
        last = step - shards
        known = [filters[max(i, 0)] for i in range(last, step + 1)]
        new = _count_shard(texts.where(shard == step % shards), step, known, last < 0, longest)
        both = new if totals is None else new.unionByName(totals)
        summed = both.groupBy("key").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        totals = stored(summed.where((F.col("n") >= least) | (F.col("since") > last + 1)), "collocations")
        frequent = totals.where((F.col("n") >= least) & (F.col("key") % 2 == 0))
        found.append(frequent.count())
        unchanged = step > 0 and found[-1] == found[-2]
        filters.append(filters[-1] if unchanged else key_filter(frequent, bits))
    return totals.where(F.col("n") >= least).select("key", "n")


def _phrase_texts(texts: DataFrame, wanted: KeyFilter, longest: int) -> DataFrame:
    """The words behind the wanted keys, as they stand in the text; a task names most keys once."""

    def name(part: pa.RecordBatch, known: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        found = Phrases(part["text"], part["lang_key"], longest)
        keys, start, end, text, size = [found.lang], [], [], [np.arange(part.num_rows)], []
        for length, (key, whole) in enumerate(zip(found.keys, found.whole), 1):
            at = np.flatnonzero(whole)
            at = at[wanted.has(key[at])]
            keys.append(key[at]), text.append(found.words.text[at]), size.append(np.full(len(at), length))
            start.append(found.words.start[at]), end.append(found.words.end[at + length - 1])
        # A language stands for the phrase of no words.
        none = np.zeros(part.num_rows, np.int64)
        key, first = np.unique(np.concatenate(keys), return_index=True)
        new = np.isin(key, known, invert=True)
        key, first = key[new], first[new]
        start, end, size = (np.concatenate([none, *x])[first] for x in (start, end, size))
        border = np.concatenate([[0], np.cumsum(end - start)])
        phrase = pa.py_buffer(found.data[ranges(start, end - start)])
        columns = [
            pa.array(key.view(np.int64)),
            part["lang"].take(pa.array(np.concatenate(text)[first])),
            pa.array(size, pa.int32()),
            pa.StringArray.from_buffers(len(key), pa.py_buffer(border.astype(np.int32)), phrase),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["key", "lang", "words", "phrase"]), key

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                out, new = name(part, known)
                known = np.concatenate([known if len(known) < GATHERED else known[:0], new])
                yield out

    named = texts.select("text", "lang", "lang_key").mapInArrow(run, "key long, lang string, words int, phrase string")
    return named.groupBy("key").agg(F.min(F.struct("lang", "words", "phrase")).alias("of"))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of all frequent phrases.

    The phrase of no words stands for the language: its ``n`` counts all words.
    """
    lang = F.coalesce(F.col("lang"), F.lit(UNKNOWN))
    lang_key = F.xxhash64(lang).bitwiseAND(F.lit(-2))
    texts = docs.select("doc_id", "text", lang.alias("lang"), lang_key.alias("lang_key"))
    counts = count_frequent(texts, least, longest, shards)
    # Few documents name most phrases, so that the others need to look for the rest only.
    bits = filter_bits(docs.count())
    few = F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0
    early = stored(_phrase_texts(texts.where(few), key_filter(counts, bits), longest).join(counts, "key"), "collocations")
    rest = counts.join(early, "key", "left_anti")
    late = _phrase_texts(texts.where(~few), key_filter(rest, bits), longest).join(rest, "key")
    phrase = F.regexp_replace("of.phrase", "[ \t]+", " ")
    named = early.select("of", "n").unionByName(late.select("of", "n"))
    return stored(named.select("of.lang", "of.words", phrase.alias("phrase"), "n"), "collocations")


def _inner(words: Column, low: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, low, size), " ")


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2, most: int = 2000, cover: int = 80
) -> DataFrame:
    """The ``most`` phrases of each language whose parts are seldom apart.

    Texts are cut at ``.,;:!?`` and line ends, then at spaces and tabs; A-Z count
    as lower case. A phrase of 2 to ``longest`` words that occurs ``a >= least``
    times scores ``floor(2000000 * a / (l + r))`` for its weakest cut, where ``l``
    and ``r`` count the two parts. A phrase goes if a longer one around it has at
    least ``cover`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. Null texts have no words, a null language is
    ``und``, repeated rows count as often as they occur, other columns are ignored,
    and an empty table gives no rows.
    """
    phrases = frequent_phrases(docs, least, longest, shards)
    words = F.split("phrase", " ")
    candidates = phrases.where("words >= 2").withColumnRenamed("n", "a")
    parts = phrases.where("words >= 1").select("lang", "phrase", "n")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k",
        _inner(words, F.lit(1), F.col("k")).alias("left_part"),
        _inner(words, F.col("k") + 1, F.col("words") - F.col("k")).alias("right_part"),
    )
    wide = "CAST({} AS DECIMAL(20, 0))".format
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l")), ["lang", "left_part"])
        .join(parts.select("lang", F.col("phrase").alias("right_part"), F.col("n").alias("r")), ["lang", "right_part"])
        .withColumn("score", F.expr(f"2000000 * {wide('a')} DIV ({wide('l')} + {wide('r')})"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # Every shorter phrase of two or more words inside a candidate.
    spans = [(low, size) for size in range(2, longest) for low in range(1, longest - size + 2)]
    inside = F.explode(
        F.array(*(F.struct(F.lit(low).alias("low"), F.lit(size).alias("size")) for low, size in spans))
    )
    covered = (
        candidates.where("words >= 3")
        .withColumn("span", inside)
        .where("span.size < words AND span.low + span.size - 1 <= words")
        .groupBy("lang", _inner(words, F.col("span.low"), F.col("span.size")).alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = phrases.where("words = 0").select("lang", "n")
    return (
        scored.join(covered, ["lang", "phrase"], "left")
        .where(f"around IS NULL OR 100 * {wide('around')} < {cover} * {wide('a')}")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= most)
        .join(total, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
