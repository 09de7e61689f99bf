"""Text quality as perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of four words in a row.
Runs of marks count as words, and capitals differ from small letters, so it sees
odd marks and shouting as well as words that do not follow each other.

Counts lie in Spark tables split by n-gram. Joining each order with the counts
of its contexts and with the next lower order gives the probabilities. They are
kept as one summand per n-gram, such that the summands of all n-grams of a text
that the model knows add up to the text's log probability. So a text is scored
by one join of its n-grams with the model. Each document's perplexity is then
compared with those of trusted documents in the same language. No document is
scored by a model that has learned from it or from a copy of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, scratch_tables, slices, stored
from pricelake.llm.spans import IS_PUNCTUATION, IS_WHITE, pieces, text_bytes

ORDER = 4
# Stand for the places before a text's first word and after its last.
START, END = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC949C7DEE1A3B5C7)
# An n-gram's key joins its words' hashes, each turned by so many bits more than the next word's.
TURN = 13
# The last word of an n-gram comes first.
WORDS = [f"w{i}" for i in range(1, ORDER + 1)]
# Stores a table and reads it back.
Store = Callable[[DataFrame], DataFrame]
KEPT: Store = partial(stored, job="kneser_ney")


def words_and_marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and runs of marks between START and END, and the texts' borders."""
    data, borders = text_bytes(texts)
    words = pieces(data, borders, IS_WHITE | IS_PUNCTUATION)
    marks = pieces(data, borders, IS_WHITE | ~IS_PUNCTUATION)
    count = len(borders) - 1
    text = np.concatenate([np.arange(count), words.text, marks.text, np.arange(count)])
    place = np.concatenate([np.full(count, -1), words.start, marks.start, np.full(count, len(data))])
    found = np.concatenate([np.full(count, START), words.hash, marks.hash, np.full(count, END)])
    return found[np.lexsort((place, text))], borders_of(text, count)


def borders_of(text: np.ndarray, count: int) -> np.ndarray:
    """Where each text's rows begin and end once they are sorted by text."""
    return np.concatenate([[0], np.cumsum(np.bincount(text, minlength=count))])


def word_before(words: np.ndarray, borders: np.ndarray, back: int) -> np.ndarray:
    """For each word, the one ``back`` places before it in its text, or START."""
    before = np.full(len(words), START)
    before[back:] = words[: max(len(words) - back, 0)]
    place = np.arange(len(words)) - np.repeat(borders[:-1], np.diff(borders))
    return np.where(place >= back, before, START)


def turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits)) if bits else x


def gram_keys(words: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
    """For each order, the keys of the n-grams that end at each word."""
    keys = [words]
    for back in range(1, ORDER):
        keys.append(keys[-1] ^ turned(word_before(words, borders, back), TURN * back))
    return keys


def _key(words: list[str]) -> Column:
    """The same key from columns."""
    key = F.col(words[0])
    for i, word in enumerate(words[1:], 1):
        bits = TURN * i
        key = key.bitwiseXOR(F.shiftleft(word, bits).bitwiseOR(F.shiftrightunsigned(word, 64 - bits)))
    return key


def count_grams(texts: DataFrame) -> DataFrame:
    """Four words in a row, ``w1`` being the last, and how often they occur (``n``) over all texts."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        words, borders = words_and_marks(part["text"])
        follows = np.ones(len(words), bool)
        follows[borders[:-1]] = False
        _, first, n = np.unique(gram_keys(words, borders)[-1][follows], return_index=True, return_counts=True)
        at = np.flatnonzero(follows)[first]
        columns = [word_before(words, borders, back)[at].view(np.int64) for back in range(ORDER)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(n)], names=[*WORDS, "n"])

    schema = ", ".join(f"{c} long" for c in [*WORDS, "n"])
    return map_texts(texts, ["text"], run, schema).groupBy(*WORDS).agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many n-grams have each small count."""
    n = {r["n"]: r["grams"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n = [max(n.get(i, 0), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


def learn_grams(counts: DataFrame, store: Store = KEPT) -> tuple[DataFrame, float]:
    """The model as ``gram``, ``value`` and ``n``, and the log probability of an unknown word.

    A text's log probability is that of as many unknown words, plus the values
    of the n-grams of all orders that end at START or any later word. An
    n-gram's value is what its last word's log probability gains over the next
    lower order, plus what the n-gram as a context frees for the word after it.
    """
    # Below the highest order, a count is the number of different words seen before the n-gram.
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        orders.append(store(orders[-1].groupBy(*WORDS[:order]).agg(F.count("*").alias("n"))))
    lower, unknown, values = None, 0.0, []
    for order, counted in enumerate(reversed(orders), 1):
        one, two, more = _discounts(counted)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        words, context = WORDS[:order], WORDS[1:order]
        # The share of a context's count that discounts free for the lower order.
        sums = [F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("freed")]
        if lower is None:
            every = counted.agg(*sums, F.count("*").alias("words")).first()
            if not every["words"]:
                return counted.select(F.col("w1").alias("gram"), F.lit(0.0).alias("value"), "n"), 0.0
            below = every["freed"] / (every["words"] + 1)
            unknown = float(np.log(below))
            p = (F.col("n") - off) / every["total"] + below
            rows = counted.select("*", p.alias("p"), (F.log(p) - unknown).alias("value"))
        else:
            freed = store(counted.groupBy(*context).agg(*sums))
            values.append(freed.select(_key(context).alias("gram"), F.log("freed").alias("value"), F.col("total").alias("n")))
            joined = counted.join(freed.hint("merge"), context).join(
                lower.select(*words[:-1], F.col("p").alias("below")).hint("merge"), words[:-1]
            )
            p = (F.col("n") - off) / F.col("total") + F.col("freed") * F.col("below")
            rows = joined.select(*words, "n", p.alias("p"), F.log(p / (F.col("freed") * F.col("below"))).alias("value"))
        if order < ORDER:
            rows = lower = store(rows)
        values.append(rows.select(_key(words).alias("gram"), "value", "n"))
    # The longest n-grams, which are the most, are no contexts, so they have one value each.
    *contexts, longest = values
    merged = reduce(DataFrame.unionByName, contexts).groupBy("gram").agg(F.sum("value").alias("value"), F.max("n").alias("n"))
    return merged.unionByName(longest), unknown


def perplexities(
    docs: DataFrame,
    model: DataFrame,
    unknown: float,
    columns: list[str],
    frequent_grams: int = 1_000_000,
    store: Store = KEPT,
) -> DataFrame:
    """The named columns with each text's ``perplexity`` per word; null for empty texts.

    At most ``frequent_grams`` n-grams are looked up in place, so that no
    frequent one is gathered in one task; the others are joined.
    """
    sizes = model.groupBy("n").agg(F.count("*").alias("grams")).orderBy(F.desc("n")).toArrow()
    fits = np.flatnonzero(np.cumsum(sizes["grams"].to_numpy()) <= frequent_grams)
    least = int(sizes["n"][int(fits[-1])].as_py()) if len(fits) else 1 << 62
    frequent = model.where(F.col("n") >= least).select("gram", "value").toArrow()
    gram, value = frequent["gram"].to_numpy().view(np.uint64), frequent["value"].to_numpy()
    order = np.argsort(gram)
    shared = docs.sparkSession.sparkContext.broadcast((gram[order], value[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words, borders = words_and_marks(part["text"])
                count, row = part.num_rows, np.repeat(np.arange(part.num_rows), np.diff(borders))
                total, rest = np.zeros(count), []
                for key in gram_keys(words, borders):
                    at = np.searchsorted(known, key)
                    found = at < len(known)
                    found[found] = known[at[found]] == key[found]
                    total += np.bincount(row[found], value[at[found]], count)
                    rest.append((row[~found], key[~found]))
                rows, keys = (np.concatenate(x) for x in zip(*rest))
                by_row = np.lexsort((keys, rows))
                rows, keys = rows[by_row], keys[by_row]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(rows)))
                lists = pa.array(borders_of(rows[first], count), pa.int32())
                arrays = [
                    pa.array(np.diff(borders) - 1, mask=np.diff(text_bytes(part["text"])[1]) == 0),
                    pa.array(total),
                    pa.ListArray.from_arrays(lists, pa.array(keys[first].view(np.int64))),
                    pa.ListArray.from_arrays(lists, pa.array(times)),
                ]
                names = [*columns, "words", "total", "grams", "times"]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), *arrays], names=names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    scored = docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(
        run, f"{fields}, words long, total double, grams array<long>, times array<long>"
    )
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
    joined = (
        scored.select("row", F.explode(F.arrays_zip(F.col("grams").alias("gram"), F.col("times").alias("times"))).alias("x"))
        .select("row", "x.gram", "x.times")
        .join(model.where(F.col("n") < least).select("gram", "value").hint("merge"), "gram")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("value")).alias("joined"))
    )
    log = (F.col("total") + F.coalesce("joined", F.lit(0.0))) / F.col("words") + unknown
    return scored.join(joined.hint("merge"), "row", "left").select(*columns, F.exp(-log).alias("perplexity"))


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, folds: int = 2) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` of every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted`` has the
    ``doc_id`` of trusted texts. Documents are dealt to ``folds`` by their text,
    and those of each fold are scored by a model of the trusted texts in the
    others. So trusted documents are as new to their model as all others. A
    document is kept if its perplexity is at most the ``quantile`` of the trusted
    documents in its language, or of all trusted ones if its language is null or
    has none. Empty and null texts have no perplexity and are not kept. Without
    trusted texts there is no threshold, and every text is kept.
    """
    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    fold = F.pmod(F.xxhash64("text"), F.lit(folds))
    # Trusted documents are a share of the corpus, so they are never few enough to broadcast.
    texts = docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi")
    # Counts and models take several times the room of the texts, so each goes as soon as it has served.
    spark = docs.sparkSession
    with scratch_tables(spark, "kneser_ney") as keep:
        parts = []
        for held_out in range(folds):
            with scratch_tables(spark, "kneser_ney") as store:
                with scratch_tables(spark, "kneser_ney") as learn:
                    grams, unknown = learn_grams(learn(count_grams(texts.where(fold != held_out))), learn)
                    grams = store(grams)
                new = docs.where(fold == held_out)
                parts.append(keep(perplexities(new, grams, unknown, ["doc_id", "lang"], store=store)))
        scored = KEPT(reduce(DataFrame.unionByName, parts))
    at = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    good = scored.join(ids, "doc_id", "left_semi")
    by_language = good.where(F.col("lang").isNotNull()).groupBy("lang").agg(at)
    overall = good.agg(at).first()["threshold"]
    threshold = F.coalesce("threshold", F.lit(overall if overall is not None else float("inf")))
    return scored.join(by_language, "lang", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("keep"),
    )
