"""Toxicity from confirmed examples and unlabelled text.

Toxic examples are labelled; everything else is a mixture of clean and toxic
text. The classifier is trained on the non-negative positive-unlabelled risk:
the loss of unlabelled texts taken as clean, less the share that toxic texts
contribute to it (class prior times the examples' loss), and that difference is
kept from falling below zero, where it could only fit noise.

Its features are whether a text uses each of a bounded number of words, so a
single insult counts alike in a short and in a very long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, text_column
from pricelake.llm.spans import IS_PUNCTUATION, words


@dataclass
class WordModel:
    """Weights of word hashes (sorted) and a bias; the score is their sum's logistic."""

    word: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, word = used_words(texts, self.word)
        total = self.bias + np.bincount(text, self.weight[word], len(texts))
        return 1 / (1 + np.exp(-total))


def used_words(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a text and a vocabulary word in it, once."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = words(texts, IS_PUNCTUATION)
    at = np.minimum(np.searchsorted(vocabulary, found.hash), len(vocabulary) - 1)
    known = vocabulary[at] == found.hash
    pairs = np.unique(found.text[known] * len(vocabulary) + at[known])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def fit_non_negative(
    rows: list[tuple[np.ndarray, int]], positives: int, features: int, prior: float, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk by Adam; ``rows`` holds each text's features, examples first."""
    text = np.repeat(np.arange(len(rows)), [len(r) for r, _ in rows])
    word = np.concatenate([r for r, _ in rows]).astype(np.int64) if rows else np.zeros(0, np.int64)
    copies = np.array([n for _, n in rows], float)
    share = np.where(np.arange(len(rows)) < positives, copies, 0.0)
    share /= share.sum()
    rest = np.where(np.arange(len(rows)) < positives, 0.0, copies)
    rest /= rest.sum()
    weights, bias = np.zeros(features), np.log(prior / (1 - prior))
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        g = bias + np.bincount(text, weights[word], len(rows))
        p = 1 / (1 + np.exp(-g))
        as_clean = np.logaddexp(0, g)
        clean_risk = rest @ as_clean - prior * (share @ as_clean)
        slope = rest * p - prior * share * p
        # Below zero the clean part is climbed back instead of descended.
        by_text = slope - prior * share * (1 - p) if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(word, by_text[text], features) + 1e-5 * weights, by_text.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learnable: Column,
    max_examples: int = 20_000,
    max_unlabelled: int = 40_000,
    max_words: int = 500,
    min_texts: int = 5,
    min_deviation: float = 6.0,
) -> WordModel:
    """Train on the documents for which ``learnable`` holds.

    At most about ``max_examples`` toxic and ``max_unlabelled`` other texts are
    used, chosen by a hash of their id. Words count as features if at least
    ``min_texts`` examples use them, ``min_deviation`` standard deviations more
    than unlabelled texts do. The class prior is the toxic share of labelled
    rows. A document with contradicting labels is toxic. Without any toxic or
    clean label, nothing is learned and every score equals the prior (0 if no
    labels exist).
    """
    marked = (
        labels.where(F.col("toxic").isNotNull() & learnable).groupBy("doc_id").agg(F.max("toxic").alias("marked_toxic"))
    )
    total, toxic = marked.agg(F.count("*"), F.coalesce(F.sum("marked_toxic"), F.lit(0))).first()
    prior = min(max(toxic / max(total, 1), 1e-6), 0.999)
    nothing = WordModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not toxic or toxic == total:
        return nothing
    texts = docs.where(learnable & F.col("text").isNotNull()).select("doc_id", "text")
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    # The ids drawn number about ``max_examples``, so every task can hold them.
    drawn = marked.where("marked_toxic = 1").where(draw < max_examples / toxic).select("doc_id")
    examples = texts.join(F.broadcast(drawn), "doc_id", "left_semi")
    others = texts.where(draw < max_unlabelled / max(docs.count(), 1))
    sample = examples.select("text", F.lit(1).alias("example"))
    sample = sample.unionByName(others.select("text", F.lit(0).alias("example")))

    def count_words(part: pa.RecordBatch) -> pa.RecordBatch:
        found = words(part["text"], IS_PUNCTUATION)
        order = np.lexsort((found.text, found.hash))
        word, text = found.hash[order], found.text[order]
        once = np.ones(len(word), bool)
        once[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
        is_example = part["example"].to_numpy(zero_copy_only=False)[text[once]]
        distinct, start = np.unique(word[once], return_index=True)
        uses = np.add.reduceat(np.stack([is_example, 1 - is_example]), start, axis=1) if len(start) else np.zeros((2, 0))
        arrays = [pa.array(distinct.view(np.int64)), *(pa.array(u.astype(np.int64)) for u in uses)]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "examples", "others"])

    counted = map_texts(sample, ["text", "example"], count_words, "word long, examples long, others long")
    sizes = {r["example"]: r["n"] for r in sample.groupBy("example").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return nothing
    a, b = F.col("examples") / sizes[1], F.col("others") / sizes[0]
    pooled = (F.col("examples") + F.col("others")) / (sizes[0] + sizes[1])
    error = F.sqrt(pooled * (1 - pooled) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    chosen = (
        counted.groupBy("word")
        .agg(F.sum("examples").alias("examples"), F.sum("others").alias("others"))
        .where(F.col("examples") >= min_texts)
        .withColumn("deviation", (a - b) / error)
        .where(F.col("deviation") >= min_deviation)
        .orderBy(F.desc("deviation"), "word")
        .limit(max_words)
        .select("word")
        .collect()
    )
    vocabulary = np.sort(np.array([r["word"] for r in chosen], np.int64).view(np.uint64))
    if not len(vocabulary):
        return nothing

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        text, word = used_words(part["text"], vocabulary)
        borders = np.searchsorted(text, np.arange(part.num_rows + 1))
        used = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(word, pa.int32()))
        return pa.RecordBatch.from_arrays([part["example"], used], names=["example", "used"])

    # Texts with the same features count together.
    rows = (
        map_texts(sample, ["text", "example"], encode, "example int, used array<int>")
        .groupBy("example", "used")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("example"), "used")
        .collect()
    )
    features = [(np.array(r["used"], np.int64), r["n"]) for r in rows]
    weight, bias = fit_non_negative(features, sum(r["example"] for r in rows), len(vocabulary), prior)
    return WordModel(vocabulary, weight, bias)


def toxicity_score(text: Column, model: WordModel) -> Column:
    """A text's score from 0 to 1; a null text counts as empty."""
    return text_column(model.score, "double")(text)
