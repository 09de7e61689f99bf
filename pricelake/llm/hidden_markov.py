"""A hidden Markov language model trained on a whole corpus.

Every word is emitted by one of a few hidden states, which follow each other by
fixed probabilities; the states come to stand for languages and kinds of text.
A state chooses among a fixed number of word groups, and a group chooses its
word by how often the corpus has it. Words are grouped by hash. The frequent ones
have most of the groups; all others share a few with the words never seen, which
count as one word in each. The states' table is therefore bounded, while counts
of single words, which are not, stay in a Spark table: the most frequent words
are looked up in place, all others by a join.

Training repeats Baum-Welch steps. Each task adds up how often each state is
expected to emit each group and to follow each other state, and the sums over
all tasks make the next model. A text's likelihood sums over all ways through
the states, without cutting the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import slices, stored
from pricelake.llm.spans import mix, words

GROUPS = 1 << 16
# The last groups hold all words but the frequent ones.
OTHERS = 1 << 8
# The hash of the token that closes every text.
END = np.uint64(0x5DEECE66D)
# Words between two points where stretches of a text are joined.
STRETCH = 64
# Distinct words that a task holds before passing their counts on.
HELD_WORDS = 4_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and the texts' borders."""
    found = words(texts)
    count = np.diff(found.first)
    out = np.full(len(found) + len(count), END, np.uint64)
    out[np.arange(len(found)) + found.text] = found.hash
    return out, np.concatenate([[0], np.cumsum(count + 1)])


def look_up(word: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are among the sorted ``known`` ones, and where."""
    if not len(known):
        return np.zeros(len(word), bool), np.zeros(len(word), np.int64)
    # Distinct words in order are found many times faster than all words as they come.
    distinct, place = np.unique(word, return_inverse=True)
    at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
    return (known[at] == distinct)[place], at[place]


def group(word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's group, ``frequent`` being whether it is a frequent word."""
    own = (mix(word) >> np.uint64(48)).astype(np.int64) % (GROUPS - OTHERS)
    return np.where(frequent, own, GROUPS - OTHERS + (word % np.uint64(OTHERS)).astype(np.int64))


@dataclass
class StateModel:
    """``emit[g, s]``: probability of word group g in state s; ``move[s, t]``: of t after s."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Expected:
    """Expected numbers of starts, moves and emissions."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def model(self, unseen: float, strength: float = 500.0) -> StateModel:
        """Probabilities; each state's groups are smoothed by the corpus's with the weight of ``strength`` words.

        Words never seen get the weight of ``unseen`` words in each of their
        groups, dealt to the states by their size.
        """
        counts = self.emit.astype(float)
        counts[-OTHERS:] += unseen * (self.emit.sum(0) + 1) / (self.emit.sum() + len(self.start))
        corpus = (counts.sum(1) + 1e-3) / (counts.sum() + 1e-3 * len(counts))
        emit = (counts + strength * corpus[:, None]) / (counts.sum(0) + strength)
        move = self.move + 1.0
        start = self.start + 1.0
        return StateModel(start / start.sum(), move / move.sum(1, keepdims=True), emit)


def stretches(borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into stretches: each one's text, first token and length."""
    size = np.diff(borders)
    count = -(-size // STRETCH)
    text = np.repeat(np.arange(len(size)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
    return text, borders[text] + start, np.minimum(STRETCH, size[text] - start)


def expected_counts(model: StateModel, groups: np.ndarray, borders: np.ndarray) -> Expected:
    """One Baum-Welch step over whole texts, all their stretches side by side.

    A first forward pass finds the states in which each stretch leaves its text
    to the next one, which begins in them. Looking back ends with the stretch.
    """
    text, first, length = stretches(borders)
    order = np.argsort(-length, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    # Stretches that go on in another one are full, so they come first in this order.
    next_ones = np.flatnonzero(text[1:] == text[:-1]) + 1
    before, after_cut = place[next_ones - 1], place[next_ones]
    first, length = first[order], length[order]
    steps = int(length[0]) if len(length) else 0
    active = [int(np.searchsorted(-length, -t)) for t in range(steps)]
    enter = np.tile(model.start, (len(first), 1))
    if len(before):
        state = np.tile(model.start, (len(before), 1))
        for t in range(STRETCH):
            state = (state @ model.move if t else state) * model.emit[groups[first[before] + t]]
            state /= state.sum(1, keepdims=True)
        enter[after_cut] = state @ model.move
    forward, emitted, scale = [], [], []
    for t, n in enumerate(active):
        emit = model.emit[groups[first[:n] + t]]
        here = (forward[-1][:n] @ model.move if t else enter) * emit
        total = here.sum(1, keepdims=True)
        forward.append(here / total), emitted.append(emit), scale.append(total)
    out = Expected(np.zeros(len(model.start)), np.zeros_like(model.move), np.zeros_like(model.emit))
    after = np.zeros((0, len(model.start)))
    # How likely each word is in each state; groups are summed up once, not at every step.
    shares = np.empty((len(model.start), len(groups)))
    for t in range(steps - 1, -1, -1):
        backward = np.ones((active[t], len(model.start)))
        backward[: len(after)] = after @ model.move.T
        share = forward.pop() * backward
        shares[:, first[: active[t]] + t] = share.T
        after = emitted.pop() * backward / scale[t]
        if t:
            out.move += model.move * (forward[-1][: active[t]].T @ after)
        else:
            begins = np.ones(len(first), bool)
            begins[after_cut] = False
            out.start += share[begins].sum(0)
            if len(before):
                out.move += model.move * (state.T @ after[after_cut])
    for s, weights in enumerate(shares):
        out.emit[:, s] = np.bincount(groups, weights, len(out.emit))
    return out


def log_likelihood(model: StateModel, groups: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Natural log of each text's exact probability as a sequence of word groups.

    The scaled forward recursion runs over all stretches at once, from every
    state each could begin in; stretches of a text are then chained.
    """
    states = len(model.start)
    text, first, length = stretches(borders)
    order = np.argsort(-length, kind="stable")
    through = np.zeros((len(text), states, states))
    log = np.zeros(len(text))
    for t in range(int(length.max()) if len(length) else 0):
        rows = order[: int(np.searchsorted(-length[order], -t))]
        emit = model.emit[groups[first[rows] + t]]
        if t == 0:
            ways = np.einsum("st,nt->nst", np.eye(states), emit)
        else:
            ways = (ways[: len(rows)].reshape(-1, states) @ model.move).reshape(-1, states, states) * emit[:, None, :]
        if t % 16 == 15:
            total = ways.sum((1, 2))
            log[rows] += np.log(total)
            ways /= total[:, None, None]
        through[rows] = ways
    count = np.bincount(text, minlength=len(borders) - 1)
    at = np.cumsum(count) - count
    texts = np.argsort(-count, kind="stable")
    out, state = np.zeros(len(count)), np.tile(model.start, (len(count), 1))
    for i in range(int(count.max()) if len(count) else 0):
        rows = texts[: int(np.searchsorted(-count[texts], -i))]
        part = at[rows] + i
        here = np.einsum("ns,nst->nt", state[rows], through[part])
        total = here.sum(1)
        out[rows] += np.log(total) + log[part]
        state[rows] = (here / total[:, None]) @ model.move
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every distinct token of the texts, a closing token for each text included."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        word, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        return word, np.bincount(place, np.concatenate([n for _, n in parts]), len(word)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            word, n = merged(held)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(np.unique(tokens(part["text"])[0], return_counts=True))
                if sum(len(w) for w, _ in held) > HELD_WORDS:
                    held[:] = [merged(held)]
                    if len(held[0][0]) > HELD_WORDS // 2:
                        yield passed_on()
        if held:
            yield passed_on()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def first_model(
    texts: pa.Array, frequent: np.ndarray, unseen: float, states: int, rounds: int, seed: int = 0
) -> StateModel:
    """Starting values from some texts: states begin with a random share of each text."""
    random = np.random.default_rng(seed)
    word, borders = tokens(texts)
    groups = group(word, look_up(word, frequent)[0])
    share = np.repeat(random.dirichlet(np.full(states, 0.3), len(texts)), np.diff(borders), axis=0)
    emit = np.stack([np.bincount(groups, share[:, s], GROUPS) for s in range(states)], axis=1)
    model = Expected(np.ones(states), np.eye(states) * 50.0 * states + 1, emit).model(unseen)
    for _ in range(rounds):
        model = expected_counts(model, groups, borders).model(unseen)
    return model


def train_states(
    docs: DataFrame,
    frequent: np.ndarray,
    unseen: float,
    states: int = 6,
    rounds: int = 3,
    first_texts: int = 2000,
    first_chars: int = 20_000,
    first_rounds: int = 15,
) -> StateModel:
    """Train on every text, whole.

    Only the starting values come from a sample: about ``first_texts`` rows
    drawn from those with texts of at most ``first_chars`` characters, so that
    it has a bound. ``frequent`` are the sorted frequent words, and ``unseen``
    the weight of words never seen in each of their groups.
    """
    spark = docs.sparkSession
    short = docs.select("text").where(F.coalesce(F.length("text"), F.lit(0)) <= first_chars)
    few = short.where(F.rand(1) < first_texts / max(short.count(), 1)).toArrow()
    model = first_model(few["text"].combine_chunks(), frequent, unseen, states, first_rounds)
    known = spark.sparkContext.broadcast(frequent)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model, total = shared.value, None
            for batch in batches:
                for part in slices(batch, "text"):
                    word, borders = tokens(part["text"])
                    found = expected_counts(model, group(word, look_up(word, known.value)[0]), borders)
                    if total is None:
                        total = found
                    else:
                        total.start += found.start
                        total.move += found.move
                        total.emit += found.emit
            if total is not None:
                # One row per 1024 groups, so that the sums are spread over tasks.
                blocks = np.concatenate([total.emit.reshape(GROUPS // 1024, -1), np.zeros((1, 1024 * states))])
                blocks[-1, : states * (states + 1)] = np.concatenate([total.start, total.move.ravel()])
                values = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(blocks) + 1) * blocks.shape[1], pa.int32()), pa.array(blocks.ravel())
                )
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), values], names=["block", "counts"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                width = 1024 * states
                counts = batch["counts"].flatten().to_numpy().reshape(-1, width)
                for block, row in zip(batch["block"].to_pylist(), counts):
                    sums[block] = sums.get(block, 0) + row
            if sums:
                values = pa.array([sums[b] for b in sums], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), values], names=["block", "counts"])

        schema = "block long, counts array<double>"
        summed = docs.select("text").mapInArrow(run, schema).repartition("block").mapInArrow(add, schema).toArrow()
        if not summed.num_rows:
            return model
        rows = np.array(summed.sort_by("block")["counts"].to_pylist())
        last = rows[-1]
        model = Expected(
            last[:states], last[states : states * (states + 1)].reshape(states, states), rows[:-1].reshape(GROUPS, states)
        ).model(unseen)
        shared.unpersist()
    return model


SUMS = (
    "doc_id long, n_tokens long, n_known long, base_log double, word_log double, rest_log double, rare array<long>"
)


def score_texts(docs: DataFrame, learnable: Column, states: int = 6, frequent_words: int = 1_000_000) -> DataFrame:
    """Log10 probabilities of every text under the hidden Markov model and under single word counts.

    Takes ``doc_id`` and ``text``; a null text counts as empty. Word counts and
    the model are learned from the rows for which ``learnable`` holds. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (sum of log10 of add-one word
    probabilities) and ``score``. Words that training never saw count as one
    word in ``base_score`` and as ``OTHERS`` words by hash in ``score``, which
    together are as frequent as all words seen once, if not more. Without training rows
    every word is unknown.
    At most ``frequent_words`` words are looked up in place; the others, of
    which each text has few, are joined.
    """
    spark = docs.sparkSession
    learned = docs.where(learnable)
    counts = stored(count_words(learned), "hidden_markov")

    by_count = counts.groupBy("n").agg(F.count("*").alias("words"))
    sizes = by_count.orderBy(F.desc("n")).toArrow()
    n, many = sizes["n"].to_numpy(), sizes["words"].to_numpy()
    train_tokens, vocabulary = int((n * many).sum()), int(many.sum())
    fits = np.flatnonzero(np.cumsum(many) <= frequent_words)
    least = int(n[fits[-1]]) if len(fits) else 1 << 62
    frequent = counts.where(F.col("n") >= least).toArrow()
    words_known, words_n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(words_known)
    words_known, words_n = words_known[order], words_n[order]
    # Words seen once tell how much room words never seen need; a group of them weighs at least one word.
    unseen = max(many[n == 1].sum() / OTHERS, 1.0)
    totals = np.bincount(group(words_known, np.ones(len(words_known), bool)), words_n, GROUPS).astype(float)
    totals[-OTHERS:] += unseen
    part = F.col("word").bitwiseAND(OTHERS - 1).alias("part")
    for r in counts.where(F.col("n") < least).groupBy(part).agg(F.sum("n").alias("n")).collect():
        totals[GROUPS - OTHERS + r["part"]] += r["n"]
    model = train_states(learned, words_known, unseen, states)
    # Groups without words are never looked up.
    shared = spark.sparkContext.broadcast((model, words_known, words_n, np.log10(np.where(totals > 0, totals, 1))))
    base_total = float(np.log10(train_tokens + vocabulary + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, known_n, group_log = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                word, borders = tokens(part["text"])
                found, at = look_up(word, known)
                groups, size = group(word, found), np.diff(borders)
                count = np.ones(len(word), np.int64)
                count[found] = known_n[at[found]]
                first = borders[:-1]
                base = np.add.reduceat(np.where(found, np.log10(count + 1.0), 0.0), first)
                own = np.add.reduceat(np.where(found, np.log10(count), 0.0), first)
                rest = log_likelihood(model, groups, borders) / np.log(10) - np.add.reduceat(group_log[groups], first)
                rare_at = np.concatenate([[0], np.cumsum(np.add.reduceat(~found, first, dtype=np.int64))])
                rare = pa.ListArray.from_arrays(pa.array(rare_at, pa.int32()), pa.array(word[~found].view(np.int64)))
                known_count = size - np.diff(rare_at)
                arrays = [part["doc_id"], *map(pa.array, (size, known_count, base, own, rest)), rare]
                yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in SUMS.split(", ")])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SUMS)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "hidden_markov")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
            F.sum(F.log10(F.coalesce(F.col("n").cast("double"), F.lit(float(unseen))))).alias("rare_own"),
        )
    )
    none = F.lit(0.0)
    return scored.drop("rare").join(rare.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_log") + F.coalesce("rare_base", none) - F.col("n_tokens") * base_total).alias("base_score"),
        (F.col("word_log") + F.coalesce("rare_own", none) + F.col("rest_log")).alias("score"),
    )
