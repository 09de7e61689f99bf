"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm import (
    hidden_markov,
    kneser_ney,
    language,
    lines,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    spans,
    tiling,
    toxicity,
)
from pricelake.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, score string, hash string"


def documents(spark, texts, **columns):
    """Documents with two columns whose names operators might use themselves."""
    lang, source = columns.get("lang", [None] * len(texts)), columns.get("source", [None] * len(texts))
    rows = [(i, t, lang[i], source[i], "own", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def made_up_words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    known = random.Random(0)
    words = ["".join(known.choices("abcdefghijklmnop", k=known.randint(2, 9))) for _ in range(vocabulary)]
    return rng.choices(words, k=count)


def prose(seed: int, count: int) -> str:
    return " ".join(made_up_words(seed, count))


# Nulls, empty and blank texts, a repeated row's text, separators only, other scripts, one long text.
ODD = [None, "", "  \n\t ", "one", "one", "... !!", "Ünïcode ‒ 漢字 <|endoftext|> it's", prose(1, 30_000)]


def test_piece_hashes_depend_on_bytes_alone():
    texts = pa.array(["one two", None, "", "two\x0bone  two", "x" * (3 << 20) + " one"])
    found = spans.words(texts)
    by_text = [found.hash[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:])]
    one, two = by_text[0]
    assert by_text[1:4] == [[], [], [two, one, two]]
    assert by_text[4][1] == one
    again = spans.words(pa.array(["y " + "x" * (3 << 20)]))
    assert again.hash[1] == by_text[4][0]


# --- packing


def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, prose(2, 500), prose(3, 900), "Don't stop, at 1234 %%% a|b <x> The the THE"]
    rows = packing.pack(documents(spark, texts), TOKENIZER, capacity=256).collect()
    full = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [x for r in pieces for x in r["ids"]]
        assert ids == [*full.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 256))
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256
    assert packing.pack(documents(spark, []), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_matching_places_every_piece_without_overlap(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 40), rng.integers(1, 60, 40))}
    places = packing.match_lengths(counts, 100)
    length = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(c) for c in counts.values()])
    sequence, offset = places.find(length, rank)
    order = np.lexsort((offset, sequence))
    ends = (offset + length)[order]
    starts = np.where(np.append(True, np.diff(sequence[order]) != 0), 0, np.append(0, ends[:-1]))
    assert (starts == offset[order]).all() and ends.max() <= 100
    assert len(np.unique(sequence)) == places.sequences
    large = np.bincount(sequence[3 * length > 100])
    assert large.max() <= 2


# --- toxicity


def test_toxicity_is_learned_from_examples_and_unlabelled_text(spark):
    rng = random.Random(5)
    toxic = [i % 5 == 0 for i in range(600)]
    # "grumblefrog" and "snotwaffle" are made-up insults.
    texts = [prose(i, 60) + (f" {rng.choice(['Grumblefrog!', 'snotwaffle'])} " if t else " ") + prose(-i, 9) for i, t in enumerate(toxic)]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 2], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(spark, texts), labels, F.col("doc_id") < 400)
    held_out = np.array([s >= 0.5 for s in model.score(pa.array(texts[400:]))])
    assert (held_out == toxic[400:]).mean() > 0.98
    scored = documents(spark, ODD).select("*", toxicity.toxicity_score(F.col("text"), model).alias("toxicity"))
    assert all(0 <= r["toxicity"] < 0.5 for r in scored.collect())
    nothing = toxicity.train_toxicity(documents(spark, []), labels.limit(0), F.lit(True))
    assert nothing.score(pa.array(["a", None])).max() < 0.5


# --- language


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": "kanotilume", "bb": "wörßschgtz", "cc": "éauxqlpird"}
    words = {k: ["".join(rng.choices(v, k=rng.randint(3, 8))) for _ in range(80)] for k, v in sounds.items()}
    lang = [rng.choice(list(words)) for _ in range(300)]
    texts = [" ".join(rng.choices(words[k], k=40)) for k in lang]
    docs = documents(spark, texts, lang=lang)
    known = language.learn_languages(docs, F.col("doc_id") < 200)
    rows = {r["doc_id"]: r for r in language.identify_language(docs, known).collect()}
    assert np.mean([rows[i]["lang_pred"] == lang[i] for i in range(200, 300)]) > 0.98
    odd = {r["doc_id"]: r for r in language.identify_language(documents(spark, ODD), known).collect()}
    assert [odd[i]["lang_pred"] == "und" for i in range(len(ODD))] == [True, True, True, False, False, True, False, False]
    unlearned = language.identify_language(docs, language.learn_languages(documents(spark, ODD), F.lit(True)))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}


# --- lines


def test_boilerplate_goes_and_copied_pages_stay(spark):
    notice, page = "Accept all biscuits", "\n".join(prose(900 + i, 8) for i in range(6))
    sites = [f"site{i % 12}" for i in range(48)]
    texts = [f"{prose(i, 9)}\n {notice} \n\n{prose(i + 100, 9)}\n{prose(i + 200, 9)}" for i in range(24)]
    texts += [page] * 22 + [f"{page}\n{notice}", None]
    rows = lines.drop_boilerplate(documents(spark, texts, source=sites), min_sites=10).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[:24]] == [t.replace(f" {notice} \n", "") for t in texts[:24]]
    assert all(r["text"] == page for r in rows[24:47]) and rows[47]["text"] is None
    assert [r["lines_removed"] for r in rows] == [1] * 24 + [0] * 22 + [1, 0]
    assert rows[0]["score"] == "own"
    few = lines.drop_boilerplate(documents(spark, texts, source=[f"site{i % 9}" for i in range(48)]), min_sites=10)
    assert few.agg(F.sum("lines_removed")).first()[0] == 0
    assert lines.drop_boilerplate(documents(spark, [])).count() == 0


def test_boilerplate_of_pages_with_one_line_of_their_own_goes(spark):
    texts = [f"Home | About\n{prose(i, 9)}\nAll rights reserved" for i in range(60)]
    docs = documents(spark, texts, source=[f"site{i % 20}" for i in range(60)])
    rows = lines.drop_boilerplate(docs, min_sites=10).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [prose(i, 9) for i in range(60)]


# --- near duplicates


def brute_force_groups(texts: list[str | None], size: int, percent: int) -> list[int]:
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_brute_force(spark, size, monkeypatch):
    # Lists of more than eight members are then compared in blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng, texts = random.Random(size), list(ODD[:-1])
    for base in range(12):
        words = made_up_words(base, 120, 5000)
        for _ in range(rng.choice([1, 2, 3, 40])):
            copy = list(words)
            for at in rng.sample(range(120), rng.choice([0, 1, 2, 4, 6, 9])):
                copy[at] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicates(documents(spark, texts), size).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == brute_force_groups(texts, size, 80)
    kept = near_duplicates.one_of_each_group(documents(spark, texts), size)
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if r["kept"]}
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


# --- decontamination


def test_reordered_items_are_found_and_clean_texts_are_not(spark):
    item = made_up_words(70, 40, 5000)
    parts = [item[25:], made_up_words(71, 30, 5000), item[:12], made_up_words(72, 5, 5000), item[12:25]]
    reordered = ", ".join(" ".join(p).upper() for p in parts)
    texts = [*ODD, " ".join(item), reordered, " ".join(item[:12]), reordered]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "one"), (None, "x")], "item_id long, text string")
    rows = tiling.find_leaks(documents(spark, texts), bench).orderBy("doc_id").collect()
    n = len(ODD)
    assert [(r["doc_id"], r["item_id"], r["matched_words"], r["tiles"]) for r in rows] == [
        (n, 7, 40, 1),
        (n + 1, 7, 40, 3),
        (n + 3, 7, 40, 3),
    ]
    clean = tiling.without_leaks(documents(spark, texts), bench)
    assert sorted(r["doc_id"] for r in clean.collect()) == [*range(n), n + 2]
    assert tiling.find_leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_the_longest_tile_is_marked_first():
    # Item words 0-9 stand in the document at 0-9, and words 5-19 at 20-34.
    item_at = np.array([*range(0, 6), *range(5, 16)])
    doc_at = np.array([*range(0, 6), *range(20, 31)])
    assert tiling.tile(item_at, doc_at, 5) == [(5, 20, 15), (0, 0, 5)]


# --- repeated passages


def brute_force_repeats(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("together", [4096, 3])
def test_repeated_passages_match_brute_force(spark, together, monkeypatch):
    # With 3, most anchors have too many regions to be sorted and are compared by passage.
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    rng, texts = random.Random(together), [*ODD[:-1], "ab " * 200, prose(50, 60), prose(50, 60)]
    passages = [prose(60 + i, 70) for i in range(4)]
    for i in range(40):
        source = rng.choice(passages)
        low = rng.randrange(150)
        texts.append(prose(1000 + i, 20) + source[low : low + rng.choice([199, 200, 201, 260, 400])] + prose(2000 + i, 20))
    rows = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    got = [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows]
    assert got == brute_force_repeats(texts, 200)
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_suffixes_sort_like_bytes():
    rng = random.Random(3)
    strings = ["".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(200)]
    suffixes = repeats.Suffixes(strings)
    order = suffixes.sort(np.zeros(200, int), np.full(200, 200))
    assert [strings[i] for i in order] == sorted(strings)


# --- neighbours


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(20, 8))
    vectors = centers[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 8)) * 0.4
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    rows += [(2000, None, ""), (2020, [0.0] * 8, ""), (2040, [float("nan")] * 8, ""), (2060, [1.0, None] * 4, ""), (0, vectors[0].tolist(), "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, leaf_size=32).collect()
    hits, total = 0, 0
    for q in range(0, 1500, 20):
        score = (vectors * vectors[q]).sum(1)
        true = [i for i in np.lexsort((np.arange(1500), -score)).tolist() if i != q][:5]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(r["score"] == score[r["vec_id"]] for r in mine)
        hits, total = hits + len({r["vec_id"] for r in mine} & set(true)), total + 5
    assert len(found) == total and hits / total >= 0.9
    assert neighbours.nearest_vectors(table.where("vec_id >= 2000"), F.lit(True)).count() == 0


# --- language models


def test_likelihood_equals_the_plain_forward_recursion():
    rng = np.random.default_rng(4)
    move, start = rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(3))
    model = hidden_markov.StateModel(start, move, rng.dirichlet(np.ones(50), 3).T)
    size = [1, 63, 64, 65, 700]
    groups, borders = rng.integers(0, 50, sum(size)), np.concatenate([[0], np.cumsum(size)])
    for low, high, got in zip(borders[:-1], borders[1:], hidden_markov.log_likelihood(model, groups, borders)):
        state, log = start * model.emit[groups[low]], 0.0
        for g in groups[low + 1 : high]:
            log, state = log + np.log(state.sum()), (state / state.sum()) @ move * model.emit[g]
        assert got == pytest.approx(log + np.log(state.sum()))


def test_expected_counts_run_through_whole_texts():
    rng = np.random.default_rng(5)
    move, start = np.array([[0.9, 0.1], [0.2, 0.8]]), np.array([0.7, 0.3])
    model = hidden_markov.StateModel(start, move, rng.dirichlet(np.ones(50), 2).T)
    size = [1, 64, 65, 150]
    groups, borders = rng.integers(0, 50, sum(size)), np.concatenate([[0], np.cumsum(size)])
    starts, moves = np.zeros(2), np.zeros((2, 2))
    for low, high in zip(borders[:-1], borders[1:]):
        emit = model.emit[groups[low:high]]
        forward, backward = [start * emit[0]], [np.ones(2)]
        for e in emit[1:]:
            forward.append(forward[-1] @ move * e)
        for e in emit[:0:-1]:
            backward.append(move @ (e * backward[-1]))
        backward.reverse()
        total = forward[-1].sum()
        starts += forward[0] * backward[0] / total
        for f, e, b in zip(forward, emit[1:], backward[1:]):
            moves += move * np.outer(f, e * b) / total
    found = hidden_markov.expected_counts(model, groups, borders)
    # What follows a cut after 64 words does not change the states before it.
    assert found.start == pytest.approx(starts, abs=0.05)
    assert found.move == pytest.approx(moves, rel=0.03)
    assert found.start.sum() == pytest.approx(len(size))
    assert found.move.sum() == pytest.approx(sum(size) - len(size))
    assert found.emit.sum() == pytest.approx(sum(size))


def test_unseen_words_get_a_fair_share(spark):
    # Half of the words of the held-out texts are new.
    texts = [" ".join(made_up_words(i % 7, 60, 400) + made_up_words(1000 + i, 30 * (i % 3 == 0), 5000)) for i in range(240)]
    rows = hidden_markov.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0, states=2).collect()
    held_out = [r for r in rows if r["doc_id"] % 3 == 0]
    assert sum(r["n_tokens"] - r["n_known"] for r in held_out) > 0
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_text_scores_beat_single_word_counts(spark):
    # Two made-up languages: the states have to tell them apart.
    texts = [" ".join(f"{'xy'[i % 2]}{w}" for w in made_up_words(i, 80, 60)) for i in range(300)] + ODD[:-1]
    rows = hidden_markov.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0, states=2, frequent_words=50).orderBy("doc_id").collect()
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts: dict = {}
    for i, ws in enumerate(words):
        for w in ws if i % 3 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r, ws in zip(rows, words):
        base = sum(log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in ws)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
    held_out = [r for r in rows[:300] if r["doc_id"] % 3 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 10 * len(held_out)
    assert hidden_markov.score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_junk_is_less_likely_than_trusted_text(spark):
    texts = [prose(i, 300) for i in range(200)] + [" ".join(f"{w}%%%" for w in made_up_words(i, 60)) for i in range(50)] + ODD
    lang = [("aa", "bb", None)[i % 3] for i in range(len(texts))]
    docs = documents(spark, texts, lang=lang)
    rows = kneser_ney.judge_quality(docs, docs.where("doc_id < 100").select("doc_id")).orderBy("doc_id").collect()
    assert np.mean([r["keep"] for r in rows[:200]]) > 0.95
    assert not any(r["keep"] for r in rows[200:250])
    assert [r["perplexity"] is None for r in rows[250:253]] == [True, True, False]
    unlearned = kneser_ney.judge_quality(docs, docs.limit(0).select("doc_id"))
    assert unlearned.where("keep").count() == len(texts) - 2


def plain_kneser_ney(texts: list[list[str]]):
    """The probability of a word after three others, and all known words, straight from the definition."""
    counts: list[dict] = [{} for _ in range(4)]
    for words in texts:
        row = ["<s>"] * 3 + words + ["</s>"]
        for i in range(3, len(row)):
            gram = tuple(row[i - 3 : i + 1])
            counts[3][gram] = counts[3].get(gram, 0) + 1
    for order in (2, 1, 0):
        for gram in counts[order + 1]:
            counts[order][gram[1:]] = counts[order].get(gram[1:], 0) + 1
    off, contexts = [], []
    for table in counts:
        n = [max(sum(c == i for c in table.values()), 1) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        off.append([min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)])
        sums: dict = {}
        for gram, c in table.items():
            total, freed = sums.get(gram[:-1], (0, 0.0))
            sums[gram[:-1]] = total + c, freed + off[-1][min(c, 3) - 1]
        contexts.append(sums)

    def probability(gram):
        if not gram:
            return 1 / (len(counts[0]) + 1)
        total, freed = contexts[len(gram) - 1].get(gram[:-1], (0, 0))
        if not total:
            return probability(gram[1:])
        c = counts[len(gram) - 1].get(gram, 0)
        return (c - off[len(gram) - 1][min(c, 3) - 1] if c else 0) / total + freed / total * probability(gram[1:])

    return probability, [gram[0] for gram in counts[0]]


@pytest.mark.parametrize("in_place", [0, 20, 1_000_000])
def test_perplexity_equals_the_plain_definition(spark, in_place):
    texts = [" , ".join([" ".join(made_up_words(i, 12, 30)), " ".join(made_up_words(i + 50, 9, 40))]) for i in range(40)]
    texts[30:34] = ["of of of of of", "", f"{texts[0]} {texts[0]}", "?!"]
    probability, known = plain_kneser_ney([t.split() for t in texts[:30]])
    assert sum(probability((*texts[0].split()[:3], w)) for w in [*known, "unknown"]) == pytest.approx(1)
    docs = documents(spark, texts)
    model, unknown = kneser_ney.learn_grams(kneser_ney.count_grams(docs.where("doc_id < 30")))
    rows = kneser_ney.perplexities(docs, model, unknown, ["doc_id"], in_place).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        row = ["<s>"] * 3 + text.split() + ["</s>"]
        logs = [np.log(probability(tuple(row[i - 3 : i + 1]))) for i in range(3, len(row))]
        assert r["perplexity"] == (pytest.approx(np.exp(-np.mean(logs))) if text else None)


def test_repeated_words_are_less_likely_than_trusted_text(spark):
    # Made up: each word of the trusted texts is followed by one of three others, never by itself.
    known, rng = sorted(set(made_up_words(0, 500, 60))), random.Random(0)
    walks = [np.cumsum(rng.choices([1, 2, 3], k=200)) % len(known) for _ in range(200)]
    texts = [" ".join(known[i] for i in walk) for walk in walks] + [" ".join([w] * 80) for w in known[:20]]
    docs = documents(spark, texts)
    rows = kneser_ney.judge_quality(docs, docs.where("doc_id < 150").select("doc_id")).orderBy("doc_id").collect()
    assert np.mean([r["keep"] for r in rows[:200]]) > 0.9
    assert not any(r["keep"] for r in rows[200:])


def test_judging_quality_leaves_only_its_result_on_disk(spark):
    docs = documents(spark, [prose(i, 40) for i in range(20)])
    folder = Path(work_dir(spark, "kneser_ney").removeprefix("file:")).parent
    before = set(folder.glob("*"))
    rows = kneser_ney.judge_quality(docs, docs.select("doc_id"))
    (left,) = set(folder.glob("*")) - before
    assert rows.count() == spark.read.parquet(str(left)).count() == 20


def test_columns_of_any_name_pass_through(spark):
    names = ["kept", "kept_id", "boilerplate_lines", "doc", "lines", "left", "class", "text_hash"]
    rows = [(i, f"{prose(i, 30)}\nSign up for our letter", f"site{i % 12}", *names) for i in range(24)]
    docs = spark.createDataFrame([*rows, rows[0]], ["doc_id", "text", "source", *names])
    cleaned = lines.drop_boilerplate(docs)
    assert cleaned.where("lines_removed = 1").count() == 25
    kept = near_duplicates.one_of_each_group(cleaned.select(*docs.columns))
    assert kept.columns == docs.columns and kept.count() == 24
    assert kept.select(*names).distinct().collect() == [tuple(names)]
