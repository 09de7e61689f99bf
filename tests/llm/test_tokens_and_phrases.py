"""Sentence pieces, token alignment and collocations against plain versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm import collocations, sentence_pieces, token_alignment
from pricelake.llm.marked_words import LEARNED_AT_ONCE, WordTable, marked_words

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: nothing, only spaces, marks of the token tables, wide spaces, control signs, no spaces at all.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  ", "x  y\n z\n\n  w", "　 y", "x  y", "a▁b", "▁ b ▁",
    "tab\t x \r\n", "<s> </s> <|endoftext|> <0x41>", "漢字 仮名 \x00 é", "🙂 🙂x  🙂", "n" * 20_000, "it's  I'll 12,345.60!",
]


def prose(seed: int, count: int, vocabulary: int = 60) -> str:
    rng, known = random.Random(seed), random.Random(0)
    words = ["".join(known.choices("abdeginorstÉß", k=known.randint(2, 8))) for _ in range(vocabulary)]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", ".\n"]) for _ in range(count))


def documents(spark, texts):
    """Documents with columns whose names operators might use themselves."""
    rows = [(i // 2, t, ("xx", None, "yy")[i % 3], "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, block string, words int")


TEXTS = [*ODD, *(prose(i, 300) for i in range(12)), prose(3, 300)]


def test_marked_words_add_up_to_the_text():
    words = marked_words(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        numbers = words.number[words.first[i] : words.first[i + 1]].tolist()
        assert b"".join(words.distinct[n] for n in numbers).decode() == (f" {text}" if text else "")
    assert len(set(words.distinct)) == len(words.distinct)


def test_a_full_word_table_starts_anew():
    learned = []
    table = WordTable(learned.extend, learned.clear, most=2)
    assert table.rows([b"a", b"b", b"c"]).tolist() == [0, 1, 2]
    assert table.rows([b"c", b"d"]).tolist() == [0, 1] and learned == [b"c", b"d"]


def test_a_word_table_learns_a_bounded_number_of_words_at_once():
    groups = []
    table = WordTable(groups.append, groups.clear)
    words = [b"%d" % i for i in range(2 * LEARNED_AT_ONCE + 5)]
    assert table.rows(words).tolist() == list(range(len(words)))
    assert [len(g) for g in groups] == [LEARNED_AT_ONCE, LEARNED_AT_ONCE, 5]


def test_pieces_stay_right_when_the_word_table_starts_anew():
    coder = sentence_pieces.PieceCoder(PIECES)
    coder.table.most = 3
    for text in ("one two three four five", "six seven", "eight nine ten eleven", "one"):
        assert coder.encode(pa.array([text])).to_pylist() == [coder.model.encode(text, add_bos=True, add_eos=True)]


def test_pieces_are_the_librarys(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    docs = documents(spark, TEXTS).coalesce(2)
    ids = sentence_pieces.piece_ids(F.col("text"), PIECES)
    rows = docs.select("words", ids.alias("ids")).withColumn("back", sentence_pieces.piece_text(F.col("ids"), PIECES))
    for row in rows.collect():
        expected = model.encode(TEXTS[row["words"]] or "", add_bos=True, add_eos=True)
        assert row["ids"] == expected and row["back"] == model.decode(expected)
    for row in sentence_pieces.round_trip(docs, PIECES).where("doc_id = 2").collect():
        assert row["n_tokens"] in (3, 4) and len(row["ids_sha256"]) == len(row["decoded_sha256"]) == 64
    assert sentence_pieces.round_trip(docs.limit(0), PIECES).count() == 0


def plain_alignment(texts):
    """Links by comparing byte ranges, groups by common ends, counts over all texts."""
    tool = token_alignment.Aligner(BYTES, PIECES)
    counts, found = Counter(), []
    for text in texts:
        whole = f" {text}" if text else ""
        a = tool.first.encode(whole, add_special_tokens=False).ids
        b = tool.second.encode(text or "")
        spans = []
        for ids, of in ((a, tool.first_bytes), (b, tool.second_bytes)):
            ends = [sum(map(len, map(of.__getitem__, ids[: i + 1]))) for i in range(len(ids))]
            spans.append(list(zip([0, *ends], ends, ids)))
        if any(b"".join(of[i] for i in ids) != whole.encode() for ids, of in ((a, tool.first_bytes), (b, tool.second_bytes))):
            spans = [[], []]
        links = [(x, y) for s, e, x in spans[0] for t, u, y in spans[1] if s < u and t < e]
        groups, low = [], 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(i) for _, e, i in side if low < e <= end) for side in spans))
            low = end
        counts.update(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(spans[0]), len(spans[1]), len(groups), links, digest))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (i // 2, a, b, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for i, (a, b, g, links, digest) in enumerate(found)
    ]


def test_alignment_equals_the_plain_version(spark):
    texts = [t for t in TEXTS if len(t or "") < 10_000]
    rows = token_alignment.align_tokens(documents(spark, texts).repartition(3), BYTES, PIECES)
    assert sorted(map(tuple, rows.collect())) == sorted(plain_alignment(texts))
    assert token_alignment.align_tokens(documents(spark, []), BYTES, PIECES).count() == 0


def plain_collocations(docs, least, most):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_keys_are_counted_without_a_copy():
    keys = np.tile(np.arange(1000, dtype=np.uint64), 1000)
    tracemalloc.start()
    try:
        found, n = collocations.count_keys(keys)
        assert tracemalloc.get_traced_memory()[1] < keys.nbytes / 2
    finally:
        tracemalloc.stop()
    assert found.tolist() == list(range(1000)) and set(n.tolist()) == {1000}
    assert [len(x) for x in collocations.count_keys(keys[:0])] == [0, 0]


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_the_plain_version(spark, shards):
    # A set phrase in capitals, cut by a tab once, and a text of one repeated word.
    texts = [*TEXTS, *(f"{prose(i, 40)}New  York\tCity Hall. {prose(i + 90, 40)}" for i in range(20)), "so " * 300]
    texts += [prose(i, 400, vocabulary=10) for i in range(9)]
    docs = documents(spark, texts)
    expected = plain_collocations([(r["lang"] or "und", r["text"]) for r in docs.collect()], 5, 40)
    found = collocations.collocations(docs.repartition(3), least=5, shards=shards, most=40)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50
    if shards == 1:
        assert collocations.collocations(docs.limit(0)).count() == 0
