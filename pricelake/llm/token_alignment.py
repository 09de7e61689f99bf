"""Align the tokens of two tokenizers over the same texts and count which ids meet.

Where both tokenizers end a token at the same byte, a group ends. Most groups
hold one token of each, with the same bytes. For these an array maps the first
tokenizer's id straight to the second's, and each task counts them in one vector
as long as the vocabulary. Only the links of other groups are counted as pairs
of ids and move between tasks, summed per block of texts beforehand. The totals
then return to the blocks they came from, so that every document can be judged
by the counts of its own links.

Both tokenizers are asked only once per worker about each distinct word (with
the spaces before it), as neither joins a word with the space that follows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.frames import slices, stored
from pricelake.llm.marked_words import Lists, WordTable, flat, marked_words, ranges
from pricelake.llm.sentence_pieces import MARK, words_stand_alone


# Words whose alignment a worker remembers, at up to a kilobyte each.
REMEMBERED = 150_000
# Text bytes of a block, all of whose tokens a worker holds at once.
BLOCK_BYTES = 2 << 20


def byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    are the characters from 256 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or (0xA1 <= b and b != 0xAD)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def joined_bytes(tokens: pa.LargeBinaryArray, ids: np.ndarray) -> bytes:
    """The bytes of the tokens with the given ids, one after the other."""
    data = tokens.take(pa.array(ids)).buffers()[2]
    return data.to_pybytes() if data is not None else b""


class Aligner:
    """Groups and links of the two tokenizers' tokens, per distinct word."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        if not words_stand_alone(self.second):
            raise ValueError(f"{piece_path} joins pieces over spaces")
        with open(byte_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        of = byte_level_characters()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in vocabulary.items():
            if all(c in of for c in token):
                self.first_bytes[i] = bytes(of[c] for c in token)
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.vocab_size())]
        by_bytes = {b: i for i, b in reversed(list(enumerate(self.second_bytes))) if b and not self.second.is_byte(i)}
        self.same = np.array([by_bytes.get(b, -1) for b in self.first_bytes], np.int64)
        self.first_length = np.array([len(b) for b in self.first_bytes], np.int64)
        self.second_length = np.array([len(b) for b in self.second_bytes], np.int64)
        self.first_tokens, self.second_tokens = (pa.array(x, pa.large_binary()) for x in (self.first_bytes, self.second_bytes))
        # Every id followed by each of the signs that may come after it.
        largest = max(len(self.first_bytes), len(self.second_bytes))
        self.names = [b"%d%s" % (i, sign) for i in range(largest) for sign in (b",", b"|", b";")]
        self._forget()
        self.table = WordTable(self._learn, self._forget, most=REMEMBERED)

    def _piece_bytes(self, i: int) -> bytes:
        if self.second.is_control(i) or self.second.is_unknown(i):
            return b""
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(MARK, " ").encode()

    def _forget(self) -> None:
        # Each group's ids, closed by a semicolon.
        self.text: list[bytes] = []
        # Per word: its tokens by either tokenizer and its groups, all 0 if the bytes do not add up to the word.
        self.sizes = np.zeros((0, 3), np.int64)
        # Ids of one-to-one groups, and the other links as ``first id << 32 | second id``.
        self.plain, self.links = Lists(np.int64), Lists(np.int64)

    def _learn(self, words: Sequence[bytes]) -> None:
        whole = [w.decode() for w in words]
        first = [x.ids for x in self.first.encode_batch_fast(whole, add_special_tokens=False)]
        # This tokenizer puts the first space before a text itself.
        second = self.second.encode([w[1:] for w in whole], num_threads=1)
        sides, joined = (flat(first), flat(second)), b"".join(words)
        if joined_bytes(self.first_tokens, sides[0][0]) != joined or joined_bytes(self.second_tokens, sides[1][0]) != joined:
            for ids, of in ((first, self.first_bytes), (second, self.second_bytes)):
                for k, word in enumerate(words):
                    if b"".join([of[i] for i in ids[k]]) != word:
                        first[k], second[k] = [], []
            sides = flat(first), flat(second)
        self._align(np.where(sides[0][1] > 0, [len(w) for w in words], 0), *sides)

    def _align(
        self, size: np.ndarray, first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
    ) -> None:
        """Add the groups and links of words of the given byte sizes, from both sides' ids and numbers of ids.

        Two tokens share bytes exactly if one stretch between neighbouring token
        ends, of either side, lies in both. So each stretch is one link.
        """
        (a, a_size), (b, b_size) = first, second
        end_a, end_b = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        end = np.union1d(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, end), np.searchsorted(end_b, end)
        closes = (end_a[at_a] == end) & (end_b[at_b] == end)
        group_end = end[closes]
        word_end = np.cumsum(size)
        # A group of one link holds one token of either side.
        alone = closes & np.concatenate([[True], closes])[:-1]
        plain = alone & (self.same[a[at_a]] == b[at_b])
        word = np.searchsorted(word_end, end)
        per_word = [np.bincount(word[chosen], minlength=len(size)) for chosen in (closes, plain, ~plain)]
        self.sizes = np.concatenate([self.sizes, np.stack([a_size, b_size, per_word[0]], axis=1)])
        self.plain.append(a[at_a[plain]], per_word[1])
        self.links.append(a[at_a[~plain]] << 32 | b[at_b[~plain]], per_word[2])

        group_a, group_b = np.searchsorted(group_end, end_a), np.searchsorted(group_end, end_b)
        names = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = group_end[group_a] == end_a, group_end[group_b] == end_b
        names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 3 * a + last_a
        names[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 3 * b + 2 * last_b
        parts = [self.names[i] for i in names.tolist()]
        border = np.concatenate([[0], np.cumsum(a_size + b_size)]).tolist()
        self.text.extend(b"".join(parts[low:high]) for low, high in zip(border, border[1:]))


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per pair of files and Python worker."""
    key = (byte_path, piece_path)
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


COUNTS = "array<struct<a: int, b: int, n: long>>"
ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    f"plain array<int>, links array<int>, counts {COUNTS}"
)


def _counts(pair: np.ndarray, n: np.ndarray) -> pa.Array:
    columns = [pa.array(pair >> 32, pa.int32()), pa.array(pair & 0xFFFFFFFF, pa.int32()), pa.array(n, pa.int64())]
    return pa.StructArray.from_arrays(columns, names=["a", "b", "n"])


def _lists(values: np.ndarray, border: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(border, pa.int32()), pa.array(values, pa.int32()))


def _per_text(values: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``; a stretch may be empty."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[border], axis=0)


def _align_slice(tool: Aligner, part: pa.RecordBatch, block: int, vector: np.ndarray) -> pa.RecordBatch:
    """The documents of one block; the first row also carries the block's distinct pairs with their counts."""
    words = marked_words(part["text"])
    row = tool.table.rows(words.distinct)[words.number]
    # Every word has tokens unless the bytes do not add up; such texts count as having no words.
    broken = _per_text((tool.sizes[row, 0] == 0).astype(np.int64), words.first) > 0
    per_text = np.where(broken, 0, np.diff(words.first))
    row = row[ranges(words.first[:-1], per_text)]
    first = np.concatenate([[0], np.cumsum(per_text)])
    sizes = _per_text(tool.sizes[row], first)
    plain, plain_start = tool.plain.take(row)
    links, link_start = tool.links.take(row)
    vector += np.bincount(plain, minlength=len(vector))
    pairs, place, n = np.unique(links, return_inverse=True, return_counts=True)
    texts = [tool.text[r] for r in row.tolist()]
    digests = [
        hashlib.sha256(b"".join(texts[a:b])[:-1]).hexdigest() if b > a else ""
        for a, b in zip(first.tolist(), first[1:].tolist())
    ]
    rows = part.num_rows
    counts = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * rows, pa.int32()), _counts(pairs, n))
    columns = [
        pa.array(np.full(rows, block), pa.int64()),
        part["doc_id"],
        *(pa.array(sizes[:, i]) for i in range(3)),
        pa.array(digests, pa.string()),
        _lists(plain, plain_start[first]),
        _lists(place, link_start[first]),
        counts,
    ]
    return pa.RecordBatch.from_arrays(columns, names=["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "plain", "links", "counts"])


def _align_blocks(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """All documents with their links, and one row without a block per task with its one-to-one counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_path, piece_path)
        vector = np.zeros(len(tool.same), np.int64)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                out = _align_slice(tool, part, block, vector)
                block += 1
                yield out
        found = np.flatnonzero(vector)
        if len(found):
            row = {f.name: pa.nulls(1, f.type) for f in out.schema}
            total = _counts(found << 32 | tool.same[found], vector[found])
            row["counts"] = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), total)
            yield pa.RecordBatch.from_pydict(row)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How each document's tokens by a byte-level and by a sentence-piece tokenizer match.

    Each text is read with one space before it. Returns ``doc_id``, the tokens
    of either tokenizer ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of
    tokens that share bytes), ``n_best`` (links that are the most frequent in
    the corpus for their second id, ties included), ``count_sum`` (the corpus
    counts of the links, added up) and ``groups_sha256`` over the groups' ids.
    Null and empty texts, and texts whose tokens do not add up to their bytes,
    have zeros and an empty digest, and count towards nothing. Other columns are
    ignored, repeated rows stay and count as often as they occur, and an empty
    table gives no rows.
    """
    aligned = stored(_align_blocks(docs, byte_path, piece_path), "token_alignment")
    found = aligned.select("block", F.posexplode("counts").alias("place", "pair")).select("block", "place", "pair.*")
    one_to_one = found.where("block IS NULL").groupBy("a", "b").agg(F.sum("n").alias("n"))
    pairs = found.where("block IS NOT NULL").unionByName(one_to_one, allowMissingColumns=True)
    total = F.sum("n").over(Window.partitionBy("a", "b"))
    counted = stored(pairs.select("block", "place", "a", "b", total.alias("total")), "token_alignment")
    # At most one row per id of either vocabulary.
    best = {r["b"]: r["most"] for r in counted.groupBy("b").agg(F.max("total").alias("most")).collect()}
    plain = {r["a"]: (r["b"], r["total"]) for r in counted.where("block IS NULL").collect()}
    most = np.zeros(max(best, default=0) + 1, np.int64)
    most[list(best)] = list(best.values())
    plain_total, plain_best = np.zeros((2, max(plain, default=0) + 1), np.int64)
    for a, (b, n) in plain.items():
        plain_total[a], plain_best[a] = n, n == most[b]

    def judge(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["place"].to_numpy())
        totals = pairs["total"].to_numpy()[order]
        tops = (totals == most[pairs["b"].to_numpy()[order]]).astype(np.int64)
        n_links, n_best, count_sum = np.zeros((3, documents.num_rows), np.int64)
        for name, total, top in (("plain", plain_total, plain_best), ("links", totals, tops)):
            lists = documents[name].combine_chunks()
            border = lists.offsets.to_numpy()
            values = lists.values.to_numpy()
            n_links += np.diff(border)
            n_best += _per_text(top[values], border)
            count_sum += _per_text(total[values], border)
        kept = documents.select(["doc_id", "n_a", "n_b", "n_groups"])
        for name, values in (("n_links", n_links), ("n_best", n_best), ("count_sum", count_sum)):
            kept = kept.append_column(name, pa.array(values))
        return kept.append_column("groups_sha256", documents["groups_sha256"])

    documents = aligned.where("block IS NOT NULL").drop("counts").groupBy("block")
    return documents.cogroup(counted.where("block IS NOT NULL").drop("a").groupBy("block")).applyInArrow(
        judge,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
