"""Encode texts as sentence pieces and decode them again.

The pieces of a model that marks spaces never reach over the mark that follows
a word. Each distinct word, with the marks before it, is therefore cut into
pieces once per worker, and a text's ids are those of its words in turn. For a
model without this property the whole texts are encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import text_column
from pricelake.llm.marked_words import Lists, WordTable, marked_words

MARK = "▁"


def words_stand_alone(model) -> bool:
    """Whether a text's ids are those of its space-marked words in turn."""
    kept = model.normalize("a  b\n c") == f"{MARK}a{MARK}{MARK}b\n{MARK}c"
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return kept and not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)


class PieceCoder:
    """Ids of texts and texts of ids, by one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.by_word = words_stand_alone(self.model)
        self._forget()
        self.table = WordTable(self._learn, self._forget)

    def _forget(self) -> None:
        self.ids = Lists()

    def _learn(self, words: Sequence[bytes]) -> None:
        # The model puts the first space before a text itself.
        self.ids.extend(self.model.encode([w[1:].decode() for w in words], num_threads=1))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text between the begin and end ids; a null text counts as empty."""
        if not self.by_word:
            whole = self.model.encode([t or "" for t in texts.to_pylist()], add_bos=True, add_eos=True, num_threads=1)
            return pa.array(whole, pa.list_(pa.int32()))
        words = marked_words(texts)
        # A full table is replaced while it looks up words, so the ids are read only after that.
        rows = self.table.rows(words.distinct)[words.number]
        ids, start = self.ids.take(rows)
        border = start[words.first]
        size = np.diff(border)
        ends = np.concatenate([[0], np.cumsum(size + 2)])
        out = np.empty(ends[-1], np.int32)
        out[ends[:-1]], out[ends[1:] - 1] = self.model.bos_id(), self.model.eos_id()
        out[np.arange(len(ids)) + 2 * np.repeat(np.arange(len(size)), size) + 1] = ids
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of every list of ids; null counts as empty."""
        numbers, border = ids.values.to_numpy().tolist(), ids.offsets.to_pylist()
        return [self.model.decode(numbers[a:b]) if b > a else "" for a, b in zip(border, border[1:])]


_coders: dict[str, PieceCoder] = {}


def piece_coder(path: str) -> PieceCoder:
    """One coder per file and Python worker."""
    if path not in _coders:
        _coders[path] = PieceCoder(path)
    return _coders[path]


def piece_ids(text: Column, model_path: str) -> Column:
    """The ids of a text with begin and end ids. Null and empty texts have these two only."""
    return text_column(lambda texts: piece_coder(model_path).encode(texts), "array<int>")(text)


def piece_text(ids: Column, model_path: str) -> Column:
    """The text that a list of ids stands for; null gives an empty text."""

    def run(lists: pa.Array) -> pa.Array:
        return pa.array(piece_coder(model_path).decode(lists), pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """What encoding every text and decoding its ids gives, as digests.

    Returns for each row its ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids
    as little-endian 32-bit numbers) and ``decoded_sha256`` (of the text as UTF-8).
    Other columns are ignored, repeated rows stay, and an empty table gives no rows.
    """

    def run(texts: pa.Array) -> pa.Array:
        coder = piece_coder(model_path)
        ids = coder.encode(texts)
        raw = ids.values.to_numpy().astype("<u4")
        border = ids.offsets.to_pylist()
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(border), pa.int64()),
                pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(border, border[1:])], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in coder.decode(ids)], pa.string()),
            ],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    digests = text_column(run, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    return docs.select(F.col("doc_id").cast("long"), digests(F.col("text")).alias("digest")).select("doc_id", "digest.*")
