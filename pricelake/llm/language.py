"""Tell a text's language by which language's words compress it best.

Each language has a dictionary of raw text passages. Only letters count: marks,
digits and capitals say little about the language. A text is compressed with
every dictionary in turn, in chunks short enough that the dictionary, not the
text's own earlier words, supplies most matches. The smallest total names the
language; if the runner-up is nearly as small, the answer is marked unsure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts

CHUNK_BYTES = 4096
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_OTHER = regex.compile(r"\P{L}+")


def plain_words(text: str) -> str:
    """Lower-case words with one space between them and nothing else."""
    return _OTHER.sub(" ", text.lower())


class Compressors:
    """One compressor per language. Sizes are counted without the fixed frame header."""

    def __init__(self, dictionaries: dict[str, bytes], level: int):
        self.languages = sorted(dictionaries)
        self.all = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.all.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        self.header = [len(c.compress(b"")) for c in self.all]

    def sizes(self, text: str) -> np.ndarray:
        data = f" {plain_words(text)} ".encode()
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        return np.array([sum(len(c.compress(x)) - h for x in chunks) for c, h in zip(self.all, self.header)], float)


def learn_languages(
    docs: DataFrame, learnable: Column, passages: int = 200, passage_chars: int = 500
) -> dict[str, bytes]:
    """A dictionary per value of ``lang``, from the documents for which ``learnable`` holds.

    Each has at most ``passages`` passages of ``passage_chars`` characters,
    from documents and places chosen by a hash of the text. Rows without text
    or language teach nothing.
    """
    draw = F.xxhash64("text")
    at = F.pmod(draw, F.greatest(F.length("text") - passage_chars, F.lit(1)).cast("long")).cast("int") + 1
    drawn = docs.where(learnable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", draw.alias("draw"), F.substring("text", at, F.lit(passage_chars)).alias("passage")
    )
    # Copies of a text are drawn together and would fill the dictionary with one passage.
    place = F.pmod("draw", F.lit(passages)).alias("place")
    chosen = drawn.groupBy("lang", place).agg(F.min_by("passage", "draw").alias("passage"))
    out: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        out.setdefault(row["lang"], []).append(plain_words(row["passage"]))
    return {language: " ".join(texts).encode() for language, texts in out.items()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, level: int = 5
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``sure`` for every document.

    ``score`` rises from 0 (the two best languages compress alike) towards 1;
    ``sure`` says that the best saves at least the share ``min_margin`` over
    the next. A text that is null or has no letter is ``und`` with score 0, as
    is every text if no language was learned. Ties go to the first language by
    name.
    """
    cache: list[Compressors] = []

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        if not cache:
            cache.append(Compressors(dictionaries, level))
        names, scores, sure = [], [], []
        for text in part["text"].to_pylist():
            if not dictionaries or text is None or not _LETTER.search(text):
                names.append(UNDETERMINED), scores.append(0.0), sure.append(False)
                continue
            size = cache[0].sizes(text)
            best, second = np.partition(size, 1)[:2] if len(size) > 1 else (size[0], 2 * size[0])
            margin = 1 - best / second
            names.append(cache[0].languages[int(size.argmin())])
            scores.append(float(1 - (1 - margin) ** 10))
            sure.append(bool(margin >= min_margin))
        types = (pa.string(), pa.float64(), pa.bool_())
        arrays = [part["doc_id"], *map(pa.array, (names, scores, sure), types)]
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "lang_pred", "score", "sure"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, ["doc_id", "text"], run, "doc_id long, lang_pred string, score double, sure boolean")
