"""Cut texts into words that carry the spaces before them, and look each distinct word up once.

Subword tokenizers that never join a word with the space after it give every
such word the same ids wherever it stands. A worker therefore keeps a table of
the distinct words it has met; a text's result is put together from the rows of
its words, in order of their places.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.spans import text_bytes

SPACE = 0x20
# New words that a table learns at once; tokenizers hand back large objects for each.
LEARNED_AT_ONCE = 10_000
# White space outside ASCII, and the mark that stands for a space in token tables.
_WIDE_SPACES = [
    chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x2581, 0x3000)
]
_ASCII_SPACES = np.array([c < 0x21 for c in range(256)])


def _after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space of any kind ends right before each position."""
    found = _ASCII_SPACES[data[at - 1]]
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    tail = {n: np.zeros(len(wide), np.int64) for n in (2, 3)}
    for n, value in tail.items():
        for back in range(n, 0, -1):
            value[:] = value << 8 | data[np.maximum(at[wide] - back, 0)]
        known = [int.from_bytes(s) for s in _WIDE_SPACES if len(s) == n]
        found[wide] |= np.isin(value, known)
    return found


@dataclass
class MarkedWords:
    """The distinct words of some texts, each word's number in text order, and each text's first place."""

    distinct: list[bytes]
    number: np.ndarray
    first: np.ndarray


def marked_words(texts: pa.Array) -> MarkedWords:
    """Words of each text with one more space put before it; null and empty texts have none.

    A word begins at a space that follows no white space, unless the text ends
    there. Words in a row thus add up to the text, and each has more than its
    first space.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
    data, borders = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, spaced))
    at = np.flatnonzero(data == SPACE)
    starts = np.zeros(len(data) + 1, bool)
    inner = at[at > 0]
    starts[inner[~_after_space(data, inner)]] = True
    starts[borders[1:] - 1] = False
    starts[borders] = True
    start = np.flatnonzero(starts)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start) - 1, [None, pa.py_buffer(start.astype(np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    _, offsets, held = words.dictionary.buffers()
    cuts, raw = np.frombuffer(offsets, np.int64)[: len(words.dictionary) + 1].tolist(), held.to_pybytes() if held else b""
    distinct = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
    return MarkedWords(distinct, words.indices.to_numpy(), np.searchsorted(start, borders))


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start[0], start[0] + 1, ...`` for ``size[0]`` numbers, then the same from ``start[1]`` on, and so forth."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))


class WordTable:
    """Rows that ``learn`` gives for words, kept from batch to batch; a full table starts anew."""

    def __init__(self, learn: Callable[[Sequence[bytes]], None], forget: Callable[[], None], most: int = 1_000_000):
        self.learn, self.forget, self.most = learn, forget, most
        self.row: dict[bytes, int] = {}

    def rows(self, words: Sequence[bytes]) -> np.ndarray:
        """The row of each distinct word; new words are learned many at a time."""
        if len(self.row) > self.most:
            self.row.clear()
            self.forget()
        new = [w for w in words if w not in self.row]
        for low in range(0, len(new), LEARNED_AT_ONCE):
            part = new[low : low + LEARNED_AT_ONCE]
            self.learn(part)
            self.row.update(zip(part, range(len(self.row), len(self.row) + len(part))))
        return np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))


def flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some lists in one array, and the sizes of the lists."""
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(size.sum())), size


class Lists:
    """Number lists of different lengths in one array, growing at the end."""

    def __init__(self, kind: type = np.int32):
        self.values, self.start = np.zeros(0, kind), np.zeros(1, np.int64)

    def extend(self, lists: Sequence[Sequence[int]]) -> None:
        self.append(*flat(lists))

    def append(self, values: np.ndarray, size: np.ndarray) -> None:
        """Add lists of the given sizes, whose numbers come one after the other."""
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(size)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of ``rows`` one after the other, and the places where each begins (with the end)."""
        size = self.start[rows + 1] - self.start[rows]
        return self.values[ranges(self.start[rows], size)], np.concatenate([[0], np.cumsum(size)])
