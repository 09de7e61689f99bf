"""Words and lines of many texts at once, as numpy arrays of positions and 64-bit hashes.

An Arrow string column keeps all its texts in one buffer of UTF-8 bytes. The
functions here find pieces (words, lines) in that buffer and hash each one
without a Python loop over pieces. A piece's hash is the polynomial
``sum(byte[j] * BASE**j)`` modulo 2**64, taken as a difference of prefix sums
and moved to position 0, then mixed; it depends on the piece's bytes alone.
Separators are ASCII bytes, which never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

# Bytes handled at once; longer texts are cut at piece borders.
BLOCK = 1 << 20

WHITE = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(members: bytes) -> np.ndarray:
    """True at the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


IS_WHITE = byte_table(WHITE)
IS_NEWLINE = byte_table(b"\n")
# Everything ASCII that is neither a letter nor a digit.
IS_PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(BASE, BLOCK + 1), powers(INVERSE, BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's borders in them (null counts as empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[borders[0] : borders[-1]], borders - borders[0]


@dataclass
class Pieces:
    """Pieces in text order: the text's row, byte borders in the buffer, and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    # Index of each text's first piece, with the number of pieces at the end.
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def _hash_blocks(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(int(np.searchsorted(end, low + BLOCK, side="right")), at + 1)
        if end[at] - low > BLOCK:
            out[at] = _hash_long(data[low : int(end[at])])
        else:
            part = data[low : int(end[to - 1])]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[: len(part)], out=sums[1:])
            s, e = start[at:to] - low, end[at:to] - low
            out[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    return mix(out)


def _hash_long(piece: np.ndarray) -> np.uint64:
    """The same polynomial for a piece longer than a block."""
    total, shift, step = 0, 1, pow(int(BASE), BLOCK, 1 << 64)
    for low in range(0, len(piece), BLOCK):
        part = piece[low : low + BLOCK]
        total += int(((part.astype(np.uint64) + np.uint64(1)) * _UP[: len(part)]).sum()) * shift
        shift = shift * step % (1 << 64)
    return np.uint64(total % (1 << 64))


def pieces(data: np.ndarray, borders: np.ndarray, separator: np.ndarray, hashed: bool = True) -> Pieces:
    """Maximal runs of non-separator bytes within each text."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separator[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cuts = borders[(borders > 0) & (borders < len(data))]
    starts, ends = inside & ~before, before & ~inside
    starts[cuts] = inside[cuts]
    ends[cuts] = before[cuts]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    first = np.searchsorted(start, borders)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(first))
    return Pieces(text, start, end, _hash_blocks(data, start, end) if hashed else np.zeros(0, np.uint64), first)


def words(texts: pa.Array, separator: np.ndarray = IS_WHITE) -> Pieces:
    """Words of each text with A-Z lower-cased."""
    data, borders = text_bytes(texts)
    return pieces(LOWER[data], borders, separator)
