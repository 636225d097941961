"""Words of whole texts as 64-bit hashes, computed a block of documents at a time.

A word is a run of characters other than space and U+0009 to U+000D, so words
can be cut from the UTF-8 bytes directly. A block of texts is hashed with a few
array operations instead of one call per word: the byte values are weighted by
powers of an odd number and summed, so that the hash of any slice is the
difference of two running sums (arithmetic modulo 2**64, where odd numbers have
inverses). The same trick turns word hashes into hashes of word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.zeros(256, bool)
_NOT_ALPHANUMERIC[:128] = [not chr(c).isalnum() for c in range(128)]
_VALUE = np.random.default_rng(20240501).integers(
    1, 2**63, 256, dtype=np.int64
).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE_LOWER = _VALUE.copy()
_VALUE_LOWER[65:91] = _VALUE[97:123]

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n`` (kept and grown between calls)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
    return have[:n]


_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Slices:
    """Order-sensitive hashes of slices of an array."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_ODD, len(values)), out=self.total[1:])
        self.inverse = _power(_INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])


def hash_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    return Slices(values)(starts, ends)


@dataclass
class Block:
    """The words of some consecutive documents of a batch."""

    first: int  # row of the first document in its batch
    offsets: np.ndarray  # word range of document i: offsets[i] to offsets[i + 1]
    hashes: np.ndarray  # one hash for each word

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``size`` words inside one document: hash, document (in the block), first word."""
        n = len(self.hashes)
        doc = np.repeat(np.arange(len(self)), np.diff(self.offsets))
        at = np.arange(n)
        keep = at + size <= self.offsets[1:][doc]
        at, doc = at[keep], doc[keep]
        return hash_slices(self.hashes, at, at + size), doc, at - self.offsets[doc]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows of ``size`` words, or the whole sequence of a shorter document: hash and document."""
        h, doc, _ = self.windows(size)
        count = np.diff(self.offsets)
        short = np.flatnonzero((count > 0) & (count < size))
        if len(short):
            whole = hash_slices(self.hashes, self.offsets[short], self.offsets[short + 1])
            h, doc = np.concatenate([h, whole]), np.concatenate([doc, short])
        return h, doc


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def word_blocks(column: pa.Array, lower: bool, punctuation: bool = True) -> Iterator[Block]:
    """Cut and hash the words of a text column, about ``BLOCK_BYTES`` of text at a time.

    ``lower`` treats A-Z as a-z. Without ``punctuation``, words also end at ASCII
    characters other than letters and digits. A document is never split over two blocks.
    """
    data, bounds = text_buffers(column)
    value = _VALUE_LOWER if lower else _VALUE
    between = _SPACE if punctuation else _NOT_ALPHANUMERIC
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, rows)
        text, edges = data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        inside = ~between[text]
        before = np.zeros(len(text) + 1, bool)
        before[1:] = inside
        before[edges] = False  # a document's first and last words end at its bounds
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(text) + 1, bool)
        after[:-1] = inside
        after[edges] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield Block(row, np.searchsorted(starts, edges), hash_slices(value[text], starts, ends))
        row = end
