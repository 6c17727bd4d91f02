"""Words of many texts at once, as numpy arrays over an Arrow column.

Python code inside a task would spend its time on single words. These helpers work on the
UTF-8 buffer of a whole batch instead: positions, hashes and counts of all words come from
a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; arrays of several times that size live beside them.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BACK = pow(_BASE, -1, 2**64)


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
        yield batch.slice(start, end - start)
        start, done = end, int(sizes[end - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins, with the end of the last; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of a list of texts: byte positions, and the first word of each text with the end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[self.data] * _powers(_BASE, len(self.data)), out=total[1:])
        return mixed((total[self.ends] - total[self.starts]) * _powers(_BACK, len(self.data) + 1)[self.starts])


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at ASCII white space; ``lower`` also lower-cases A to Z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


@dataclass
class Padded:
    """Texts with a blank before and after each, so that character runs can mark word ends."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Padded:
        none, blank = (pa.scalar(c, pa.large_string()) for c in ("", " "))
        padded = pc.binary_join_element_wise(none, texts.fill_null("").cast(pa.large_string()), none, blank)
        data, offsets = text_bytes(padded)
        data = _LOWER[data]
        data[_SPACE[data]] = 32
        return cls(data, offsets)

    def grams(self, n: int, bits: int) -> np.ndarray:
        """Bucket of the ``n`` bytes from each position on; -1 where they reach over a word's end.

        The blank beside a word counts as its edge. ``n`` is at least 3, so no run joins two texts.
        """
        out = np.full(len(self.data), -1, dtype=np.int64)
        count = len(self.data) - n + 1
        if count <= 0:
            return out
        h = _CODES[self.data[:count]]
        for k in range(1, n):
            h = h * np.uint64(_BASE) + _CODES[self.data[k:count + k]]
        blank = np.concatenate([[0], np.cumsum(self.data == 32)])
        whole = blank[n - 1:count + n - 1] == blank[1:count + 1]
        out[:count] = np.where(whole, (mixed(h) >> np.uint64(64 - bits)).astype(np.int64), -1)
        return out

    def word_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Position of the blank before every word, and the first word of each text with the end."""
        blank = self.data == 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) if len(blank) else np.zeros(0, dtype=np.int64)
        return starts, np.searchsorted(starts, self.offsets)
