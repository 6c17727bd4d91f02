"""Lattices of subword pieces over many words at once.

A word can be cut into pieces in many ways. The lattice has an arc for every piece that fits
somewhere, and a probability for each; the recursions below sum over all ways from one end of
the word to the other, in log space. Words of similar length are handled together in arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as spec

from strata.llm.pieces import BLANK
from strata.llm.text_arrays import text_bytes

#: Arcs held at once, and slots of the table in which pieces are looked up.
CELLS = 1 << 20
BITS = 18
#: Stands for the logarithm of 0 without giving rise to NaN.
NEVER = -1e30
#: Follows the last byte of a word in the arrays; no piece holds it.
_PAD = 256

_CODES = np.random.default_rng(21).integers(1, 2**63, 257, dtype=np.uint64)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))


def vocabulary(model: bytes) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a model that can stand in a word, led by a blank where they begin one, and their places.

    A piece's place is that of its score among all, best first. Single bytes without a piece of their
    own are those that the model falls back to, so every word can be cut.
    """
    proto, kinds = spec.ModelProto.FromString(model), spec.ModelProto.SentencePiece
    normal = {p.piece.replace(BLANK, " ").encode(): p.score for p in proto.pieces if p.type == kinds.NORMAL}
    found = {piece: score for piece, score in normal.items() if b" " not in piece[1:] and len(piece) <= len(_POWERS)}
    least = min(found.values(), default=0.0) - 1
    single = {bytes([k]): least for k in range(256)}
    pieces = sorted((single | found).items(), key=lambda x: (-x[1], x[0]))
    return [piece for piece, _ in pieces], np.arange(len(pieces))


def _lse(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=-1)
    return top + np.log(np.exp(x - top[..., None]).sum(axis=-1))


class Lattice:
    """Pieces with natural logarithms of their probabilities."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.weights = np.append(weights, NEVER)
        self.longest = max(map(len, pieces))
        self.keys, self.ids = np.zeros(1 << BITS, dtype=np.uint64), np.full(1 << BITS, -1, dtype=np.int32)
        for k, piece in enumerate(pieces):
            key = np.uint64(sum(int(_CODES[c]) * int(_POWERS[i]) for i, c in enumerate(reversed(piece))) % 2**64)
            slot = int(self._slot(key))
            while self.ids[slot] >= 0:
                slot = (slot + 1) % (1 << BITS)
            self.keys[slot], self.ids[slot] = key, k

    @staticmethod
    def _slot(key):
        return (key ^ (key >> np.uint64(29))) >> np.uint64(64 - BITS)

    def _find(self, key: np.ndarray) -> np.ndarray:
        """Piece of every hash, or -1."""
        slot = self._slot(key).astype(np.int64)
        out = np.where(self.keys[slot] == key, self.ids[slot], -1)
        open_ = np.nonzero((self.ids[slot] >= 0) & (out < 0))
        slot, key = slot[open_], key[open_]
        while len(slot):
            slot = (slot + 1) % (1 << BITS)
            hit = self.keys[slot] == key
            out[tuple(x[hit] for x in open_)] = self.ids[slot[hit]]
            going = (self.ids[slot] >= 0) & ~hit
            open_, slot, key = tuple(x[going] for x in open_), slot[going], key[going]
        return out

    def _arcs(self, codes: np.ndarray, low: int, high: int) -> np.ndarray:
        """Pieces that end after byte ``e``, ``low < e <= high``, by length; ``codes`` are led by padding."""
        most = min(self.longest, high)
        key = np.zeros((len(codes), high - low), dtype=np.uint64)
        arcs = np.empty((*key.shape, most), dtype=np.int32)
        for length in range(1, most + 1):
            at = self.longest + low + 1 - length
            key += _CODES[codes[:, at:at + high - low]] * _POWERS[length - 1]
            arcs[:, :, length - 1] = self._find(key)
        return arcs

    def _blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]]:
        """Words of similar length together: their numbers, bytes, lengths and the stretches to take at once."""
        data, offsets = text_bytes(words)
        sizes = np.diff(offsets) + 1  # with the blank before the word
        order = np.argsort(sizes, kind="stable")
        start = 0
        while start < len(order):
            shortest = int(sizes[order[start]])
            end = min(int(np.searchsorted(sizes[order], shortest + shortest // 4, "right")), start + max(1, CELLS // (2 * shortest * self.longest)))
            rows, start = order[start:end], end
            size, width = sizes[rows], int(sizes[rows].max())
            codes = np.full((len(rows), self.longest + width), _PAD, dtype=np.int16)
            codes[:, self.longest] = 32
            at = np.arange(width - 1)
            inside = at < size[:, None] - 1
            codes[:, self.longest + 1:][inside] = data[(offsets[rows][:, None] + at)[inside]]
            step = max(self.longest, CELLS // (len(rows) * self.longest))
            yield rows, codes, size, [(low, min(low + step, width)) for low in range(0, width, step)]

    def _forward(self, codes: np.ndarray, stretches: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every beginning of the words, led by padding, and the last stretch's arcs."""
        pad = self.longest
        reach = np.full((len(codes), codes.shape[1] + 1), NEVER)
        reach[:, pad] = 0
        for low, high in stretches:
            arcs = self._arcs(codes, low, high)
            weights = self.weights[arcs]
            for e in range(low + 1, high + 1):
                most = min(arcs.shape[2], e)
                reach[:, pad + e] = _lse(reach[:, pad + e - most:pad + e][:, ::-1] + weights[:, e - low - 1, :most])
        return reach, arcs

    def score(self, words: pa.Array) -> np.ndarray:
        """Log probability of every word, summed over all ways to cut it."""
        out = np.empty(len(words))
        for rows, codes, size, stretches in self._blocks(words):
            reach, _ = self._forward(codes, stretches)
            out[rows] = reach[np.arange(len(rows)), self.longest + size]
        return out

    def expected(self, words: pa.Array) -> np.ndarray:
        """How often each piece is expected in the words together."""
        total, pad = np.zeros(len(self.weights)), self.longest
        for rows, codes, size, stretches in self._blocks(words):
            reach, arcs = self._forward(codes, stretches)
            all_ = reach[np.arange(len(rows)), pad + size]
            rest = np.full((len(rows), codes.shape[1] + 1), NEVER)
            rest[np.arange(len(rows)), size] = 0
            for low, high in reversed(stretches):
                if high < stretches[-1][1]:
                    arcs = self._arcs(codes, low, high)
                weights = self.weights[arcs]
                for e in range(high, low, -1):
                    most = min(arcs.shape[2], e)
                    onward = weights[:, e - low - 1, :most] + rest[:, e, None]
                    share = reach[:, pad + e - most:pad + e][:, ::-1] + onward - all_[:, None]
                    total += np.bincount(arcs[:, e - low - 1, :most].ravel() % len(total),
                                         np.exp(np.minimum(share, 0)).ravel(), len(total))
                    begin = rest[:, e - most:e][:, ::-1]
                    rest[:, e - most:e] = np.logaddexp(begin, onward)[:, ::-1]
        return total[:-1]
