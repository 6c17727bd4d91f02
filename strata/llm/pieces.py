"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The vocabulary is compiled into a transducer that reads normalised text and writes pieces.
Its states are the last piece written. In a vocabulary built by merging pairs, a sequence of
pieces is the encoding of its text exactly if every two neighbours stay apart when merged on
their own; arcs between other pieces weigh infinitely much, all others nothing. The shortest
path therefore is the encoding, and it is found in one pass over the characters.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as spec

from strata.llm.texts import table

MODEL = "piece_bpe_32k.model"
#: Stands for a blank inside pieces.
BLANK = "▁"
#: Encoded words kept in either part of a worker's cache, and the longest word worth keeping.
CACHE_WORDS = 125_000
CACHE_LENGTH = 40
#: Characters that tell how long a piece may be.
PREFIX = 5

_UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceTransducer:
    """Encoder and decoder compiled from a serialised merge model with byte fallback."""

    def __init__(self, model: bytes):
        proto = spec.ModelProto.FromString(model)
        norm, kinds = proto.normalizer_spec, spec.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != spec.TrainerSpec.BPE or norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only merge models with the identity normaliser are compiled")
        self.prefix = BLANK if norm.add_dummy_prefix else ""
        self.ranks = {p.piece: -p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.edges = {piece: e for piece in self.ranks if (e := self._edges(piece))}
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.piece in self.edges}
        self.byte_ids = [0] * 256
        self.output = [b""] * len(proto.pieces)
        for k, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value], self.output[k] = k, bytes([value])
            elif p.type == kinds.NORMAL:
                self.output[k] = p.piece.replace(BLANK, " ").encode()
        self.characters = {p for p in self.ids if len(p) == 1}
        self.longest: dict[str, int] = {}  # piece by its first PREFIX characters
        for piece in self.ids:
            self.longest[piece[:PREFIX]] = max(len(piece), self.longest.get(piece[:PREFIX], PREFIX - 1))
        self.by_word = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ranks)
        self.apart: dict[int, bool] = {}  # by the ids of both pieces, packed into one number
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def forget(self) -> None:
        """Empty the caches. Workers outlive their task, and the next one may need the memory."""
        for cache in (self.words, self.older, self.apart):
            cache.clear()

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """What stood at the left and right edge of a piece while it was merged, each with the rank of its end.

        Pairs merge by rank, leftmost first among equals. None if merging leaves more than one piece.
        """
        ranks, parts = self.ranks, list(piece)
        left, right = [], []
        while len(parts) > 1:
            joined = [ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == np.inf:
                return None
            k = joined.index(best)
            if k == 0:
                left.append((parts[0], best))
            if k == len(parts) - 2:
                right.append((parts[-1], best))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [*left, (piece, np.inf)], [*right, (piece, np.inf)]

    def _arc(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``last``: nothing at their border merges before they are whole."""
        pair = self.ids[last] << 32 | self.ids[piece]
        known = self.apart.get(pair)
        if known is None:
            before, after = iter(self.edges[last][1]), iter(self.edges[piece][0])
            (x, x_end), (y, y_end) = next(before), next(after)
            while True:
                rank = self.ranks.get(x + y, np.inf)
                known = not (rank < x_end and rank <= y_end and rank < np.inf)
                if not known or x_end == y_end == np.inf:
                    break
                if x_end <= y_end:
                    x, x_end = next(before)
                else:
                    y, y_end = next(after)
            self.apart[pair] = known
        return known

    def _path(self, word: str) -> tuple[int, ...]:
        """The shortest path over one word; characters without a piece leave it over their bytes."""
        if self.characters.issuperset(word):
            return tuple(self._segment(word))
        out, start = [], 0
        for k, c in enumerate(word):
            if c not in self.characters:
                out += self._segment(word[start:k])
                out += [self.byte_ids[b] for b in c.encode()]
                start = k + 1
        return tuple(out + self._segment(word[start:]))

    def _segment(self, text: str) -> list[int]:
        """Follow arcs of weight 0, longest piece first.

        At most one such path reaches a position, so one from which the end can't be reached
        is never tried again.
        """
        ids, longest, apart, size = self.ids.get, self.longest.get, self.apart.get, len(text)
        path, pieces, at, dead = [], [], 0, set()
        end = min(size, longest(text[:PREFIX], PREFIX - 1))
        while at < size:
            while end > at:
                piece = text[at:end]
                own = ids(piece)
                if own is not None and end not in dead:
                    fits = not path or apart(path[-1] << 32 | own)
                    if fits or fits is None and self._arc(pieces[-1], piece):
                        break
                end -= 1
            if end > at:
                path.append(own)
                pieces.append(piece)
                at = end
                end = min(size, at + longest(text[at:at + PREFIX], PREFIX - 1))
            else:
                dead.add(at)
                end = at - 1
                path.pop()
                at -= len(pieces.pop())
        return path

    def encode(self, text: str) -> array:
        """Piece ids of a text."""
        out = array("i")
        if not text:
            return out
        text = self.prefix + text.replace(" ", BLANK)
        if len(self.apart) > 2 * CACHE_WORDS:
            self.apart.clear()
        words = self.words
        for word in _UNIT.findall(text) if self.by_word else [text]:
            path = words.get(word)
            if path is None:
                path = self.older.get(word) or self._path(word)
                if len(word) <= CACHE_LENGTH:
                    if len(words) >= CACHE_WORDS:  # words not met again since the last time go
                        self.older, self.words = words, {}
                        words = self.words
                    words[word] = path
            out.extend(path)
        return out

    def decode(self, ids) -> str:
        """The text of piece ids; bytes that are no valid UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def read_model(path: str | None = None) -> bytes:
    """The model file, by default the piece vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Encode every text: ``doc_id``, ``pieces``, ``n_pieces``, ``restored``.

    ``restored`` says that decoding the pieces gives the text back; it is false only for texts
    that hold the character standing for a blank. A NULL or empty text has no pieces.
    """
    model = read_model(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, ends, restored = array("i"), [0], []
                for value in part["text"]:
                    text = value.as_py() or ""
                    own = transducer.encode(text)
                    restored.append(transducer.decode(own) == text)
                    ids.extend(own)
                    ends.append(len(ids))
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32) if ids else [], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pieces, pa.array(np.diff(ends), pa.int64()), pa.array(restored)], ["doc_id", "pieces", "n_pieces", "restored"])
        transducer.forget()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = rows.select("doc_id").schema.add("pieces", T.ArrayType(T.IntegerType())).add("n_pieces", "long").add("restored", "boolean")
    return rows.mapInArrow(run, schema)


def decoded(rows: DataFrame, pieces_col: str = "pieces", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Add the text of a column of piece ids, in place of a column of that name; NULL pieces give an empty text."""
    model = read_model(path)
    rows = rows.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            yield batch.append_column(text_col, pa.array([transducer.decode(p or []) for p in batch[pieces_col].to_pylist()], pa.string()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(text_col, T.StringType())]))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the round trip checked."""
    return encoded(table(spark, data_dir, "documents"))
