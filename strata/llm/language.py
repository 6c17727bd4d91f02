"""Language spans of mixed texts, and the main language of a document.

Every word gets a score per language from its character runs. Scripts rule out languages
that are not written in them; a Viterbi pass with a price on every change of language then
labels whole spans, so single odd words do not break them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_arrays import Padded, chunks
from strata.llm.texts import table

#: Documents of each language that the model is fitted on, on average.
SAMPLE_DOCS = 1500
#: Lengths of the character runs in bytes, and the table size they are hashed into.
RUNS = (3, 4)
BITS = 16
#: Log-likelihood that a change of language costs.
SWITCH = 12.0
#: Score of a word in a language of another script.
FOREIGN = -30.0

#: Scripts by the first byte of their characters in UTF-8.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "hebrew": [0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "indic": [0xE0],
    "east_asian": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
_SCRIPT_BIT = np.zeros(256, dtype=np.uint8)
for _k, _leads in enumerate(SCRIPTS.values()):
    _SCRIPT_BIT[_leads] = 1 << _k


@dataclass
class LanguageModel:
    """Log-likelihoods per run and language, and the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of every word in every language, and the first word of each text with the end."""
        padded = Padded.of(texts)
        starts, firsts = padded.word_starts()
        if not len(starts):
            return np.zeros((0, len(self.languages)), dtype=np.float32), firsts
        total = np.zeros((len(starts), len(self.languages)), dtype=np.float32)
        for k, n in enumerate(RUNS):
            total += np.add.reduceat(self.scores[k][padded.grams(n, BITS)], starts, axis=0)
        script = np.bitwise_or.reduceat(_SCRIPT_BIT[padded.data], starts)
        fits = (script[:, None] & self.scripts[None, :]) != 0
        total[~fits & fits.any(axis=1)[:, None]] += FOREIGN
        return total, firsts


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Count character runs per language; a script counts from one word in a hundred on."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((len(RUNS), 2**BITS + 1, 0), dtype=np.float32), np.zeros(0, dtype=np.uint8))
    counts = np.full((len(RUNS), 2**BITS + 1, len(languages)), 0.5)
    scripts = np.zeros(len(languages), dtype=np.uint8)
    for k, language in enumerate(languages):
        padded_words, seen = 0, np.zeros(8)
        own = pa.record_batch([pa.array([t for t, x in zip(texts, labels) if x == language], pa.string())], ["text"])
        for part in chunks(own, "text"):
            padded = Padded.of(part["text"])
            for r, n in enumerate(RUNS):
                counts[r, :, k] += np.bincount(padded.grams(n, BITS) + 1, minlength=2**BITS + 1)
            starts, _ = padded.word_starts()
            if len(starts):
                bits = np.bitwise_or.reduceat(_SCRIPT_BIT[padded.data], starts)
                seen += [(bits >> b & 1).sum() for b in range(8)]
                padded_words += len(starts)
        scripts[k] = sum(1 << b for b in range(8) if seen[b] * 100 >= max(padded_words, 1))
    counts = np.concatenate([counts[:, 1:], counts[:, :1]], axis=1)
    scores = np.log(counts / counts[:, :-1].sum(axis=1, keepdims=True))
    scores -= scores.mean(axis=2, keepdims=True)
    scores[:, -1] = 0
    return LanguageModel(languages, scores.astype(np.float32), scripts)


def best_path(scores: np.ndarray, firsts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Most likely language of every word when each change costs ``switch``, for many texts at once.

    Step t handles word t of all texts that have one, longest texts first.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = firsts[:-1][order], lengths[order]
    path = np.zeros(len(scores), dtype=np.int16)
    if not len(scores):
        return path
    active = np.searchsorted(-lengths, -np.arange(int(lengths[0])), side="left")
    value = np.zeros((len(order), scores.shape[1]), dtype=np.float64)
    came = np.zeros(scores.shape, dtype=np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        rows = begin[:n] + t
        now = value[:n]
        if t:
            best = now.argmax(axis=1)
            top = now[np.arange(n), best] - switch
            change = now < top[:, None]
            came[rows] = np.where(change, best[:, None], stay)
            np.maximum(now, top[:, None], out=now)
        now += scores[rows]
    state = value.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = begin[:n] + t
        path[rows] = state[:n]
        state[:n] = came[rows, state[:n]] if t else state[:n]
    return path


def fit_sample(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
               sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on about ``sample_docs`` documents of each language, picked by a hash of their ids."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    place = F.pmod(F.xxhash64(F.lit("language"), F.col(id_col)), F.lit(2**31)) / F.lit(2.0**31)
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col(lang_col) == language, F.lit(sample_docs / n)).otherwise(share)
    rows = known.filter(place < share).select(text_col, lang_col).collect() if sizes else []
    return fit([r[0] for r in rows], [r[1] for r in rows])


def language_spans(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", *extra: Column) -> DataFrame:
    """Label every document: ``doc_id``, ``spans``, ``lang_pred``, ``score`` and the ``extra`` columns.

    ``spans`` lists runs of words in one language (``start``, ``n_words``, ``lang``).
    ``lang_pred`` is the language of most words and ``score`` their share. A text that is NULL
    or has no letter is ``und`` with score 0 and no spans, as is any text if nothing was learned.
    """
    names = np.array(model.languages or ["und"], dtype=object)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.word_scores(part["text"]) for part in chunks(batch, "text")]
            if not parts:
                continue
            ends = np.concatenate([np.diff(f) for _, f in parts])
            firsts = np.concatenate([[0], np.cumsum(ends)])
            path = best_path(np.concatenate([s for s, _ in parts]), firsts)
            spans, best, share = [], [], []
            for a, b, letters in zip(firsts[:-1], firsts[1:], batch["letters"].to_pylist()):
                if a == b or not letters or not model.languages:
                    spans.append([]), best.append("und"), share.append(0.0)
                    continue
                own = path[a:b]
                cuts = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [b - a]])
                spans.append([{"start": int(x), "n_words": int(y - x), "lang": names[own[x]]} for x, y in zip(cuts[:-1], cuts[1:])])
                counts = np.bincount(own, minlength=len(names))
                best.append(names[counts.argmax()]), share.append(float(counts.max() / (b - a)))
            kept = batch.drop_columns(["text", "letters"])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(spans, kind), pa.array(best, pa.string()), pa.array(share, pa.float64())],
                                             [*kept.schema.names, "spans", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), *extra, F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = rows.drop("text", "letters").schema
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("n_words", T.IntegerType()), T.StructField("lang", T.StringType())])
    schema = schema.add("spans", T.ArrayType(span)).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(labelled, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_sample(docs.filter(~held_out))
    return language_spans(docs, model, "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans"))
