"""Toxicity by subword embeddings averaged into a linear softmax.

A document is the bag of the character runs of its words, so a misspelt insult still shares
most of its runs with the known one. Embeddings and classifier are trained jointly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_arrays import Padded, chunks
from strata.llm.texts import table

#: Labelled documents that the model is fitted on at most; which ones, a hash of their ids says.
SAMPLE_DOCS = 6000
#: Lengths of the character runs in bytes, and the table size they are hashed into.
RUNS = (4, 5, 6)
BITS = 17
#: Runs found in fewer documents of the sample are left out.
MIN_DOCS = 30
DIMENSIONS = 4
EPOCHS = 8
#: Large, because a single run is a small share of a document.
RATE = 300.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character runs of all texts, text by text, and where each text begins."""
    padded = Padded.of(texts)
    runs = np.stack([padded.grams(n, BITS) for n in RUNS], axis=1)
    counts = np.concatenate([[0], np.cumsum((runs >= 0).sum(axis=1))])
    return runs[runs >= 0], counts[padded.offsets]


@dataclass
class ToxicityModel:
    """Score of every bucket (its embedding through the softmax) and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; a text without words gets that of the bias."""
        buckets, starts = _features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        mean = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def _bags(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of every text and their shares of its runs."""
    for part in chunks(pa.record_batch([pa.array(texts, pa.string())], ["text"]), "text"):
        buckets, starts = _features(part["text"])
        for a, b in zip(starts[:-1], starts[1:]):
            ids, n = np.unique(buckets[a:b], return_counts=True)
            yield ids.astype(np.int32), (n / max(b - a, 1)).astype(np.float32)


def fit(texts: list[str], labels: list[int], seed: int = 5) -> ToxicityModel:
    """Train embeddings and softmax jointly by stochastic gradient steps."""
    rng = np.random.default_rng(seed)
    y, spread = np.array(labels, dtype=np.int64), np.zeros(2**BITS, dtype=np.int64)
    for ids, _ in _bags(texts):
        spread[ids] += 1
    common = spread >= min(MIN_DOCS, len(texts) // 10)
    # Texts are read twice, so that all bags fit in two arrays of known size. Many small ones
    # would hold on to the driver's memory after the fit.
    size, ends = int(spread[common].sum()), [0]
    all_ids, all_shares = np.empty(size, dtype=np.int32), np.empty(size, dtype=np.float32)
    for ids, share in _bags(texts):
        chosen = common[ids]
        ends.append(ends[-1] + int(chosen.sum()))
        all_ids[ends[-2]:ends[-1]], all_shares[ends[-2]:ends[-1]] = ids[chosen], share[chosen]
    embeddings = rng.normal(0, 0.1, (2**BITS, DIMENSIONS)).astype(np.float32)
    embeddings[~common] = 0
    softmax = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.bincount(y, minlength=2) + 1.0)
    for epoch in range(EPOCHS):
        rate = 1 - epoch / EPOCHS
        for k in rng.permutation(len(texts)):
            ids, share = (x[ends[k]:ends[k + 1]] for x in (all_ids, all_shares))
            hidden = share @ embeddings[ids]
            logits = hidden @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y[k]] -= 1
            embeddings[ids] -= (RATE * rate * share)[:, None] * (softmax @ error).astype(np.float32)
            softmax -= (0.01 * rate * np.outer(hidden, error)).astype(np.float32)
            bias -= 0.01 * error
    return ToxicityModel((embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on at most ``sample_docs`` documents with a ``toxic`` label of 0 or 1.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.
    """
    chosen = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64(F.lit("toxicity"), "doc_id"), "doc_id", "toxic").limit(sample_docs))
    rows = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic", "text").collect()
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a document is toxic to every row; NULL counts as an empty text.

    A column that already has the name of the score is replaced.
    """
    docs = docs.drop(score_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_col):
                yield part.append_column(score_col, pa.array(model.scores(part[text_col]), pa.float64()))

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_stored(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model of the stored labels, without those held out."""
    return fit_sample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").filter(~held_out()))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    return with_toxicity(rows, model).filter("score < 0.5").select("doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return with_toxicity(docs, fit_stored(spark, data_dir)).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
