"""Exact token counts for any context limit, from one histogram of document lengths."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.texts import materialise, table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits text before merging: contractions, words, numbers, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths per block when running sums are taken over the histogram.
BLOCK = 1024


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def token_histogram(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Number of documents of every encoded length: ``n_tokens``, ``n_documents``.

    ``vocabulary`` is a file of token ranks, read once by the driver; it defaults to the
    byte-level vocabulary in the folder TOKENIZER_DIR. Special tokens in a text count as
    ordinary text. A NULL or empty text has length 0; repeated rows count each.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            lengths, counts = np.unique(np.array(
                [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch["text"]], dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(counts)], ["n_tokens", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "n_tokens long, n long")
            .groupBy("n_tokens").agg(F.sum("n").alias("n_documents")))


def context_table(histogram: DataFrame) -> DataFrame:
    """What every context limit would hold, one row per length that occurs.

    With ``n_tokens`` as the limit: ``n_documents`` of exactly that length, ``n_longer``
    above it, ``share_within`` (of documents that fit whole: the quantile of this length),
    ``tokens_within`` (tokens of those) and ``truncated_tokens`` (all tokens when longer
    documents are cut there). Sums run within blocks of lengths and over the blocks' totals.
    """
    rows = materialise(histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
                       .withColumn("tokens", F.col("n_tokens") * F.col("n_documents")))
    onward = Window.partitionBy(F.lit(0)).orderBy("block")
    blocks = rows.groupBy("block").agg(F.sum("n_documents").alias("n"), F.sum("tokens").alias("t")).select(
        "block", (F.sum("n").over(onward) - F.col("n")).alias("n_before"), (F.sum("t").over(onward) - F.col("t")).alias("t_before"),
        F.sum("n").over(Window.partitionBy(F.lit(0))).alias("n_all"))
    inside = Window.partitionBy("block").orderBy("n_tokens")
    within = F.col("n_before") + F.sum("n_documents").over(inside)
    tokens = F.col("t_before") + F.sum("tokens").over(inside)
    return (rows.join(blocks, "block").withColumns({"n_within": within, "tokens_within": tokens})
            .withColumn("n_longer", F.col("n_all") - F.col("n_within"))
            .select("n_tokens", "n_documents", "n_longer", (F.col("n_within") / F.col("n_all")).alias("share_within"), "tokens_within",
                    (F.col("tokens_within") + F.col("n_longer") * F.col("n_tokens")).alias("truncated_tokens")))


def truncated_total(contexts: DataFrame, limit: int) -> int:
    """All tokens when documents are cut at ``limit``, which need not occur as a length."""
    below = contexts.filter(F.col("n_tokens") <= limit).agg(F.max(F.struct("n_tokens", "tokens_within", "n_longer")).alias("r")).first()["r"]
    if below is not None:
        return below["tokens_within"] + below["n_longer"] * limit
    return limit * (contexts.agg(F.sum("n_documents")).first()[0] or 0)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return context_table(token_histogram(table(spark, data_dir, "documents")))
