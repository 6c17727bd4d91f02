"""Likelihood of texts under a language model over words and subword pieces.

A text is a sequence of words drawn independently, and then its end. A word may be drawn whole, as
often as the corpus has it, or be made of pieces, which can be cut in many ways. Its probability is
the sum over all of these ways; that of the text is the product over its words. So each distinct word
of the corpus is worked out once. Texts come from groups such as languages, each with its own counts;
the probability of a text is the sum over the groups it may come from.

The pieces are those of an existing vocabulary. Its scores, places in an order, give the first
weights. These are fitted to the words that the corpus has once, which resemble those that it lacks.
How often a word is new is known from their number too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.lattice import Lattice, vocabulary
from strata.llm.pieces import read_model
from strata.llm.text_arrays import Words, chunks, find_words
from strata.llm.texts import materialise, table

#: Bytes of text whose words are counted together before they are shuffled.
COUNTED_BYTES = 1 << 20
#: Rounds in which the weights are fitted, and how many pieces the vocabulary's own weights count for.
ROUNDS = 2
PRIOR_PIECES = 1000.0
#: Groups with counts of their own, those with most texts; all others share one. And how much of a group's
#: words is drawn from all groups.
GROUPS = 7
SHARED = 0.03
#: The most frequent words, up to so many of 16 bytes and 8 for each group, are looked up where the texts are; others are joined.
FREQUENT_WORDS = 200_000
#: Classes of frequency for each doubling, from which the least frequency of such words is read.
CLASSES = 8


def _distinct(words: Words, group: np.ndarray, groups: int) -> pa.RecordBatch:
    """Distinct words with their hash, how often they occur, and how often in the texts of each group."""
    doc = np.repeat(np.arange(len(group)), np.diff(words.firsts))
    keys, first, inverse, counts = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
    learned = np.bincount(inverse * (groups + 1) + group[doc], minlength=len(keys) * (groups + 1)).reshape(-1, groups + 1)
    by_place = np.argsort(first)
    starts, ends = words.starts[first[by_place]], words.ends[first[by_place]]
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends] -= 1
    text = words.data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]
    offsets = np.append(0, np.cumsum(ends - starts))
    names = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())
    return pa.RecordBatch.from_arrays([names, *[pa.array(x[by_place].astype(np.int64)) for x in (keys.view(np.int64), counts, *learned.T[:groups])]],
                                      ["word", "hash", "n", *_names("in", groups)])


def _names(prefix: str, groups: int) -> list[str]:
    return [f"{prefix}{k}" for k in range(groups)]


def word_counts(texts: DataFrame, groups: int) -> DataFrame:
    """Every distinct word of ``texts`` (text, group), lower-cased, with its count ``n`` and those by group, ``in0`` and so on.

    A text whose ``group`` is ``groups`` is not learned from and counts only in ``n``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", COUNTED_BYTES):
                yield _distinct(find_words(part["text"], lower=True), part["group"].to_numpy(), groups)

    counts = ["n", *_names("in", groups)]
    rows = texts.select("text", "group").mapInArrow(counted, f"word string, hash long, {', '.join(f'{c} long' for c in counts)}")
    return rows.groupBy("word", "hash").agg(*[F.sum(c).alias(c) for c in counts])


def fit_pieces(words: DataFrame, model: bytes, rounds: int = ROUNDS) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a vocabulary and their log probabilities, fitted to the distinct words in ``word``.

    Every round counts the pieces expected under the weights so far; the driver gets one number for each.
    """
    pieces, place = vocabulary(model)
    prior = 1 / (place + 10.0)
    prior /= prior.sum()
    weights = np.log(prior)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(pieces, weights), np.zeros(len(pieces))
        for batch in batches:
            total += lattice.expected(batch["word"])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["piece", "n"])

    for _ in range(rounds):
        rows = words.select("word").mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        seen = PRIOR_PIECES * prior
        seen[[r["piece"] for r in rows]] += [r["n"] for r in rows]
        weights = np.log(seen / seen.sum())
    return pieces, weights


@dataclass
class WordModel:
    """Probabilities of whole words by group, mixed with those of words made of pieces.

    ``ends`` and ``tokens`` are the texts and the words with ends of each group, ``new`` the share of new words.
    """

    pieces: list[bytes]
    weights: np.ndarray
    ends: np.ndarray
    tokens: np.ndarray
    new: float

    def _whole(self, counts: np.ndarray, more: int = 0) -> np.ndarray:
        """Probabilities of words, by group, from their counts in each."""
        everywhere = (counts.sum(axis=1) + more) / (self.tokens.sum() + 1)
        return (1 - self.new) * ((1 - SHARED) * counts + (SHARED * self.tokens + 1) * everywhere[:, None]) / (self.tokens + 1)

    def end(self) -> np.ndarray:
        """Log probability, to base 10, that a text of each group ends."""
        return np.log10(self._whole(self.ends[None, :], more=1)[0])

    def score(self, words: DataFrame) -> DataFrame:
        """``hash``, ``n``, ``learned`` (count over all groups) and log probabilities of every word by group."""
        groups = len(self.ends)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(self.pieces, self.weights)
            for batch in batches:
                counts = np.stack([batch[c].to_numpy() for c in _names("in", groups)], axis=1)
                made = np.log(self.new) + lattice.score(batch["word"])
                score = np.logaddexp(np.log(np.maximum(self._whole(counts), 1e-300)), made[:, None]) / np.log(10)
                yield pa.RecordBatch.from_arrays([batch["hash"], batch["n"], pa.array(counts.sum(axis=1)), *map(pa.array, score.T)],
                                                 ["hash", "n", "learned", *_names("score", groups)])

        return words.mapInArrow(scored, f"hash long, n long, learned long, {', '.join(f'{c} double' for c in _names('score', groups))}")


def _class(n: Column) -> Column:
    return F.floor(F.log2(n) * CLASSES)


def _frequent_from(words: DataFrame, most: int) -> int:
    """The lowest class of frequency from which on there are at most ``most`` words."""
    sizes = words.groupBy(_class(F.col("n")).alias("class")).count().orderBy(F.desc("class")).collect()
    lowest, total = 2**31 - 1, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        lowest = row["class"]
    return lowest


def _fitted(texts: DataFrame, words: DataFrame, groups: int, model: bytes) -> tuple[WordModel, int]:
    """The model of all texts to learn from, and how many distinct words these have."""
    ends = np.zeros(groups, dtype=np.int64)
    for row in texts.filter(F.col("group") < groups).groupBy("group").count().collect():
        ends[row["group"]] = row["count"]
    learned = sum(F.col(c) for c in _names("in", groups))
    total = words.agg(F.count_if(learned > 0).alias("distinct"), F.count_if(learned == 1).alias("once"),
                      *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _names("in", groups)]).first()
    tokens = np.array([total[c] for c in _names("in", groups)]) + ends
    new = (total["once"] + 1) / (int(tokens.sum()) + 2)
    return WordModel(*fit_pieces(words.filter(learned == 1), model), ends, tokens, new), total["distinct"]


def text_likelihood(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang",
                    path: str | None = None, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log probability of every text, learned from those where ``learn`` holds.

    Words are lower-cased (A to Z); each text has one more token, its end. Returns ``doc_id``, ``learn``,
    ``n_tokens``, ``n_known`` (tokens that the texts learned from have), ``train_tokens``, ``base_score`` (with
    add-one smoothed counts of whole words) and ``score``, both as logarithms to base 10. The group of a text
    is only looked at where it is learned from; NULL is a group.

    A NULL text counts as an empty one, which is only its end; a NULL ``learn`` as false. Repeated rows are
    scored alike, and each is learned from. With nothing to learn from, pieces keep the weights of their
    places in the vocabulary. ``path`` names the vocabulary, by default the one of ``pieces.read_model``.

    Texts are never joined with all words: the most frequent ones, a bounded number, travel to the
    texts, and only the others leave them for a join on the word.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(""))
    largest = [r["name"] for r in docs.filter(learn).groupBy(group.alias("name")).count().orderBy(F.desc("count"), "name").limit(GROUPS).collect()]
    groups = len(largest) + 1
    place = F.coalesce(F.nullif(F.array_position(F.lit(largest) if largest else F.array(F.lit("")), group), F.lit(0)), F.lit(groups)).cast("int") - 1
    texts = docs.select(F.col(id_col).alias("doc_id"), F.when(learn, place).otherwise(groups).alias("group"), F.col(text_col).alias("text"))
    words = materialise(word_counts(texts, groups))
    model, distinct = _fitted(texts, words, groups, read_model(path))
    learned_ends, tokens = int(model.ends.sum()), int(model.tokens.sum())
    scored = materialise(model.score(words))
    lowest = _frequent_from(scored, frequent_words)
    scores = _names("score", groups)
    frequent = scored.filter(_class(F.col("n")) >= lowest).drop("n").orderBy("hash").toArrow()
    keys_known = frequent["hash"].to_numpy()
    learned = frequent["learned"].to_numpy()
    values = np.stack([learned > 0, np.log10(learned + 1.0), *[frequent[c].to_numpy() for c in scores]], axis=1)
    sums = ["known", "base", *scores]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = len(keys_known)
        for batch in batches:
            for part in chunks(batch, "text"):
                found = find_words(part["text"], lower=True)
                keys, inverse = np.unique(found.hashes().view(np.int64), return_inverse=True)
                at = np.searchsorted(keys_known, keys)
                at[np.append(keys_known, 0)[at] != keys] = most
                own = at[inverse]
                doc = np.repeat(np.arange(part.num_rows), np.diff(found.firsts))
                here = own < most
                totals = [np.bincount(doc[here], weights=v[own[here]], minlength=part.num_rows).astype(float) for v in values.T]
                ends = np.append(0, np.cumsum(np.bincount(doc[~here], minlength=part.num_rows))).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[inverse[~here]]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["group"], pa.array(np.diff(found.firsts)), *map(pa.array, totals), rare],
                                                 ["doc_id", "group", "words", *sums, "rare"])

    schema = T.StructType([*texts.select("doc_id", "group").schema, T.StructField("words", T.LongType()),
                           *[T.StructField(c, T.DoubleType()) for c in sums], T.StructField("rare", T.ArrayType(T.LongType()))])
    rows = materialise(texts.mapInArrow(looked_up, schema)).withColumn("row", F.monotonically_increasing_id())
    others = scored.filter(_class(F.col("n")) < lowest).select(
        "hash", (F.col("learned") > 0).cast("double").alias("known"), F.log10(F.col("learned") + 1.0).alias("base"), *scores)
    rest = rows.select("row", F.explode("rare").alias("hash")).join(others, "hash").groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in sums])
    whole = lambda name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
    n_tokens = F.col("words") + 1
    shares = (model.ends + 1 / groups) / (learned_ends + 1)
    by_group = F.array(*[whole(c) + float(np.log10(share) + end) for c, share, end in zip(scores, shares, model.end())])
    return rows.join(rest, "row", "left").withColumn("by_group", by_group).withColumn("top", F.array_max("by_group")).select(
        "doc_id", (F.col("group") < groups).alias("learn"), n_tokens.alias("n_tokens"),
        (whole("known") + int(learned_ends > 0)).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (whole("base") + float(np.log10(learned_ends + 1)) - n_tokens * float(np.log10(tokens + distinct + (learned_ends > 0) + 1))).alias("base_score"),
        (F.col("top") + F.log10(F.reduce("by_group", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.lit(10.0), x - F.col("top"))))).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document; a seventh of them is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = text_likelihood(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
