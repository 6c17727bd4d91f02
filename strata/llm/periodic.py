"""Runs of periodic text: passages that repeat the same words over and over.

The suffixes of a document are sorted, with the common prefixes of neighbours (LCP). Every range of
suffixes with a common prefix of ``d`` words falls into two parts that differ after it. If the suffix
``d`` words after (or before) one of the smaller part lies in the other, two equal stretches of ``d``
words stand side by side and end a run there. Such squares are followed to the left as far as the
period holds, and those of one run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_arrays import chunks, find_words, mixed

#: A run has at least so many words, and its period at least so many times.
MIN_WORDS = 24
MIN_TIMES = 3
#: Hence two suffixes in it share at least 16 words. Documents without any such pair have no run.
SHARED_LEVEL = 4
#: Suffixes of smaller parts tested at once.
TESTS = 1 << 20

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _sorted_suffixes(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of many documents by doubling.

    ``codes`` differ between documents; ``ends`` has the end of each word's document. Returns the
    suffixes in order, and for every level ``k`` the rank of the ``2**k`` words from each place on.
    Equal words have equal ranks. An end of document ranks before every word.
    """
    n = len(codes)
    order = np.argsort(codes)
    slots, keys, rank, levels, step = np.arange(n), codes[order], np.full(n + 1, -1, dtype=np.int32), [], 1
    while True:
        head = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))]
        levels.append(rank)
        slots = slots[~(head & np.append(head[1:], True))]
        if not len(slots):
            return order, np.stack(levels)
        own = order[slots]
        after = np.minimum(own + step, n)
        keys = rank[own].astype(np.int64) * (n + 1) + np.where(after < ends[own], rank[after] + 1, 0)
        by_key = np.argsort(keys)
        order[slots], keys = own[by_key], keys[by_key]
        step *= 2


def _common(levels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes ``a`` and ``b`` have in common at their start."""
    length, n = np.zeros(len(a), dtype=np.int64), levels.shape[1] - 1
    for k in range(len(levels) - 1, -1, -1):
        length[levels[k][np.minimum(a + length, n)] == levels[k][np.minimum(b + length, n)]] += 1 << k
    return length


def _equal(levels: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` words from ``a`` on equal those from ``b`` on; two overlapping powers of two decide."""
    k = np.frexp(length.astype(np.float64))[1] - 1
    known = k < len(levels)  # no two suffixes share more
    k, rest = np.where(known, k, 0), length - (1 << k)
    rest = np.where(known, rest, 0)
    return known & (levels[k, a] == levels[k, b]) & (levels[k, a + rest] == levels[k, b + rest])


def _ranges(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every border between neighbours, the widest range of suffixes around it that share its LCP."""
    left, right, stack = [0] * len(lcp), [len(lcp)] * len(lcp), []
    for k, x in enumerate(lcp):
        while stack and lcp[stack[-1]] > x:
            right[stack.pop()] = k
        left[k] = stack[-1] if stack else 0
        stack.append(k)
    return np.array(left), np.array(right)


def _squares(order: np.ndarray, lcp: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ends and periods of all squares that the next word does not continue."""
    place = np.full(n + 1, -1)
    place[order] = np.arange(len(order))
    left, right = _ranges(lcp.tolist())
    borders = np.flatnonzero(lcp > 0)
    left, right, depth = left[borders], right[borders], lcp[borders]
    first = borders - left <= right - borders  # the smaller part is the left one
    low, size = np.where(first, left, borders), np.where(first, borders - left, right - borders)
    other_low, other_high = np.where(first, borders, left), np.where(first, right, borders)
    total = np.cumsum(size)
    start = 0
    while start < len(size):
        end = max(start + 1, int(np.searchsorted(total, total[start] - size[start] + TESTS, "right")))
        part = np.repeat(np.arange(start, end), size[start:end])
        at = order[low[part] + np.arange(len(part)) - (total - size - (total[start] - size[start]))[part]]
        d = depth[part]
        for begin, partner in ((at, at + d), (at - d, at - d)):
            met = place[np.clip(partner, -1, n)]
            hit = (met >= other_low[part]) & (met < other_high[part])
            yield begin[hit] + 2 * d[hit], d[hit]
        start = end


def find_runs(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """All runs of many documents as rows (start, end, period), by start and period.

    ``codes`` are the words as numbers, ``firsts`` the first word of each document with the end.
    """
    sizes = np.diff(firsts)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    none = np.zeros((0, 3), dtype=np.int64)
    if len(codes) < MIN_WORDS:
        return none
    order, levels = _sorted_suffixes(mixed(codes + mixed(doc.astype(np.uint64) + np.uint64(1))), firsts[1:][doc])
    if len(levels) <= SHARED_LEVEL + 1:
        return none
    ranks = levels[SHARED_LEVEL][order]
    alive = np.zeros(len(sizes), dtype=bool)
    alive[doc[order[1:][ranks[1:] == ranks[:-1]]]] = True
    order = order[alive[doc[order]]]
    lcp = np.append(0, _common(levels, order[:-1], order[1:]))
    found = [none]
    for end, period in _squares(order, lcp, len(codes)):
        least = np.maximum(MIN_WORDS, MIN_TIMES * period)
        inside = end - least >= firsts[:-1][doc[end - 1]]
        end, period, start = end[inside], period[inside], (end - least)[inside]
        long = _equal(levels, start, start + period, end - start - period)
        end, period, high = end[long], period[long], start[long]
        low = firsts[:-1][doc[end - 1]]
        while (open_ := low < high).any():  # the leftmost start from which on the period holds
            middle = (low + high) // 2
            holds = _equal(levels, middle, middle + period, end - middle - period)
            high, low = np.where(open_ & holds, middle, high), np.where(open_ & ~holds, middle + 1, low)
        found.append(np.stack([high, end, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also has every multiple of its period that fits; the smallest is its own.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray, n_docs: int) -> pa.Array:
    """One text for each document: its words, joined by single blanks."""
    last = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.zeros(0, dtype=bool)
    data, change = data.copy(), np.zeros(len(data) + 2, dtype=np.int8)
    data[ends[~last]] = 32
    change[starts] += 1
    change[ends + ~last] -= 1
    kept = np.cumsum(change[:len(data)], dtype=np.int8).astype(bool)
    sizes = np.bincount(doc, weights=ends - starts + ~last, minlength=n_docs).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    return pa.LargeStringArray.from_buffers(n_docs, pa.py_buffer(offsets), pa.py_buffer(data[kept])).cast(pa.string())


def _analysed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            words = find_words(part["text"])
            runs = find_runs(words.hashes(), words.firsts)
            doc = np.repeat(np.arange(part.num_rows), np.diff(words.firsts))
            change = np.zeros(len(doc) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            collapsed = _joined(words.data, words.starts[kept], words.ends[kept], doc[kept], part.num_rows)
            first = words.firsts[:-1][doc[runs[:, 0]]]
            values = [pa.array(x, pa.int64()) for x in (runs[:, 0] - first, runs[:, 1] - runs[:, 0], runs[:, 2])]
            ends = np.searchsorted(runs[:, 0], words.firsts).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(values, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], found, collapsed], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text: ``doc_id``, ``runs`` and ``collapsed``.

    A run is a stretch of at least 24 words and three times its smallest period, a number of words, that
    cannot be made longer. ``runs`` has its ``start`` (words are numbered from 0), ``length`` and
    ``period``, ordered by start and period. ``collapsed`` is the text with one period left of each run
    and single blanks between words. A NULL text counts as empty and has no run. Every row is analysed
    alone, repeated ones alike.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_analysed, T.StructType([rows.schema["doc_id"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]))


def strongest(runs: Column) -> Column:
    """The run that holds its period most often, by exact fractions; the first of equals, NULL without any."""
    more = lambda best, x: x["length"] * best["period"] > best["length"] * x["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(more(best, x), x).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per text: how many runs it has, the strongest, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return (periodic_runs(docs).withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
