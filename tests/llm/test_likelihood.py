"""Likelihood of texts against plain sums. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import lattice
from strata.llm.likelihood import text_likelihood

SCHEMA = "doc_id long, text string, lang string, score double, hash string, learned boolean"


def ways(word: bytes, weights: dict[bytes, float]) -> float:
    """Probability of a word, by trying every piece at every place."""
    reach = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        reach[end] = sum(reach[k] * weights.get(word[k:end], 0) for k in range(end))
    return reach[-1]


@pytest.mark.parametrize("cells", [1 << 20, 300])
def test_lattice_sums_over_all_ways_to_cut_a_word(monkeypatch, cells):
    monkeypatch.setattr(lattice, "CELLS", cells)
    rng = random.Random(3)
    pieces = sorted({bytes([k]) for k in range(256)} | {bytes(rng.choice(b"ab \xc3") for _ in range(rng.randint(2, 5))) for _ in range(200)})
    p = np.array([rng.random() for _ in pieces])
    p /= p.sum()
    words = ["", "a", "b" * 90, *["".join(rng.choice("abéc") for _ in range(rng.randint(1, 40))) for _ in range(60)]]
    found = lattice.Lattice(pieces, np.log(p))
    assert found.score(pa.array(words)) == pytest.approx([log(ways(b" " + w.encode(), dict(zip(pieces, p)))) for w in words])
    expected = found.expected(pa.array(words))
    assert expected @ [len(x) for x in pieces] == pytest.approx(sum(len(w.encode()) + 1 for w in words))
    nudged = np.log(p)  # the expected count of a piece is the slope of the log probability in its weight
    k = pieces.index(b"a")
    nudged[k] += 1e-6
    slope = (lattice.Lattice(pieces, nudged).score(pa.array(words)).sum() - found.score(pa.array(words)).sum()) / 1e-6
    assert expected[k] == pytest.approx(slope, rel=1e-3)


def rows() -> list[tuple]:
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(1, 8))) for _ in range(80)]
    texts = [" ".join(rng.choice(vocabulary[:1 + k % 80]) for _ in range(rng.randint(0, 50))) for k in range(90)]
    return [*[(k, t.title() + "\n", ["en", "de", None][k % 3], 1.0, "x", k % 4 != 0) for k, t in enumerate(texts)], (None, None, "fr", None, None, True),
            (200, None, None, None, None, None), (201, "", "en", None, None, True), (201, "", "en", None, None, True), (202, "z" * 3000 + " é é", None, None, None, False)]


@pytest.mark.parametrize("frequent", [0, 30, 1000])
def test_counts_and_base_equal_plain_ones(spark, frequent):
    docs = rows()
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()) for k, r in enumerate(docs)}
    seen = Counter(w for k, r in enumerate(docs) if r[5] for w in [*words[k], None])
    total = sum(seen.values())
    wanted = sorted(((docs[k][0], bool(docs[k][5]), len(own) + 1, 1 + sum(w in seen for w in own), total,
                      round(sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in [*own, None]), 6)) for k, own in words.items()), key=str)
    got = text_likelihood(spark.createDataFrame(docs, SCHEMA), F.col("learned"), frequent_words=frequent).collect()
    assert sorted(((*r[:5], round(r.base_score, 6)) for r in got), key=str) == wanted
    assert all(r.score < 0 for r in got)


def test_the_way_of_looking_words_up_does_not_matter(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    few, many = ({(r.doc_id, r.n_tokens): r.score for r in text_likelihood(docs, F.col("learned"), frequent_words=n).collect()} for n in (5, 1000))
    assert few == pytest.approx(many)


def test_one_word_texts_and_their_ends_have_probability_one_in_all(spark):
    """Over all texts of known words up to a length, probabilities stay below 1, and new words take up some of it."""
    docs = spark.createDataFrame([(k, w, "en", 0.0, "", True) for k, w in enumerate(["a", "b", "a b", "", "b"])]
                                 + [(10, "", None, 0.0, "", False), (11, "a", None, 0.0, "", False), (12, "b", None, 0.0, "", False), (13, "qx", None, 0.0, "", False)], SCHEMA)
    score = {r.doc_id: 10**r.score for r in text_likelihood(docs, F.col("learned")).collect()}
    assert 0 < score[13] < score[11] < score[12] < score[10]
    assert score[10] + sum(score[k] for k in (11, 12, 13)) < 1


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, 0.0, "", False), (2, None, None, 0.0, "", None)], SCHEMA)
    got = {r.doc_id: r for r in text_likelihood(docs, F.col("learned")).collect()}
    assert got[1].train_tokens == got[1].n_known == 0 and got[1].score < got[2].score < 0 and got[2].n_tokens == 1
    assert text_likelihood(docs.limit(0), F.col("learned")).count() == 0
