"""Periodic runs against a plain search. All texts are made up for the test."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np

from strata.llm.periodic import find_runs, periodic_runs, run_summary


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying all periods."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def texts() -> list[list[str]]:
    rng = random.Random(8)
    out = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 25 + ["b"], "a b".split() * 40, ("a a b " * 30 + "a b " * 30).split()]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(0, 300):
            unit = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 30))]
            words += (unit * 9)[:rng.randint(1, 9 * len(unit))]
        out.append(words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    return [*out, list(fibonacci[-1]), [bin(k).count("1") % 2 and "x" or "y" for k in range(2000)], ["a"] * 3000]


def test_runs_equal_a_plain_search(monkeypatch):
    docs = texts()
    firsts = np.cumsum([0, *map(len, docs)])
    codes = np.array([ord(w[0]) for words in docs for w in words], dtype=np.uint64)
    for tests in (1 << 20, 50):
        monkeypatch.setattr("strata.llm.periodic.TESTS", tests)
        got = [[] for _ in docs]
        for start, end, period in find_runs(codes, firsts).tolist():
            doc = int(np.searchsorted(firsts, start, "right")) - 1
            got[doc].append((start - firsts[doc], end - start, period))
        assert got == [plain_runs(words) for words in docs]


def test_summary_and_collapsed_text(spark):
    rng = random.Random(9)
    rows = [(k, rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\n\t", "  "]) for w in words)) for k, words in enumerate(texts())]
    rows += [(None, None), (5000, "é ü " * 50 + "end"), (5000, "é ü " * 50 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    collapsed = {(r.doc_id, r.collapsed) for r in periodic_runs(docs).collect()}
    wanted, kept_texts = [], set()
    for doc_id, text in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        wanted.append((doc_id, len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                       sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(), sha256(kept.encode()).hexdigest()))
        kept_texts.add((doc_id, kept))
    assert sorted(map(tuple, run_summary(docs).collect()), key=str) == sorted(wanted, key=str)
    assert collapsed == kept_texts and run_summary(docs.limit(0)).count() == 0
