"""The manifest against one built by hand on the driver. All rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest

from strata.llm.manifest import fold, manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, copied long, tree string, size string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of digests and every node's siblings."""
    found, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(places):
            found[k] += [nodes[at ^ 1]] if at ^ 1 < len(nodes) else []
            places[k] = at // 2
        nodes = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], found


def expected(rows: list[tuple]) -> list[tuple]:
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, h(*map(value, r[:5])), r[3] == r[5]))
    subroots, out = {}, []
    for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode())):
        trees[lang].sort()
        subroots[lang] = proofs([leaf for _, _, leaf, _ in trees[lang]])
    root, tops = proofs([subroot for subroot, _ in subroots.values()])
    for (lang, (subroot, own)), top in zip(subroots.items(), tops):
        out += [(doc if known else None, leaf, subroot, root, h(*mine, *top), same)
                for (known, doc, leaf, same), mine in zip(trees[lang], own)]
    return sorted(out, key=str)


def build(n: int, langs: list) -> list[tuple]:
    return [(7 * k % 1009, f"s{k % 3}" if k % 5 else None, langs[k * k % len(langs)], k if k % 4 else None, "é" * (k % 6) if k % 7 else None,
             (k + (k % 11 == 0)) if k % 4 else None, "x", None) for k in range(n)]


@pytest.mark.parametrize("rows, height", [
    (build(150, ["en", "en", None, "de", "=", ""]), 2), (build(150, ["en", "en", None, "de", "=", ""]), 10), (build(2500, ["en"]), 10),
    (build(1, ["en"]), 10), (build(9, list("abcdefghi")), 1), ([*build(20, ["en"]), *build(20, ["en"]), (None, None, None, None, None, None, None, None)], 1)])
def test_manifest_equals_one_built_by_hand(spark, rows, height):
    got = manifest(spark.createDataFrame(rows, ROWS), received={"n_chars": "copied"}, height=height).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=str) == expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_kept_proofs_lead_to_the_root(spark):
    rows = spark.createDataFrame(build(70, ["en", "de", None]), ROWS)
    for r in manifest(rows, keep_proofs=True, height=2).collect():
        assert r.verified and fold(r.leaf, [(step[0], step[1:]) for step in r.proof]) == r.root


def test_no_rows_no_manifest(spark):
    assert manifest(spark.createDataFrame([], ROWS)).count() == 0
