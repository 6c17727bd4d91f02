"""Corpus operators on small invented rows: odd texts, ties, repeats, empty tables and clashing columns.

All texts, labels and URLs here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from strata.llm import exact_dedup, language, line_dedup, mixing, near_dedup, pieces, quality_rules, token_counts, toxicity, url_filters

DOCS = "doc_id long, text string, source string, score double, hash string"
PROSE = " ".join(f"word{k}" for k in range(60))
ODD = [
    (1, PROSE, "a", 0.1, "x"), (2, None, "a", None, None), (3, "", None, 0.0, "x"), (4, " \t\n", "b", 0.0, "x"),
    (5, PROSE.replace(" ", "\n"), "b", 0.0, "x"), (5, PROSE.replace(" ", "\n"), "b", 0.0, "x"), (None, PROSE, None, 1.0, "y"),
    (7, "x" * 50_000, "c", 1.0, "y"), (8, "one two", "c", 1.0, "y"), (9, PROSE + " end", "a", 1.0, "y"),
    (10, "a line of text\nanother line\nA LINE OF TEXT ", "a", 1.0, "y"), (11, "another line\n  a line of text", "a", 1.0, "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_measures_and_ablations(docs, empty):
    book = quality_rules.apply_policy(quality_rules.ledger(docs))
    rows = {r.doc_id: r for r in book.collect()}
    assert book.count() == len(ODD) and rows[2].n_words == 0 and not rows[2].kept
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].kept) == (60, 0, True)
    cost = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablations(book).collect()}
    failed = [r.failed for r in book.collect()]
    few = next(r for r in quality_rules.rules() if r.name == "few_words").mask
    assert cost["few_words"] == (sum(bool(f & few) for f in failed), sum(f == few for f in failed))
    assert quality_rules.ledger(empty).count() == 0


def test_repeated_windows_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    got = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        w = texts[r.doc_id].split()
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
        assert r.n_repeat_words == len(covered)


@pytest.mark.parametrize("hash_of", [exact_dedup.content_hash, lambda digest: F.substring(digest, 1, 1)])
def test_exact_groups_even_when_hashes_collide(docs, empty, hash_of):
    rows = exact_dedup.exact_groups(docs, hash_of=hash_of).collect()
    body = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    size = lambda t: sum(body(x[1]) == body(t) for x in ODD)
    texts = {x[0]: x[1] for x in ODD}
    assert len(rows) == len(ODD) and sum(r.kept for r in rows) == len({body(x[1]) for x in ODD})
    for r in rows:
        assert r.group_size == size(texts[r.doc_id]) and r.text_sha256 == hashlib.sha256(body(texts[r.doc_id]).encode()).hexdigest()
    assert {r.keep_id for r in rows if body(texts[r.doc_id]) == ""} == {4}
    assert exact_dedup.exact_groups(empty, hash_of=hash_of).count() == 0


def test_copies_go_however_the_files_are_read(spark, docs, scratch):
    rows = [(k, f"text {k % 40}", f"s{k}") for k in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(12).write.parquet(f"{scratch}/docs")
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "128m")  # a partition for every file
        left = exact_dedup.without_copies(spark.read.parquet(f"{scratch}/docs"))
        spark.conf.set(setting, "0")  # many files in a partition
        assert sorted(map(tuple, left.collect())) == rows[:40]
    finally:
        spark.conf.set(setting, before)
    kept = exact_dedup.without_copies(docs).collect()
    assert len(kept) == exact_dedup.exact_groups(docs).filter("kept").count() and sorted(r.doc_id for r in kept).count(5) <= 1
    repeated = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "y"), (None, "c", "x"), (None, "c", "x"), (2, "ab", "z")], "doc_id long, text string, source string")
    assert sorted((r.text, r.doc_id) for r in exact_dedup.without_copies(repeated).collect()) == [("a b", 1), ("c", None)]


def test_token_table_answers_every_limit(docs, empty):
    table = token_counts.context_table(token_counts.token_histogram(docs))
    lengths = [n for r in table.collect() for n in [r.n_tokens] * r.n_documents]
    assert len(lengths) == len(ODD)
    for limit in (0, 1, 7, 60, 10**6):
        assert token_counts.truncated_total(table, limit) == sum(min(n, limit) for n in lengths)
    assert token_counts.context_table(token_counts.token_histogram(empty)).count() == 0


def test_repeated_lines_stay_in_the_smallest_id(docs, empty):
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert rows[10].text == ODD[10][1] and rows[10].n_lines == 3
    assert (rows[11].text, rows[11].n_dropped) == ("", 2)
    assert (rows[2].n_lines, rows[2].n_dropped, rows[2].text) == (1, 0, "")
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_a_line_shared_by_many_documents_spans_partitions(spark):
    rows = [(k, f"shared by everyone\nonly in {k} here") for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = line_dedup.without_repeated_lines(df).groupBy("n_dropped").count().collect()
    assert {r["n_dropped"]: r["count"] for r in got} == {0: 1, 1: 2999}


def test_near_groups_match_all_pairs(spark, empty):
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 10**6)}" for _ in range(80)] for _ in range(8)]
    texts = [None, "", "few words", "Few  words"]
    for k in range(150):
        words = list(base[k % 8])
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(80)] = f"n{rng.randint(0, 10**6)}"
        texts.append(" ".join(words))
    rows = near_dedup.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_dedup.near_groups(empty).count() == 0


def test_pairs_at_the_threshold_stay_together_however_deep_nodes_branch(spark):
    rng, rows = np.random.default_rng(6), []
    for k in range(400):
        tokens = rng.integers(0, 2**16, near_dedup.TOKENS, dtype=np.uint16)
        other = tokens.copy()
        other[rng.permutation(near_dedup.TOKENS)[:near_dedup.TOKENS // 4]] += 1
        rows += [(2 * k, bytearray(tokens.tobytes())), (2 * k + 1, bytearray(other.tobytes()))]
    sets = spark.createDataFrame(rows, "id long, tokens binary")
    nodes = near_dedup._first_nodes(sets)
    for _ in range(5):
        nodes = near_dedup._live(near_dedup._grouped(near_dedup._branched(nodes.select("node", "id"), sets), None), first=False)
    assert nodes.select(F.floor(F.col("id") / 2)).distinct().count() >= 398


def _generated_rows(frame) -> int:
    """Rows that the explodes of a collected frame have made."""
    def walk(plan):
        own = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == "Generate" else 0
        return own + sum(walk(plan.children().apply(k)) for k in range(plan.children().size()))
    return walk(frame._jdf.queryExecution().executedPlan())


def test_sets_that_meet_in_many_nodes_are_proposed_once(spark):
    sets = spark.range(1, 7).select("id", *[F.lit(0).cast("long").alias(c) for c in near_dedup.SKETCH])
    live = spark.range(5).withColumnRenamed("id", "node").crossJoin(spark.range(1, 7)).select(
        "node", "id", F.col("id").alias("group"), F.lit(6).alias("size"), F.lit(5).alias("outside"),
        F.lit(1).cast("long").alias("main"), F.lit(1).cast("long").alias("centre"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan with its counts stays in sight
    try:
        pairs = near_dedup._proposed(live, sets, centres=False)
        assert {tuple(r) for r in pairs.collect()} == {(a, b) for b in range(1, 7) for a in range(1, b)}
        assert _generated_rows(pairs) == 15
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_task_gets_all_pairs_of_a_centre(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BROADCAST_SET_BYTES", 0)  # as with sets too large for it
    monkeypatch.setattr(near_dedup, "PAIRS_PER_COPY", 20)
    texts = spark.createDataFrame([(k, PROSE + f" end{k}" if k % 4 else f"other text {k}") for k in range(1, 401)], "doc_id long, text string")
    for centre in (1, 399):
        pairs = spark.range(1, 401).filter(F.col("id") != centre).select(F.least("id", F.lit(centre)).alias("a"), F.greatest("id", F.lit(centre)).alias("b"))
        found = near_dedup._confirmed(pairs, texts)
        assert sorted(r.a + r.b - centre for r in found.collect()) == [k for k in range(1, 401) if k % 4 and k != centre]
        dealt = near_dedup._spread(pairs, spark.createDataFrame([(centre, 20)], "doc_id long, copies long"))
        assert dealt.groupBy("hub", "hub_copy").count().agg(F.max("count")).first()[0] <= 40


def test_near_groups_take_odd_rows(docs):
    rows = near_dedup.near_groups(docs).collect()
    assert len(rows) == len(ODD)
    assert {r.component_id for r in rows if r.doc_id in (1, 5, 9)} == {1} and all(r.kept for r in rows if r.doc_id is None)


def test_language_spans_follow_a_change(spark, docs, empty):
    rng = random.Random(1)
    north, south = ["thorn", "strath", "keld", "garth", "fjord"], ["paloma", "amaro", "ventana", "luna", "rio"]
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    model = language.fit([text(north, 200), text(south, 200), "мир труд май " * 50], ["n", "s", "c"])
    mixed = spark.createDataFrame([(1, text(north, 30) + " " + text(south, 40)), (2, "1 2 3"), (3, "мир")], "doc_id long, text string")
    rows = {r.doc_id: r for r in language.language_spans(mixed, model).collect()}
    assert [(s.n_words, s.lang) for s in rows[1].spans] == [(30, "n"), (40, "s")] and rows[1].lang_pred == "s"
    assert (rows[2].lang_pred, rows[2].score, rows[3].lang_pred) == ("und", 0.0, "c")
    assert language.language_spans(docs, model).count() == len(ODD) and language.language_spans(empty, model).count() == 0
    assert language.fit_sample(empty.withColumn("lang", F.lit("n"))).languages == []


def test_pieces_equal_the_library_and_decode_back(docs, empty):
    model = pieces.read_model()
    transducer, library = pieces.PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("abcdeinrst  éß1.\n'🙂aeiou the") for _ in range(rng.randint(0, 50)))
        ids = transducer.encode(text)
        assert list(ids) == library.encode(text) and transducer.decode(ids) == text
    back = pieces.decoded(pieces.encoded(docs)).collect()
    assert sorted(r.text for r in back) == sorted(x[1] or "" for x in ODD) and all(r.restored for r in back)
    again = pieces.decoded(pieces.encoded(docs).withColumn("text", F.lit("old"))).collect()
    assert sorted(r.text for r in again) == sorted(x[1] or "" for x in ODD)
    assert pieces.encoded(empty).count() == 0


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "http://EXAMPLE.org/en/12?x#y", "https://a.example.org/es/", "x://org", "http://shop.com/de/1", "http://shop.com#f",
            "http://badexample.org/es/1"]
    rows = [url_filters.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()][0]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
                   3: ("a.example.org", "/es/", "example.org/es/", "block"), 4: ("org", "", None, "allow"),
                   5: ("shop.com", "/de/1", "com/de/", "block"), 6: ("shop.com", "", None, "allow"), 7: ("badexample.org", "/es/1", "org/", "allow")}
    assert url_filters.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_templates_decide_pages_without_a_rule(spark):
    rules = (url_filters.UrlRule("block", "bad.com", "/ads/"), url_filters.UrlRule("allow", "bad.com", "/news/"),
             url_filters.UrlRule("block", "worse.com", "/shop/"), url_filters.UrlRule("allow", "good.com", "/a/"))
    urls = ([f"http://bad.com/ads/{k}" for k in range(60)] + [f"http://bad.com/news/{k}" for k in range(60)]
            + [f"http://worse.com/shop/x/{k}" for k in range(90)] + [f"http://good.com/a/{k}" for k in range(90)])
    asked = {"http://bad.com/ads": "block", "http://bad.com/news": "allow", "http://bad.com/other/page": "allow",
             "http://worse.com/cart/1": "block", "http://worse.com": "block", "http://good.com/b": "allow", "http://new.com/ads/1": "allow"}
    judged = url_filters.judge(spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string"), rules=rules).collect()
    assert len(judged) == len(urls) + len(asked)
    got = {r.page_id - len(urls): r for r in judged if r.page_id >= len(urls)}
    assert {url: got[k].verdict for k, url in enumerate(asked)} == asked and all(r.rule is None for r in got.values())
    assert got[6].blocked_share is None and 0.4 < got[2].blocked_share < 0.8


def test_mix_reaches_its_targets(spark, docs, empty):
    rng = random.Random(3)
    rows = [(k, "w " * rng.randint(1, 40), "big" if k % 3 else "small" if k % 2 else None) for k in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(df).select("source", "mix.*").collect()
    total = sum(r.size for r in taken)
    targets = {r.source: r.target for r in taken}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert abs(sum(r.copies * r.size for r in taken if r.source == source) - target) <= 40
    assert max(r.copies for r in taken) <= mixing.MAX_EPOCHS
    assert mixing.mixed_rows(df).count() == sum(r.copies for r in taken)
    clashing = mixing.mix(docs.withColumns({"plan": F.lit("own"), "mix": F.lit(1)}))
    assert {(r.plan, r.mix.size > 0) for r in clashing.filter("doc_id = 1").collect()} == {("own", True)}
    assert mixing.mix(docs).count() == len(ODD) and mixing.mixed_rows(docs).columns == docs.columns and mixing.mix(empty).count() == 0


def test_number_tables_are_drawn_at_random(spark):
    rows = [(k, "12 34 56", "b" if k % 2 else "a") for k in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [r.doc_id for r in mixing.mix(df, weights=(1, 3)).filter("source = 'a' AND mix.copies > 0").collect()]
    assert len(taken) == 1000 and 0.4 < sum(k < 2000 for k in taken) / len(taken) < 0.6
    places = df.select(mixing._slice(mixing.draw(F.col("doc_id"), F.lit(0.01), 17)).alias("slice"))
    assert places.groupBy("slice").count().agg(F.max("count")).first()[0] < 20


def test_toxicity_catches_an_unseen_misspelling(docs, empty):
    rng = random.Random(6)
    plain = ["garden", "river", "stone", "window", "bread", "letter", "summer", "bridge"]
    text = lambda extra: " ".join(rng.choice(plain) for _ in range(30)) + (f" {extra} {extra}" if extra else "")
    texts = [text("scoundrel" if k % 4 == 0 else "") for k in range(400)]
    model = toxicity.fit(texts, [int(k % 4 == 0) for k in range(400)])
    scores = model.scores(pa.array([text("scoundrell"), text(""), "", None]))
    assert scores[0] > 0.5 > scores[1] and np.all((scores >= 0) & (scores <= 1))
    scored = toxicity.with_toxicity(docs, model)
    assert sorted(scored.columns) == sorted(docs.columns) and all(0 <= r.score <= 1 for r in scored.collect())
    assert scored.count() == len(ODD) and toxicity.with_toxicity(empty, model).count() == 0
    assert toxicity.without_toxic(docs, model).columns == docs.columns
