"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of five-word shingles. Each distinct set walks down a number of
independent trees: a node picks one of the set's minwise tokens, and sets with the same
token go to the same child, so similar sets tend to stay together. Every node first finds the
sets linked to its most central one. What is still apart then is compared exhaustively by
sketch in nodes where few sets are, and branches on in others. Sketches only propose pairs;
every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_arrays import chunks, find_words, mixed
from strata.llm.texts import materialise, table, without
from strata.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Two documents are linked from this percentage of common shingles on.
SIMILARITY = 75
#: Minwise tokens that paths can choose from, and places of a sketch. Each holds two bits of a minwise
#: hash, and all first and all second bits lie together as bigints.
TOKENS = 128
PLACES = 1024
PLANES = [[f"{plane}{k}" for k in range(PLACES // 64)] for plane in ("first", "second")]
SKETCH = sum(PLANES, [])
#: Sketches of sets at the threshold differ in 3 of 16 places; 4 standard deviations are added.
MAX_DIFFERENT = 242
#: Independent trees and the level at which sets are first compared. A pair at the threshold
#: shares a node there with probability 0.42 a tree, and is missed by all trees in 2 of 10**6 cases.
#: Below nodes that branch it is missed in at most 4 of 10**4 cases, however deep they get.
TREES = 24
FIRST_LEVEL = 3
#: Levels that a large node branches before its sets are compared again.
LEVELS = 2
#: Sets outside its main group that a node may hold to be compared exhaustively. Branching instead
#: would write the main group's sets again at every level, for about as many comparisons.
NODE_LIMIT = 512
#: Ids of up to this many documents, 16 bytes each, are broadcast to pick their texts.
BROADCAST_IDS = 1_000_000
#: Full shingle sets of up to this many bytes together are broadcast to confirm pairs.
BROADCAST_SET_BYTES = 8 << 20
#: Pairs that one copy of a full set is joined with when the sets are too large for that.
PAIRS_PER_COPY = 256

_MIX = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_MINWISE = np.random.default_rng(12).integers(1, 2**32, PLACES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; fewer words than a shingle make one together."""
    words = find_words(texts, lower=True)
    h = words.hashes()
    windows = mixed(sum(h[k:len(h) - SHINGLE_WORDS + 1 + k] * _MIX[k] for k in range(SHINGLE_WORDS))) if len(h) >= SHINGLE_WORDS else h[:0]
    out = []
    for a, b in zip(words.firsts[:-1], words.firsts[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(windows[a:b - SHINGLE_WORDS + 1]))
        else:
            out.append(mixed(np.array([np.sum(h[a:b] * _MIX[:b - a]) + np.uint64(b - a)], dtype=np.uint64)) if b > a else h[:0])
    return out


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the minwise functions, spread over 32 bits."""
    x, low = (shingles >> np.uint64(32)).astype(np.uint32), None
    for start in range(0, len(x), 64):
        part = (x[start:start + 64, None] * _MINWISE).min(axis=0)
        low = part if low is None else np.minimum(low, part)
    return (mixed(low.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sizes, keys, tokens, bits = [], [], [], []
            for s in shingle_sets(part["text"]):
                sizes.append(len(s))
                if not len(s):
                    keys.append(None), tokens.append(None), bits.append([None] * len(SKETCH))
                    continue
                low = _minwise(s)
                keys.append(np.array([s.sum(), mixed(s).sum()], dtype=np.uint64).tobytes())
                tokens.append((low[:TOKENS] >> np.uint32(16)).astype(np.uint16).tobytes())
                bits.append(np.packbits(np.concatenate([low & np.uint32(1), low >> np.uint32(1) & np.uint32(1)]).astype(bool)).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.binary()),
                 *[pa.array(column, pa.int64()) for column in zip(*bits)]],
                ["doc_id", "n_shingles", "key", "tokens", *SKETCH])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([s.view(np.int64) for s in shingle_sets(part["text"])], pa.list_(pa.int64()))],
                ["doc_id", "shingles"])


def _child(node: Column, tokens: Column, branch: int = 0) -> Column:
    """The child that a set enters: the node's hash picks one of its tokens, whose value names the child."""
    at = F.pmod(F.xxhash64(node, F.lit(branch)), F.lit(TOKENS))
    return F.xxhash64(node, F.lit(branch), F.substring(tokens, (2 * at + 1).cast("int"), F.lit(2)))


def _first_nodes(sets: DataFrame) -> DataFrame:
    """Nodes of all trees at the first compared level, as (node, id, group)."""
    node = F.explode(F.array(*[F.xxhash64(F.lit("tree"), F.lit(t)) for t in range(TREES)]))
    frame = sets.select("id", "tokens", node.alias("node"))
    for _ in range(FIRST_LEVEL):
        frame = frame.withColumn("node", _child(F.col("node"), F.col("tokens")))
    return frame.select("node", "id", F.col("id").alias("group"))


def _branched(open_rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Children of nodes: every node has one, and two in three have two.

    Of these 5/3 children a pair at the threshold shares 5/4 on average, so its chance to stay
    together does not fade with depth, as it would with the threshold's inverse, 4/3.
    """
    rows = open_rows.join(sets.select("id", "tokens"), "id")
    first = _child(F.col("node"), F.col("tokens"))
    second = F.when(F.pmod(F.xxhash64("node", F.lit("two")), F.lit(3)) != 0, _child(F.col("node"), F.col("tokens"), 1))
    for _ in range(LEVELS):
        rows = rows.select("id", "tokens", F.explode(F.array_compact(F.array(first, second))).alias("node"))
    return rows.select("id", "node")


def _live(frontier: DataFrame, first: bool) -> DataFrame:
    """Rows of nodes that hold more than one group, with the node's main group and the rows outside it."""
    if first:
        stats = frontier.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("centre")).withColumn("main", F.struct(
            F.lit(1).cast("long").alias("n"), F.col("centre").alias("group"), "centre"))
    else:
        stats = (frontier.groupBy("node", "group").agg(F.count("*").alias("n"), F.min("id").alias("centre"))
                 .groupBy("node").agg(F.sum("n").alias("size"), F.max(F.struct("n", "group", "centre")).alias("main")))
    stats = stats.withColumn("outside", F.col("size") - F.col("main.n")).filter("outside > 0")
    return materialise(frontier.join(stats.select("node", "size", "outside", F.col("main.group").alias("main"), F.col("main.centre").alias("centre")), "node"))


def _grouped(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Rows of nodes as (node, id, group), with the group that each set belongs to by now."""
    if groups is None:
        return rows.select("node", "id", F.col("id").alias("group"))
    return rows.join(groups, "id", "left").select("node", "id", F.coalesce("component", "id").alias("group"))


def _proposed(live: DataFrame, sets: DataFrame, centres: bool) -> DataFrame:
    """Distinct pairs (a, b) of sets in different groups whose sketches are close.

    With ``centres`` every node compares the centre of its main group with all its sets.
    Otherwise nodes with few sets outside the main group compare these with all. Similar sets
    meet in many nodes; they are proposed once, by the first node that holds both.
    """
    rows, met = live, []
    if not centres:
        rows, met = live.filter(F.col("outside") <= NODE_LIMIT), ["nodes"]
        rows = rows.join(rows.groupBy("id").agg(F.collect_list("node").alias("nodes")), "id")
    rows = rows.join(sets.select("id", *SKETCH), "id")
    asked = F.col("id") == F.col("centre") if centres else F.col("group") != F.col("main")
    asking = rows.filter(asked).groupBy("node").agg(F.collect_list(F.struct("id", "group", *met, *SKETCH)).alias("asking"))

    def near(q: Column) -> Column:
        close = (q["group"] != F.col("group")) & (
            sum(F.bit_count(q[x].bitwiseXOR(F.col(x)).bitwiseOR(q[y].bitwiseXOR(F.col(y)))) for x, y in zip(*PLANES)) <= MAX_DIFFERENT)
        if centres:
            return close
        # Two sets outside the main group ask for each other; the larger id answers.
        answers = (F.col("group") == F.col("main")) | (q["id"] < F.col("id"))
        return answers & close & (F.array_min(F.array_intersect(q["nodes"], "nodes")) == F.col("node"))

    return (rows.join(asking, "node").select("id", F.explode(F.filter("asking", near)).alias("q"))
            .select(F.least("id", "q.id").alias("a"), F.greatest("id", "q.id").alias("b")).distinct())


def _spread(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs with their ends as ``hub``, the one in more pairs, and ``other``, and the copy of either's set to meet.

    ``hubs`` has the ``copies`` of every ``doc_id`` that needs more than one.
    """
    for end in ("a", "b"):
        pairs = pairs.join(hubs.select(F.col("doc_id").alias(end), F.col("copies").alias(f"{end}_copies")), end, "left")
    a, b = (F.struct(F.col(end).alias("id"), F.coalesce(f"{end}_copies", F.lit(1)).alias("copies")) for end in ("a", "b"))
    turned = F.col("b_copies") > F.coalesce("a_copies", F.lit(1))
    ends = pairs.select("a", "b", F.when(turned, b).otherwise(a).alias("hub"), F.when(turned, a).otherwise(b).alias("other"))
    return ends.select("a", "b", F.col("hub.id").alias("hub"), F.pmod(F.xxhash64("other.id"), "hub.copies").alias("hub_copy"),
                       F.col("other.id").alias("other"), F.pmod(F.xxhash64("hub.id"), "other.copies").alias("other_copy"))


def _with_sets(pairs: DataFrame, full: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pairs with both full sets, x and y.

    Near copies all pair with the centre of their group. Its set is copied for every few hundred
    of them and joined last, so no task gets the whole group and no pair carries it on.
    """
    hubs = materialise(wanted.filter(F.col("n") > PAIRS_PER_COPY).select("doc_id", F.ceil(F.col("n") / PAIRS_PER_COPY).alias("copies")))
    if hubs.count() <= BROADCAST_IDS:
        hubs = F.broadcast(hubs)
    copies = full.join(hubs, "doc_id", "left").select(
        "doc_id", "shingles", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("copies", F.lit(1)) - 1)).alias("copy"))
    rows = _spread(pairs, hubs)
    for end, name in (("other", "x"), ("hub", "y")):
        rows = rows.join(copies.select(F.col("doc_id").alias(end), F.col("copy").alias(f"{end}_copy"), F.col("shingles").alias(name)),
                         [end, f"{end}_copy"])
    return rows


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    wanted = materialise(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n")))
    ids = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    kind = texts.schema["doc_id"].dataType
    full = materialise(texts.join(ids, "doc_id", "left_semi").mapInArrow(
        _full_sets, T.StructType([T.StructField("doc_id", kind), T.StructField("shingles", T.ArrayType(T.LongType(), False))])))
    if (full.agg(F.sum(8 * F.size("shingles"))).first()[0] or 0) <= BROADCAST_SET_BYTES:
        full = F.broadcast(full)
        rows = (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    else:
        rows = _with_sets(pairs, full, wanted)
    common = F.size(F.array_intersect("x", "y"))
    return rows.filter(100 * common >= SIMILARITY * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked, directly or over others, by similar shingle sets.

    Words are split at ASCII white space and A to Z lower-cased. Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (it is that document). A document without words is linked with nothing. Rows
    that repeat an id count as one document, linked if any of its texts is; one without an
    id is linked with nothing and kept.

    Equal sets are compared once. A group of near copies may hold most rows: only links to
    its centre and those that still join two groups are looked for, never all its pairs.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType
    fields = [("doc_id", kind), ("n_shingles", T.LongType()), ("key", T.BinaryType()), ("tokens", T.BinaryType()),
              *[(name, T.LongType()) for name in SKETCH]]
    summaries = materialise(texts.mapInArrow(_summaries, T.StructType([T.StructField(*f) for f in fields])))
    sets = materialise(summaries.filter("key IS NOT NULL AND doc_id IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("tokens", *SKETCH)]))
    same = summaries.select("doc_id", "key").join(sets.select("key", "id"), "key").filter("doc_id != id").select(
        F.col("id").alias("a"), F.col("doc_id").alias("b"))
    asked = links = groups = None
    live = _live(_first_nodes(sets), first=True)
    while True:
        for centres in (True, False):
            pairs = _proposed(live, sets, centres)
            pairs = materialise(pairs if asked is None else pairs.join(asked, ["a", "b"], "left_anti"))
            if not pairs.isEmpty():
                asked = pairs if asked is None else asked.unionByName(pairs)
                found = materialise(_confirmed(pairs, texts))
                if not found.isEmpty():
                    links = found if links is None else links.unionByName(found)
                    groups = materialise(connected_components(links, "a", "b").withColumnRenamed("node", "id"))
            if centres:  # a node of two sets is settled by now, as is one whose sets all joined
                live = _live(_grouped(live.filter("size > 2"), groups), first=False)
        open_rows = live.filter(F.col("outside") > NODE_LIMIT).select("node", "id")
        if open_rows.isEmpty():
            break
        live = _live(_grouped(_branched(open_rows, sets), groups), first=False)
    repeated = materialise(same.join(summaries.groupBy("doc_id").agg(F.count_distinct("key").alias("n")).filter("n > 1")
                                     .select(F.col("doc_id").alias("b")), "b", "left_semi").select("a", "b"))
    if links is None or not repeated.isEmpty():
        links = repeated if links is None else links.unionByName(repeated)
        groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    named = sets.select("key", "id").join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return summaries.select("doc_id", "n_shingles", "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` of one document per group, with all their columns."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("doc"))
    return without(rows, near_groups(docs, id_col, text_col).filter("NOT kept"), "doc_id").select("doc.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(table(spark, data_dir, "documents"))
