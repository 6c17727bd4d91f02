"""A Merkle manifest of a table: one root digest that stands for every row, and a proof for each.

Rows become leaves of one tree per group (by default the language), and the roots of these trees
become leaves of one more. Trees are cut into superblocks of neighbouring leaves. A first pass
reduces every superblock to its root. Then each one is sent what it lacks, the digests beside
its way to the top, and finishes alone: its own tree, the proofs and their check.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from strata.llm.texts import materialise

#: Columns of a row that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree inside one superblock, which so has up to 1,024 leaves.
LEVELS = 10
#: Runs of a sorted partition that belong to one tree; up to so many are broadcast, 40 bytes each.
BROADCAST_RUNS = 500_000

_NODE = "tree string, at long, size long, digest string"
#: ``way``: for every level up to the root a mark and the digest beside it, see ``_steps``.
_ABOVE = "tree string, at long, way string, subroot string, root string"
_LEFT, _RIGHT, _ALONE = "<", ">", "."


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(values: Iterable[Column]) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of every tree from 0 in the given order (``at``) and add the tree's ``size``.

    Nodes are range-partitioned, so a tree may fill many partitions; only how many of its nodes each
    partition holds is summed.
    """
    ordered = materialise(materialise(nodes).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    ordered = ordered.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    tree = Window.partitionBy("tree")
    runs = materialise(ordered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
                       .select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                               F.sum("n").over(tree).alias("size")))
    if runs.count() <= BROADCAST_RUNS:
        runs = F.broadcast(runs)
    return ordered.join(runs, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _block(height: int) -> Column:
    return F.shiftright("at", height).alias("block")


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a superblock level by level, from its leaves to its root.

    A tree of one superblock ends where one node is left; in a larger one all superblocks have as many levels.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or size > 2**height and len(levels) <= height:
        nodes = levels[-1]
        levels.append([digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)])
    return levels


def _own_way(levels: list[list[str]], k: int) -> str:
    """Marks and siblings from leaf ``k`` of a superblock to the superblock's root."""
    way = ""
    for nodes in levels[:-1]:
        beside = k ^ 1
        way += _ALONE if beside == len(nodes) else (_LEFT if beside < k else _RIGHT) + nodes[beside]
        k >>= 1
    return way


def _steps(way: str) -> list[tuple[str, str]]:
    """A way as (mark, sibling): the sibling stands left or right, or the node is alone in its run."""
    steps, k = [], 0
    while k < len(way):
        end = k + (1 if way[k] == _ALONE else 65)
        steps.append((way[k], way[k + 1:end]))
        k = end
    return steps


def fold(leaf: str, steps: Iterable[tuple[str, str]]) -> str:
    """The root that a leaf and the siblings on its way lead to."""
    for mark, beside in steps:
        leaf = digest(beside + leaf if mark == _LEFT else leaf + beside)
    return leaf


def _stack(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, the roots of their superblocks, the roots of theirs, and so on up to one node a tree."""

    def block_root(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        size = int(block["size"].iloc[0])
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": int(block["at"].iloc[0]) >> height, "size": -(-size >> height),
                             "digest": _levels(block["digest"].tolist(), size, height)[-1][0]})

    stack = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        rows = stack[-1].select("tree", "at", "size", "digest")
        stack.append(materialise(rows.groupBy("tree", _block(height)).applyInPandas(block_root, _NODE)))
        largest = -(-largest >> height)
    return stack


def _descend(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Ways of the nodes of the lowest level, from ``above``, those of the level over the highest."""

    def ways_down(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("at"), above.iloc[0]
        nodes = _levels(block["digest"].tolist(), int(block["size"].iloc[0]), height)
        return pd.DataFrame({"tree": block["tree"], "at": block["at"], "way": [_own_way(nodes, k) + top["way"] for k in range(len(block))],
                             "subroot": top["subroot"], "root": top["root"]})

    for nodes in reversed(levels):
        rows = nodes.select("tree", "at", "size", "digest")
        above = materialise(rows.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "at")).applyInPandas(ways_down, _ABOVE))
    return above


def manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang", fields: tuple[str, ...] = FIELDS,
             received: dict[str, str] | None = None, keep_proofs: bool = False, height: int = LEVELS) -> DataFrame:
    """Digest every row, build the trees and check every row as it was received.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the group's tree), ``root``, ``proof_sha256`` (digest
    of the siblings from leaf to root), ``folded_root`` and ``verified``. With ``keep_proofs`` there is
    also ``proof``, an array of steps: ``<`` or ``>`` for the sibling's side and its digest, or ``.``
    where a node has none. A superblock has ``height`` levels.

    ``received`` names, for fields that a copy of the table may have changed, the column with the
    copy's value. ``folded_root`` is the root that the copy's row leads to; the row is verified if it
    is the real one. Without ``received`` every row is.

    Leaves ascend by id, NULL first, then by digest, so repeated rows and ids have a defined place.
    A NULL group is a group of its own and comes first. A NULL value counts as such, not as an empty
    one. An empty table gives an empty result.
    """
    received = received or {}
    leaf = leaf_digest(F.col(f) for f in fields)
    changed = F.lit(False)
    for field, copy in received.items():
        changed |= ~F.col(field).eqNullSafe(F.col(copy))
    copied = F.when(changed, leaf_digest(F.col(received.get(f, f)) for f in fields))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    kind = docs.select(id_col).schema[0].dataType
    leaves = _placed(docs.select(tree.alias("tree"), F.col(id_col).alias("doc_id"), leaf.alias("digest"), copied.alias("copy")), "doc_id", "digest")
    # As text, because pandas would turn the integers of a block with a NULL into floats.
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))
    stack = _stack(leaves, height)
    tops = _placed(stack[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of")
    upper = _stack(tops, height)
    summit = upper[-1].select("tree", "at", F.lit("").alias("way"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    ways = _descend(upper[:-1], summit, height)
    above = materialise(tops.join(ways.select("at", "way", "root"), "at").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "way", F.col("digest").alias("subroot"), "root"))
    above = _descend(stack[1:-1], above, height)

    def finished(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("at"), top.iloc[0]
        levels, outer = _levels(block["digest"].tolist(), int(block["size"].iloc[0]), height), _steps(top["way"])
        proofs, folded = [], []
        for k, (own, copy) in enumerate(zip(block["digest"], block["copy"])):
            proofs.append(_steps(_own_way(levels, k)) + outer)
            folded.append(fold(copy or own, proofs[-1]))
        out = pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": top["subroot"], "root": top["root"],
            "proof_sha256": [digest("".join(beside for _, beside in p)) for p in proofs], "folded_root": folded})
        out["verified"] = out["folded_root"] == out["root"]
        if keep_proofs:
            out["proof"] = [[mark + beside for mark, beside in p] for p in proofs]
        return out

    schema = T.StructType([T.StructField("doc_id", T.StringType()), *[T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
                           T.StructField("verified", T.BooleanType())])
    if keep_proofs:
        schema.add("proof", T.ArrayType(T.StringType()))
    checked = leaves.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "at")).applyInPandas(finished, schema)
    return checked.withColumn("doc_id", F.col("doc_id").cast(kind))
