"""Exact deduplication of documents that differ at most in white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import SPACES, materialise, table, without


def content_hash(digest: Column) -> Column:
    """The first 128 bits of a SHA-256 digest in hex."""
    return F.unhex(F.substring(digest, 1, 32))


def _bodies(docs: DataFrame, text_col: str, hash_of: Callable[[Column], Column]) -> DataFrame:
    """``docs`` with the text without white space, its digest and its content hash."""
    body = F.translate(F.coalesce(F.col(text_col), F.lit("")), SPACES, "")
    return docs.withColumn("body", body).withColumn("digest", F.sha2("body", 256)).withColumn(
        "hash", hash_of(F.col("digest")))


def _grouped(texts: DataFrame, hash_of: Callable[[Column], Column]) -> DataFrame:
    """Every row of ``texts`` (doc_id, text, row) with the best row of its group."""
    bodies = _bodies(texts, "text", hash_of)
    collided = materialise(bodies.groupBy("hash", "body").agg(F.lit(1).alias("one"))
                           .groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"))
    variant = F.lit(None).cast("string")
    if not collided.isEmpty():
        bodies = bodies.join(collided.withColumn("collided", F.lit(True)), "hash", "left")
        variant = F.when(F.col("collided"), F.col("body"))
    keyed = materialise(bodies.select("doc_id", "row", "digest", "hash", variant.alias("variant"),
                                      F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")))
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id").alias("id"), F.col("row").alias("row"))
    groups = (keyed.groupBy("hash", "variant").agg(F.count("*").alias("group_size"), F.min(rank).alias("best"))
              .withColumnsRenamed({"hash": "group_hash", "variant": "group_variant"}))
    same = (F.col("hash") == F.col("group_hash")) & F.col("variant").eqNullSafe(F.col("group_variant"))
    return keyed.join(groups, same)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group documents with equal content and name the one that stays.

    Texts are equal when identical after all ASCII white space is deleted; NULL counts as
    empty, so all documents without content form one group. The longest original text
    stays, then the smallest id; a NULL id comes last. Of rows that repeat both id and text
    exactly one is ``kept``. Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.

    Documents are grouped by narrow rows. An aggregation keyed by hash and bytes proves that
    no hash covers two contents; copies collapse before its shuffle. Should a hash ever do
    so, its documents are grouped by content.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    return _grouped(texts, hash_of).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows are known by id and text, which are the same however often and in whatever parts
    ``docs`` is read. Of rows that repeat both, any one stays.
    """
    text = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(F.struct(F.col(id_col).alias("id"), text.alias("row")).alias("key"), F.struct("*").alias("doc"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), text.alias("row"))
    stays = F.col("doc_id").eqNullSafe(F.col("best.id")) & (F.col("row") == F.col("best.row"))
    marked = materialise(_grouped(texts, content_hash).groupBy(F.struct(F.col("doc_id").alias("id"), "row").alias("key"))
                         .agg(F.count("*").alias("n"), F.bool_or(stays).alias("stays")).filter("NOT stays OR n > 1"))
    single = without(rows, marked, "key").select("doc.*")
    repeated = marked.filter("stays").select("key")
    if repeated.isEmpty():
        return single
    once = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("doc").alias("doc"))
    return single.unionByName(once.select("doc.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group."""
    return exact_groups(table(spark, data_dir, "documents"))
