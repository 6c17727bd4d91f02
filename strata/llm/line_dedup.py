"""Removal of lines that an earlier document already holds."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.texts import SPACES, ascii_lower, materialise, table

#: Code points from which on a line counts as content.
MIN_LINE = 10

_DROPPED, _OPEN, _LAST = 0, 1, 2


def line_keys(docs: DataFrame) -> DataFrame:
    """Hash, document and position of every line long enough; ``docs`` has doc_id, version, text."""
    key = ascii_lower(F.trim(F.col("line"), F.lit(SPACES)))
    return (docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("key", key).filter(F.length("key") >= MIN_LINE)
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "at"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of one sorted partition that repeat one of an earlier document.

    The partition's first key may have begun in an earlier partition. Its lines in the first
    document are therefore left open, and the last key is reported with its first document.
    """
    key, owner, first_key = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2 = (np.asarray(batch[c]) for c in ("h1", "h2"))
        new = np.empty(len(h1), dtype=bool)
        new[0] = (h1[0], h2[0]) != key
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        heads = np.flatnonzero(new)
        ids = pa.concat_arrays([pa.array([owner], batch["doc_id"].type), batch["doc_id"]])
        owners = ids.take(pa.array(np.where(np.cumsum(new) > 0, np.concatenate([[-1], heads])[np.cumsum(new)] + 1, 0)))
        if first_key is None:
            first_key = (h1[0], h2[0])
        repeat = np.asarray(pc.not_equal(batch["doc_id"], owners))
        opening = ~repeat & (h1 == first_key[0]) & (h2 == first_key[1])
        kind = np.where(repeat, _DROPPED, _OPEN)
        chosen = pa.array(repeat | opening)
        yield batch.append_column("kind", pa.array(kind, pa.int32())).filter(chosen)
        key, owner, tail = (h1[-1], h2[-1]), owners[-1].as_py(), batch.slice(batch.num_rows - 1)
    if key is not None:
        last = tail.append_column("kind", pa.array([_LAST], pa.int32()))
        yield last.set_column(last.schema.get_field_index("doc_id"), "doc_id", pa.array([owner], last["doc_id"].type))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for positions in batch["dropped"]:
            at = np.asarray(positions.values)
            keep = np.ones(8 * (int(at.max()) // 8 + 1), dtype=bool)  # whole bytes: padding would read as dropped
            keep[at] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], pa.array(maps, pa.binary())], ["doc_id", "version", "keep"])


def _versions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text of every row; ``version`` tells rows apart that share an id but not the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compressed bitmap of the lines to keep, for every document that loses any.

    A line is known by its text without white space at the ends and with A to Z lower-cased.
    Lines of at least ten code points stay only in the smallest id that holds them. Lines
    after the bitmap's end stay. A document without an id neither loses lines nor takes any.

    Hashes are range-partitioned together with the id, so a line that very many documents
    share fills several partitions; what happens at their borders is settled from one row
    per partition.
    """
    # Stored first, because finding the ranges would split all texts a second time.
    lines = materialise(line_keys(_versions(docs, id_col, text_col).filter("doc_id IS NOT NULL")))
    ordered = lines.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "version", "at")
    found = materialise(ordered.mapInArrow(_scan, T.StructType([*lines.schema.fields, T.StructField("kind", T.IntegerType())])))
    borders = found.filter(F.col("kind") != _DROPPED).groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
    late = found.filter(F.col("kind") == _OPEN).join(borders, ["h1", "h2"]).filter("doc_id != owner")
    columns = ["doc_id", "version", "at"]
    dropped = (found.filter(F.col("kind") == _DROPPED).select(columns).unionByName(late.select(columns))
               .groupBy("doc_id", "version").agg(F.collect_list("at").alias("dropped")))
    keys = [lines.schema["doc_id"], lines.schema["version"]]
    return dropped.mapInArrow(_bitmaps, T.StructType([*keys, T.StructField("keep", T.BinaryType())]))


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, dropped, texts = [], [], []
        for text, keep in zip(batch["text"], batch["keep"]):
            lines = text.as_py().split("\n")
            total.append(len(lines))
            if keep.is_valid:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[:len(lines)].tolist()
                bits += [1] * (len(lines) - len(bits))
                lines = [line for line, bit in zip(lines, bits) if bit]
            dropped.append(total[-1] - len(lines))
            texts.append("\n".join(lines))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_lines", "n_dropped", "text"])


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines it repeats: ``doc_id``, ``n_lines``, ``n_dropped``, ``text``.

    A NULL or empty text is one empty line. Equal rows lose the same lines.
    """
    texts = _versions(docs, id_col, text_col)
    schema = T.StructType([texts.schema["doc_id"], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                           T.StructField("text", T.StringType())])
    return texts.join(keep_bitmaps(docs, id_col, text_col), ["doc_id", "version"], "left").select("doc_id", "text", "keep").mapInArrow(_applied, schema)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and a digest of what stays."""
    return without_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
