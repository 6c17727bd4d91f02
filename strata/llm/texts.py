"""Shared column expressions and table helpers for text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root

#: ASCII white space: the blank, and tab to carriage return. Words are runs of anything else.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as bigint; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(frame: DataFrame) -> DataFrame:
    """Write a frame once to the session's shared checkpoint folder and go on from there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


#: Keys of up to this many rows are broadcast to filter a large table by them.
BROADCAST_KEYS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is not in ``dropped``; texts are shuffled only if the keys are many."""
    dropped = materialise(dropped.select(key).distinct())
    if dropped.count() <= BROADCAST_KEYS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, key, "left_anti")
