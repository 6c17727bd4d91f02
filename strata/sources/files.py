"""Parquet folders: the lake's storage layout.

A lake table is a root with one folder per run date, ``<root>/<name>/run_date=D``.
Jobs read a day by its path (partition pruning by layout), write a day by replacing
that folder, and read explicit schemas so that an empty day still has columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Most rows of one file. A day that a few tasks write is still read by many.
ROWS_PER_FILE = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One of the input tables stored as ``<data_dir>/<name>.parquet``.

    With a known ``schema`` no schema-inference job runs; the read stays lazy.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def dated_path(root: str, name: str, run_date: _dt.date | str) -> str:
    """Folder of one run date of a lake table."""
    day = run_date.isoformat() if isinstance(run_date, _dt.date) else str(run_date)
    return f"{root.rstrip('/')}/{name}/run_date={day}"


def replace_folder(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as Snappy Parquet into ``path``, replacing whatever was there.

    The folder is overwritten directly, not through dynamic partition overwrite, so
    an empty result still removes the rows of an earlier run. ``sort_by`` sorts
    within each output file so that Parquet min/max statistics prune lookups on
    those columns. ``df`` must not read from ``path`` itself.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    (out.write.mode("overwrite").option("compression", "snappy")
     .option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path))


def land_dated(df: DataFrame, root: str, name: str, run_date: _dt.date | str,
               sort_by: list[str] | None = None) -> str:
    """Land one day's rows unchanged in their dated folder; return the folder."""
    path = dated_path(root, name, run_date)
    replace_folder(df, path, sort_by)
    return path


def dated_scan(spark: SparkSession, root: str, name: str, run_date: _dt.date | str,
               schema: StructType) -> DataFrame:
    """Read the ``*.parquet`` files of one day with an explicit schema."""
    return (spark.read.schema(schema)
            .option("pathGlobFilter", "*.parquet")
            .parquet(dated_path(root, name, run_date)))


def recursive_scan(spark: SparkSession, path: str, schema: StructType,
                   glob: str = "*.parquet") -> DataFrame:
    """Read every matching file at any depth under ``path``, partition discovery off."""
    return (spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .parquet(path))


def write_and_read_back(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Replace ``path`` with ``df`` and return the rows as stored there."""
    schema = df.schema
    replace_folder(df, path, sort_by)
    return df.sparkSession.read.schema(schema).parquet(path)
