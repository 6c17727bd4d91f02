"""Catalog registration: namespaces, dated tables and the empty model.

Tables are external Parquet tables over a storage root, so the data stays in the
lake and the catalog only names it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.files import replace_folder


def day_suffix(run_date: _dt.date | str) -> str:
    """Compact date suffix for table names: ``2026-11-02`` -> ``20261102``."""
    day = run_date.isoformat() if isinstance(run_date, _dt.date) else str(run_date)
    return day.replace("-", "")


def _forget(spark: SparkSession, name: str) -> None:
    """Remove a catalog entry; refuse a managed table, whose files would go with it."""
    kind = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; only external tables are replaced")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {name}")


def register_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> None:
    """Point the catalog name at the Parquet folder ``path``, replacing any earlier entry.

    With a known ``schema`` the catalog does not infer one from the files.
    """
    _forget(spark, name)
    if schema is None:
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Let the catalog name stand for a query, replacing any earlier entry."""
    _forget(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {query}")


def ctas_replace(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write a query result to ``path`` (replacing the folder) and register it as ``name``."""
    replace_folder(df, path)
    register_table(df.sparkSession, name, path)
    return df.sparkSession.table(name)


def staging_reload(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Empty a staging table and insert the batch: the folder holds this batch only."""
    replace_folder(df, path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace (database) if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def recreate_empty_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Drop ``name`` and recreate it empty over ``path`` with ``schema``."""
    _forget(spark, name)
    replace_folder(spark.createDataFrame([], schema), path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
