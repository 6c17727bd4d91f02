"""Relational sources read over JDBC.

A whole table is read in parallel ranges of a numeric column when one is given; a
query is pushed to the source as a subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_extract(spark: SparkSession, url: str, table: str | None = None,
                  query: str | None = None, properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a relational table (``schema.table``) or the result of ``query``.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run on separate executors.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if table is not None:
        reader = reader.option("dbtable", table)
        if partition_column:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound))
                      .option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions or 8)))
    else:
        reader = reader.option("query", query)
    return reader.load()


def table_write(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                truncate: bool = True) -> None:
    """Replace the rows of a relational table with ``df`` (truncate, then insert)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.option("truncate", str(truncate).lower()).mode("overwrite").save()
