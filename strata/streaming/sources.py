"""Landing zones that feed the streams, and the file-source readers over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.functions.parse import date_literal
from strata.plans import model as M
from strata.sources.files import land_dated


def land_by_day(df: DataFrame, root: str, name: str, order_by: list[str] | None = None) -> list:
    """Land each run date of ``df`` in its own folder, oldest first (arrival order).

    A day keeps its partitioning, so a large one is written by many tasks.
    """
    days = M.run_dates(df)
    for day in days:
        rows = df.filter(F.col("run_date") == date_literal(day)).drop("run_date")
        if order_by:
            rows = rows.sortWithinPartitions(*order_by)
        land_dated(rows, root, name, day)
    return days


def stream_days(spark: SparkSession, root: str, name: str, schema: StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream over ``<root>/<name>/run_date=D`` folders, with ``run_date`` from the path.

    ``files_per_trigger`` caps the files of one micro-batch (Spark's own sizing
    when None).
    """
    full = StructType(list(schema.fields) + [StructField("run_date", DateType())])
    reader = spark.readStream.schema(full).option("pathGlobFilter", "*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{root}/{name}")
