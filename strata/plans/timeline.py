"""The registry's daily full extracts as row versions.

Most rows of an extract are those of the day before. Each distinct record is stored once for
every unbroken series of extracts that hold it, and any day's extract can be restored exactly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from strata.functions.parse import date_literal
from strata.plans import model as M
from strata.session import fresh_dir

RECORD = M.BRONZE_WELL_COLUMNS
VERSION_SCHEMA = StructType([*M.BRONZE_WELL_SCHEMA.fields]).add("first_day", DateType()).add("last_day", DateType()).add("copies", LongType())
#: Copies of one record that are restored from one row at a time.
COPIES_PER_ROW = 10_000


def row_versions(ext: DataFrame) -> DataFrame:
    """One row per record and unbroken series of run dates that hold it equally often.

    Records compare exactly: case, trailing spaces, and NULL against '' make a difference. Only run dates
    that occur count as days. Copies are counted first, so a record has at most one row a day after that.
    """
    days = F.array(*[date_literal(d) for d in M.run_dates(ext)]).cast("array<date>")
    daily = ext.filter(F.col("run_date").isNotNull()).groupBy(*RECORD, "run_date").agg(F.count(F.lit(1)).alias("copies"))
    same = Window.partitionBy(*RECORD, "copies").orderBy("run_date")
    series = F.array_position(days, F.col("run_date")) - F.row_number().over(same)
    return (daily.withColumn("series", series).groupBy(*RECORD, "copies", "series")
            .agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"))
            .select(*VERSION_SCHEMA.names))


def store_versions(versions: DataFrame, path: str) -> DataFrame:
    """Write the versions with one folder per last day, in files of even size, and read them back."""
    versions.hint("rebalance", "last_day").write.mode("overwrite").partitionBy("last_day").parquet(path)
    return stored_versions(versions.sparkSession, path)


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(path).select(*VERSION_SCHEMA.names)


def restored_extract(versions: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """The full extract of ``run_date``, one of the stored days, with every repeated row.

    Folders of versions that ended before that day are not read.
    """
    day = date_literal(run_date)
    held = versions.filter((F.col("last_day") >= day) & (F.col("first_day") <= day))
    blocks = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPIES_PER_ROW))))
    left = F.least(F.lit(COPIES_PER_ROW), F.col("copies") - F.col("block") * COPIES_PER_ROW).cast("int")
    return blocks.select(*RECORD, F.explode(F.array_repeat(F.lit(True), left)).alias("copy")).drop("copy")


def registry_timeline(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All extracts as row versions, stored in ``<root>/registry_timeline``."""
    root = root or fresh_dir(spark, "registry_timeline")
    return store_versions(row_versions(M.extracts(spark, data_dir)), f"{root}/registry_timeline")
