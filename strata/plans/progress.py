"""A per-day progress log that makes multi-day jobs resumable.

Each finished day appends one row ``(run_date, status, reason, finished_at)`` to a
Parquet log after its outputs are written. A stopped job restarts after the last
day in the log; a day whose outputs were written but not logged is simply redone,
replacing its folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "run_date date, status string, reason string, finished_at timestamp_ntz"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log, or an empty one when nothing has been logged yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def finished_days(spark: SparkSession, path: str) -> dict[_dt.date, str]:
    """{run_date: status} of the logged days (one small row per day)."""
    rows = read_log(spark, path).groupBy("run_date").agg(F.max_by("status", "finished_at").alias("s")).collect()
    return {r["run_date"]: r["s"] for r in rows}


def record(spark: SparkSession, path: str, run_date: _dt.date, status: str, reason: str | None = None) -> None:
    """Append one day's outcome to the log."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(run_date, status, reason, now)], LOG_SCHEMA)
     .coalesce(1).write.mode("append").parquet(path))
