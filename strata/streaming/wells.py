"""Streaming bronze-to-silver routing and running reject counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.plans import model as M
from strata.plans.extracts import reject_counts
from strata.plans.wells import clean_wells, quarantine_wells
from strata.session import fresh_dir
from strata.streaming.sources import land_by_day, stream_days


def route_stream(src: DataFrame, root: str, wait: bool = True):
    """Start the silver and quarantine sinks of a bronze stream.

    Each row is cleaned by the rules of its own run date, with now = run date 01:00.
    Both sinks are file sinks partitioned by ``run_date``; their commit logs make
    the output exactly-once across restarts of the same checkpoint.
    """
    now = M.clock_column(F.col("run_date"))
    silver = clean_wells(src, F.col("run_date"), now, extra=["run_date"])
    quarantine = quarantine_wells(src, now, extra=["run_date"])
    queries = []
    for df, name in ((silver, "silver"), (quarantine, "quarantine")):
        queries.append(df.writeStream.format("parquet").outputMode("append")
                       .option("checkpointLocation", f"{root}/_checkpoints/{name}")
                       .partitionBy("run_date").trigger(availableNow=True)
                       .start(f"{root}/{name}"))
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


def read_sink(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The committed rows of the ``silver`` or ``quarantine`` sink, with ``run_date``.

    The schema is explicit, so a sink that has committed no file yet reads empty.
    """
    schema = M.SILVER_SCHEMA if name == "silver" else M.QUARANTINE_SCHEMA
    full = StructType(list(schema.fields) + [StructField("run_date", DateType())])
    return spark.read.schema(full).parquet(f"{root}/{name}")


def silver_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                  files_per_trigger: int | None = 1000) -> DataFrame:
    """Land every extract day in order, stream it through the cleaning rules, return the silver sink.

    The quarantine sink is ``<root>/quarantine``.
    """
    root = root or fresh_dir(spark, "silver_stream")
    land_by_day(M.extracts(spark, data_dir).select(*M.BRONZE_WELL_COLUMNS, "run_date"), root, "bronze_well")
    route_stream(stream_days(spark, root, "bronze_well", M.BRONZE_WELL_SCHEMA, files_per_trigger), root)
    return read_sink(spark, root, "silver").select(*M.SILVER_SCHEMA.names)


def count_rejects(src: DataFrame, root: str, wait: bool = True):
    """Running (run_date, RejectReason) counts of a bronze stream.

    Updated counts of each micro-batch are written to ``<root>/counts/batch=N``
    (replaced if the batch is replayed); the latest batch holding a key has its
    current count. Counts only grow.
    """
    counts = reject_counts(src)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    q = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{root}/_checkpoints/counts").trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
    return q


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of every key written by :func:`count_rejects`."""
    rows = spark.read.parquet(f"{root}/counts")
    latest = rows.groupBy("run_date", "RejectReason").agg(F.max_by("rejected", "batch").alias("rejected"))
    return latest.select("run_date", "RejectReason", F.col("rejected").cast("long"))


def reject_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_per_trigger: int | None = 1000) -> DataFrame:
    """Land every extract day in order and keep running reject counts over the stream."""
    root = root or fresh_dir(spark, "reject_counts_stream")
    land_by_day(M.extracts(spark, data_dir).select(*M.BRONZE_WELL_COLUMNS, "run_date"), root, "bronze_well")
    count_rejects(stream_days(spark, root, "bronze_well", M.BRONZE_WELL_SCHEMA, files_per_trigger), root)
    return current_counts(spark, root)
