"""Streaming upsert of landed price responses into the price fact.

Responses arrive in fetch order. A run date is complete once a later run date has
arrived, or when the stream ends; complete dates are applied in order exactly as
the replay applies them, rejected batches are logged and skipped. Each micro-batch
is first stored under its batch id (replaced if replayed) and each applied date is
logged, so a restart neither loses nor repeats a date.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from strata.functions.parse import date_literal
from strata.operators.upsert import BatchRejected
from strata.plans import model as M
from strata.plans import progress
from strata.plans.gold import upsert_prices, write_gold
from strata.plans.prices import flatten_responses, latest_observations_of
from strata.session import fresh_dir
from strata.sources.files import dated_path
from strata.streaming.sources import land_by_day, stream_days

PAGE_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("series_id", StringType()),
    StructField("page", IntegerType()), StructField("fetched_at", TimestampNTZType()),
    StructField("status_code", IntegerType()), StructField("body", StringType())])


class PriceApplier:
    """Applies complete run dates of arrived responses to the fact kept under ``root``.

    Each micro-batch is stored as ``arrived/batch=N/run_date=D`` and the run dates
    it brought are noted in ``prices/_seen/batch=N`` (both replaced if the batch is
    replayed). Applying a date reads only that date's pages, so the work per batch
    does not grow with the length of the stream.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, series: str):
        self.spark, self.root, self.initial, self.series = spark, root, initial, series
        self.log = f"{root}/prices/_progress"
        self.seen = f"{root}/prices/_seen"

    def pages_of(self, day) -> DataFrame:
        schema = StructType(list(PAGE_SCHEMA.fields) + [StructField("batch", LongType()),
                                                        StructField("run_date", DateType())])
        return (self.spark.read.schema(schema).parquet(f"{self.root}/arrived")
                .filter(F.col("run_date") == date_literal(day)).drop("batch"))

    def seen_days(self) -> list:
        try:
            rows = self.spark.read.schema("run_date date, batch long").parquet(self.seen)
        except AnalysisException:
            return []
        return M.run_dates(rows)

    def state(self) -> DataFrame:
        done = progress.finished_days(self.spark, self.log)
        applied = [d for d, s in done.items() if s == "applied"]
        if not applied:
            return self.initial
        return self.spark.read.schema(M.FACT_PRICE_SCHEMA).parquet(dated_path(self.root, "prices", max(applied)))

    def apply_complete(self, final: bool = False) -> None:
        """Apply, in order, every seen run date that is complete and not yet applied."""
        days = self.seen_days()
        done = progress.finished_days(self.spark, self.log)
        ready = days if final else days[:-1]
        for day in ready:
            if day in done:
                continue
            staged = latest_observations_of(flatten_responses(self.pages_of(day)), day, self.series, M.clock(day))
            try:
                new = upsert_prices(self.state(), staged, M.clock(day))
            except BatchRejected as exc:
                progress.record(self.spark, self.log, day, "failed", str(exc))
                continue
            write_gold(new, "prices", dated_path(self.root, "prices", day))
            progress.record(self.spark, self.log, day, "applied")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").partitionBy("run_date")
         .parquet(f"{self.root}/arrived/batch={batch_id}"))
        days = batch.select("run_date").distinct()
        days.coalesce(1).write.mode("overwrite").parquet(f"{self.seen}/batch={batch_id}")
        self.apply_complete()


def price_stream_upsert(spark: SparkSession, data_dir: str, series: str = M.CRUDE_SERIES,
                        root: str | None = None, files_per_trigger: int | None = 1000) -> DataFrame:
    """Land the responses day by day, stream them in fetch order and upsert each complete run date.

    A micro-batch may hold a part of a day or several days; days are applied whole and in order.
    """
    root = root or fresh_dir(spark, "price_stream_upsert")
    land_by_day(M.responses(spark, data_dir), root, "bronze_price_pages", order_by=["fetched_at"])
    applier = PriceApplier(spark, root, M.gold_inputs(spark, data_dir)["prices"], series)
    src = stream_days(spark, root, "bronze_price_pages", PAGE_SCHEMA, files_per_trigger)
    (src.writeStream.foreachBatch(applier).option("checkpointLocation", f"{root}/_checkpoints/prices")
     .trigger(availableNow=True).start().awaitTermination())
    applier.apply_complete(final=True)
    return applier.state()
