"""A Type 2 dimension stored in slices, so that a load writes no old version again.

Below the dimension's folder a load of day ``D`` writes::

    run_date=D           the versions that are current after the load
    closed/run_date=D    the versions that it expired; they never change again
    keys/run_date=D      the largest surrogate key given out so far

The first load also writes the versions that were closed before it, once. A merge
reads only the latest current slice. New rows are checked alone: keys above the
largest one cannot repeat an old one, so history is not counted again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from strata.functions.parse import date_literal
from strata.operators.constraints import Constraints, ConstraintViolation, require_rules
from strata.operators.keys import with_surrogate_keys
from strata.operators.scd2 import split_current
from strata.sources.files import replace_folder

#: Run date of the slice with the versions closed before the first load.
BEFORE = _dt.date(1900, 1, 1)

Step = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class SlicedDimension:
    """A dimension's folder, columns, surrogate key and rules."""

    path: str
    schema: StructType
    sk: str
    rules: Constraints

    def _slice(self, kind: str, day: _dt.date) -> str:
        return f"{self.path}/{kind}run_date={day.isoformat()}"

    def current(self, spark: SparkSession, day: _dt.date) -> DataFrame:
        """The current versions after the load of ``day``."""
        return spark.read.schema(self.schema).parquet(self._slice("", day))

    def closed(self, spark: SparkSession, day: _dt.date, after: _dt.date | None = None) -> DataFrame:
        """The versions closed by loads up to ``day``; with ``after``, only by loads later than that."""
        rows = spark.read.schema(StructType([*self.schema.fields]).add("run_date", DateType())).parquet(f"{self.path}/closed")
        rows = rows.filter(F.col("run_date") <= date_literal(day))
        if after is not None:
            rows = rows.filter((F.col("run_date") > date_literal(after)) | (F.col("run_date") == date_literal(BEFORE)))
        return rows.select(*self.schema.names)

    def state(self, spark: SparkSession, day: _dt.date) -> DataFrame:
        """The whole dimension after the load of ``day``."""
        return self.current(spark, day).unionByName(self.closed(spark, day))

    def valid_on(self, spark: SparkSession, day: _dt.date, as_of: _dt.date) -> DataFrame:
        """The versions that were valid on ``as_of``, as known after the load of ``day``.

        Slices closed on or before ``as_of`` are not read, except the one from before the first load.
        """
        rows = self.current(spark, day).unionByName(self.closed(spark, day, after=as_of))
        return rows.filter((F.col("Effective_From") <= date_literal(as_of)) & (F.col("Effective_To") > date_literal(as_of)))

    def changes(self, spark: SparkSession, day: _dt.date, previous: _dt.date | None) -> DataFrame:
        """The versions that the load of ``day`` opened and closed, told apart by ``change``."""
        top = self.top(spark, previous or BEFORE)
        closed = spark.read.schema(self.schema).parquet(self._slice("closed/", day))
        return (self.current(spark, day).filter(F.col(self.sk) > top).withColumn("change", F.lit("opened"))
                .unionByName(closed.withColumn("change", F.lit("closed"))))

    def top(self, spark: SparkSession, day: _dt.date) -> int:
        """The largest surrogate key after the load of ``day``."""
        return spark.read.schema("top bigint").parquet(self._slice("keys/", day)).first()["top"]

    def _set_top(self, spark: SparkSession, day: _dt.date, top: int) -> None:
        replace_folder(spark.createDataFrame([(top,)], "top bigint").coalesce(1), self._slice("keys/", day))

    def _check_new(self, new: DataFrame, top: int) -> int:
        """Refuse new rows that break a rule or repeat a key; return how many there are."""
        require_rules(new, self.rules, self.path)
        row = new.agg(F.count("*").alias("n"), F.count_if(F.col(self.sk) <= top).alias("old")).first()
        if row["old"]:
            raise ConstraintViolation(f"refusing to write {self.path}: {row['old']} new row(s) take a key that was given out before")
        return row["n"]

    def begin(self, initial: DataFrame) -> DataFrame:
        """Store what was closed before the first load and return the versions that are current."""
        spark = initial.sparkSession
        require_rules(initial, self.rules, self.path)
        current, history = split_current(initial)
        replace_folder(history.select(*self.schema.names), self._slice("closed/", BEFORE))
        self._set_top(spark, BEFORE, initial.agg(F.coalesce(F.max(self.sk), F.lit(0))).first()[0])
        return current

    def merge(self, spark: SparkSession, day: _dt.date, previous: _dt.date | None, initial: DataFrame, step: Step) -> DataFrame:
        """Apply one day's ``step`` to the versions current after the load of ``previous``.

        ``step`` returns these versions, some of them expired, and the new ones without keys. Without an
        earlier load it starts from ``initial``, the whole dimension. Loading a day again replaces its slices.
        Returns the dimension after the load.
        """
        current = self.begin(initial) if previous is None else self.current(spark, previous)
        top = self.top(spark, previous or BEFORE)
        kept, new = step(current)
        new = with_surrogate_keys(new, self.sk, top).select(*self.schema.names)
        added = self._check_new(new, top)
        still, expired = split_current(kept.select(*self.schema.names))
        replace_folder(expired, self._slice("closed/", day))
        replace_folder(still.unionByName(new), self._slice("", day))
        self._set_top(spark, day, top + added)
        return self.state(spark, day)

    def view_sql(self, day: _dt.date) -> str:
        """A query over the stored files that shows the dimension after the load of ``day``."""
        columns = ", ".join(f"`{c}`" for c in self.schema.names)
        return (f"SELECT {columns} FROM parquet.`{self._slice('', day)}` UNION ALL "
                f"SELECT {columns} FROM parquet.`{self.path}/closed` WHERE run_date <= DATE'{day.isoformat()}'")
