"""Replaying every run date in order through a gold merge, resumably.

Each day's result is written to its own folder, ``<root>/<table>/run_date=D``, and
logged; the next day reads that folder back, which also cuts the lineage. A
stopped replay resumes at the first day after the last logged one, and the result
depends only on the data and the order of the days.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.parse import date_literal
from strata.functions.text import clean_key
from strata.operators.history import holder_changes, merged_periods
from strata.operators.slices import Step
from strata.operators.upsert import BatchRejected
from strata.plans import model as M
from strata.plans import progress
from strata.plans.gold import operator_step, sliced, staged_prices_for, upsert_prices, well_step, write_gold
from strata.plans.parallel import run_all
from strata.plans.wells import clean_wells
from strata.functions.parse import timestamp_literal
from strata.session import fresh_dir
from strata.sources.files import dated_path, replace_folder


CHANGE_SCHEMA = ("run_date date, dimension string, change string, OperatorCode string, LicenseeCode string, WellID string, "
                 "WellName string, FieldCode string, WellTotalDepth decimal(10,2), WellStatCode string, FluidDesc string, "
                 "ModeDesc string, Effective_From date")


def replay(spark: SparkSession, root: str, table: str, initial: DataFrame, days: list[_dt.date],
           step: Callable[[DataFrame, _dt.date], DataFrame]) -> DataFrame:
    """Fold ``step`` over ``days`` from ``initial``, one written and logged state per day.

    A step raising :class:`BatchRejected` leaves the state unchanged and logs the
    day as failed with its reason.
    """
    log = f"{root}/{table}/_progress"
    done = progress.finished_days(spark, log)
    schema = M.GOLD_SCHEMAS[table]
    state, last_applied = initial, None
    for day in sorted(done):
        if done[day] == "applied":
            last_applied = day
    if last_applied is not None:
        state = spark.read.schema(schema).parquet(dated_path(root, table, last_applied))
    for day in days:
        if day in done:
            continue
        try:
            new = step(state, day)
        except BatchRejected as exc:
            progress.record(spark, log, day, "failed", str(exc))
            continue
        state = write_gold(new, table, dated_path(root, table, day))
        progress.record(spark, log, day, "applied")
    return state


def replay_slices(spark: SparkSession, root: str, table: str, initial: DataFrame, days: list[_dt.date],
                  step: Callable[[_dt.date], Step]) -> DataFrame:
    """Merge ``days`` in order into a Type 2 dimension stored in slices below ``<root>/<table>``, one log row each."""
    log, store = f"{root}/{table}/_progress", sliced(root, table)
    last = max(progress.finished_days(spark, log), default=None)
    for day in days:
        if last is None or day > last:
            store.merge(spark, day, last, initial, step(day))
            progress.record(spark, log, day, "applied")
            last = day
    return initial if last is None else store.state(spark, last)


def silver_of(ext: DataFrame, day: _dt.date) -> DataFrame:
    bronze = ext.filter(F.col("run_date") == date_literal(day)).select(*M.BRONZE_WELL_COLUMNS)
    return clean_wells(bronze, date_literal(day), timestamp_literal(M.clock(day))).drop("SourceFile")


def well_history_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The well dimension after merging every extract day in order from the stored dimension."""
    root = root or fresh_dir(spark, "well_history_replay")
    ext = M.extracts(spark, data_dir)
    return replay_slices(spark, root, "wells", M.gold_inputs(spark, data_dir)["wells"], M.run_dates(ext),
                         lambda day: well_step(silver_of(ext, day), day, M.clock(day)))


def operator_history_replay(spark: SparkSession, data_dir: str, mode: str = "parent",
                            root: str | None = None) -> DataFrame:
    """The operator dimension after merging every extract day in order from the stored dimension."""
    root = root or fresh_dir(spark, "operator_history_replay")
    ext = M.extracts(spark, data_dir)
    return replay_slices(spark, root, "operators", M.gold_inputs(spark, data_dir)["operators"], M.run_dates(ext),
                         lambda day: operator_step(silver_of(ext, day), day, M.clock(day), mode))


def gold_change_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The versions that each day's load opened and closed in both Type 2 dimensions.

    A copy of the warehouse follows by adding the opened and removing the closed rows of one load after
    the other. Each load's changes are written once to ``<root>/changes/run_date=D``; a stopped run resumes
    at the first day without them.
    """
    root = root or fresh_dir(spark, "gold_change_feed")
    days = M.run_dates(M.extracts(spark, data_dir))
    run_all({"operators": lambda: operator_history_replay(spark, data_dir, root=root),
             "wells": lambda: well_history_replay(spark, data_dir, root=root)})
    done = progress.finished_days(spark, f"{root}/changes/_progress")
    for previous, day in zip([None, *days], days):
        if day not in done:
            replace_folder(_changes(spark, root, day, previous), dated_path(root, "changes", day))
            progress.record(spark, f"{root}/changes/_progress", day, "applied")
    if not days:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    rows = spark.read.schema(CHANGE_SCHEMA).option("basePath", f"{root}/changes").parquet(*[dated_path(root, "changes", day) for day in days])
    return rows.select(*StructType.fromDDL(CHANGE_SCHEMA).names)


def _changes(spark: SparkSession, root: str, day: _dt.date, previous: _dt.date | None) -> DataFrame:
    parts = []
    for table, dimension in (("operators", "operator"), ("wells", "well")):
        rows = sliced(root, table).changes(spark, day, previous)
        held = {f.name: clean_key(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in rows.schema}
        parts.append(rows.select(F.lit(dimension).alias("dimension"), *[
            held.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(CHANGE_SCHEMA) if f.name not in ("run_date", "dimension")]))
    return parts[0].unionByName(parts[1])


def price_upsert_replay(spark: SparkSession, data_dir: str, series: str = M.CRUDE_SERIES,
                        root: str | None = None) -> DataFrame:
    """The price fact after upserting every run's staged prices in order, skipping rejected runs.

    Failed runs and their reasons are in ``<root>/prices/_progress``.
    """
    root = root or fresh_dir(spark, "price_upsert_replay")
    days = M.run_dates(M.responses(spark, data_dir))
    return replay(spark, root, "prices", M.gold_inputs(spark, data_dir)["prices"], days,
                  lambda state, day: upsert_prices(state, staged_prices_for(spark, data_dir, day, series),
                                                   M.clock(day)))


def replay_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The progress log of a replay: one row per finished day."""
    return progress.read_log(spark, f"{root}/{table}/_progress")


def _code(name: str):
    """A code without trailing spaces; blank becomes NULL."""
    return F.nullif(clean_key(name), F.lit("")).alias(name)


def ownership_periods(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """True ownership periods per operator and licensee, after every extract day was merged.

    The daily merge expires and inserts pairs that did not change; their versions become one period.
    """
    dim = operator_history_replay(spark, data_dir, root=root)
    pairs = dim.select(clean_key("OperatorCode").alias("OperatorCode"), _code("LicenseeCode"), "Effective_From", "Effective_To")
    return merged_periods(pairs, ["OperatorCode", "LicenseeCode"])


def well_transfers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Wells that passed from one operator to another, per date, after every extract day was merged."""
    dim = well_history_replay(spark, data_dir, root=root)
    held = dim.select(clean_key("WellID").alias("WellID"), _code("OperatorCode"), "Effective_From", "Effective_To")
    return holder_changes(held, "WellID", "OperatorCode").toDF("change_date", "from_operator", "to_operator", "wells")
