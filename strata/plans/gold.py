"""Gold: the dimensional model refreshed from one staged batch.

Six independent plans read the previous state and the batch and produce the next
state of each table; none reads another gold table's new state. Every table is
checked against its declared constraints before it is written, and every write
goes to a new dated folder so the state being read is never overwritten.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import PLAIN_NUMBER, date_literal, plain_decimal, strict_date, timestamp_literal
from strata.operators.columns import update_where
from strata.operators.constraints import Constraints, constraint_check as check_tables, require_rules, require_valid
from strata.operators.keys import with_surrogate_keys
from strata.operators.lookups import lookup_insert, lookup_insert_composite
from strata.operators.scd2 import attribute_step, membership_step, merged
from strata.operators.slices import SlicedDimension, Step
from strata.operators.upsert import BatchRejected, batch_faults, upsert
from strata.plans import model as M
from strata.plans.parallel import run_all
from strata.plans.prices import flatten_responses, latest_observations_of
from strata.plans.wells import silver_for_day
from strata.session import fresh_dir
from strata.sources.files import dated_path, replace_folder

TRACKED_WELL_COLUMNS = ["OperatorCode", "WellStatCode", "ModeDesc"]
WELL_DIM_COLUMNS = ["WellID", "WellName", "FieldCode", "LicenseeCode", "OperatorCode", "WellTotalDepth",
                    "WellStatCode", "FluidDesc", "ModeDesc"]
TYPE_COLUMNS = ["FluidDesc", "ModeDesc", "TypeDesc", "StructureDesc"]
SNAPSHOT_COLUMNS = ["WellID", "OperatorCode", "LicenceStatus", "FluidDesc", "ModeDesc", "FieldCode",
                    "WellTotalDepth"]

# Declared constraints of the gold tables, checked before every gold write.
GOLD_CONSTRAINTS = {
    "operators": Constraints(not_null=["Operator_SK", "OperatorCode", "Effective_From", "Is_Current"],
                             unique=["Operator_SK"]),
    "wells": Constraints(not_null=["Well_SK", "WellID", "Effective_From", "Is_Current"], unique=["Well_SK"]),
    "statuses": Constraints(not_null=["LicenceStatus_SK", "LicenceStatus"],
                            unique=["LicenceStatus_SK", "LicenceStatus"]),
    "types": Constraints(not_null=["WellType_SK"], unique=["WellType_SK"]),
    "prices": Constraints(not_null=["OilPrice_SK", "PriceDate", "OilPrice_USD"],
                          unique=["OilPrice_SK", "PriceDate"]),
    "snapshot": Constraints(not_null=["Snapshot_SK", "SnapshotDate"], unique=["Snapshot_SK"]),
}
# Declared string lengths of the staging well table.
STAGING_LENGTHS = {"WellID": 30, "WellKeyID": 20, "WellName": 50, "FieldCode": 10, "PoolCode": 10,
                   "LicenceNumber": 15, "LicenceStatus": 20, "LicenseeCode": 10, "OperatorCode": 10,
                   "WellStatCode": 15, "FluidDesc": 25, "ModeDesc": 25, "TypeDesc": 25, "StructureDesc": 25,
                   "BatchID": 50}


def operator_step(staged: DataFrame, day: _dt.date, now: _dt.datetime, mode: str = "parent") -> Step:
    """The day's Type 2 merge on (operator, licensee) pairs, for the current rows of ``Dim_Operator``."""
    return lambda current: membership_step(current, staged, "OperatorCode", "LicenseeCode", day, now, mode)


def well_step(staged: DataFrame, day: _dt.date, now: _dt.datetime) -> Step:
    """The day's Type 2 merge on operator, status code and mode, for the current rows of ``Dim_Well``."""
    return lambda current: attribute_step(current, staged, "WellID", TRACKED_WELL_COLUMNS, WELL_DIM_COLUMNS, day, now)


def merge_operators(dim: DataFrame, staged: DataFrame, day: _dt.date, now: _dt.datetime,
                    mode: str = "parent") -> DataFrame:
    """Next ``Dim_Operator``, whole."""
    return merged(dim, operator_step(staged, day, now, mode), "Operator_SK")


def merge_wells(dim: DataFrame, staged: DataFrame, day: _dt.date, now: _dt.datetime) -> DataFrame:
    """Next ``Dim_Well``, whole."""
    return merged(dim, well_step(staged, day, now), "Well_SK")


def sliced(folder: str, table: str) -> SlicedDimension:
    """The dimension ``operators`` or ``wells`` stored below ``folder``."""
    rules = GOLD_CONSTRAINTS[table]
    return SlicedDimension(f"{folder.rstrip('/')}/{table}", M.GOLD_SCHEMAS[table], rules.unique[0], rules)


def merge_statuses(dim: DataFrame, staged: DataFrame, now: _dt.datetime) -> DataFrame:
    """Next ``Dim_LicenceStatus``: unseen statuses inserted."""
    return lookup_insert(dim, staged, "LicenceStatus", "LicenceStatus_SK", now)


def merge_types(dim: DataFrame, staged: DataFrame, now: _dt.datetime) -> DataFrame:
    """Next ``Dim_WellType``: unseen descriptor tuples inserted, NULL matching ''."""
    return lookup_insert_composite(dim, staged, TYPE_COLUMNS, "WellType_SK", now)


def snapshot_rows(staged: DataFrame, day: _dt.date, now: _dt.datetime) -> DataFrame:
    """The day's snapshot rows without their key: every staged row with a well id."""
    return staged.filter(F.col("WellID").isNotNull()).select(
        date_literal(day).alias("SnapshotDate"), *SNAPSHOT_COLUMNS, timestamp_literal(now).alias("Created_At"))


def reload_snapshot(staged: DataFrame, day: _dt.date, now: _dt.datetime) -> DataFrame:
    """The day's snapshot: every staged row with a well id, numbered 1..N."""
    return with_surrogate_keys(snapshot_rows(staged, day, now), "Snapshot_SK", 0)


def typed_prices(staged_prices: DataFrame) -> DataFrame:
    """Staged price rows with a period and a value, typed for the fact."""
    return (staged_prices.filter(F.col("period").isNotNull() & F.col("value").isNotNull())
            .select(strict_date("period", "yyyy-MM-dd").alias("PriceDate"),
                    plain_decimal("value", PLAIN_NUMBER).alias("OilPrice_USD"),
                    F.col("series-description").alias("SeriesDescription")))


def upsert_prices(fact: DataFrame, staged_prices: DataFrame, now: _dt.datetime) -> DataFrame:
    """Next ``Fact_OilPrice``; raises :class:`BatchRejected` when the batch cannot be taken.

    The typed batch (a few thousand rows at most) is checkpointed once, so the
    response pages behind it are parsed once for the check, the keys and the write.
    """
    typed = typed_prices(staged_prices).checkpoint(eager=True)
    faults = batch_faults(typed, {"PriceDate": F.col("PriceDate"), "OilPrice_USD": F.col("OilPrice_USD")},
                          "PriceDate")
    if faults:
        raise BatchRejected(faults)
    return upsert(fact, typed, "PriceDate", {"OilPrice_USD": "OilPrice_USD"},
                  {"PriceDate": "PriceDate", "OilPrice_USD": "OilPrice_USD",
                   "SeriesDescription": "SeriesDescription"}, "OilPrice_SK", now)


def write_gold(df: DataFrame, table: str, path: str) -> DataFrame:
    """Check ``df`` against the table's constraints, write it to ``path`` and read it back."""
    require_rules(df, GOLD_CONSTRAINTS[table], table)
    replace_folder(df.select(*M.GOLD_SCHEMAS[table].names), path)
    return df.sparkSession.read.schema(M.GOLD_SCHEMAS[table]).parquet(path)


def gold_path(root: str, table: str, day: _dt.date) -> str:
    return dated_path(f"{root}/gold", table, day)


def refresh_gold(state: dict[str, DataFrame], staged: DataFrame, staged_prices: DataFrame | None,
                 day: _dt.date, now: _dt.datetime, root: str, mode: str = "parent",
                 previous: _dt.date | None = None) -> dict[str, tuple[DataFrame, str]]:
    """Apply one staged well batch and price batch to all six gold tables.

    Writes each table's new state under ``<root>/gold/<table>/run_date=D`` and
    returns ``{table: (state read back, status)}``. The two Type 2 dimensions are
    stored in slices: they go on from the load of ``previous``, or start from
    ``state`` without one. A price batch the fact cannot take leaves the fact
    unchanged, with the reason as its status.
    """
    steps = {"operators": operator_step(staged, day, now, mode), "wells": well_step(staged, day, now)}
    plans = {
        "statuses": lambda: merge_statuses(state["statuses"], staged, now),
        "types": lambda: merge_types(state["types"], staged, now),
        "snapshot": lambda: reload_snapshot(staged, day, now),
    }

    def prices() -> tuple[DataFrame, str]:
        if staged_prices is None:
            return state["prices"], "no batch"
        try:
            return upsert_prices(state["prices"], staged_prices, now), "applied"
        except BatchRejected as exc:
            return state["prices"], f"rejected: {exc}"

    def run(table: str) -> tuple[DataFrame, str]:
        if table in steps:
            return sliced(f"{root}/gold", table).merge(staged.sparkSession, day, previous, state[table], steps[table]), "applied"
        if table == "prices":
            new, status = prices()
        else:
            new, status = plans[table](), "applied"
        return write_gold(new, table, gold_path(root, table, day)), status

    # The six plans are independent, so they run side by side.
    tables = [*steps, *plans, "prices"]
    return run_all({t: (lambda t=t: run(t)) for t in tables})


def staging_constraint_report(staged: DataFrame, state: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for staging lengths and the stored gold tables' declared rules."""
    tables = {
        "staging": (staged, Constraints(max_length=STAGING_LENGTHS)),
        "operator_versions": (state["operators"], Constraints(
            not_null=["OperatorCode", "Effective_From", "Is_Current"], unique=["Operator_SK"])),
        "well_versions": (state["wells"], Constraints(
            not_null=["WellID", "Effective_From", "Is_Current"], unique=["Well_SK"])),
        "licence_statuses": (state["statuses"], Constraints(
            not_null=["LicenceStatus"], unique=["LicenceStatus", "LicenceStatus_SK"])),
        "well_types": (state["types"], Constraints(unique=["WellType_SK"])),
        "oil_prices": (state["prices"], Constraints(
            not_null=["PriceDate", "OilPrice_USD"], unique=["PriceDate", "OilPrice_SK"])),
    }
    return check_tables(tables)


# Jobs ---------------------------------------------------------------------------------

def _staged(spark: SparkSession, data_dir: str, run_date) -> tuple[DataFrame, _dt.date, _dt.datetime]:
    silver, day = silver_for_day(spark, data_dir, run_date)
    return silver.drop("SourceFile"), day, M.clock(day)


def operator_scd2(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                  mode: str = "parent", root: str | None = None) -> DataFrame:
    """Operator dimension after merging one day's staged batch (default the earliest day)."""
    root = root or fresh_dir(spark, "operator_scd2")
    staged, day, now = _staged(spark, data_dir, run_date)
    dim = M.gold_inputs(spark, data_dir)["operators"]
    return write_gold(merge_operators(dim, staged, day, now, mode), "operators", gold_path(root, "operators", day))


def operator_scd2_pair_mode(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                            root: str | None = None) -> DataFrame:
    """Idempotent operator merge that expires only the pairs an operator has lost."""
    return operator_scd2(spark, data_dir, run_date, mode="pair", root=root)


def well_scd2(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
              root: str | None = None) -> DataFrame:
    """Well dimension after merging one day's staged batch (default the earliest day)."""
    root = root or fresh_dir(spark, "well_scd2")
    staged, day, now = _staged(spark, data_dir, run_date)
    dim = M.gold_inputs(spark, data_dir)["wells"]
    return write_gold(merge_wells(dim, staged, day, now), "wells", gold_path(root, "wells", day))


def licence_status_merge(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                         root: str | None = None) -> DataFrame:
    """Licence-status lookup after inserting the day's unseen statuses."""
    root = root or fresh_dir(spark, "licence_status_merge")
    staged, day, now = _staged(spark, data_dir, run_date)
    dim = M.gold_inputs(spark, data_dir)["statuses"]
    return write_gold(merge_statuses(dim, staged, now), "statuses", gold_path(root, "statuses", day))


def well_type_merge(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                    root: str | None = None) -> DataFrame:
    """Well-type lookup after inserting the day's unseen descriptor tuples."""
    root = root or fresh_dir(spark, "well_type_merge")
    staged, day, now = _staged(spark, data_dir, run_date)
    dim = M.gold_inputs(spark, data_dir)["types"]
    return write_gold(merge_types(dim, staged, now), "types", gold_path(root, "types", day))


def well_snapshot_reload(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                         root: str | None = None) -> DataFrame:
    """The snapshot fact truncated and reloaded from one day's staged batch."""
    root = root or fresh_dir(spark, "well_snapshot_reload")
    staged, day, now = _staged(spark, data_dir, run_date)
    return write_gold(reload_snapshot(staged, day, now), "snapshot", gold_path(root, "snapshot", day))


def snapshot_of(spark: SparkSession, data_dir: str, run_date=None, latest: bool = True) -> DataFrame:
    """The snapshot rows a reload of day D would hold (default the latest day), without keys."""
    silver, day = silver_for_day(spark, data_dir, run_date, latest=latest)
    return snapshot_rows(silver, day, M.clock(day))


def staged_prices_for(spark: SparkSession, data_dir: str, day: _dt.date,
                      series: str = M.CRUDE_SERIES) -> DataFrame:
    return latest_observations_of(flatten_responses(M.responses(spark, data_dir)), day, series, M.clock(day))


def oil_price_upsert(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                     series: str = M.CRUDE_SERIES, root: str | None = None) -> DataFrame:
    """Price fact after upserting one run's staged prices (default the latest run).

    Raises :class:`BatchRejected` before writing when a staged date or value cannot
    be typed or a date is staged twice.
    """
    root = root or fresh_dir(spark, "oil_price_upsert")
    day = M.pick_day(M.responses(spark, data_dir), run_date, latest=True)
    fact = M.gold_inputs(spark, data_dir)["prices"]
    new = upsert_prices(fact, staged_prices_for(spark, data_dir, day, series), M.clock(day))
    return write_gold(new, "prices", gold_path(root, "prices", day))


def gold_refresh(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                 mode: str = "parent", root: str | None = None, strict: bool = False) -> DataFrame:
    """Refresh all six gold tables from one day's well and price batches (default the earliest day).

    Returns one row per table with its row count after the load and its status. With
    ``strict`` no gold table is written if :func:`constraint_check` counts any violation,
    staging lengths included; :class:`ConstraintViolation` then lists them.
    """
    root = root or fresh_dir(spark, "gold_refresh")
    silver, day = silver_for_day(spark, data_dir, run_date)
    staging = f"{root}/staging/silver_wells"
    replace_folder(silver.select(*M.STAGING_WELL_SCHEMA.names), staging)
    staged = spark.read.schema(M.STAGING_WELL_SCHEMA).parquet(staging)
    state = M.gold_inputs(spark, data_dir)
    if strict:
        require_valid(staging_constraint_report(staged, state))
    out = refresh_gold(state, staged, staged_prices_for(spark, data_dir, day), day, M.clock(day), root, mode)
    return summary(spark, out, day)


def summary(spark: SparkSession, out: dict[str, tuple[DataFrame, str]], day: _dt.date) -> DataFrame:
    """(run_date, table_name, row_count, status) for the tables of one load: a union of counts."""
    parts = [df.agg(date_literal(day).alias("run_date"), F.lit(t).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"), F.lit(status).alias("status"))
             for t, (df, status) in out.items()]
    return reduce(DataFrame.unionByName, parts)


def constraint_check(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Violation counts of staging (one day's silver, default the earliest) and the stored gold tables."""
    staged, _, _ = _staged(spark, data_dir, run_date)
    return staging_constraint_report(staged, M.gold_inputs(spark, data_dir))


def licensee_rename_demo(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                         root: str | None = None) -> DataFrame:
    """Rename the largest operator's first licensee to NEWCO in staging, merge, list both versions.

    The operator is the one with the most staged rows (ties to the smallest code)
    and the licensee its smallest non-NULL licensee code.
    """
    root = root or fresh_dir(spark, "licensee_rename_demo")
    staged, day, now = _staged(spark, data_dir, run_date)
    pick = (staged.filter(F.col("OperatorCode").isNotNull()).groupBy("OperatorCode")
            .agg(F.count(F.lit(1)).alias("n"), F.min("LicenseeCode").alias("lic"))
            .orderBy(F.desc("n"), F.asc("OperatorCode")).limit(1).collect())
    if not pick:
        return spark.createDataFrame([], "OperatorCode string, LicenseeCode string, Is_Current boolean, "
                                         "Effective_From date, Effective_To date")
    op, lic = pick[0]["OperatorCode"], pick[0]["lic"]
    hit = (F.col("OperatorCode") == F.lit(op)) & (F.col("LicenseeCode") == F.lit(lic))
    renamed = update_where(staged, hit, {"LicenseeCode": F.lit("NEWCO")})
    dim = M.gold_inputs(spark, data_dir)["operators"]
    merged = write_gold(merge_operators(dim, renamed, day, now), "operators", gold_path(root, "operators", day))
    return (merged.filter((F.col("OperatorCode") == F.lit(op)) & F.col("LicenseeCode").isin(lic, "NEWCO"))
            .select("OperatorCode", "LicenseeCode", "Is_Current", "Effective_From", "Effective_To")
            .orderBy("LicenseeCode", "Effective_From"))
