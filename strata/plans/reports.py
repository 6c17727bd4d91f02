"""Dashboard and validation reports over the snapshot, the dimensions and the price fact.

Reports read the latest snapshot as a reload of the latest run date would hold it.
Lookups against dimensions first reduce the dimension to one row per join key, so
the fact side never fans out and adaptive execution can broadcast the reduced side.
Shares divide by a total taken from the aggregated rows, never from a second pass
over the facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parse import date_literal
from strata.functions.text import clean_key, null_or_blank
from strata.operators.asof import asof_lookup
from strata.plans import model as M
from strata.plans.extracts import reject_reason
from strata.plans.gold import snapshot_of, staged_prices_for
from strata.plans.wells import silver_for_day
from strata.session import checkpoint_root


def current_operator_codes(operators: DataFrame) -> DataFrame:
    """One row per code of a current, non-empty operator (trailing spaces removed)."""
    return (operators.filter(F.col("Is_Current") & ~null_or_blank("OperatorCode"))
            .select(clean_key("OperatorCode").alias("__op")).distinct())


def mean(c: str) -> Column:
    """Mean of a decimal column as a double: the exact sum divided by the count."""
    return F.sum(c).cast("double") / F.count(c)


def price_on(prices: DataFrame, day: _dt.date, asof: bool = False):
    """The price of ``day`` (or the last one on or before it with ``asof``), or None."""
    d = date_literal(day)
    rows = prices.filter(F.col("PriceDate") <= d if asof else F.col("PriceDate") == d)
    top = rows.orderBy(F.desc("PriceDate")).select("OilPrice_USD").limit(1).collect()
    return top[0][0] if top else None


def trend(snapshot: DataFrame, prices: DataFrame, operators: DataFrame, asof: bool = False,
          day: _dt.date | None = None) -> DataFrame:
    """Wells and mean depth per (snapshot date, that day's price, current operator).

    ``asof`` takes the last price on or before the snapshot date instead of the
    exact date's. When the snapshot holds the single date ``day``, its price is
    resolved once; otherwise prices join on the date.
    """
    if day is not None:
        price = price_on(prices, day, asof)
        priced = snapshot.withColumn("OilPrice_USD", F.lit(price).cast("decimal(10,2)"))
    elif asof:
        priced = asof_lookup(snapshot, "SnapshotDate", prices.select("PriceDate", "OilPrice_USD"),
                             "PriceDate", ["OilPrice_USD"])
    else:
        day_prices = prices.select(F.col("PriceDate").alias("__pd"), "OilPrice_USD")
        priced = snapshot.join(day_prices, snapshot["SnapshotDate"] == day_prices["__pd"], "left")
    ops = current_operator_codes(operators)
    joined = priced.join(ops, clean_key(priced["OperatorCode"]) == ops["__op"], "left")
    return (joined.groupBy("SnapshotDate", F.col("OilPrice_USD").alias("LatestOilPrice_USD"),
                           F.col("__op").alias("OperatorCode"))
            .agg(F.count_distinct(clean_key("WellID")).alias("TotalWells"),
                 mean("WellTotalDepth").alias("AvgWellDepth")))


def _snapshot_inputs(spark: SparkSession, data_dir: str, run_date) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (snapshot_of(spark, data_dir, run_date), M.table(spark, data_dir, "oil_prices"),
            M.table(spark, data_dir, "operator_versions"))


def market_trend(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Wells and mean depth per snapshot date, that day's oil price and current operator."""
    day = M.pick_day(M.extracts(spark, data_dir), run_date, latest=True)
    return trend(*_snapshot_inputs(spark, data_dir, day), day=day)


def market_trend_asof(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Market trend with the last known price on or before the snapshot date."""
    day = M.pick_day(M.extracts(spark, data_dir), run_date, latest=True)
    return trend(*_snapshot_inputs(spark, data_dir, day), asof=True, day=day)


def with_share(counts: DataFrame, count_col: str = "wells", breakdowns: int = 1) -> DataFrame:
    """Add ``share``: each row's count over the number of rows counted.

    The counts are stored first, so the total comes from them and not from a second
    pass over the facts, and shares add up to 1 even if the facts change meanwhile.
    The total is added as a literal, so no window gathers the groups in one task.
    ``breakdowns`` says how often each row was counted.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    total = (counts.agg(F.sum(count_col)).first()[0] or 0) // breakdowns
    share = F.col(count_col).cast("double") / F.lit(total) if total else F.lit(None).cast("double")
    return counts.withColumn("share", share)


def active_wells(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Distinct active (flowing or pumping) wells per field and operator in the latest snapshot."""
    snap = snapshot_of(spark, data_dir, run_date)
    return (snap.filter(F.col("ModeDesc").isin(*M.ACTIVE_MODES))
            .groupBy("FieldCode", "OperatorCode")
            .agg(F.count_distinct(clean_key("WellID")).alias("active_wells")))


def top_operators(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                  n: int = 10) -> DataFrame:
    """The ``n`` current operators with the most distinct wells in the latest snapshot."""
    snap = snapshot_of(spark, data_dir, run_date)
    ops = current_operator_codes(M.table(spark, data_dir, "operator_versions"))
    counted = (snap.join(ops, clean_key(snap["OperatorCode"]) == ops["__op"], "left_semi")
               .groupBy("OperatorCode").agg(F.count_distinct(clean_key("WellID")).alias("wells")))
    order = [F.desc("wells"), F.asc("OperatorCode")]
    top = counted.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "OperatorCode", "wells")


def headline_kpis(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Total wells, distinct operators and mean depth in the latest snapshot."""
    snap = snapshot_of(spark, data_dir, run_date)
    op = F.when(~null_or_blank("OperatorCode"), clean_key("OperatorCode"))
    return snap.agg(F.count_distinct(clean_key("WellID")).alias("total_wells"),
                    F.count_distinct(op).alias("operators"), mean("WellTotalDepth").alias("avg_depth"))


def fluid_share(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Share of snapshot rows by fluid, missing fluids shown as Blank."""
    snap = snapshot_of(spark, data_dir, run_date)
    fluid = F.when(null_or_blank("FluidDesc"), F.lit("Blank")).otherwise(F.col("FluidDesc"))
    return with_share(snap.groupBy(fluid.alias("fluid")).agg(F.count(F.lit(1)).alias("wells")))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of current wells by well status code."""
    wells = M.table(spark, data_dir, "well_versions").filter(F.col("Is_Current"))
    return with_share(wells.groupBy("WellStatCode").agg(F.count(F.lit(1)).alias("wells")))


def top_wells(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` deepest current wells of the well dimension."""
    wells = M.table(spark, data_dir, "well_versions").filter(
        F.col("Is_Current") & F.col("WellTotalDepth").isNotNull())
    order = [F.desc("WellTotalDepth"), F.asc("WellID"), F.asc("Well_SK")]
    top = wells.select("Well_SK", "WellID", "WellName", "OperatorCode", "WellTotalDepth").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def type_and_licence_mix(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Well counts and shares in the latest snapshot by fluid and mode, and by licence status."""
    snap = snapshot_of(spark, data_dir, run_date)
    entry = lambda name, value1, value2: F.struct(F.lit(name).alias("breakdown"), value1.alias("value1"), value2.alias("value2"))
    # Every row enters both breakdowns, so the snapshot is read once.
    entries = snap.select(F.inline(F.array(
        entry("fluid_mode", F.col("FluidDesc"), F.col("ModeDesc")),
        entry("licence_status", F.col("LicenceStatus"), F.lit(None).cast("string")))))
    counts = entries.groupBy("breakdown", "value1", "value2").agg(F.count(F.lit(1)).alias("wells"))
    return with_share(counts, breakdowns=2)


def multi_licensee(operators: DataFrame) -> DataFrame:
    """Operators with more than one distinct current licensee, most licensees first."""
    cur = operators.filter(F.col("Is_Current"))
    return (cur.groupBy("OperatorCode").agg(F.count_distinct(clean_key("LicenseeCode")).alias("LicenseeCount"))
            .filter(F.col("LicenseeCount") > 1)
            .orderBy(F.desc("LicenseeCount"), F.asc("OperatorCode")))


def multi_licensee_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Type 2 proof query: operators with several current licensees."""
    return multi_licensee(M.table(spark, data_dir, "operator_versions"))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality figures: rows ingested, rejects by reason, multi-licensee operator share."""
    ext = M.extracts(spark, data_dir)
    ingested = ext.withColumn("reason", reject_reason(ext)).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows_ingested"),
        *[F.count_if(F.col("reason") == name).alias(name.lower()) for name in ("NULL_UWI", "INVALID_DATE", "NEGATIVE_DEPTH")])
    operators = M.table(spark, data_dir, "operator_versions")
    n_ops = operators.filter(F.col("Is_Current")).agg(F.count_distinct("OperatorCode")).collect()[0][0]
    n_multi = multi_licensee(operators).count()
    share = n_multi / n_ops if n_ops else None
    return (ingested
            .select("run_date", "rows_ingested", "null_uwi", "invalid_date", "negative_depth",
                    F.lit(n_ops).cast("long").alias("operators"),
                    F.lit(n_multi).cast("long").alias("multi_licensee_operators"),
                    F.lit(share).cast("double").alias("multi_licensee_share")))


def row_count_audit(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                    series: str = M.CRUDE_SERIES) -> DataFrame:
    """The eleven labelled row counts of staging and gold after a load of day D (default the latest)."""
    silver, day = silver_for_day(spark, data_dir, run_date, latest=True)
    gold = M.gold_inputs(spark, data_dir)
    ops, wells = gold["operators"], gold["wells"]
    rows, current = F.count(F.lit(1)), F.count_if(F.col("Is_Current"))
    # Every source is read once, whatever the number of counts taken from it.
    parts = [
        (silver, {"staging.Silver_Wells": rows, "gold.Fact_WellSnapshot": F.count("WellID")}),
        (staged_prices_for(spark, data_dir, day, series), {"staging.OilPrice": rows}),
        (ops, {"gold.Dim_Operator (Total)": rows, "gold.Dim_Operator (Current)": current,
               "gold.Dim_Operator (Expired)": F.count_if(~F.col("Is_Current"))}),
        (wells, {"gold.Dim_Well (Total)": rows, "gold.Dim_Well (Current)": current}),
        (gold["statuses"], {"gold.Dim_LicenceStatus": rows}),
        (gold["types"], {"gold.Dim_WellType": rows}),
        (gold["prices"], {"gold.Fact_OilPrice": rows}),
    ]
    out = None
    for df, counts in parts:
        named = F.array(*[F.struct(F.lit(label).alias("TableName"), n.cast("long").alias("RowCount")) for label, n in counts.items()])
        one = df.agg(named.alias("counts")).select(F.inline("counts"))
        out = one if out is None else out.unionByName(one)
    return out
