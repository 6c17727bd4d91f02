"""Analytics over the landed registry extracts: reconciliation, duplicates and change.

Day-over-day comparisons pair each run date with the previous one present. A
well's rows of both days are reduced to distinct tuples tagged with the side they
occur on, so set equality becomes counting tuples seen on one side only; no
per-well collection is ever built, however often a well repeats.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import clean_key, null_or_blank
from strata.plans import model as M
from strata.plans.wells import all_silver, silver_for_day, well_rules


TRACKED = ["OPERATOR_CODE", "WELL_STAT_CODE", "MODE_SHORT_DESC"]
#: Comparisons between consecutive days that one 64-bit set of days serves.
BLOCK = 60


def _well_id() -> Column:
    return clean_key("UWI_DISPLAY_FORMAT")


def identified(ext: DataFrame) -> DataFrame:
    """Extract rows with a usable well id, as ``well_id`` (trailing spaces removed)."""
    return ext.filter(~null_or_blank("UWI_DISPLAY_FORMAT")).withColumn("well_id", _well_id())


def next_day(days: list) -> Column:
    """The run date after ``run_date``, as a literal map over the (few) run dates present.

    A map lookup instead of a join keeps the extract rows from ever being
    broadcast or shuffled just to find their successor day.
    """
    pairs = [F.lit(x) for a, b in zip(days, days[1:]) for x in (a, b)]
    if not pairs:
        return F.lit(None).cast("date")
    return F.element_at(F.create_map(*pairs), F.col("run_date"))


def sided(spark: SparkSession, ext: DataFrame, tuples: DataFrame, keys: list[str]) -> DataFrame:
    """For each comparison day ``d`` and ``keys``, which side each distinct tuple is on.

    ``tuples`` has ``run_date``, ``keys`` and a column ``t``. A tuple of day x counts
    as "current" for d = x and as "previous" for d = the day after x; ``side`` is
    1 (current only), 2 (previous only) or 3 (both). The first day is never a
    comparison day. Repeats need no distinct first: the grouped OR folds them,
    partially on the map side.
    """
    days = M.run_dates(ext)
    first = days[0] if days else None
    rows = tuples.select("run_date", *keys, "t")
    compared = F.explode(F.array(F.struct(F.col("run_date").alias("d"), F.lit(1).alias("side")),
                                 F.struct(next_day(days).alias("d"), F.lit(2).alias("side"))))
    both = (rows.select(*keys, "t", compared.alias("c")).select("c.*", *keys, "t")
            .filter(F.col("d").isNotNull() & (F.col("d") > F.lit(first))))
    return both.groupBy("d", *keys, "t").agg(F.bit_or("side").alias("side"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: bronze rows, silver rows, quarantine rows and the gap, in one pass."""
    ext = M.extracts(spark, data_dir)
    r = well_rules(ext)
    rejected = r["NULL_UWI"] | r["INVALID_DATE"] | r["NEGATIVE_DEPTH"]
    counts = ext.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(r["keep"]).alias("silver_rows"),
        F.count_if(rejected).alias("quarantine_rows"))
    gap = F.col("bronze_rows") - F.col("silver_rows") - F.col("quarantine_rows")
    return counts.select("run_date", "bronze_rows", "silver_rows", "quarantine_rows",
                         gap.alias("gap_rows"), (gap == 0).alias("balanced"))


def reject_reason(ext: DataFrame) -> Column:
    """The first rule that a row fails, NULL if none."""
    r = well_rules(ext)
    return (F.when(r["NULL_UWI"], "NULL_UWI").when(r["INVALID_DATE"], "INVALID_DATE")
            .when(r["NEGATIVE_DEPTH"], "NEGATIVE_DEPTH"))


def reject_counts(ext: DataFrame) -> DataFrame:
    """Quarantined rows per (run_date, RejectReason) that occurs."""
    return (ext.select("run_date", reject_reason(ext).alias("RejectReason"))
            .filter(F.col("RejectReason").isNotNull())
            .groupBy("run_date", "RejectReason").agg(F.count(F.lit(1)).alias("rejected")))


def daily_quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per run date and reject reason across all extracts."""
    return reject_counts(M.extracts(spark, data_dir))


def duplicate_well_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well ids seen more than once in one extract, with how many distinct versions they have."""
    # Equal rows fold before the shuffle, so an id on many rows never sends them all to one task.
    ext = identified(M.extracts(spark, data_dir))
    versions = ext.groupBy("run_date", "well_id", *M.BRONZE_WELL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("run_date", "well_id")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def day_bits(days: list) -> Column:
    """Where ``run_date`` stands among ``days``: structs of ``block`` and ``bits``, a 64-bit set of days.

    A block begins with the last day of the block before, so every two consecutive days meet in one block.
    """
    blocks = -(-(len(days) - 1) // BLOCK)
    places = [F.array(*[F.struct(F.lit(k).alias("block"), F.lit(1 << (i - k * BLOCK)).cast("long").alias("bits"))
                        for k in range(blocks) if 0 <= i - k * BLOCK <= BLOCK]) for i in range(len(days))]
    return F.element_at(F.create_map(*[x for day, place in zip(days, places) for x in (F.lit(day), place)]), F.col("run_date"))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's text columns. Lengths stand before the values, so different rows never give the same input."""
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in columns]), 256))


def extract_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, missing and changed wells between consecutive extracts.

    ``tracked``: the set of (operator, status code, mode) of the well's rows
    differs; ``untracked``: those sets agree but the sets of full rows differ.
    """
    ext = M.extracts(spark, data_dir)
    days = M.run_dates(ext)
    if len(days) < 2:
        return spark.createDataFrame([], "run_date date, well_id string, change_type string")
    # Every row is shuffled once, as its digest and the days it was seen on, not once for each comparison.
    rows = identified(ext).select("well_id", *TRACKED, row_digest(M.BRONZE_WELL_COLUMNS).alias("digest"), F.inline(day_bits(days)))
    # Bit i of a set of days, xor bit i - 1: the member came or went on day i.
    turned = F.col("bits").bitwiseXOR(F.shiftleft("bits", 1))
    full = rows.groupBy("block", "well_id", *TRACKED, "digest").agg(F.bit_or("bits").alias("bits"))
    tracked = full.groupBy("block", "well_id", *TRACKED).agg(F.bit_or("bits").alias("bits"), F.bit_or(turned).alias("full"))
    wells = tracked.groupBy("block", "well_id").agg(
        F.bit_or("bits").alias("bits"), F.bit_or(turned).alias("tracked"), F.bit_or("full").alias("full"))
    last = F.least(F.lit(BLOCK), F.lit(len(days) - 1) - F.col("block") * BLOCK)
    has = lambda column, i: F.expr(f"getbit({column}, {i}) = 1")
    kind = (F.when(has("bits", "i") & ~has("bits", "i - 1"), "new").when(~has("bits", "i") & has("bits", "i - 1"), "missing")
            .when(has("tracked", "i"), "tracked").when(has("full", "i"), "untracked"))
    # Wells that never changed leave before their days are listed.
    compared = F.call_function("shiftleft", F.lit(2).cast("long"), last) - 2
    return (wells.filter(F.col("full").bitwiseAND(compared) != 0).select("*", F.explode(F.sequence(F.lit(1), last)).alias("i"))
            .select(F.get(F.lit(days), F.col("block") * BLOCK + F.col("i")).alias("run_date"), "well_id", kind.alias("change_type"))
            .filter(F.col("change_type").isNotNull()))


def operator_well_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells gained and lost by each raw operator code between consecutive extracts."""
    ext = M.extracts(spark, data_dir)
    holds = identified(ext).select("run_date", "OPERATOR_CODE", F.col("well_id").alias("t"))
    s = sided(spark, ext, holds, ["OPERATOR_CODE"])
    return (s.groupBy(F.col("d").alias("run_date"), "OPERATOR_CODE")
            .agg(F.count_if(F.col("side") == 1).alias("gained"), F.count_if(F.col("side") == 2).alias("lost"))
            .filter((F.col("gained") > 0) | (F.col("lost") > 0)))


def operator_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leader, leader's share and Herfindahl index of well operatorship per extract day."""
    rows = identified(M.extracts(spark, data_dir)).filter(~null_or_blank("OPERATOR_CODE"))
    w = (rows.select("run_date", "OPERATOR_CODE", "well_id").distinct()
         .groupBy("run_date", "OPERATOR_CODE").agg(F.count(F.lit(1)).alias("w")))
    day = w.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("operators"), F.sum("w").alias("total"),
        F.sum(F.col("w").cast("double") * F.col("w")).alias("w2"),
        F.min(F.struct((-F.col("w")).alias("nw"), F.col("OPERATOR_CODE").alias("op"))).alias("top"))
    total = F.col("total").cast("double")
    return day.select("run_date", F.col("operators").cast("long"),
                      F.col("top.op").alias("top_operator"),
                      (-F.col("top.nw") / total).alias("top_share"),
                      (F.col("w2") / (total * total)).alias("hhi"))


def drilling_lag_by_operator(spark: SparkSession, data_dir: str,
                             run_date: _dt.date | str | None = None) -> DataFrame:
    """Days from licence issue to final drilling per operator, latest silver day by default."""
    silver, _ = silver_for_day(spark, data_dir, run_date, latest=True)
    lag = F.datediff("FinDrlDate", "LicenceIssueDate")
    return (silver.filter(F.col("LicenceIssueDate").isNotNull() & F.col("FinDrlDate").isNotNull())
            .groupBy("OperatorCode")
            .agg(F.count(F.lit(1)).alias("wells"), F.avg(lag).alias("avg_lag_days"),
                 F.min(lag).cast("int").alias("min_lag_days"), F.max(lag).cast("int").alias("max_lag_days")))


def approx_distinct_wells_by_operator(spark: SparkSession, data_dir: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct well ids per raw operator code over all days.

    The sketches merge across tasks, so no code's ids are ever gathered in one place.
    """
    rows = identified(M.extracts(spark, data_dir))
    return rows.groupBy("OPERATOR_CODE").agg(
        F.approx_count_distinct("well_id", relative_error).cast("double").alias("wells_estimate"))


def approx_depth_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile depth per field over every silver day."""
    silver = all_silver(spark, data_dir).filter(F.col("WellTotalDepth").isNotNull())
    q = F.percentile_approx("WellTotalDepth", [0.5, 0.9], accuracy)
    return (silver.groupBy("FieldCode").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("FieldCode", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def licensed_by_month(silver: DataFrame) -> DataFrame:
    """Distinct wells licensed per calendar month (first day of the month)."""
    return (silver.filter(F.col("LicenceIssueDate").isNotNull())
            .groupBy(F.trunc("LicenceIssueDate", "month").alias("month"))
            .agg(F.count_distinct(clean_key("WellID")).alias("wells")))


def wells_licensed_by_month(spark: SparkSession, data_dir: str,
                            run_date: _dt.date | str | None = None) -> DataFrame:
    """Distinct wells licensed in each month, from the latest silver day by default."""
    silver, _ = silver_for_day(spark, data_dir, run_date, latest=True)
    return licensed_by_month(silver)


def field_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date and field: distinct wells, mean and maximum depth over every silver day.

    Follows how drilling deepens field by field as the registry grows; NULL fields
    form their own group and wells without a depth count but add no depth.
    """
    silver = all_silver(spark, data_dir)
    return silver.groupBy("run_date", "FieldCode").agg(
        F.count_distinct(clean_key("WellID")).alias("wells"),
        (F.sum("WellTotalDepth").cast("double") / F.count("WellTotalDepth")).alias("avg_depth"),
        F.max("WellTotalDepth").alias("max_depth"))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and greatest length of every column of every extract.

    Shows broken deliveries and values that outgrow the warehouse's declared lengths. Each
    column's values are counted first, so frequent ones are folded before they are shuffled.
    """
    values = (M.extracts(spark, data_dir).unpivot("run_date", M.BRONZE_WELL_COLUMNS, "column_name", "value")
              .groupBy("run_date", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    length = F.length(F.rtrim("value"))
    return values.groupBy("run_date", "column_name").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(length == 0, F.col("n"))), F.lit(0)).alias("blank_rows"),
        F.count("value").alias("distinct_values"), F.max(length).alias("max_length"))
