"""Registry extracts: landing, validation, silver and quarantine, and extract analytics.

Three rules decide a row's fate, evaluated with trailing spaces ignored:

* ``NULL_UWI``: the well id is NULL, empty or all spaces;
* ``INVALID_DATE``: the licence issue date is present but not 8 characters long;
* ``NEGATIVE_DEPTH``: the depth, parsed as a plain decimal, is below zero.

Silver keeps a row only when the id is present, the issue date has 8 characters
and the depth is at least zero, so a row with a NULL issue date or an unusable
depth and no other fault reaches neither silver nor quarantine. The gap is
reported by :func:`layer_reconciliation`; :func:`quarantine_exhaustive` routes
those rows to quarantine as ``OTHER`` instead.

Cleaning is narrow (one filter and one projection per output), so both outputs
of a day are single-stage scans of the bronze folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.parse import date_literal, plain_decimal, strict_date, timestamp_literal
from strata.functions.text import clean_key, null_or_blank, sentinel_to_null, text_length
from strata.operators.columns import typed_mapping
from strata.plans import model as M
from strata.plans.parallel import run_all
from strata.session import fresh_dir
from strata.sources.catalog import day_suffix, register_table
from strata.sources.files import (dated_path, dated_scan, land_dated, recursive_scan,
                                  replace_folder)

REASONS = ["NULL_UWI", "INVALID_DATE", "NEGATIVE_DEPTH"]


def well_rules(bronze: DataFrame) -> dict[str, Column]:
    """The typed depth and the three reject rules as columns over bronze rows."""
    depth = plain_decimal("WELL_TOTAL_DEPTH")
    issue_len = text_length("LICENSE_ISSUE_DATE")
    null_uwi = null_or_blank("UWI_DISPLAY_FORMAT")
    return {
        "depth": depth,
        "NULL_UWI": null_uwi,
        "INVALID_DATE": F.col("LICENSE_ISSUE_DATE").isNotNull() & (issue_len != 8),
        "NEGATIVE_DEPTH": F.coalesce(depth < 0, F.lit(False)),
        "keep": F.coalesce(~null_uwi & (issue_len == 8) & (depth >= 0), F.lit(False)),
    }


def clean_wells(bronze: DataFrame, day: Column, now: Column,
                extra: list[str] | None = None) -> DataFrame:
    """Silver rows: valid bronze rows mapped, trimmed and typed.

    ``day`` and ``now`` are columns so a backfill can stamp each row with its own
    run date; ``extra`` carries further bronze columns after the silver ones.
    """
    rules = well_rules(bronze)
    return bronze.filter(rules["keep"]).select(
        F.col("UWI_DISPLAY_FORMAT").alias("WellID"),
        F.col("KEY_LIST_OF_WELLS").alias("WellKeyID"),
        F.trim("WELL_NAME").alias("WellName"),
        F.col("FIELD_CODE").alias("FieldCode"),
        F.col("POOL_CODE").alias("PoolCode"),
        F.col("LICENSE_NO").alias("LicenceNumber"),
        F.col("LICENCE_STATUS").alias("LicenceStatus"),
        strict_date("LICENSE_ISSUE_DATE", "yyyyMMdd").alias("LicenceIssueDate"),
        F.col("LICENSEE_CODE").alias("LicenseeCode"),
        F.col("OPERATOR_CODE").alias("OperatorCode"),
        strict_date("FIN_DRL_DATE", "yyyyMMdd").alias("FinDrlDate"),
        rules["depth"].alias("WellTotalDepth"),
        F.col("WELL_STAT_CODE").alias("WellStatCode"),
        strict_date("WELL_STAT_DATE", "yyyyMMdd").alias("WellStatDate"),
        sentinel_to_null("FLUID_SHORT_DESC").alias("FluidDesc"),
        sentinel_to_null("MODE_SHORT_DESC").alias("ModeDesc"),
        sentinel_to_null("TYPE_SHORT_DESC").alias("TypeDesc"),
        sentinel_to_null("STRUCTURE_SHORT_DESC").alias("StructureDesc"),
        F.concat(F.lit("BATCH_"), F.date_format(day, "yyyy-MM-dd")).alias("BatchID"),
        now.alias("IngestionDate"),
        F.lit(M.SOURCE_FILE).alias("SourceFile"),
        *[F.col(c) for c in (extra or [])],
    )


def quarantine_wells(bronze: DataFrame, now: Column, exhaustive: bool = False,
                     extra: list[str] | None = None) -> DataFrame:
    """Rejected bronze rows with the first failing rule as ``RejectReason``.

    With ``exhaustive`` every row silver does not keep is rejected, as ``OTHER``
    when no rule holds. ``extra`` carries further bronze columns (e.g. run_date).
    """
    rules = well_rules(bronze)
    if exhaustive:
        rejected = ~rules["keep"]
    else:
        rejected = rules["NULL_UWI"] | rules["INVALID_DATE"] | rules["NEGATIVE_DEPTH"]
    reason = F.when(rules["NULL_UWI"], "NULL_UWI").when(rules["INVALID_DATE"], "INVALID_DATE") \
        .when(rules["NEGATIVE_DEPTH"], "NEGATIVE_DEPTH").otherwise("OTHER")
    return bronze.filter(rejected).select(
        *[F.col(c) for c in (extra or [])],
        F.col("UWI_DISPLAY_FORMAT").alias("WellID"),
        F.col("WELL_NAME").alias("WellName"),
        F.col("LICENSE_NO").alias("LicenceNumber"),
        F.col("LICENCE_STATUS").alias("LicenceStatus"),
        F.col("LICENSE_ISSUE_DATE").alias("LicenceIssueDate"),
        F.col("OPERATOR_CODE").alias("OperatorCode"),
        F.col("WELL_TOTAL_DEPTH").alias("WellTotalDepth"),
        reason.alias("RejectReason"),
        now.alias("QuarantineDate"),
    )


def dedupe_wells(silver: DataFrame) -> DataFrame:
    """One silver row per well id (trailing spaces ignored).

    The kept row has the latest ``WellStatDate`` (NULL earliest), then the greatest
    ``WellKeyID``; remaining ties go to the smallest row in column order, NULL
    first. Two grouped aggregations (both partially aggregated, so a repeated id
    never gathers its rows in one place) replace a per-id window.
    """
    cols = silver.columns
    keyed = silver.withColumn("__id", clean_key("WellID"))
    best = keyed.groupBy("__id").agg(F.max(F.struct("WellStatDate", "WellKeyID")).alias("__best"))
    tied = keyed.join(best, "__id").filter(
        F.col("WellStatDate").eqNullSafe(F.col("__best.WellStatDate"))
        & F.col("WellKeyID").eqNullSafe(F.col("__best.WellKeyID")))
    kept = tied.groupBy("__id").agg(F.min(F.struct(*cols)).alias("__row"))
    return kept.select(*[F.col("__row").getField(c).alias(c) for c in cols])


def bronze_day(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
               latest: bool = False) -> tuple[DataFrame, _dt.date]:
    """The 24 source columns of one run date's extract rows, and that date."""
    ext = M.extracts(spark, data_dir)
    day = M.pick_day(ext, run_date, latest)
    rows = ext.filter(F.col("run_date") == date_literal(day)).select(*M.BRONZE_WELL_COLUMNS)
    return rows, day


def silver_for_day(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                   latest: bool = False) -> tuple[DataFrame, _dt.date]:
    bronze, day = bronze_day(spark, data_dir, run_date, latest)
    return clean_wells(bronze, date_literal(day), timestamp_literal(M.clock(day))), day


# Jobs ---------------------------------------------------------------------------------

def silver_clean(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Silver rows of one run date (default the earliest)."""
    return silver_for_day(spark, data_dir, run_date)[0]


def well_quarantine(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Quarantined rows of one run date (default the earliest), first failing rule as reason."""
    bronze, day = bronze_day(spark, data_dir, run_date)
    return quarantine_wells(bronze, timestamp_literal(M.clock(day)))


def quarantine_exhaustive(spark: SparkSession, data_dir: str,
                          run_date: _dt.date | str | None = None) -> DataFrame:
    """Quarantine in which every row silver does not keep lands, unmatched ones as ``OTHER``."""
    bronze, day = bronze_day(spark, data_dir, run_date)
    return quarantine_wells(bronze, timestamp_literal(M.clock(day)), exhaustive=True)


def silver_dedupe(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Silver of one run date with one row per well id."""
    return dedupe_wells(silver_clean(spark, data_dir, run_date))


def all_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of every run date at once, each stamped with its own date and clock.

    The ``run_date`` column is kept after the silver columns.
    """
    ext = M.extracts(spark, data_dir)
    return clean_wells(ext, F.col("run_date"), M.clock_column(F.col("run_date")), extra=["run_date"])


def all_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows of every run date, with their ``run_date``."""
    ext = M.extracts(spark, data_dir)
    return quarantine_wells(ext, M.clock_column(F.col("run_date")), extra=["run_date"])


def well_extract_land(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Land one day's extract unchanged in ``<root>/bronze_well/run_date=D`` and read it back.

    The folder is replaced, never appended to, and read with the explicit 24-column
    text schema so codes keep their leading zeros and an empty day still reads.
    """
    root = root or fresh_dir(spark, "well_extract_land")
    bronze, day = bronze_day(spark, data_dir, run_date)
    land_dated(bronze, root, "bronze_well", day)
    landed = dated_scan(spark, root, "bronze_well", day, M.BRONZE_WELL_SCHEMA)
    return landed.withColumn("run_date", date_literal(day))


def clean_day(spark: SparkSession, bronze: DataFrame, day: _dt.date, root: str,
              exhaustive: bool = False) -> tuple[str, str]:
    """Write the day's silver and quarantine folders and register both tables.

    Each folder is replaced, so a re-run leaves no rejects of an earlier run even
    when the new quarantine is empty. Returns the two folders.
    """
    now = timestamp_literal(M.clock(day))
    silver_path = dated_path(root, "silver_well", day)
    quarantine_path = dated_path(root, "quarantine_well", day)
    run_all({"silver": lambda: replace_folder(clean_wells(bronze, date_literal(day), now), silver_path),
             "quarantine": lambda: replace_folder(quarantine_wells(bronze, now, exhaustive=exhaustive),
                                                  quarantine_path)})
    register_table(spark, f"silver_wells_{day_suffix(day)}", silver_path, M.SILVER_SCHEMA)
    register_table(spark, f"quarantine_wells_{day_suffix(day)}", quarantine_path, M.QUARANTINE_SCHEMA)
    return silver_path, quarantine_path


def bronze_to_silver(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                     root: str | None = None) -> DataFrame:
    """Daily clean step: land bronze, write silver and quarantine for the day, read silver back."""
    root = root or fresh_dir(spark, "bronze_to_silver")
    bronze, day = bronze_day(spark, data_dir, run_date)
    land_dated(bronze, root, "bronze_well", day)
    landed = dated_scan(spark, root, "bronze_well", day, M.BRONZE_WELL_SCHEMA)
    silver_path, _ = clean_day(spark, landed, day, root)
    return spark.read.schema(M.SILVER_SCHEMA).parquet(silver_path)


def stage_silver(spark: SparkSession, silver_path: str, staging_path: str) -> DataFrame:
    """Reload staging from every Parquet file under a day's silver folder.

    Staging is emptied and holds this day only; ``SourceFile`` is dropped and
    ``IngestionDate`` carried through. Strings are not truncated here.
    """
    silver = recursive_scan(spark, silver_path, M.SILVER_SCHEMA)
    mapping = {c: c for c in M.STAGING_WELL_SCHEMA.names}
    replace_folder(typed_mapping(silver, mapping, M.STAGING_WELL_SCHEMA), staging_path)
    return spark.read.schema(M.STAGING_WELL_SCHEMA).parquet(staging_path)


def silver_to_staging(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Write the day's silver, then copy it into the staging table."""
    root = root or fresh_dir(spark, "silver_to_staging")
    bronze, day = bronze_day(spark, data_dir, run_date)
    silver_path, _ = clean_day(spark, bronze, day, root)
    return stage_silver(spark, silver_path, f"{root}/staging/silver_wells")


def silver_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild silver and quarantine for every run date at once, one folder per date.

    Each output is one job partitioned by ``run_date`` on write; rows are only
    sorted within their tasks, never shuffled, so a large day is spread over as
    many tasks as its input. The silver rows are read back without the date column.
    """
    root = root or fresh_dir(spark, "silver_backfill")
    ext = M.extracts(spark, data_dir)
    now = M.clock_column(F.col("run_date"))
    silver = clean_wells(ext, F.col("run_date"), now, extra=["run_date"])
    quarantine = quarantine_wells(ext, now, extra=["run_date"])
    for df, name in ((silver, "silver_well"), (quarantine, "quarantine_well")):
        (df.sortWithinPartitions("run_date").write.mode("overwrite")
         .partitionBy("run_date").parquet(f"{root}/{name}"))
    stored = T.StructType([*M.SILVER_SCHEMA.fields, T.StructField("run_date", T.DateType())])
    return spark.read.schema(stored).parquet(f"{root}/silver_well").select(*M.SILVER_SCHEMA.names)
