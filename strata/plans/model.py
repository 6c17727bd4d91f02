"""Schemas, names and the run clock of the well and price warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from strata.sources.files import read_table

# The 24 columns of the registry extract, in source order.
BRONZE_WELL_COLUMNS = [
    "UWI_DISPLAY_FORMAT", "KEY_LIST_OF_WELLS", "UPDATE_FLAG", "WELL_NAME", "FIELD_CODE", "POOL_CODE",
    "OS_AREA_CODE", "OS_DEP_CODE", "LICENSE_NO", "LICENCE_STATUS", "LICENSE_ISSUE_DATE", "LICENSEE_CODE",
    "AGENT_CODE", "OPERATOR_CODE", "FIN_DRL_DATE", "WELL_TOTAL_DEPTH", "WELL_STAT_CODE", "WELL_STAT_DATE",
    "FLUID_SHORT_DESC", "MODE_SHORT_DESC", "TYPE_SHORT_DESC", "STRUCTURE_SHORT_DESC", "SCHEME_TYPE",
    "SCHEME_SUB_TYPE",
]
BRONZE_WELL_SCHEMA = StructType([StructField(c, StringType()) for c in BRONZE_WELL_COLUMNS])

TEXT, DATE, TS, BOOL, LONG = StringType(), DateType(), TimestampNTZType(), BooleanType(), LongType()
DEPTH = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


SILVER_SCHEMA = _schema(
    ("WellID", TEXT), ("WellKeyID", TEXT), ("WellName", TEXT), ("FieldCode", TEXT), ("PoolCode", TEXT),
    ("LicenceNumber", TEXT), ("LicenceStatus", TEXT), ("LicenceIssueDate", DATE), ("LicenseeCode", TEXT),
    ("OperatorCode", TEXT), ("FinDrlDate", DATE), ("WellTotalDepth", DEPTH), ("WellStatCode", TEXT),
    ("WellStatDate", DATE), ("FluidDesc", TEXT), ("ModeDesc", TEXT), ("TypeDesc", TEXT),
    ("StructureDesc", TEXT), ("BatchID", TEXT), ("IngestionDate", TS), ("SourceFile", TEXT))
STAGING_WELL_SCHEMA = StructType([f for f in SILVER_SCHEMA.fields if f.name != "SourceFile"])

QUARANTINE_SCHEMA = _schema(
    ("WellID", TEXT), ("WellName", TEXT), ("LicenceNumber", TEXT), ("LicenceStatus", TEXT),
    ("LicenceIssueDate", TEXT), ("OperatorCode", TEXT), ("WellTotalDepth", TEXT),
    ("RejectReason", TEXT), ("QuarantineDate", TS))

VERSION_FIELDS = [("Effective_From", DATE), ("Effective_To", DATE), ("Is_Current", BOOL),
                  ("Created_At", TS), ("Updated_At", TS)]
DIM_OPERATOR_SCHEMA = _schema(("Operator_SK", LONG), ("OperatorCode", TEXT), ("LicenseeCode", TEXT),
                              *VERSION_FIELDS)
DIM_WELL_SCHEMA = _schema(
    ("Well_SK", LONG), ("WellID", TEXT), ("WellName", TEXT), ("FieldCode", TEXT), ("LicenseeCode", TEXT),
    ("OperatorCode", TEXT), ("WellTotalDepth", DEPTH), ("WellStatCode", TEXT), ("FluidDesc", TEXT),
    ("ModeDesc", TEXT), *VERSION_FIELDS)
DIM_STATUS_SCHEMA = _schema(("LicenceStatus_SK", LONG), ("LicenceStatus", TEXT), ("Updated_At", TS))
DIM_TYPE_SCHEMA = _schema(("WellType_SK", LONG), ("FluidDesc", TEXT), ("ModeDesc", TEXT), ("TypeDesc", TEXT),
                          ("StructureDesc", TEXT), ("Updated_At", TS))
FACT_PRICE_SCHEMA = _schema(("OilPrice_SK", LONG), ("PriceDate", DATE), ("OilPrice_USD", DEPTH),
                            ("SeriesDescription", TEXT), ("Created_At", TS), ("Updated_At", TS))
FACT_SNAPSHOT_SCHEMA = _schema(
    ("Snapshot_SK", LONG), ("SnapshotDate", DATE), ("WellID", TEXT), ("OperatorCode", TEXT),
    ("LicenceStatus", TEXT), ("FluidDesc", TEXT), ("ModeDesc", TEXT), ("FieldCode", TEXT),
    ("WellTotalDepth", DEPTH), ("Created_At", TS))
LAKE_PRICE_SCHEMA = _schema(("PriceDate", DATE), ("OilPrice_USD", DEPTH), ("SeriesDescription", TEXT),
                            ("Loaded_At", TS))
# Fields of one record of a price-service response page.
PRICE_RECORD_FIELDS = ["period", "duoarea", "area-name", "product", "product-name", "process",
                       "process-name", "series", "series-description", "value", "units"]
# The five record fields the bronze price table keeps.
BRONZE_PRICE_FIELDS = ["period", "value", "series-description", "product-name", "units"]
BRONZE_PRICE_SCHEMA = StructType([StructField(c, StringType()) for c in BRONZE_PRICE_FIELDS])
STAGING_PRICE_SCHEMA = StructType(BRONZE_PRICE_SCHEMA.fields + [StructField("IngestionDate", TS)])
MARKET_TREND_SCHEMA = _schema(("SnapshotDate", DATE), ("LatestOilPrice_USD", DEPTH), ("OperatorCode", TEXT),
                              ("TotalWells", LONG), ("AvgWellDepth", DoubleType()))

# The series the warehouse loads into its price fact.
CRUDE_SERIES = "RCSP0001"
# The file name recorded in silver for every registry row.
SOURCE_FILE = "WellList.txt"
# Mode descriptions that count as an active (producing) well.
ACTIVE_MODES = ["FLOW", "PUMP"]

# Gold table names and their input tables in a data folder.
GOLD_INPUTS = {"operators": "operator_versions", "wells": "well_versions", "statuses": "licence_statuses",
               "types": "well_types", "prices": "oil_prices"}
GOLD_SCHEMAS = {"operators": DIM_OPERATOR_SCHEMA, "wells": DIM_WELL_SCHEMA, "statuses": DIM_STATUS_SCHEMA,
                "types": DIM_TYPE_SCHEMA, "prices": FACT_PRICE_SCHEMA, "snapshot": FACT_SNAPSHOT_SCHEMA}


def clock(run_date: _dt.date) -> _dt.datetime:
    """The run's single clock value: 01:00 on the run date."""
    return _dt.datetime(run_date.year, run_date.month, run_date.day, 1, 0, 0)


def clock_column(day: Column) -> Column:
    """Per-row clock for jobs spanning several run dates: 01:00 on ``day``."""
    return day.cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")


def as_date(value: _dt.date | str | None) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def run_dates(df: DataFrame, col: str = "run_date") -> list[_dt.date]:
    """The distinct run dates of a landed table, ascending (one small row per day)."""
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect() if r[0] is not None]


def pick_day(df: DataFrame, run_date: _dt.date | str | None, latest: bool,
             col: str = "run_date") -> _dt.date:
    """``run_date`` if given, else the earliest or latest run date present."""
    if run_date is not None:
        return as_date(run_date)
    agg = F.max(col) if latest else F.min(col)
    day = df.agg(agg.alias("d")).collect()[0]["d"]
    if day is None:
        raise ValueError("the table holds no run dates")
    return day


EXTRACT_SCHEMA = StructType(BRONZE_WELL_SCHEMA.fields + [StructField("run_date", DATE)])
RESPONSE_SCHEMA = _schema(("response_id", LONG), ("run_date", DATE), ("series_id", TEXT),
                          ("page", IntegerType()), ("fetched_at", TS), ("status_code", IntegerType()),
                          ("body", TEXT))
INPUT_SCHEMAS = {"well_extracts": EXTRACT_SCHEMA, "price_responses": RESPONSE_SCHEMA,
                 **{GOLD_INPUTS[k]: GOLD_SCHEMAS[k] for k in GOLD_INPUTS}}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table read with its declared schema (no inference job)."""
    return read_table(spark, data_dir, name, INPUT_SCHEMAS.get(name))


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "well_extracts")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "price_responses")


def gold_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored gold state: both dimensions, both lookups and the price fact."""
    return {k: table(spark, data_dir, v) for k, v in GOLD_INPUTS.items()}
