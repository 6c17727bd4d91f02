"""Small input tables built inside the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as _dt

from strata.plans import model as M

VALID = {
    "UWI_DISPLAY_FORMAT": "100/01-01-001-01W4/0", "KEY_LIST_OF_WELLS": "1000000000001", "UPDATE_FLAG": "N",
    "WELL_NAME": " TEST WELL 1 ", "FIELD_CODE": "0001", "POOL_CODE": "0000001", "OS_AREA_CODE": "A1",
    "OS_DEP_CODE": "D1", "LICENSE_NO": "0000001", "LICENCE_STATUS": "Issued", "LICENSE_ISSUE_DATE": "20200115",
    "LICENSEE_CODE": "L0001", "AGENT_CODE": None, "OPERATOR_CODE": "P0001", "FIN_DRL_DATE": "20200301",
    "WELL_TOTAL_DEPTH": "1234.50", "WELL_STAT_CODE": "0101000000", "WELL_STAT_DATE": "20200401",
    "FLUID_SHORT_DESC": "GAS", "MODE_SHORT_DESC": "FLOW", "TYPE_SHORT_DESC": "N/A",
    "STRUCTURE_SHORT_DESC": "N/A", "SCHEME_TYPE": "", "SCHEME_SUB_TYPE": None,
}


def bronze_rows(spark, rows: list[dict], run_date: _dt.date | None = None):
    """Bronze rows from overrides of a valid row; ``run_date`` adds that column."""
    data = [tuple({**VALID, **r}[c] for c in M.BRONZE_WELL_COLUMNS) for r in rows]
    df = spark.createDataFrame(data, M.BRONZE_WELL_SCHEMA)
    if run_date is not None:
        from pyspark.sql import functions as F
        df = df.withColumn("run_date", F.lit(run_date.isoformat()).cast("date"))
    return df


def ts(day: _dt.date, hour: int = 1) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, hour)


def operator_dim(spark, rows: list[tuple]):
    """Operator dimension rows (sk, operator, licensee, from, to, current)."""
    data = [(sk, op, lic, f, t, cur, ts(f), ts(f)) for sk, op, lic, f, t, cur in rows]
    return spark.createDataFrame(data, M.DIM_OPERATOR_SCHEMA)


def staged_pairs(spark, pairs: list[tuple]):
    """Staged well rows carrying only an operator and a licensee."""
    return spark.createDataFrame(pairs, "OperatorCode string, LicenseeCode string")
