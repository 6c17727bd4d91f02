"""Routing of bronze rows to silver and quarantine, including the rule order and gaps."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.parse import date_literal, timestamp_literal
from strata.plans.wells import clean_wells, dedupe_wells, quarantine_wells
from tests.builders import bronze_rows

DAY = _dt.date(2026, 11, 2)


def now():
    return timestamp_literal(_dt.datetime(2026, 11, 2, 1))


def route(spark, overrides: dict):
    bronze = bronze_rows(spark, [overrides])
    silver = clean_wells(bronze, date_literal(DAY), now()).collect()
    quarantine = quarantine_wells(bronze, now()).collect()
    return silver, quarantine


@pytest.mark.parametrize("uwi", [None, "", "   "])
def test_missing_well_id_is_null_uwi(spark, uwi):
    silver, quarantine = route(spark, {"UWI_DISPLAY_FORMAT": uwi})
    assert not silver and [r.RejectReason for r in quarantine] == ["NULL_UWI"]


def test_first_failing_rule_wins(spark):
    silver, quarantine = route(spark, {"UWI_DISPLAY_FORMAT": "", "LICENSE_ISSUE_DATE": "1998",
                                       "WELL_TOTAL_DEPTH": "-1"})
    assert not silver and [r.RejectReason for r in quarantine] == ["NULL_UWI"]


@pytest.mark.parametrize("issued", ["1998", ""])
def test_short_issue_date_is_invalid(spark, issued):
    silver, quarantine = route(spark, {"LICENSE_ISSUE_DATE": issued})
    assert not silver and [r.RejectReason for r in quarantine] == ["INVALID_DATE"]


@pytest.mark.parametrize("issued,expected", [("20230230", None), ("00000000", None),
                                             ("20230101 ", _dt.date(2023, 1, 1))])
def test_eight_character_dates_reach_silver(spark, issued, expected):
    silver, quarantine = route(spark, {"LICENSE_ISSUE_DATE": issued})
    assert not quarantine and [r.LicenceIssueDate for r in silver] == [expected]


def test_null_issue_date_reaches_neither(spark):
    assert route(spark, {"LICENSE_ISSUE_DATE": None}) == ([], [])


def test_null_issue_date_with_negative_depth(spark):
    silver, quarantine = route(spark, {"LICENSE_ISSUE_DATE": None, "WELL_TOTAL_DEPTH": "-1"})
    assert not silver and [r.RejectReason for r in quarantine] == ["NEGATIVE_DEPTH"]


@pytest.mark.parametrize("depth", [None, "abc", "1e3", "123456789", "n/a"])
def test_unusable_depth_reaches_neither(spark, depth):
    assert route(spark, {"WELL_TOTAL_DEPTH": depth}) == ([], [])


@pytest.mark.parametrize("depth,expected", [("0", "0.00"), ("-0.004", "0.00"), ("12.345", "12.35"),
                                            (" 845.3", "845.30"), ("+5", "5.00")])
def test_depth_rounds_half_away_from_zero(spark, depth, expected):
    silver, _ = route(spark, {"WELL_TOTAL_DEPTH": depth})
    assert [r.WellTotalDepth for r in silver] == [Decimal(expected)]


def test_half_cent_below_zero_is_negative(spark):
    silver, quarantine = route(spark, {"WELL_TOTAL_DEPTH": "-0.005"})
    assert not silver and [r.RejectReason for r in quarantine] == ["NEGATIVE_DEPTH"]


@pytest.mark.parametrize("fluid,expected", [("N/A", None), (" N/A", "N/A"), ("   ", ""), ("N/A  ", None),
                                            (" GAS ", "GAS")])
def test_sentinel_is_tested_before_trimming(spark, fluid, expected):
    silver, _ = route(spark, {"FLUID_SHORT_DESC": fluid})
    assert [r.FluidDesc for r in silver] == [expected]


def test_silver_columns_and_audit_values(spark):
    silver, _ = route(spark, {})
    row = silver[0]
    assert row.WellName == "TEST WELL 1" and row.BatchID == "BATCH_2026-11-02"
    assert row.SourceFile == "WellList.txt" and row.IngestionDate == _dt.datetime(2026, 11, 2, 1)
    assert row.TypeDesc is None and row.WellStatDate == _dt.date(2020, 4, 1)


def test_exhaustive_quarantine_completes_silver(spark):
    cases = [{}, {"UWI_DISPLAY_FORMAT": None}, {"LICENSE_ISSUE_DATE": None}, {"WELL_TOTAL_DEPTH": "abc"},
             {"LICENSE_ISSUE_DATE": "1998"}, {}, {"WELL_TOTAL_DEPTH": "-3"}]
    bronze = bronze_rows(spark, cases)
    silver = clean_wells(bronze, date_literal(DAY), now()).count()
    rejected = quarantine_wells(bronze, now(), exhaustive=True)
    reasons = sorted(r.RejectReason for r in rejected.collect())
    assert silver + rejected.count() == len(cases)
    assert reasons == ["INVALID_DATE", "NEGATIVE_DEPTH", "NULL_UWI", "OTHER", "OTHER"]


def test_dedupe_prefers_latest_status_date_then_key(spark):
    rows = [
        {"UWI_DISPLAY_FORMAT": "W1", "WELL_STAT_DATE": "20200101", "KEY_LIST_OF_WELLS": "9"},
        {"UWI_DISPLAY_FORMAT": "W1 ", "WELL_STAT_DATE": "20200102", "KEY_LIST_OF_WELLS": "1"},
        {"UWI_DISPLAY_FORMAT": "W2", "WELL_STAT_DATE": None, "KEY_LIST_OF_WELLS": "5"},
        {"UWI_DISPLAY_FORMAT": "W2", "WELL_STAT_DATE": "20190101", "KEY_LIST_OF_WELLS": "1"},
        {"UWI_DISPLAY_FORMAT": "W3", "KEY_LIST_OF_WELLS": "1", "WELL_NAME": "B"},
        {"UWI_DISPLAY_FORMAT": "W3", "KEY_LIST_OF_WELLS": "2", "WELL_NAME": "A"},
        {"UWI_DISPLAY_FORMAT": "W4", "WELL_NAME": "B"},
        {"UWI_DISPLAY_FORMAT": "W4", "WELL_NAME": "A"},
    ]
    silver = clean_wells(bronze_rows(spark, rows), date_literal(DAY), now())
    kept = {r.WellID.rstrip(): (r.WellKeyID, r.WellName) for r in dedupe_wells(silver).collect()}
    assert kept == {"W1": ("1", "TEST WELL 1"), "W2": ("1", "TEST WELL 1"), "W3": ("2", "A"),
                    "W4": ("1000000000001", "A")}


def test_plain_decimal_rejects_exponents(spark):
    from strata.functions.parse import plain_decimal
    df = spark.createDataFrame([("1e3",), ("1.5",), ("-.5",), ("5.",)], "v string")
    assert [r[0] for r in df.select(plain_decimal("v")).collect()] == [None, Decimal("1.50"), None, None]


def test_backfill_stamps_each_day(spark):
    from strata.plans.model import clock_column
    b = bronze_rows(spark, [{}], _dt.date(2026, 11, 2)).unionByName(bronze_rows(spark, [{}], _dt.date(2026, 11, 3)))
    out = clean_wells(b, F.col("run_date"), clock_column(F.col("run_date"))).orderBy("BatchID").collect()
    assert [(r.BatchID, r.IngestionDate.day) for r in out] == [("BATCH_2026-11-02", 2), ("BATCH_2026-11-03", 3)]
