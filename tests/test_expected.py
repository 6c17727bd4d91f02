"""Jobs against small expected tables written out by hand. All values are made up for the tests."""

from __future__ import annotations

import datetime as _dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators.asof import asof_lookup
from strata.operators.constraints import ConstraintViolation, require_valid
from strata.plans import gold
from strata.plans import model as M
from strata.plans.reports import with_share
from tests.builders import bronze_rows, operator_dim, ts

D0, D1, OPEN = _dt.date(2026, 1, 1), _dt.date(2026, 11, 2), _dt.date(9999, 12, 31)


@pytest.fixture()
def inputs(spark, scratch):
    """A folder with two wells, one price page and a small stored gold state."""
    name = {"WELL_NAME": "NORTH 1"}
    wells = bronze_rows(spark, [name, {**name, "UWI_DISPLAY_FORMAT": "W2", "OPERATOR_CODE": "P0002", "LICENCE_STATUS": "Amended"},
                                {**name, "UWI_DISPLAY_FORMAT": None}], D1)
    body = '{"response": {"total": "1", "data": [{"period": "2026-11-02", "series-description": "crude", "value": 70.5}]}}'
    pages = [(1, D1, M.CRUDE_SERIES, 0, ts(D1), 200, body)]
    tables = {
        "well_extracts": wells,
        "price_responses": spark.createDataFrame(
            pages, "response_id bigint, run_date date, series_id string, page int, fetched_at timestamp_ntz, status_code int, body string"),
        "operator_versions": operator_dim(spark, [(1, "P0001", "OLD", D0, OPEN, True)]),
        "well_versions": spark.createDataFrame([], M.DIM_WELL_SCHEMA),
        "licence_statuses": spark.createDataFrame([(1, "Issued", ts(D0))], M.DIM_STATUS_SCHEMA),
        "well_types": spark.createDataFrame([], M.DIM_TYPE_SCHEMA),
        "oil_prices": spark.createDataFrame([(1, D0, Decimal("60.00"), "crude", ts(D0), ts(D0))], M.FACT_PRICE_SCHEMA),
    }
    for table, rows in tables.items():
        rows.write.parquet(f"{scratch}/in/{table}.parquet")
    return f"{scratch}/in"


def test_gold_refresh_writes_the_expected_tables(spark, inputs, scratch):
    out = gold.gold_refresh(spark, inputs, root=f"{scratch}/lake", strict=True)
    assert {r.table_name: (r.row_count, r.status) for r in out.collect()} == {
        "operators": (3, "applied"), "wells": (2, "applied"), "statuses": (2, "applied"), "types": (1, "applied"),
        "prices": (2, "applied"), "snapshot": (2, "applied")}
    operators = gold.sliced(f"{scratch}/lake/gold", "operators").state(spark, D1).collect()
    assert {(r.OperatorCode, r.LicenseeCode, r.Effective_From, r.Effective_To, r.Is_Current) for r in operators} == {
        ("P0001", "OLD", D0, D1, False), ("P0001", "L0001", D1, OPEN, True), ("P0002", "L0001", D1, OPEN, True)}
    prices = spark.read.parquet(f"{scratch}/lake/gold/prices/run_date={D1}").collect()
    assert {(r.PriceDate, r.OilPrice_USD) for r in prices} == {(D0, Decimal("60.00")), (D1, Decimal("70.50"))}


def test_strict_refresh_refuses_before_any_gold_write(spark, data_root, scratch):
    with pytest.raises(ConstraintViolation, match="WellName"):
        gold.gold_refresh(spark, f"{data_root}/sf0.001", root=scratch, strict=True)
    assert not os.path.exists(f"{scratch}/gold")


def test_violations_are_counted_per_rule(spark, inputs):
    state = M.gold_inputs(spark, inputs)
    staged = gold._staged(spark, inputs, None)[0]
    require_valid(gold.staging_constraint_report(staged, state))
    bad = gold.staging_constraint_report(staged.withColumn("FieldCode", F.lit("x" * 11)), state).filter("violations > 0").collect()
    assert [(r.table_name, r.rule, r.column_name, r.violations) for r in bad] == [("staging", "max_length", "FieldCode", 2)]


def test_asof_takes_the_last_point_and_leaves_the_large_side_in_place(spark):
    day = lambda n: D0 + _dt.timedelta(days=n)
    series = spark.createDataFrame([(day(0), 1), (day(400), 2), (day(402), 3)], "d date, v int")
    left = spark.createDataFrame([(n, day(n)) for n in (-1, 0, 399, 400, 401, 402, 5000)] + [(9, None)], "n int, on date")
    out = asof_lookup(left, "on", series, "d", ["v"], matched_date="at")
    assert {(r.n, r.v, r["at"]) for r in out.collect()} == {
        (-1, None, None), (0, 1, day(0)), (399, 1, day(0)), (400, 2, day(400)), (401, 2, day(400)), (402, 3, day(402)),
        (5000, 3, day(402)), (9, None, None)}
    assert asof_lookup(left, "on", series.limit(0), "d", ["v"]).filter("v IS NULL").count() == 8


def test_shares_of_an_empty_table_are_empty(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 3)], "k string, wells long")
    assert {r.k: r.share for r in with_share(counts).collect()} == {"a": 0.25, "b": 0.75}
    assert with_share(counts.limit(0)).count() == 0
