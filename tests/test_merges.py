"""Type 2 merges, lookup inserts, the validated upsert and surrogate keys on small tables."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_keys
from strata.operators.upsert import BatchRejected
from strata.plans import model as M
from strata.plans.gold import (merge_operators, merge_statuses, merge_types, merge_wells, reload_snapshot,
                               upsert_prices)
from tests.builders import operator_dim, staged_pairs, ts

D0, D1, D2 = _dt.date(2026, 1, 1), _dt.date(2026, 11, 2), _dt.date(2026, 11, 3)
OPEN = _dt.date(9999, 12, 31)


def empty_ops(spark):
    return spark.createDataFrame([], M.DIM_OPERATOR_SCHEMA)


def merge_twice(spark, pairs, mode):
    staged = staged_pairs(spark, pairs)
    once = merge_operators(empty_ops(spark), staged, D1, ts(D1), mode)
    return merge_operators(once, staged, D2, ts(D2), mode).collect()


def counts(rows):
    return sum(not r.Is_Current for r in rows), sum(r.Is_Current for r in rows)


def test_multi_licensee_operator_churns_in_parent_mode(spark):
    rows = merge_twice(spark, [("A", "1"), ("A", "2")], "parent")
    assert counts(rows) == (2, 2)
    assert {(r.LicenseeCode, r.Effective_From, r.Effective_To) for r in rows if not r.Is_Current} == \
        {("1", D1, D2), ("2", D1, D2)}


def test_pair_mode_is_idempotent(spark):
    assert counts(merge_twice(spark, [("A", "1"), ("A", "2")], "pair")) == (0, 2)


def test_null_licensee_is_reinserted_in_parent_mode(spark):
    assert counts(merge_twice(spark, [("A", None)], "parent")) == (0, 2)
    assert counts(merge_twice(spark, [("A", None)], "pair")) == (0, 1)


def test_empty_and_null_operators_are_not_staged(spark):
    rows = merge_operators(empty_ops(spark), staged_pairs(spark, [("", "1"), (None, "2"), ("  ", "3")]),
                           D1, ts(D1)).collect()
    assert rows == []


def test_absent_operator_stays_current(spark):
    dim = operator_dim(spark, [(1, "A", "1", D0, OPEN, True), (2, "B", "2", D0, OPEN, True)])
    rows = merge_operators(dim, staged_pairs(spark, [("A", "1")]), D1, ts(D1)).collect()
    assert counts(rows) == (0, 2) and sorted(r.Operator_SK for r in rows) == [1, 2]


def test_licensee_rename_expires_old_and_opens_new(spark):
    dim = operator_dim(spark, [(7, "OPX1", "LIC1", D0, OPEN, True)])
    for mode in ("parent", "pair"):
        rows = merge_operators(dim, staged_pairs(spark, [("OPX1", "NEWCO")]), D1, ts(D1), mode).collect()
        got = sorted((r.LicenseeCode, r.Is_Current, r.Effective_From, r.Effective_To, r.Operator_SK) for r in rows)
        assert got == [("LIC1", False, D0, D1, 7), ("NEWCO", True, D1, OPEN, 8)]


def test_trailing_spaces_do_not_make_a_new_pair(spark):
    dim = operator_dim(spark, [(1, "A", "1", D0, OPEN, True)])
    rows = merge_operators(dim, staged_pairs(spark, [("A ", "1  ")]), D1, ts(D1)).collect()
    assert counts(rows) == (0, 1)


def well_dim(spark, rows):
    data = [(sk, wid, "NAME", "F1", "L1", op, Decimal("10.00"), stat, "GAS", mode, D0, OPEN, True, ts(D0), ts(D0))
            for sk, wid, op, stat, mode in rows]
    return spark.createDataFrame(data, M.DIM_WELL_SCHEMA)


def staged_wells(spark, rows):
    schema = "WellID string, WellName string, FieldCode string, LicenseeCode string, OperatorCode string, " \
             "WellTotalDepth decimal(10,2), WellStatCode string, FluidDesc string, ModeDesc string"
    return spark.createDataFrame(rows, schema)


def test_well_tracked_change_expires_and_inserts(spark):
    dim = well_dim(spark, [(1, "W1", "P1", "S1", "FLOW"), (2, "W2", "P1", "S1", None)])
    staged = staged_wells(spark, [
        ("W1", "N", "F1", "L1", "P1", Decimal("11.00"), "S1", "GAS", "SUSP"),
        ("W2", "RENAMED", "F1", "L1", "P1", Decimal("99.00"), "S1", "GAS", ""),
        ("W3", "NEW", "F1", "L1", "P2", None, "S2", None, None),
    ])
    rows = {(r.WellID, r.Is_Current): r for r in merge_wells(dim, staged, D1, ts(D1)).collect()}
    assert rows[("W1", False)].Effective_To == D1 and rows[("W1", True)].ModeDesc == "SUSP"
    assert rows[("W1", True)].Effective_From == D1 and rows[("W1", True)].Well_SK > 2
    assert ("W2", False) not in rows and rows[("W2", True)].WellName == "NAME"
    assert rows[("W3", True)].Created_At == ts(D1)


def test_repeated_well_gives_two_current_rows(spark):
    staged = staged_wells(spark, [("W1", "A", "F", "L", "P", None, "S", None, "FLOW"),
                                  ("W1", "A", "F", "L", "P", None, "S", None, "SUSP")])
    first = merge_wells(well_dim(spark, []), staged, D1, ts(D1))
    assert first.filter("Is_Current").count() == 2
    second = merge_wells(first, staged, D2, ts(D2)).collect()
    assert counts(second) == (2, 2)
    assert len({r.Well_SK for r in second}) == 4


def test_lookup_statuses_keep_case_and_ignore_trailing_spaces(spark):
    dim = spark.createDataFrame([(1, "Issued", ts(D0))], M.DIM_STATUS_SCHEMA)
    staged = spark.createDataFrame([("Issued ",), ("ISSUED",), (None,), ("Amended",), ("Amended",)],
                                   "LicenceStatus string")
    rows = merge_statuses(dim, staged, ts(D1)).collect()
    assert sorted((r.LicenceStatus_SK, r.LicenceStatus) for r in rows)[0] == (1, "Issued")
    assert sorted(r.LicenceStatus for r in rows) == ["Amended", "ISSUED", "Issued"]
    assert sorted(r.LicenceStatus_SK for r in rows) == [1, 2, 3]


def type_rows(spark, rows):
    return spark.createDataFrame(rows, "FluidDesc string, ModeDesc string, TypeDesc string, StructureDesc string")


def test_type_tuples_null_and_empty_together_then_in_turn(spark):
    empty = spark.createDataFrame([], M.DIM_TYPE_SCHEMA)
    together = merge_types(empty, type_rows(spark, [("GAS", None, None, None), ("GAS", "", None, None)]), ts(D1))
    assert together.count() == 2
    first = merge_types(empty, type_rows(spark, [("GAS", None, None, None)]), ts(D1))
    assert merge_types(first, type_rows(spark, [("GAS", "", "", None)]), ts(D2)).count() == 1
    all_null = merge_types(empty, type_rows(spark, [(None, None, None, None)]), ts(D1)).collect()
    assert len(all_null) == 1 and all_null[0].WellType_SK == 1


def price_fact(spark):
    return spark.createDataFrame([(1, D0, Decimal("70.00"), "old description", ts(D0), ts(D0)),
                                  (2, D1, Decimal("71.00"), "old description", ts(D0), ts(D0))],
                                 M.FACT_PRICE_SCHEMA)


def staged_prices(spark, rows):
    return spark.createDataFrame([(p, v, d, "crude", "$/BBL", None) for p, v, d in rows], M.STAGING_PRICE_SCHEMA)


def test_upsert_updates_price_only_and_inserts_new_dates(spark):
    staged = staged_prices(spark, [(D1.isoformat(), "72.5", "new description"), ("2026-11-03", "-3", "x"),
                                   (None, "1", "ignored"), ("2026-11-04", None, "ignored")])
    rows = {r.PriceDate: r for r in upsert_prices(price_fact(spark), staged, ts(D2)).collect()}
    assert rows[D1].OilPrice_USD == Decimal("72.50") and rows[D1].SeriesDescription == "old description"
    assert rows[D1].OilPrice_SK == 2 and rows[D1].Created_At == ts(D0) and rows[D1].Updated_At == ts(D2)
    assert rows[D0].Updated_At == ts(D0)
    new = rows[_dt.date(2026, 11, 3)]
    assert new.OilPrice_SK == 3 and new.OilPrice_USD == Decimal("-3.00") and new.SeriesDescription == "x"
    assert len(rows) == 3


@pytest.mark.parametrize("rows", [[("2026-11-03", "n/a", "x")], [("bad", "1", "x")],
                                  [("2026-11-03", "1", "x"), ("2026-11-03", "2", "x")],
                                  [("2026-11", "1", "x")], [("2026-11-03", "1e3", "x")]])
def test_upsert_rejects_batches_the_fact_cannot_take(spark, rows):
    with pytest.raises(BatchRejected):
        upsert_prices(price_fact(spark), staged_prices(spark, rows), ts(D2))


def test_surrogate_keys_are_consecutive_across_partitions(spark):
    rows = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") % 13)
    keyed = with_surrogate_keys(rows.filter("x != 3"), "sk", 41).collect()
    assert sorted(r.sk for r in keyed) == list(range(42, 42 + len(keyed)))
    assert with_surrogate_keys(rows.filter("x > 99"), "sk", 5).count() == 0


def test_snapshot_numbers_rows_from_one(spark):
    staged = staged_wells(spark, [("W1", "A", "F", "L", "P", None, "S", None, "FLOW"),
                                  ("W1", "A", "F", "L", "P", None, "S", None, "FLOW"),
                                  (None, "A", "F", "L", "P", None, "S", None, "FLOW")]
                          ).withColumn("LicenceStatus", F.lit("Issued"))
    snap = reload_snapshot(staged, D1, ts(D1)).collect()
    assert sorted(r.Snapshot_SK for r in snap) == [1, 2] and {r.SnapshotDate for r in snap} == {D1}
