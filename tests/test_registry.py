"""Spellings, row versions, neighbours, drift and price vintages on small invented rows."""

from __future__ import annotations

import datetime as _dt
import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import spelling, timeline
from strata.plans.drift import COMPARED, drift
from strata.plans.neighbours import nearest_wells
from strata.plans.prices import prices_known_on, vintages
from tests.builders import bronze_rows

D = [_dt.date(2026, 11, d) for d in (2, 3, 5, 6)]


def test_codes_take_their_most_frequent_spelling(spark):
    typed = ["Issued"] * 2 + ["ISSUED"] * 3 + ["issued  ", " Issued", "", "  ", None, "Été", "ÉTÉ", "ete", "ΟΔΟΣ", "οδοσ", "οδος"]
    rows = spark.createDataFrame([(k, t, "A") for k, t in enumerate(typed)], "id int, status string, other string")
    found = spelling.code_spellings(rows, ["status", "other"])
    preferred = {r.spelling: r.preferred for r in found.filter("column_name = 'status'").collect()}
    assert preferred == {"Issued": "ISSUED", "ISSUED": "ISSUED", "issued": "ISSUED", " Issued": " Issued", "Été": "ÉTÉ", "ÉTÉ": "ÉTÉ", "ete": "ete",
                         "ΟΔΟΣ": "ΟΔΟΣ", "οδοσ": "ΟΔΟΣ", "οδος": "οδος"}
    written = {r.id: (r.status, r.other) for r in spelling.respelled(rows, found, ["status", "other"]).collect()}
    assert written == {k: (None if t is None else preferred.get(t.rstrip(" "), ""), "A") for k, t in enumerate(typed)}


def test_any_extract_is_restored_from_its_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(timeline, "COPIES_PER_ROW", 3)  # so that 7 copies take several rows
    held = {"steady": (1, 1, 1, 1), "gone": (1, 0, 1, 1), "repeated": (7, 7, 2, 7), None: (0, 1, 1, 0), "": (1, 1, 0, 0)}
    ext = None
    for k, day in enumerate(D):
        rows = bronze_rows(spark, [{"WELL_NAME": name} for name, n in held.items() for _ in range(n[k])], day)
        ext = rows if ext is None else ext.unionByName(rows)
    stored = timeline.store_versions(timeline.row_versions(ext), f"{scratch}/versions")
    got = Counter((r.WELL_NAME, r.first_day, r.last_day, r.copies) for r in stored.collect())
    assert got == Counter([("steady", D[0], D[3], 1), ("gone", D[0], D[0], 1), ("gone", D[2], D[3], 1), ("repeated", D[0], D[1], 7),
                           ("repeated", D[2], D[2], 2), ("repeated", D[3], D[3], 7), (None, D[1], D[2], 1), ("", D[0], D[1], 1)])
    for day in D:
        day_rows = ext.filter(F.col("run_date") == day.isoformat()).select(*timeline.RECORD)
        assert Counter(map(tuple, timeline.restored_extract(stored, day).collect())) == Counter(map(tuple, day_rows.collect()))
    assert timeline.row_versions(ext.limit(0)).count() == 0


def _place(well):
    """Miles west and north of the survey's corner, by walking through the numbers one after the other."""
    lot, section, town, rng = int(well[4:6]), int(well[7:9]), int(well[10:13]), int(well[14:16])

    def walk(number, width):
        x, y, step = 0, 0, 1
        for _ in range(number - 1):
            if 0 <= x + step < width:
                x += step
            else:
                y, step = y + 1, -step
        return x, y

    (a, b), (c, d) = walk(lot, 4), walk(section, 6)
    return rng * 6 + c + a / 4, town * 6 + d + b / 4


@pytest.mark.parametrize("towns, share", [(2, 0.5), (999, 0.3), (40, 0.02)])
def test_nearest_producers_match_all_pairs(spark, towns, share):
    rng = random.Random(towns)
    ids = {f"{rng.randint(100, 103)}/{rng.randint(1, 16):02}-{rng.randint(1, 36):02}-{rng.randint(1, towns):03}-{rng.randint(1, min(towns, 99)):02}W{rng.choice('445')}/0"
           for _ in range(400)} | {"100/01-01-001-01W6/0", "100/01-01-001-01W7/0", "101/01-01-001-01W7/0"}
    rows = [(w, "OP" + w[:3], Decimal(k), rng.choice(["FLOW", "PUMP"]) if rng.random() < share or "W7" in w else rng.choice([None, "flow", "SUSP"]))
            for k, w in enumerate(sorted(ids))]
    odd = [("100/17-01-001-01W4/0", "X", None, "FLOW"), ("100/01-37-001-01W4/0", "X", None, "FLOW"), ("", "X", None, "FLOW"), (None, "X", None, "FLOW"),
           ("100/00-01-001-01W4/0", "X", None, "FLOW")]
    wells = spark.createDataFrame([(w + "  ", *rest) for w, *rest in rows] + odd, "WellID string, OperatorCode string, WellTotalDepth decimal(10,2), ModeDesc string")
    got = {r.WellID: r for r in nearest_wells(wells).collect()}
    assert set(got) == ids
    places = {w: _place(w) for w in ids}
    for w in ids:
        found = min(((round(16 * math.dist(places[w], places[o]) ** 2), o, op, depth) for o, op, depth, mode in rows
                     if mode in ("FLOW", "PUMP") and o != w and o[17] == w[17]), default=None)
        if found is None:
            assert tuple(got[w])[1:] == (None,) * 4
        else:
            assert tuple(got[w])[1:] == (found[1], pytest.approx(math.sqrt(found[0]) / 4), found[2], found[3])


def test_drift_lists_stale_values_and_departed_wells(spark):
    schema = "WellID string, " + ", ".join(f"{c} {'decimal(10,2)' if c == 'WellTotalDepth' else 'string'}" for c in COMPARED)
    well = lambda w, **changed: tuple({"WellID": w, **dict.fromkeys(COMPARED), "WellName": "N", "WellTotalDepth": Decimal("5"), **changed}.values())
    current = spark.createDataFrame([well("a "), well("a"), well("b", WellName="old", FluidDesc=""), well("b", WellName="N "), well("c"), well("d")], schema)
    source = spark.createDataFrame([well("a"), well("b"), well("b"), well("d", WellTotalDepth=Decimal("5.10"), FluidDesc="GAS"), well("new")], schema)
    assert sorted(map(tuple, drift(current, source).collect())) == [
        ("b", "WellName", ["N", "old"], ["N"]), ("c", "WellID", ["c"], []),
        ("d", "FluidDesc", [""], ["GAS"]), ("d", "WellTotalDepth", ["5.00"], ["5.10"])]


def _most_shuffled(frame) -> int:
    """The most rows that one shuffle of a collected frame has written."""
    def walk(plan):
        own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
        return max([own, *(walk(plan.children().apply(k)) for k in range(plan.children().size()))])
    return walk(frame._jdf.queryExecution().executedPlan())


def test_drift_moves_a_well_as_one_row_and_not_by_column(spark):
    wells = spark.range(50).select(F.col("id").cast("string").alias("WellID"), *[F.lit("same").alias(c) for c in COMPARED])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan with its counts stays in sight
    try:
        found = drift(wells, wells.withColumn("WellName", F.when(F.col("WellID") == "7", "new").otherwise("same")))
        assert [tuple(r) for r in found.collect()] == [("7", "WellName", ["same"], ["new"])]
        assert 50 <= _most_shuffled(found) <= 100
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_prices_are_kept_as_they_were_known(spark):
    at = lambda day, hour: _dt.datetime(day.year, day.month, day.day, hour)
    day = _dt.date(2026, 10, 1)
    rows = [(D[0], at(D[0], 1), "9"), (D[0], at(D[0], 2), "1"), (D[0], at(D[0], 2), "2"), (D[1], at(D[1], 1), "2"), (D[1], at(D[1], 3), None),
            (D[2], at(D[2], 1), "3"), (D[3], at(D[3], 1), "2")]
    points = spark.createDataFrame([("s", day, run, fetched, v and Decimal(v)) for run, fetched, v in rows],
                                   "series_id string, price_date date, run_date date, fetched_at timestamp_ntz, cents decimal(10,2)")
    known = vintages(points)
    assert sorted((r.known_from, r.known_to, int(r.value)) for r in known.collect()) == [(D[0], D[2], 2), (D[2], D[3], 3), (D[3], _dt.date(9999, 12, 31), 2)]
    assert [int(r.value) for r in prices_known_on(known, "2026-11-05").collect()] == [3]
    assert prices_known_on(known, "2026-11-01").count() == 0
