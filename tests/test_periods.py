"""Ownership periods and handovers against a day-by-day brute force, and the catch-up load."""

from __future__ import annotations

import datetime as _dt
import random
from collections import Counter

from pyspark.sql import functions as F

from strata.operators.history import holder_changes, merged_periods
from strata.plans import model as M
from strata.plans import progress, warehouse

D0, DAYS, OPEN = _dt.date(2026, 1, 1), 14, _dt.date(9999, 12, 31)


def day(n: int) -> _dt.date:
    return D0 + _dt.timedelta(days=n)


def versions(seed: int) -> list[tuple]:
    """Made-up versions: repeated rows, NULL codes, open and empty ranges."""
    rng = random.Random(seed)
    rows = []
    for _ in range(60):
        start = rng.randrange(DAYS - 1)
        end = rng.choice([None, OPEN, *[day(start + n) for n in (0, 1, 1, 2, 3, 3)]])
        rows.append((rng.choice("abcdefgh"), rng.choice(["x", "y", "z", None]), day(start), end))
    return rows + rows[:5]


def held(rows: list[tuple], n: int) -> set[tuple]:
    return {(i, h) for i, h, start, end in rows if start <= day(n) < (end or OPEN)}


def frame(spark, rows):
    return spark.createDataFrame(rows, "item string, holder string, Effective_From date, Effective_To date")


def test_periods_cover_exactly_the_valid_dates_and_never_touch(spark):
    rows = versions(1)
    out = merged_periods(frame(spark, rows), ["item", "holder"]).collect()
    for n in range(-1, DAYS + 5):
        assert Counter((r.item, r.holder) for r in out if r.valid_from <= day(n) < r.valid_to) == Counter(held(rows, n))
    ends = {(r.item, r.holder, r.valid_to) for r in out}
    assert not any((r.item, r.holder, r.valid_from) in ends for r in out)
    assert sum(r.versions for r in out) == sum(start < (end or OPEN) for _, _, start, end in rows)


def test_handovers_match_the_holders_of_each_day(spark):
    rows = versions(2)
    want = Counter()
    for n in range(DAYS + 5):
        before, now = held(rows, n - 1), held(rows, n)
        want.update((day(n), a, b) for i, a in before - now for j, b in now - before if i == j and a and b)
    out = holder_changes(frame(spark, rows), "item", "holder").collect()
    assert want and {(r.change_date, r.from_holder, r.to_holder): r["items"] for r in out} == dict(want)


def test_catch_up_loads_pending_days_and_names_the_last_one(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    days = M.run_dates(M.extracts(spark, data_dir))
    warehouse.load_day(spark, data_dir, scratch, days[0])
    out = sorted(map(str, warehouse.warehouse_catch_up(spark, data_dir, root=scratch, prefix="t2_").collect()))
    assert progress.finished_days(spark, f"{scratch}/_loads") == dict.fromkeys(days, "applied")
    logged = progress.read_log(spark, f"{scratch}/_loads").count()
    assert sorted(map(str, warehouse.warehouse_catch_up(spark, data_dir, root=scratch, prefix="t2_").collect())) == out
    assert progress.read_log(spark, f"{scratch}/_loads").count() == logged == len(days)
    view = spark.table("t2_gold.vw_WellMarketTrend").withColumn("OperatorCode", F.rtrim("OperatorCode"))
    last = [r for r in out if f"SnapshotDate={days[-1]!r}" in r]
    assert last and sorted(map(str, view.select("SnapshotDate", "LatestOilPrice_USD", "OperatorCode", "TotalWells", "AvgWellDepth").collect())) == last
