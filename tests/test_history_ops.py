"""History, as-of, moving-average and graph operators against brute-force versions."""

from __future__ import annotations

import datetime as _dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.asof import asof_lookup
from strata.operators.graph import connected_components
from strata.operators.history import attribute_transitions, integrity_counts, membership_changes, point_in_time
from strata.plans.prices import moving_average

BASE = _dt.date(2020, 1, 1)
OPEN = _dt.date(9999, 12, 31)


def day(n):
    return BASE + _dt.timedelta(days=n)


def random_versions(seed, n=300, keys=12):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = rnd.randrange(0, 60)
        end = rnd.choice([None, OPEN, day(start + rnd.randrange(-3, 20))])
        rows.append((i, f"K{rnd.randrange(keys)}" if rnd.random() > 0.05 else None, rnd.choice(["A", "B", None]),
                     day(start), end, rnd.random() < 0.5))
    return rows


def versions_df(spark, rows):
    return spark.createDataFrame(rows, "sk long, k string, mode string, Effective_From date, Effective_To date, "
                                       "Is_Current boolean")


def test_integrity_counts_match_brute_force(spark):
    rows = random_versions(1)
    got = integrity_counts(versions_df(spark, rows), [F.col("k")], "x").collect()[0]
    end = [r[4] or OPEN for r in rows]
    overlap = 0
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a, b = rows[i], rows[j]
            if a[1] == b[1] and a[3] < end[i] and b[3] < end[j] and a[3] < end[j] and b[3] < end[i]:
                overlap += 1
    current = {}
    for r in rows:
        if r[5]:
            current[r[1]] = current.get(r[1], 0) + 1
    assert got.overlapping_pairs == overlap
    assert got.multi_current_keys == sum(1 for v in current.values() if v > 1)
    assert got.bad_ranges == sum(1 for r in rows if r[4] is not None and r[3] >= r[4])
    assert got.current_closed == sum(1 for r in rows if r[5] and r[4] is not None and r[4] != OPEN)
    assert got.expired_open == sum(1 for r in rows if not r[5] and (r[4] is None or r[4] == OPEN))


def test_transitions_match_brute_force(spark):
    rows = random_versions(2)
    got = {(r.from_value, r.to_value): r.transitions
           for r in attribute_transitions(versions_df(spark, rows), F.col("k"), "mode").collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[1] is not None and a[1] == b[1] and a[4] is not None and a[4] != OPEN and a[4] == b[3]:
                want[(a[2], b[2])] = want.get((a[2], b[2]), 0) + 1
    assert got == want


def test_point_in_time_is_half_open(spark):
    rows = [(1, "K", "A", day(0), day(5), False), (2, "K", "B", day(5), None, True),
            (3, "K", "C", day(6), OPEN, True)]
    got = sorted(r.sk for r in point_in_time(versions_df(spark, rows), day(5)).collect())
    assert got == [2]


def test_membership_changes_net_out_same_day_reopen(spark):
    rows = [("A", "1", day(0), day(3)), ("A", "1", day(3), OPEN), ("A", "2", day(0), day(3)),
            ("A", "3", day(3), None), ("A", None, day(3), OPEN), ("B", "9", day(0), day(2))]
    dim = spark.createDataFrame(rows, "OperatorCode string, LicenseeCode string, Effective_From date, "
                                      "Effective_To date")
    got = sorted(tuple(r) for r in membership_changes(dim, "OperatorCode", "LicenseeCode").collect())
    assert got == [("A", day(3), 1, 1), ("B", day(2), 0, 1)]


def test_asof_matches_brute_force_across_years(spark):
    rnd = random.Random(3)
    series_days = sorted(rnd.sample(range(0, 1500, 3), 120))
    series = [(day(d), Decimal(rnd.randrange(1000, 9000)) / 100) for d in series_days]
    probes = [(i, day(rnd.randrange(-50, 1700)) if i % 17 else None) for i in range(400)]
    left = spark.createDataFrame(probes, "id long, d date")
    right = spark.createDataFrame(series, "pd date, price decimal(10,2)")
    got = {r.id: (r.pd, r.price) for r in asof_lookup(left, "d", right, "pd", ["price"], "pd").collect()}
    for i, d in probes:
        earlier = [s for s in series if d is not None and s[0] <= d]
        assert got[i] == (max(earlier) if earlier else (None, None)), (i, d)


def test_moving_average_matches_brute_force(spark):
    rnd = random.Random(4)
    days = sorted(rnd.sample(range(0, 400), 150))
    rows = [(day(d), Decimal(rnd.randrange(-500, 9000)) / 100) for d in days]
    got = {r.PriceDate: (r.ma_30d, r.days_in_window) for r in
           moving_average(spark.createDataFrame(rows, "PriceDate date, OilPrice_USD decimal(10,2)")).collect()}
    for d, _ in rows:
        window = [p for e, p in rows if d - _dt.timedelta(days=29) <= e <= d]
        ma, n = got[d]
        assert n == len(window) and abs(ma - float(sum(window)) / len(window)) < 1e-9


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)] + [("N000", "N000")]
    parent = {n: n for a, b in edges for n in (a, b)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == want


def test_connected_components_on_a_long_chain(spark):
    rnd = random.Random(6)
    names = [f"C{i:04d}" for i in range(300)]
    rnd.shuffle(names)
    edges = [(a, b) for a, b in zip(names, names[1:])] + [("X1", "X2")]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert {got[n] for n in names} == {"C0000"} and got["X2"] == "X1" and len(got) == 302
