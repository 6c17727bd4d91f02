"""Dimensions stored in slices hold the same rows as whole ones, and loads write no old version again."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.constraints import ConstraintViolation
from strata.plans import gold, replay, warehouse
from strata.plans import model as M
from tests.builders import operator_dim, staged_pairs

D0, D1, D2, OPEN = _dt.date(2026, 11, 1), _dt.date(2026, 11, 2), _dt.date(2026, 11, 3), _dt.date(9999, 12, 31)


def bag(df) -> Counter:
    return Counter(map(tuple, df.drop("Operator_SK", "Well_SK").collect()))


def files(path: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


@pytest.fixture(scope="module")
def fed(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fed"))
    return root, replay.gold_change_feed(spark, f"{data_root}/sf0.001", root=root).cache()


def test_slices_equal_whole_dimensions_on_every_day(spark, data_root, fed):
    root, feed = fed
    data_dir = f"{data_root}/sf0.001"
    ext, state = M.extracts(spark, data_dir), M.gold_inputs(spark, data_dir)
    operators, wells = state["operators"], state["wells"]
    current = {"operator": bag(replay_view(operators)), "well": bag(replay_view(wells))}
    for day in M.run_dates(ext):
        staged = replay.silver_of(ext, day)
        operators = gold.merge_operators(operators, staged, day, M.clock(day)).checkpoint()
        wells = gold.merge_wells(wells, staged, day, M.clock(day)).checkpoint()
        for table, whole, name in (("operators", operators, "operator"), ("wells", wells, "well")):
            stored = gold.sliced(root, table).state(spark, day)
            assert bag(stored) == bag(whole) and stored.select(gold.sliced(root, table).sk).distinct().count() == whole.count()
            change = {c: Counter(tuple(r) for r in feed.filter((F.col("run_date") == F.lit(day)) & (F.col("dimension") == name) & (F.col("change") == c))
                                 .select(*replay_view(whole).columns).collect()) for c in ("opened", "closed")}
            assert not change["closed"] - current[name]
            current[name] = current[name] + change["opened"] - change["closed"]
            assert current[name] == bag(replay_view(whole))


def replay_view(dim):
    """Current versions with the columns of the change feed, text without trailing spaces."""
    columns = [c for c in dim.columns if f" {c} " in f" {replay.CHANGE_SCHEMA} "]
    return dim.filter("Is_Current").select(*[F.rtrim(c).alias(c) if dict(dim.dtypes)[c] == "string" else c for c in columns])


def test_a_resumed_feed_repeats_and_rewrites_nothing(spark, data_root, fed):
    root, feed = fed
    before = files(root)
    again = replay.gold_change_feed(spark, f"{data_root}/sf0.001", root=root)
    assert bag(again) == bag(feed) and files(root) == before


def test_a_load_leaves_old_slices_alone(spark, scratch):
    store, dim = gold.sliced(scratch, "operators"), operator_dim(spark, [
        (3, "P1", "A", D0, OPEN, True), (7, "P1", "B", _dt.date(2026, 1, 1), D0, False), (5, "P2", "A", D0, OPEN, True)])
    store.merge(spark, D1, None, dim, gold.operator_step(staged_pairs(spark, [("P1", "C")]), D1, M.clock(D1)))
    before = files(scratch)
    store.merge(spark, D2, D1, None, gold.operator_step(staged_pairs(spark, [("P1", "D")]), D2, M.clock(D2)))
    assert before.items() <= files(scratch).items()
    rows = {(r.Operator_SK, r.LicenseeCode, r.Effective_To, r.Is_Current) for r in store.state(spark, D2).collect()}
    assert rows == {(3, "A", D1, False), (7, "B", D0, False), (5, "A", OPEN, True), (8, "C", D2, False), (9, "D", OPEN, True)}
    on = lambda day: {r.Operator_SK for r in store.valid_on(spark, D2, day).collect()}
    assert (on(_dt.date(2026, 2, 1)), on(D0), on(D1), on(D2)) == ({7}, {3, 5}, {5, 8}, {5, 9})
    read = [f.rpartition("/closed/")[2] for f in store.valid_on(spark, D2, D1).inputFiles() if "/closed/" in f]
    plan = store.valid_on(spark, D2, D1)._jdf.queryExecution().executedPlan().toString()
    assert read and "PartitionFilters: [isnotnull(run_date" in plan


def test_a_new_row_that_breaks_a_rule_is_refused(spark, scratch):
    store, dim = gold.sliced(scratch, "operators"), operator_dim(spark, [(3, "P1", "A", D0, OPEN, True)])
    bad = lambda current: (current, current.drop("Operator_SK").withColumn("OperatorCode", F.lit(None).cast("string")))
    with pytest.raises(ConstraintViolation, match="OperatorCode"):
        store.merge(spark, D1, None, dim, bad)
    with pytest.raises(ConstraintViolation, match="given out before"):
        store._check_new(dim, 3)
    with pytest.raises(ConstraintViolation, match="unique"):
        store.begin(dim.unionByName(dim))


def test_versions_of_a_past_date_from_a_loaded_warehouse(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    days = M.run_dates(M.extracts(spark, data_dir))[:2]
    for day in days:
        warehouse.load_day(spark, data_dir, scratch, day)
    state = gold.sliced(f"{scratch}/gold", "wells").state(spark, days[1])
    wanted = state.filter((F.col("Effective_From") <= F.lit(days[0])) & (F.col("Effective_To") > F.lit(days[0])))
    assert bag(warehouse.versions_on(spark, scratch, "wells", days[0])) == bag(wanted)
