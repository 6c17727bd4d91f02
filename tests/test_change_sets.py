"""Change capture over many days. All rows are made up for the tests."""

from __future__ import annotations

import datetime as _dt
import re

from strata.plans import extracts
from strata.plans import model as M
from tests.builders import VALID

START = _dt.date(2026, 1, 1)


def _store(spark, folder: str, days: list[list[dict]]) -> None:
    rows = [(*({**VALID, **row}[c] for c in M.BRONZE_WELL_COLUMNS), START + _dt.timedelta(i)) for i, day in enumerate(days) for row in day]
    spark.createDataFrame(rows, M.EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{folder}/well_extracts.parquet")


def _expected(days: list[list[dict]]) -> set:
    found = set()
    for i in range(1, len(days)):
        old, new = ({r["UWI_DISPLAY_FORMAT"]: r for r in rows} for rows in days[i - 1:i + 1])
        for well in old.keys() | new.keys():
            a, b = old.get(well), new.get(well)
            if a != b:
                kind = ("new" if not a else "missing" if not b
                        else "tracked" if a["OPERATOR_CODE"] != b["OPERATOR_CODE"] else "untracked")
                found.add((START + _dt.timedelta(i), well, kind))
    return found


def test_changes_on_every_day_of_a_long_history(spark, scratch):
    for count in (extracts.BLOCK + 1, extracts.BLOCK + 2, 2 * extracts.BLOCK + 5):
        days = [[{"UWI_DISPLAY_FORMAT": w, "OPERATOR_CODE": f"P{i // step}", "WELL_NAME": f"N{i // 3}"}
                 for w, step in (("a", 1), ("b", 7), ("c", 1000)) if w != "b" or i % 5] + [{"UWI_DISPLAY_FORMAT": "still", "OPERATOR_CODE": "P"}]
                for i in range(count)]
        _store(spark, f"{scratch}/{count}", days)
        rows = [tuple(r) for r in extracts.extract_change_capture(spark, f"{scratch}/{count}").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == _expected([[{"WELL_NAME": "", **r} for r in day] for day in days])


def test_values_that_move_between_columns_are_a_change(spark, scratch):
    one = {"WELL_NAME": "1:a", "FIELD_CODE": None, "POOL_CODE": ""}
    _store(spark, scratch, [[one], [one | {"WELL_NAME": None, "FIELD_CODE": "1:a"}], [one | {"FIELD_CODE": "", "POOL_CODE": None}]])
    assert [r.change_type for r in extracts.extract_change_capture(spark, scratch).collect()] == ["untracked"] * 2


def test_rows_are_shuffled_as_digests(spark, scratch):
    _store(spark, scratch, [[{}], [{"WELL_NAME": "x"}]])
    plan = extracts.extract_change_capture(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange.*digest", plan)
