"""Round trips of the storage helpers."""

from __future__ import annotations

import datetime as _dt
import os

import pytest

from strata.plans import warehouse
from strata.sources import files
from strata.sources.catalog import ctas_replace, day_suffix, staging_reload
from strata.sources.files import dated_path, dated_scan, land_dated, recursive_scan, write_and_read_back
from strata.sources.jdbc import table_extract

DAY = _dt.date(2026, 11, 2)


def rows(spark, n, tag="a"):
    return spark.createDataFrame([(i, f"{tag}{i:03d}") for i in range(n)], "id long, code string")


def test_land_replaces_the_day_and_reads_with_the_given_schema(spark, scratch):
    land_dated(rows(spark, 5), scratch, "t", DAY)
    land_dated(rows(spark, 3, "b"), scratch, "t", DAY)
    back = dated_scan(spark, scratch, "t", DAY, rows(spark, 0).schema)
    assert sorted(r.code for r in back.collect()) == ["b000", "b001", "b002"]
    assert dated_path(scratch, "t", DAY).endswith("t/run_date=2026-11-02")


def test_empty_day_reads_as_an_empty_table(spark, scratch):
    land_dated(rows(spark, 0), scratch, "t", DAY)
    assert dated_scan(spark, scratch, "t", DAY, rows(spark, 0).schema).count() == 0


def test_recursive_scan_reads_every_depth_and_filters_names(spark, scratch):
    write_and_read_back(rows(spark, 2), f"{scratch}/day/part1")
    write_and_read_back(rows(spark, 3), f"{scratch}/day/x/y/part2")
    with open(f"{scratch}/day/notes.txt", "w") as fh:
        fh.write("made up for the test\n")
    assert recursive_scan(spark, f"{scratch}/day", rows(spark, 0).schema).count() == 5


def test_ctas_replace_registers_and_replaces(spark, scratch):
    name = f"t_{day_suffix(DAY)}"
    assert ctas_replace(rows(spark, 4), name, f"{scratch}/ctas").count() == 4
    assert ctas_replace(rows(spark, 0), name, f"{scratch}/ctas").count() == 0
    assert spark.table(name).count() == 0
    assert os.path.isdir(f"{scratch}/ctas")


def test_staging_reload_keeps_only_the_latest_batch(spark, scratch):
    staging_reload(rows(spark, 6), f"{scratch}/staging")
    assert staging_reload(rows(spark, 2, "z"), f"{scratch}/staging", rows(spark, 0).schema).count() == 2


def test_table_extract_needs_exactly_one_of_table_and_query(spark):
    with pytest.raises(ValueError):
        table_extract(spark, "jdbc:unused", table="a.b", query="select 1")
    with pytest.raises(ValueError):
        table_extract(spark, "jdbc:unused")


def test_a_folder_written_by_one_task_is_split_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 4)
    files.replace_folder(spark.range(10).coalesce(1), f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    assert len(rows.inputFiles()) == 3 and rows.count() == 10


def test_the_next_day_is_landed_once_and_before_its_refresh(spark, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(warehouse, "_land", lambda spark, data_dir, root, day, series: seen.append(("land", day)))
    monkeypatch.setattr(warehouse, "_refresh", lambda spark, data_dir, root, day, series, mode: seen.append(("refresh", day)))
    monkeypatch.setattr(warehouse, "publish_gold", lambda *_: None)
    days = [_dt.date(2026, 1, d) for d in (1, 2, 3)]
    warehouse.load_days(spark, scratch, scratch, days)
    assert [d for what, d in seen if what == "refresh"] == days and sorted(d for what, d in seen if what == "land") == days
    assert all(seen.index(("land", d)) < seen.index(("refresh", d)) for d in days)
