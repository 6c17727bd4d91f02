"""Landing, JSON pages, replays, re-runs, streams and plan shape."""

from __future__ import annotations

import datetime as _dt
import json
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import model as M
from strata.plans import gold, prices, replay, warehouse, wells
from strata.plans.extracts import reject_counts
from strata.streaming.wells import count_rejects, current_counts, read_sink, route_stream
from strata.streaming.sources import land_by_day, stream_days
from tests.builders import bronze_rows

SKIP_COLS = {"Well_SK", "Operator_SK", "OilPrice_SK"}


def page(records, total=None):
    return json.dumps({"response": {"total": str(total or len(records)), "data": records}, "apiVersion": "2"})


def record(period, value):
    return {"period": period, "series": "S", "series-description": "crude", "value": value, "units": "$/BBL",
            "product-name": "p"}


def responses(spark, rows):
    schema = ("response_id bigint, run_date date, series_id string, page int, fetched_at timestamp_ntz, "
              "status_code int, body string")
    return spark.createDataFrame(rows, schema)


def test_flatten_keeps_numbers_as_text_and_skips_bad_pages(spark):
    d = _dt.date(2026, 11, 2)
    t = _dt.datetime(2026, 11, 2, 7)
    good = page([record("2026-10-30", 87.03), record("2026-10-29", "86.05"), record("bad", None)])
    rows = [(1, d, "S", 0, t, 200, good), (2, d, "S", 1, t, 200, good[:40]),
            (3, d, "S", 2, t, 429, '{"error": "too many requests"}')]
    flat = prices.flatten_responses(responses(spark, rows)).orderBy("position").collect()
    assert [(r.period, r.value, r.position) for r in flat] == [("2026-10-30", "87.03", 0),
                                                                ("2026-10-29", "86.05", 1), ("bad", None, 2)]
    points = prices.parsed_points(prices.flatten_responses(responses(spark, rows))).collect()
    assert sorted(str(p.price_date) for p in points) == ["2026-10-29", "2026-10-30"]


def test_staging_takes_every_record_of_the_run(spark):
    d = _dt.date(2026, 11, 2)
    t = _dt.datetime(2026, 11, 2, 7)
    periods = [(_dt.date(2026, 10, 30) - _dt.timedelta(days=i)).isoformat() for i in range(5200)]
    recs = [record(p, 12345678.5) for p in periods]
    flat = prices.flatten_responses(responses(spark, [(1, d, "S", 0, t, 200, page(recs))]))
    staged = prices.latest_observations_of(flat, d, "S", M.clock(d)).collect()
    assert sorted(r.period for r in staged) == sorted(periods)
    assert {r.value for r in staged} == {"12345678.5"}


def test_landing_a_day_twice_keeps_one_copy(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    first = wells.well_extract_land(spark, data_dir, root=scratch).count()
    again = wells.well_extract_land(spark, data_dir, root=scratch)
    assert again.count() == first
    assert again.columns == M.BRONZE_WELL_COLUMNS + ["run_date"]
    assert dict(again.dtypes)["KEY_LIST_OF_WELLS"] == "string"


def test_rerun_with_empty_quarantine_leaves_no_stale_rejects(spark, scratch):
    day = _dt.date(2026, 11, 2)
    bad = bronze_rows(spark, [{}, {"UWI_DISPLAY_FORMAT": None}])
    wells.clean_day(spark, bad, day, scratch)
    _, quarantine = wells.clean_day(spark, bronze_rows(spark, [{}]), day, scratch)
    assert spark.read.schema(M.QUARANTINE_SCHEMA).parquet(quarantine).count() == 0


def test_backfill_writes_one_folder_per_day(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = wells.silver_backfill(spark, data_dir, root=scratch)
    days = M.run_dates(M.extracts(spark, data_dir))
    assert sorted(p for p in os.listdir(f"{scratch}/silver_well") if p.startswith("run_date=")) == \
        [f"run_date={d.isoformat()}" for d in days]
    assert out.count() == wells.all_silver(spark, data_dir).count()


def canon(rows):
    """Rows in a fixed order, NULLs sorting first."""
    return sorted((tuple(r) for r in rows), key=lambda t: [(v is not None, str(v)) for v in t])


def rows_without_keys(df):
    cols = [c for c in df.columns if c not in SKIP_COLS]
    return canon(df.select(*cols).collect())


@pytest.mark.parametrize("fold, step", [
    (replay.replay, lambda ext: lambda state, d: gold.merge_wells(state, replay.silver_of(ext, d), d, M.clock(d))),
    (replay.replay_slices, lambda ext: lambda d: gold.well_step(replay.silver_of(ext, d), d, M.clock(d)))])
def test_replay_resumes_after_a_stop(spark, data_root, scratch, fold, step):
    data_dir = f"{data_root}/sf0.001"
    ext = M.extracts(spark, data_dir)
    days = M.run_dates(ext)
    initial = M.gold_inputs(spark, data_dir)["wells"]
    fold(spark, f"{scratch}/stopped", "wells", initial, days[:2], step(ext))
    resumed = fold(spark, f"{scratch}/stopped", "wells", initial, days, step(ext))
    clean = fold(spark, f"{scratch}/clean", "wells", initial, days, step(ext))
    assert rows_without_keys(resumed) == rows_without_keys(clean)
    keys = [r.Well_SK for r in resumed.collect()]
    assert len(keys) == len(set(keys))
    log = replay.replay_log(spark, f"{scratch}/stopped", "wells").collect()
    assert sorted(r.run_date for r in log) == days


def test_pair_mode_replay_of_the_same_day_changes_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ext = M.extracts(spark, data_dir)
    d = M.run_dates(ext)[0]
    staged = replay.silver_of(ext, d)
    once = gold.merge_operators(M.gold_inputs(spark, data_dir)["operators"], staged, d, M.clock(d), "pair")
    twice = gold.merge_operators(once, staged, d, M.clock(d), "pair")
    assert canon(once.collect()) == canon(twice.collect())


def test_price_replay_logs_rejected_days(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    fact = replay.price_upsert_replay(spark, data_dir, root=scratch)
    log = {r.run_date: r for r in replay.replay_log(spark, scratch, "prices").collect()}
    assert len(log) == len(M.run_dates(M.responses(spark, data_dir)))
    assert all(r.reason for r in log.values() if r.status == "failed")
    dates = [r.PriceDate for r in fact.collect()]
    assert len(dates) == len(set(dates))


def test_daily_rerun_ends_as_one_clean_run(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    days = M.run_dates(M.extracts(spark, data_dir))[:2]
    clean_root, rerun_root = f"{scratch}/clean", f"{scratch}/rerun"
    for d in days:
        warehouse.load_day(spark, data_dir, clean_root, d)
    warehouse.load_day(spark, data_dir, rerun_root, days[0])
    warehouse.load_day(spark, data_dir, rerun_root, days[1])
    warehouse.rerun(spark, data_dir, rerun_root, days[0])
    for table in ["operators", "wells", "statuses", "types", "prices"]:
        a = spark.read.parquet(f"{clean_root}/gold/{table}/run_date={days[1]}")
        b = spark.read.parquet(f"{rerun_root}/gold/{table}/run_date={days[1]}")
        assert rows_without_keys(a) == rows_without_keys(b), table


def test_silver_stream_is_exactly_once_across_a_restart(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    ext = M.extracts(spark, data_dir).select(*M.BRONZE_WELL_COLUMNS, "run_date")
    days = M.run_dates(ext)
    land_by_day(ext.filter(F.col("run_date") <= F.lit(days[2])), scratch, "bronze_well")
    route_stream(stream_days(spark, scratch, "bronze_well", M.BRONZE_WELL_SCHEMA, 1), scratch)
    route_stream(stream_days(spark, scratch, "bronze_well", M.BRONZE_WELL_SCHEMA, 1), scratch)
    land_by_day(ext.filter(F.col("run_date") > F.lit(days[2])), scratch, "bronze_well")
    route_stream(stream_days(spark, scratch, "bronze_well", M.BRONZE_WELL_SCHEMA, 1), scratch)
    silver = read_sink(spark, scratch, "silver").select(*M.SILVER_SCHEMA.names)
    assert canon(silver.collect()) == canon(wells.all_silver(spark, data_dir).drop("run_date").collect())
    assert read_sink(spark, scratch, "quarantine").count() == wells.all_quarantine(spark, data_dir).count()


def test_reject_counts_stream_equals_batch_counts(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    ext = M.extracts(spark, data_dir).select(*M.BRONZE_WELL_COLUMNS, "run_date")
    land_by_day(ext, scratch, "bronze_well")
    count_rejects(stream_days(spark, scratch, "bronze_well", M.BRONZE_WELL_SCHEMA, files_per_trigger=2), scratch)
    assert canon(current_counts(spark, scratch).collect()) == canon(reject_counts(M.extracts(spark, data_dir)).collect())


def test_price_stream_equals_replay(spark, data_root, scratch):
    from strata.streaming import price_stream_upsert
    data_dir = f"{data_root}/sf0.001"
    streamed = price_stream_upsert(spark, data_dir, root=f"{scratch}/stream")
    replayed = replay.price_upsert_replay(spark, data_dir, root=f"{scratch}/replay")
    assert rows_without_keys(streamed) == rows_without_keys(replayed)


PLAN_CHECKED = ["silver_clean", "well_quarantine", "market_trend", "market_trend_asof", "extract_change_capture",
                "operator_well_churn", "licence_price_asof", "top_operators", "fluid_share", "status_transitions",
                "scd_integrity_check", "quality_summary", "price_moving_average", "activity_vs_price",
                "row_count_audit", "constraint_check", "well_scd2", "operator_scd2"]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_have_no_python_udf_or_cartesian_product(spark, data_root, name):
    from tests.test_oracles import job
    plan = job(name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_day_filter_reaches_the_parquet_scan(spark, data_root):
    plan = wells.silver_clean(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in plan


def test_price_stream_restart_applies_each_day_once(spark, data_root, scratch):
    from strata.streaming.prices import PAGE_SCHEMA, PriceApplier
    data_dir = f"{data_root}/sf0.001"
    resp = M.responses(spark, data_dir)
    days = M.run_dates(resp)
    root = f"{scratch}/stream"

    def run():
        applier = PriceApplier(spark, root, M.gold_inputs(spark, data_dir)["prices"], M.CRUDE_SERIES)
        src = stream_days(spark, root, "bronze_price_pages", PAGE_SCHEMA, 1)
        (src.writeStream.foreachBatch(applier).option("checkpointLocation", f"{root}/_checkpoints/prices")
         .trigger(availableNow=True).start().awaitTermination())
        return applier
    land_by_day(resp.filter(F.col("run_date") <= F.lit(days[2])), root, "bronze_price_pages",
                order_by=["fetched_at"])
    run()
    land_by_day(resp.filter(F.col("run_date") > F.lit(days[2])).repartition(3), root, "bronze_price_pages",
                order_by=["fetched_at"])
    applier = run()
    applier.apply_complete(final=True)
    log = replay.replay_log(spark, root, "prices").collect()
    assert sorted(r.run_date for r in log) == days
    replayed = replay.price_upsert_replay(spark, data_dir, root=f"{scratch}/replay")
    assert rows_without_keys(applier.state()) == rows_without_keys(replayed)


def test_numbers_in_responses_keep_their_digits(spark):
    d, t = _dt.date(2026, 11, 2), _dt.datetime(2026, 11, 2, 7)
    body = page([record("2026-10-30", 12345678.5), record("2026-10-29", 0.0005), record("2026-10-28", "0.0005")])
    points = prices.parsed_points(prices.flatten_responses(responses(spark, [(1, d, "S", 0, t, 200, body)])))
    assert sorted(str(p.price.normalize()) for p in points.collect()) == ["0.0005", "0.0005", "12345678.5"]


def test_stopped_rerun_is_resumed_from_the_stale_day(spark, data_root, scratch, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    days = M.run_dates(M.extracts(spark, data_dir))[:3]
    clean, stopped = f"{scratch}/clean", f"{scratch}/stopped"
    for d in days:
        warehouse.load_day(spark, data_dir, clean, d)
    warehouse.load_day(spark, data_dir, stopped, days[0])
    warehouse.load_day(spark, data_dir, stopped, days[1])
    warehouse.load_day(spark, data_dir, stopped, days[0])  # the re-run ends here, before the second day
    warehouse.load_day(spark, data_dir, stopped, days[2])
    for d in days[1:]:
        a, b = (spark.read.parquet(f"{root}/gold/wells/run_date={d}").drop("Well_SK") for root in (clean, stopped))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_catalog_shows_the_loaded_day(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    warehouse.create_model(spark, data_dir, root=scratch, prefix="t9_")
    day = M.run_dates(M.extracts(spark, data_dir))[0]
    counts = {r.table_name: r.row_count for r in warehouse.load_day(spark, data_dir, scratch, day, prefix="t9_").collect()}
    shown = [spark.table(f"t9_gold.{t}").count() for t in ("Dim_Operator", "Dim_Well", "Dim_LicenceStatus", "Dim_WellType", "Fact_OilPrice", "Fact_WellSnapshot")]
    assert sorted(shown) == sorted(counts.values()) and min(shown) > 0
    view = spark.table("t9_gold.vw_WellMarketTrend").collect()
    assert view and {r.SnapshotDate for r in view} == {day}


def test_prices_are_rounded_once(spark, scratch):
    """1.00499999999999 is nearer to 1.00; rounding it to ten places first would make it 1.01."""
    d, t = _dt.date(2026, 11, 2), _dt.datetime(2026, 11, 2, 7)
    bodies = [page([record("2026-10-30", "1.00499999999999")]), page([record("2026-10-30", "1.00")]), page([record("2026-10-30", 1.005)])]
    rows = responses(spark, [(k, d, "S" if k < 2 else "T", 0, t + _dt.timedelta(hours=-k), 200, body) for k, body in enumerate(bodies)])
    rows.write.parquet(f"{scratch}/price_responses.parquet")
    assert {r.series_id: str(r.value) for r in prices.latest_price_per_series(spark, scratch).collect()} == {"S": "1.00", "T": "1.01"}
    assert prices.price_revisions(spark, scratch).count() == 0
