"""Model creation, the market-trend view and the dated gold archives."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from strata.plans import model as M
from strata.plans import warehouse
from strata.plans.gold import snapshot_of
from strata.plans.reports import trend
from strata.sources.files import replace_folder


def test_create_model_makes_empty_tables_and_a_working_view(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = {r.name: r for r in warehouse.create_model(spark, data_dir, root=scratch, prefix="t1_").collect()}
    assert len(out) == 9 and all(r.rows == 0 for r in out.values())
    assert out["t1_gold.Dim_Operator"].input_schema_matches and out["t1_gold.Fact_OilPrice"].input_schema_matches
    day = M.pick_day(M.extracts(spark, data_dir), None, latest=True)
    snap = snapshot_of(spark, data_dir).withColumn("Snapshot_SK", F.monotonically_increasing_id())
    tables = {"gold/snapshot/current": snap.select(*M.FACT_SNAPSHOT_SCHEMA.names),
              "gold/prices/current": M.table(spark, data_dir, "oil_prices"),
              "gold/operators/current": M.table(spark, data_dir, "operator_versions")}
    for folder, df in tables.items():
        replace_folder(df, f"{scratch}/{folder}")
    for name in ("Fact_WellSnapshot", "Fact_OilPrice", "Dim_Operator"):
        spark.sql(f"REFRESH TABLE t1_gold.{name}")
    view = spark.table("t1_gold.vw_WellMarketTrend")
    want = trend(snapshot_of(spark, data_dir), M.table(spark, data_dir, "oil_prices"),
                 M.table(spark, data_dir, "operator_versions"), day=day)
    assert view.count() == want.count()
    assert view.agg(F.sum("TotalWells")).collect()[0][0] == want.agg(F.sum("TotalWells")).collect()[0][0]


def test_gold_archive_exports_six_dated_tables(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = {r.archive: r for r in warehouse.gold_archive(spark, data_dir, root=scratch).collect()}
    day = M.pick_day(M.extracts(spark, data_dir), None, latest=True)
    assert set(out) == {"dim_operator", "dim_well", "fact_well_snapshot", "dim_licence_status", "dim_well_type",
                        "vw_well_market_trend"}
    assert {r.run_date for r in out.values()} == {day}
    ops = M.table(spark, data_dir, "operator_versions")
    assert out["dim_operator"].row_count == ops.filter("Is_Current").count()
    assert out["dim_licence_status"].row_count == M.table(spark, data_dir, "licence_statuses").count()
    archived = spark.read.parquet(f"{scratch}/archive/dim_well/run_date={day.isoformat()}")
    assert archived.filter(~F.col("Is_Current")).count() == 0
    assert isinstance(day, _dt.date)
