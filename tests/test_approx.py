"""The approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.text import clean_key, null_or_blank
from strata.plans import extracts, model as M, wells


def test_distinct_well_estimate_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    est = {r.OPERATOR_CODE: r.wells_estimate
           for r in extracts.approx_distinct_wells_by_operator(spark, data_dir).collect()}
    ext = M.extracts(spark, data_dir).filter(~null_or_blank("UWI_DISPLAY_FORMAT"))
    exact = {r.OPERATOR_CODE: r.n for r in ext.groupBy("OPERATOR_CODE")
             .agg(F.count_distinct(clean_key("UWI_DISPLAY_FORMAT")).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(est[code] - n) <= 0.05 * n, (code, est[code], n)


def test_depth_quantiles_within_one_percent_of_rank(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r.FieldCode: r for r in extracts.approx_depth_quantiles(spark, data_dir).collect()}
    silver = wells.all_silver(spark, data_dir).filter(F.col("WellTotalDepth").isNotNull())
    ranked = silver.select("FieldCode", F.col("WellTotalDepth").cast("double").alias("d"))
    groups = {}
    for r in ranked.collect():
        groups.setdefault(r.FieldCode, []).append(r.d)
    assert got.keys() == groups.keys()
    for field, depths in groups.items():
        depths.sort()
        n = len(depths)
        assert got[field].n == n
        for q, value in ((0.5, got[field].p50), (0.9, got[field].p90)):
            lo = sum(1 for d in depths if d < value)
            hi = sum(1 for d in depths if d <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (field, q, value, lo, hi, target)
