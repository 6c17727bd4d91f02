"""Column helpers and the blank-safe join."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.columns import column_defaults, typed_mapping, update_where
from strata.operators.joins import blank_safe_join


def test_typed_mapping_casts_and_fills_gaps(spark):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    out = typed_mapping(df, {"n": "a", "t": "b"}, spark.createDataFrame([], "n int, t string, gap date").schema)
    assert out.dtypes == [("n", "int"), ("t", "string"), ("gap", "date")]
    assert tuple(out.collect()[0]) == (1, "x", None)


def test_update_where_touches_matching_rows_only(spark):
    df = spark.createDataFrame([("A", "L1"), ("A", "L2"), ("B", "L1")], "op string, lic string")
    out = update_where(df, (F.col("op") == "A") & (F.col("lic") == "L1"), {"lic": F.lit("NEWCO")})
    assert sorted(tuple(r) for r in out.collect()) == [("A", "L2"), ("A", "NEWCO"), ("B", "L1")]


def test_column_defaults_keep_explicit_nulls(spark):
    df = spark.createDataFrame([(None,)], "a string")
    out = column_defaults(df, {"a": F.lit("default"), "b": F.lit(1)})
    assert tuple(out.collect()[0]) == (None, 1)


def test_blank_safe_join_matches_null_with_empty_only(spark):
    left = spark.createDataFrame([("x", None), ("y", "")], "k string, v string")
    right = spark.createDataFrame([("x ", ""), ("y", None), ("y", "a")], "k string, v string")
    out = blank_safe_join(left, right, ["k", "v"], "inner").collect()
    assert sorted((r["k"], r["v"], r["__r_k"], r["__r_v"]) for r in out) == [("x", None, "x ", ""), ("y", "", "y", None)]
    safe = left.join(right, left["v"].eqNullSafe(right["v"]) & (left["k"] == right["k"])).count()
    assert safe == 0
