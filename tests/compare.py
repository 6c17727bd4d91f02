"""Comparing a Spark result with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["well_extracts", "price_responses", "operator_versions", "well_versions", "licence_statuses",
          "well_types", "oil_prices"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6e}"))
        elif isinstance(v, (_dt.date, _dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, label: str = "") -> None:
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (label, spark_cols, duck_cols)
    assert len(spark_rows) == len(duck_rows), (label, len(spark_rows), len(duck_rows))
    s = sorted((tuple(r) for r in spark_rows), key=_key)
    d = sorted((tuple(r) for r in duck_rows), key=_key)
    for i, (x, y) in enumerate(zip(s, d)):
        for c, (u, v) in enumerate(zip(x, y)):
            assert _same(u, v), (label, i, spark_cols[c], u, v, x, y)
