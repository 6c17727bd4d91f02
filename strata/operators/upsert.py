"""Upsert (merge by key) of a batch into a table that keeps every row it ever had.

The batch is validated before anything is written: a value that cannot be typed or
a key staged twice rejects the whole batch with :class:`BatchRejected`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parse import timestamp_literal
from strata.operators.keys import with_surrogate_keys


class BatchRejected(ValueError):
    """A staged batch that the target table cannot take."""

    def __init__(self, reasons: list[str]):
        super().__init__("; ".join(reasons))
        self.reasons = reasons


def batch_faults(staged: DataFrame, typed: dict[str, Column], key: str) -> list[str]:
    """Reasons the batch cannot be merged: untyped values and keys staged twice.

    ``typed`` maps each target column to its typed expression over ``staged``; a
    NULL result is a value that cannot be typed. ``key`` is one of those columns.
    One aggregation computes every count.
    """
    row = (staged.select(*[expr.alias(name) for name, expr in typed.items()])
           .agg(*[F.count_if(F.col(name).isNull()).alias(name) for name in typed],
                F.count(F.col(key)).alias("__keyed"),
                F.count_distinct(F.col(key)).alias("__keys"))
           .collect()[0])
    reasons = [f"{row[name]} staged {name} value(s) cannot be typed"
               for name in typed if row[name]]
    if row["__keyed"] != row["__keys"]:
        reasons.append(f"{row['__keyed'] - row['__keys']} staged row(s) repeat a {key}")
    return reasons


def upsert(target: DataFrame, staged: DataFrame, key: str, updates: dict[str, str],
           inserts: dict[str, str], sk: str, now: _dt.datetime,
           created: str = "Created_At", updated: str = "Updated_At") -> DataFrame:
    """Merge typed, validated ``staged`` rows into ``target`` by ``key``.

    A matched row takes the staged values of ``updates`` (target column -> staged
    column) and a new ``updated`` stamp, even when nothing changed; its key, other
    columns and ``created`` stay. Unmatched staged rows are inserted from
    ``inserts`` (target column -> staged column) with new surrogate keys above the
    existing ones. Nothing is deleted.
    """
    ts = timestamp_literal(now)
    src = staged.select(F.col(key).alias("__key"),
                        *[F.col(s).alias(f"__u_{t}") for t, s in updates.items()],
                        *[F.col(s).alias(f"__i_{t}") for t, s in inserts.items()])
    matched = target.join(src, F.col(key) == F.col("__key"), "left")
    hit = F.col("__key").isNotNull()
    assignments = {t: F.when(hit, F.col(f"__u_{t}")).otherwise(F.col(t)) for t in updates}
    assignments[updated] = F.when(hit, ts).otherwise(F.col(updated))
    kept = matched.withColumns(assignments).select(*target.columns)
    fresh = src.join(target.select(F.col(key).alias("__tkey")),
                     F.col("__key") == F.col("__tkey"), "left_anti")
    new_cols = [F.col(f"__i_{t}").alias(t) for t in inserts]
    present = set(inserts) | {sk, created, updated}
    new_cols += [F.lit(None).cast(target.schema[c].dataType).alias(c)
                 for c in target.columns if c not in present]
    new = fresh.select(*new_cols, ts.alias(created), ts.alias(updated))
    keyed = with_surrogate_keys(new, sk, existing=target)
    return kept.unionByName(keyed.select(*target.columns))
