"""Surrogate keys for new rows.

A global ``row_number()`` would put every new row in one task. Instead the new rows
are checkpointed to reliable storage (so their partitioning is fixed), each
partition is counted, and a row's key is ``base + rows in earlier partitions +
its index within its partition + 1``. The per-partition counts are one small row
per partition, the only thing that reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_surrogate_keys(rows: DataFrame, sk: str, base: int | None = None,
                        first: bool = True, existing: DataFrame | None = None) -> DataFrame:
    """Number ``rows`` ``base + 1 .. base + n`` into column ``sk``.

    Without ``base`` it is the largest ``sk`` of ``existing`` (0 when empty),
    found in the same job that counts the partitions. The order among the new
    rows is not defined. The column is placed first unless ``first`` is False.
    """
    fixed = rows.checkpoint(eager=True)
    pid = F.spark_partition_id()
    stats = fixed.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n"))
    if base is None:
        top = existing.agg(F.lit(-1).alias("pid"), F.coalesce(F.max(sk), F.lit(0)).cast("long").alias("n"))
        stats = stats.unionByName(top)
    rows_by_part = stats.collect()
    if base is None:
        base = next(r["n"] for r in rows_by_part if r["pid"] == -1)
    counts = {r["pid"]: r["n"] for r in rows_by_part if r["pid"] != -1}
    before = [0]
    for part in range(max(counts, default=-1)):
        before.append(before[-1] + counts.get(part, 0))
    if not counts:
        return fixed.select(F.lit(None).cast("long").alias(sk), *fixed.columns) if first \
            else fixed.withColumn(sk, F.lit(None).cast("long"))
    offset = F.get(F.lit(before), pid).cast("long")
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    key = (F.lit(base).cast("long") + offset + index + F.lit(1)).alias(sk)
    if first:
        return fixed.select(key, *fixed.columns)
    return fixed.withColumn(sk, key)
