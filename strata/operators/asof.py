"""As-of lookup: the value of a dated series in force on each row's date.

Only the series is worked on: each of its points is repeated for every day until the
next one. That calendar has one row per day of the series' span, whatever the size of
the other side, so Spark's own size check broadcasts it and the other side is neither
shuffled nor read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(left: DataFrame, left_date: str, series: DataFrame, series_date: str,
                values: list[str], matched_date: str | None = None) -> DataFrame:
    """Add the ``values`` of the latest ``series`` row dated on or before ``left_date``.

    ``series`` has at most one row per date. ``matched_date`` names an output
    column holding the series date used. Rows with no such series row, or a NULL
    date, get NULLs.
    """
    points = series.filter(F.col(series_date).isNotNull()).select(
        F.col(series_date).alias("__from"),
        F.struct(F.col(series_date).alias("__sd"), *[F.col(v) for v in values]).alias("__best"))
    last_day = F.lit(points.agg(F.max("__from")).first()[0]).cast("date")
    # One row per calendar day at most, so a single ordered window holds the series.
    following = F.lead("__from").over(Window.orderBy("__from"))
    calendar = (points.withColumn("__to", F.coalesce(F.date_sub(following, 1), F.col("__from")))
                .filter(F.col("__to") >= F.col("__from"))
                .select("__best", F.explode(F.sequence("__from", "__to")).alias("__day")))
    # Dates after the series' end take its last point.
    day = F.when(F.col(left_date) > last_day, last_day).otherwise(F.col(left_date))
    cols = [F.col("__best").getField(v).alias(v) for v in values]
    if matched_date:
        cols.append(F.col("__best").getField("__sd").alias(matched_date))
    return left.join(calendar, day == F.col("__day"), "left").select(*[left[c] for c in left.columns], *cols)
