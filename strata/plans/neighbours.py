"""The nearest producing well to every well of the registry.

A well id names its place in the land survey: legal subdivisions of a quarter mile, 4 by 4 in a
section, 6 by 6 sections in a township, townships counted north and ranges west of a meridian.
Centres of subdivisions therefore lie on a square lattice, and distances are exact.

The search cuts squares of the lattice into smaller ones step by step. For each square with wells it keeps only
those squares of producers that can still hold a nearest one, so wells are never paired with all
producers of their meridian.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import clean_key
from strata.plans.wells import dedupe_wells, silver_for_day
from strata.session import checkpoint_root

#: Subdivision, section, township, range and meridian within a well id.
PLACE = r"(?s)^.../(0[1-9]|1[0-6])-(0[1-9]|[12][0-9]|3[0-6])-([0-9]{3})-([0-9]{2})W([0-9])/[0-9]\z"
PRODUCING = ["FLOW", "PUMP"]
#: Sides of the squares in lattice steps; the largest cut a meridian into 6 at most.
SIDES = (4096, 256, 64, 16, 4, 1)
PER_MILE = 4
POINT = ["meridian", "x", "y"]


def _winding(number: Column, width: int) -> tuple[Column, Column]:
    """Steps west and north of the south-east corner, for squares numbered west, then back east, and so on."""
    north, along = F.floor((number - 1) / width), (number - 1) % width
    return F.when(north % 2 == 0, along).otherwise(width - 1 - along), north


def placed_wells(wells: DataFrame) -> DataFrame:
    """``wells`` whose id names a place, with that id as ``well`` and ``meridian``, ``x`` (west) and ``y`` (north)."""
    well = clean_key("WellID")
    part = [F.regexp_extract(well, PLACE, k).cast("int") for k in range(1, 6)]
    (lot_x, lot_y), (section_x, section_y) = _winding(part[0], 4), _winding(part[1], 6)
    return wells.filter(well.rlike(PLACE)).select(
        "*", well.alias("well"), part[4].alias("meridian"),
        (part[3] * 24 + section_x * 4 + lot_x).cast("int").alias("x"), (part[2] * 24 + section_y * 4 + lot_y).cast("int").alias("y"))


def _squares(points: DataFrame, side: int, of: str) -> DataFrame:
    return points.groupBy("meridian", F.floor(F.col("x") / side).alias(f"{of}x"), F.floor(F.col("y") / side).alias(f"{of}y")).agg(
        F.count(F.lit(1)).alias(f"{of}n"))


def _above(squares: DataFrame, of: str, factor: int) -> DataFrame:
    """The squares with the larger squares around them as ``up_<of>x`` and ``up_<of>y``."""
    return squares.withColumns({f"up_{of}{axis}": F.floor(F.col(f"{of}{axis}") / factor) for axis in "xy"})


def _squared(step: Column, side: int, farthest: bool) -> Column:
    """Squared distance along one axis between points of two squares that lie ``step`` squares apart."""
    edge = F.abs(step) * side + (side - 1) * (1 if farthest else -1)
    return F.pow(F.greatest(edge, F.lit(0)), 2)


def _promising(pairs: DataFrame, side: int) -> DataFrame:
    """Pairs of squares that can hold a point and its nearest other producer.

    Of a square ``q``, each point surely has a producer within the smallest of its pairs' greatest
    distances. A square counts for itself only if it holds two producing points.
    """
    across, up = F.col("qx") - F.col("px"), F.col("qy") - F.col("py")
    itself = (across == 0) & (up == 0)
    if side == 1:
        pairs = pairs.filter(~itself)
    surely = F.when(~itself | (F.col("pn") > 1), _squared(across, side, True) + _squared(up, side, True))
    reach = F.min(surely).over(Window.partitionBy("meridian", "qx", "qy"))
    return (pairs.withColumns({"near": _squared(across, side, False) + _squared(up, side, False), "reach": reach})
            .filter(F.col("reach").isNull() | (F.col("near") <= F.col("reach"))).select("meridian", "qx", "qy", "px", "py", "near"))


def nearest_points(points: DataFrame, producing: DataFrame) -> DataFrame:
    """For each of the distinct ``points``, its nearest other ``producing`` points, all of them if equally near.

    Both have ``meridian``, ``x`` and ``y``. Returns these for the point, ``px`` and ``py`` for the
    producing one and ``near``, the squared distance in lattice steps.
    """
    pairs = _promising(_squares(points, SIDES[0], "q").join(_squares(producing, SIDES[0], "p"), "meridian"), SIDES[0])
    for larger, side in zip(SIDES, SIDES[1:]):
        up = pairs.select("meridian", *[F.col(c).alias(f"up_{c}") for c in ("qx", "qy", "px", "py")])
        inner_q, inner_p = (_above(_squares(of, side, name), name, larger // side) for of, name in ((points, "q"), (producing, "p")))
        pairs = _promising(up.join(inner_q, ["meridian", "up_qx", "up_qy"]).join(inner_p, ["meridian", "up_px", "up_py"]), side)
    return pairs.withColumnsRenamed({"qx": "x", "qy": "y"})


def nearest_wells(wells: DataFrame) -> DataFrame:
    """The nearest other producing well on the same meridian for each placed well; ties take the smallest id.

    ``wells`` has one row per WellID. Returns ``WellID``, ``nearest_well``, ``miles``, ``nearest_operator``
    and ``nearest_depth``, the last four NULL where the meridian has no other producing well.
    """
    checkpoint_root(wells.sparkSession)
    placed = placed_wells(wells).select("well", *POINT, "ModeDesc", "OperatorCode", "WellTotalDepth").checkpoint()
    seen = F.struct("well", "OperatorCode", "WellTotalDepth")
    # A well can be its own point's first producer, so the second is kept as well.
    order = F.row_number().over(Window.partitionBy(*POINT).orderBy("well"))
    producers = (placed.filter(F.col("ModeDesc").isin(PRODUCING)).withColumn("order", order).filter("order <= 2").groupBy(*POINT)
                 .agg(F.min(seen).alias("first"), F.when(F.count(F.lit(1)) > 1, F.max(seen)).alias("second"))).checkpoint()
    alone = placed.select(*POINT).distinct().join(producers.filter("second IS NOT NULL"), POINT, "left_anti").checkpoint()
    away = (nearest_points(alone, producers.select(*POINT))
            .join(producers.select("meridian", F.col("x").alias("px"), F.col("y").alias("py"), "first"), ["meridian", "px", "py"])
            .groupBy(*POINT).agg(F.min(F.struct("near", "first")).alias("away")))
    here = F.when(F.col("first.well") != F.col("well"), F.col("first")).otherwise(F.col("second"))
    best = F.when(here.isNotNull(), F.struct(F.lit(0.0).alias("near"), here.alias("first"))).otherwise(F.col("away"))
    return (placed.join(producers, POINT, "left").join(away, POINT, "left").select("well", best.alias("best"))
            .select(F.col("well").alias("WellID"), F.col("best.first.well").alias("nearest_well"), (F.sqrt("best.near") / PER_MILE).alias("miles"),
                    F.col("best.first.OperatorCode").alias("nearest_operator"), F.col("best.first.WellTotalDepth").alias("nearest_depth")))


def nearest_producer(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """The nearest other flowing or pumping well to every well of one extract (default the latest)."""
    return nearest_wells(dedupe_wells(silver_for_day(spark, data_dir, run_date, latest=True)[0]))
