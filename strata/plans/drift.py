"""Where the warehouse's current wells disagree with the newest registry extract.

The daily merge opens a new version only when a well's operator, status or mode changes. Other
attributes go stale, and wells that left the registry stay current; both are listed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import blank_as_empty, clean_key
from strata.operators.scd2 import split_current
from strata.plans.replay import well_history_replay
from strata.plans.wells import silver_for_day

COMPARED = ["WellName", "FieldCode", "LicenseeCode", "OperatorCode", "WellTotalDepth", "WellStatCode", "FluidDesc", "ModeDesc"]


def _values(rows: DataFrame, side: int) -> DataFrame:
    """The id and the compared values of every row, as text."""
    texts = [blank_as_empty(F.col(c).cast("string")).alias(c) for c in COMPARED]
    return rows.select(clean_key("WellID").alias("WellID"), *texts, F.lit(side).alias("side")).filter("WellID IS NOT NULL")


def drift(current: DataFrame, source: DataFrame) -> DataFrame:
    """Wells of ``current`` whose values differ from those in ``source``, column by column.

    Returns ``WellID``, ``column_name`` and the two sorted sets of values. Trailing spaces are ignored
    and NULL is ''. A well that ``source`` lacks gives one row for its id. Repeated rows fold into
    one before they meet by well, and only wells that differ are taken apart into columns.
    """
    rows = _values(current, 1).unionByName(_values(source, 2)).groupBy("WellID", *COMPARED).agg(F.bit_or("side").alias("side"))
    wells = rows.groupBy("WellID").agg(
        F.bit_or("side").alias("sides"), F.bit_and("side").alias("shared"), F.collect_list(F.struct("side", *COMPARED)).alias("rows"))

    def held(column: str, side: int) -> Column:
        own = F.filter("rows", lambda r: r["side"].bitwiseAND(side) > 0)
        return F.sort_array(F.array_distinct(F.transform(own, lambda r: r[column])))

    def found(name: str, warehouse: Column, source: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), warehouse.alias("warehouse_values"), source.alias("source_values"))

    gone = F.array(found("WellID", F.array("WellID"), F.array().cast("array<string>")))
    stale = F.filter(F.array(*[found(c, held(c, 1), held(c, 2)) for c in COMPARED]), lambda x: x["warehouse_values"] != x["source_values"])
    return (wells.filter((F.col("sides") != 2) & (F.col("shared") != 3))
            .select("WellID", F.explode(F.when(F.col("sides") == 1, gone).otherwise(stale)).alias("found")).select("WellID", "found.*"))


def gold_source_drift(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stale values and departed wells after every extract was merged, against the latest extract."""
    current, _ = split_current(well_history_replay(spark, data_dir, root=root))
    return drift(current, silver_for_day(spark, data_dir, latest=True)[0])
