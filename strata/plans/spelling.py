"""One spelling for every code, however its letters' case was typed.

Operators type the same status as ``Issued`` or ``ISSUED``. Matching in the warehouse keeps
case, so such codes would split every count and lookup. Of each code's spellings the most
frequent one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import clean_key, null_or_blank
from strata.plans.wells import all_silver
from strata.session import fresh_dir

CODE_COLUMNS = ["FieldCode", "PoolCode", "LicenceStatus", "LicenseeCode", "OperatorCode", "WellStatCode",
                "FluidDesc", "ModeDesc", "TypeDesc", "StructureDesc"]
#: Respelled codes of one column are broadcast up to this many.
BROADCAST_SPELLINGS = 500_000


def case_folded(text: Column) -> Column:
    """Every character in lower case by itself, so that its neighbours never change the result."""
    return F.array_join(F.transform(F.split(text, ""), F.lower), "")


def code_spellings(rows: DataFrame, columns: list[str] = CODE_COLUMNS) -> DataFrame:
    """Every spelling in ``columns`` with its rows and the preferred spelling of the same code.

    Returns ``column_name``, ``spelling``, ``preferred``, ``rows``. NULL and blank values are left out and
    trailing spaces never count. The spelling with the most rows is preferred, then the smallest. Values
    are counted before they are compared, so a frequent code is one row by then.
    """
    counted = (rows.unpivot([], columns, "column_name", "value").filter(~null_or_blank("value"))
               .groupBy("column_name", clean_key("value").alias("spelling")).agg(F.count(F.lit(1)).alias("rows")))
    code = Window.partitionBy("column_name", "code").orderBy(F.desc("rows"), "spelling")
    return (counted.withColumn("code", case_folded(F.col("spelling")))
            .select("column_name", "spelling", F.first("spelling").over(code).alias("preferred"), "rows"))


def respelled(rows: DataFrame, spellings: DataFrame, columns: list[str] = CODE_COLUMNS) -> DataFrame:
    """``rows`` with every code of ``columns`` in its preferred spelling, without trailing spaces."""
    changed = spellings.filter(F.col("spelling") != F.col("preferred"))
    sizes = {r["column_name"]: r["count"] for r in changed.groupBy("column_name").count().collect()}
    names = rows.columns
    for name in columns:
        if name in sizes:
            other = changed.filter(F.col("column_name") == name).select(F.col("spelling").alias("__from"), F.col("preferred").alias("__to"))
            if sizes[name] <= BROADCAST_SPELLINGS:
                other = F.broadcast(other)
            rows = rows.join(other, clean_key(name) == F.col("__from"), "left").withColumn(name, F.coalesce("__to", clean_key(name)))
            rows = rows.drop("__from", "__to")
        else:
            rows = rows.withColumn(name, clean_key(name))
    return rows.select(*names)


def code_conform(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Spellings of every code in the silver rows of all days, with the one that is kept.

    Writes these spellings to ``<root>/code_spellings`` and the silver rows with preferred spellings to
    ``<root>/silver_conformed``, one folder per run date.
    """
    root = root or fresh_dir(spark, "code_conform")
    silver = all_silver(spark, data_dir)
    found = code_spellings(silver)
    found.write.mode("overwrite").parquet(f"{root}/code_spellings")
    stored = spark.read.schema(found.schema).parquet(f"{root}/code_spellings")
    (respelled(silver, stored).sortWithinPartitions("run_date").write.mode("overwrite")
     .partitionBy("run_date").parquet(f"{root}/silver_conformed"))
    return stored
