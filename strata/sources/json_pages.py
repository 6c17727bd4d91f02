"""Flattening landed JSON response pages into rows.

A response page carries its records in ``response.data``. Each body is parsed once, on the
executors, with a fixed schema; truncated or error bodies parse to NULL and contribute no
rows, so one bad page never stops a load. Only a page with numbers that this parse writes
with an exponent is read again as a variant, which keeps them exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: A number that the parser wrote with an exponent.
EXPONENT = r"-?[0-9.]+E-?[0-9]+"


def records_schema(fields: list[str]) -> StructType:
    """Schema of ``{"response": {"data": [{field: text, ...}]}}`` with every field as text."""
    record = StructType([StructField(f, StringType()) for f in fields])
    return StructType([StructField("response", StructType([StructField("data", ArrayType(record))]))])


def json_flatten(pages: DataFrame, body_col: str, fields: list[str],
                 keep: list[str] | None = None, position_col: str = "position") -> DataFrame:
    """One row per element of ``response.data`` of every page.

    ``keep`` names page columns carried onto each row; ``position_col`` is the
    element's index within its page (0 = first, the newest for date-sorted pages).
    Fields come as text, so ``87.03`` and ``"87.03"`` read the same. A JSON number is a
    number however it is written, so ``1e3`` reads ``1000.0``; the text ``"1e3"`` stays as it is.
    """
    keep = keep or []
    pages = pages.select(*keep, body_col, F.from_json(F.col(body_col), records_schema(fields))["response"]["data"].alias("records"))
    rounded = F.exists("records", lambda r: F.concat_ws("\n", *[r[f] for f in fields]).rlike(f"(?m)^{EXPONENT}$"))
    exact = F.when(rounded, F.try_variant_get(F.try_parse_json(F.col(body_col)), "$.response.data", "array<variant>"))
    both = F.arrays_zip(F.col("records"), F.coalesce(exact, F.array().cast("array<variant>")).alias("exact"))
    rows = pages.select(*keep, F.posexplode(both).alias(position_col, "both")).select(
        *keep, position_col, F.col("both.records").alias("record"), F.col("both.exact").alias("exact"))
    values = [F.when(F.col("record")[f].rlike(rf"^{EXPONENT}\z"), F.coalesce(F.try_variant_get("exact", f"$['{f}']", "string"), F.col("record")[f]))
              .otherwise(F.col("record")[f]).alias(f) for f in fields]
    return rows.select(*keep, position_col, *values)
