"""Join helpers with the warehouse's matching rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import blank_as_empty


def blank_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals '' and trailing spaces are ignored.

    This is not NULL-safe equality: NULL matches '' here, and both sides' key
    columns are kept (the right side's under ``__r_<key>``).
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [blank_as_empty(F.col(k)) == blank_as_empty(F.col(f"__r_{k}")) for k in keys]
    return left.join(renamed, cond, how)


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """The distinct combinations of ``cols``."""
    return df.select(*cols).distinct()
