"""Lookup (Type 1, insert-only) dimensions.

New values get a key above the existing ones; existing rows never change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parse import timestamp_literal
from strata.functions.text import clean_key
from strata.operators.joins import blank_safe_join, distinct_keys
from strata.operators.keys import with_surrogate_keys


def lookup_insert(dim: DataFrame, staged: DataFrame, key: str, sk: str,
                  now: _dt.datetime, stamp: str = "Updated_At") -> DataFrame:
    """Insert distinct non-NULL staged values of ``key`` not yet in ``dim``.

    Values compare with trailing spaces ignored and case kept.
    """
    values = (staged.select(clean_key(key).alias(key)).filter(F.col(key).isNotNull()).distinct())
    known = dim.select(clean_key(key).alias("__known"))
    new = values.join(known, F.col(key) == F.col("__known"), "left_anti")
    new = new.select(F.col(key), timestamp_literal(now).alias(stamp))
    keyed = with_surrogate_keys(new, sk, existing=dim)
    return dim.unionByName(keyed.select(*dim.columns))


def lookup_insert_composite(dim: DataFrame, staged: DataFrame, keys: list[str], sk: str,
                            now: _dt.datetime, stamp: str = "Updated_At") -> DataFrame:
    """Insert staged tuples of ``keys`` that match no existing row, NULL counted as ''.

    Tuples are made distinct on their own values, so two staged tuples that differ
    only by NULL versus '' are both inserted when neither matches; the all-NULL
    tuple is a valid value.
    """
    tuples = distinct_keys(staged.select(*[clean_key(k).alias(k) for k in keys]), keys)
    new = blank_safe_join(tuples, dim.select(*keys), keys, "left_anti")
    new = new.select(*keys, timestamp_literal(now).alias(stamp))
    keyed = with_surrogate_keys(new, sk, existing=dim)
    return dim.unionByName(keyed.select(*dim.columns))
