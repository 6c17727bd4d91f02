"""Text handling with the warehouse's comparison rules.

Codes are compared with trailing spaces ignored and case kept, so every key used in
a join, a grouping or an equality goes through :func:`clean_key`. ``trim`` strips
spaces only (tabs stay), at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_key(c: str | Column) -> Column:
    """The comparison form of a code: trailing spaces removed, NULL kept."""
    return F.rtrim(_col(c))


def text_length(c: str | Column) -> Column:
    """Length without trailing spaces; NULL for NULL."""
    return F.length(F.rtrim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """True for '' or all spaces, NULL for NULL."""
    return F.rtrim(_col(c)) == F.lit("")


def null_or_blank(c: str | Column) -> Column:
    """True for NULL, '' or all spaces; never NULL."""
    col = _col(c)
    return col.isNull() | (F.rtrim(col) == F.lit(""))


def blank_as_empty(c: str | Column) -> Column:
    """Comparison form in which NULL equals the empty string."""
    return F.coalesce(F.rtrim(_col(c)), F.lit(""))


def sentinel_to_null(c: str | Column, sentinel: str = "N/A") -> Column:
    """NULL where the value is the sentinel, otherwise the value trimmed.

    The sentinel test runs before trimming, so a leading space keeps the sentinel
    as text (' N/A' becomes 'N/A'); blanks become ''.
    """
    col = _col(c)
    return F.when(F.rtrim(col) == F.lit(sentinel), F.lit(None).cast("string")) \
        .otherwise(F.trim(col))
