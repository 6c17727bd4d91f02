"""Strict parsing of text into typed values.

Spark's own casts accept forms the sources never mean (``1e3`` as a number, ``2024-01``
as a date), so numbers are checked against a plain pattern first and dates are
parsed with an explicit format. Failures give NULL, never an error.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_SIGNED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain decimal with an optional minus sign only (service prices).
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: str | Column, pattern: str = PLAIN_SIGNED_NUMBER,
                  precision: int = 10, scale: int = 2) -> Column:
    """The trimmed text as ``decimal(precision, scale)`` if it is a plain number.

    Rounds half away from zero; NULL for junk, exponents and values that do not
    fit (for ``decimal(10,2)`` that is a magnitude of 10^8 or more).
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(pattern), text.try_cast(f"decimal({precision},{scale})"))


def strict_date(c: str | Column, fmt: str) -> Column:
    """The trimmed text parsed with ``fmt``; NULL when impossible or malformed.

    Every letter of ``fmt`` stands for one digit, so signs and longer years do not parse.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike("^" + re.sub("[a-zA-Z]", "[0-9]", fmt) + r"\z"), F.try_to_date(text, fmt))


def timestamp_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone)."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: _dt.date | str) -> Column:
    """A ``date`` literal."""
    text = value.isoformat() if isinstance(value, _dt.date) else value
    return F.lit(text).cast("date")
