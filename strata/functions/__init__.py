"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from strata.functions.text import (blank_as_empty, clean_key, is_blank, null_or_blank,
                                   sentinel_to_null, text_length)
from strata.functions.parse import (PLAIN_NUMBER, PLAIN_SIGNED_NUMBER, plain_decimal,
                                    strict_date, timestamp_literal)

__all__ = [
    "blank_as_empty", "clean_key", "is_blank", "null_or_blank", "sentinel_to_null",
    "text_length", "PLAIN_NUMBER", "PLAIN_SIGNED_NUMBER", "plain_decimal", "strict_date",
    "timestamp_literal",
]
