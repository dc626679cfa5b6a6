"""Cleaning of the untrusted product key sent by web pages.

A key is accepted when, after trimming ASCII blanks at both ends, it is an
optional minus sign followed by ASCII digits only, and its value fits a
signed 64-bit integer strictly below 2**63 - 1. Everything else (NULL,
empty, words, decimals, exponents, non-ASCII digits, values out of range) is
rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted key text: optional minus sign, then one or more ASCII digits, and
# nothing else (\A and \z anchor the whole text; $ would allow a final newline).
INTEGER_TEXT = r"\A-?[0-9]+\z"

# Largest signed 64-bit value; it is rejected as a sentinel.
LONG_MAX = 9223372036854775807


def trimmed_key(key: Column) -> Column:
    return F.regexp_replace(key, r"\A[ \t]+|[ \t]+\z", "")


def clean_sku(key: Column) -> Column:
    """The SKU the key denotes, or NULL when the key is rejected."""
    text = trimmed_key(key)
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return F.when(value < F.lit(LONG_MAX), value)
