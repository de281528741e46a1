"""Strict number parsing for delivered text fields.

Spark's casts are more lenient than the log's producers: they trim spaces and accept
spellings such as ``inf``. These helpers first check the text against the accepted grammar
and only then cast, so an invalid field is recognised rather than silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import control_trim

# An int field: optional sign and ASCII digits, nothing else (no spaces).
INT_PATTERN = r"^[+-]?[0-9]+\z"

# A double field after trimming: decimal or exponent notation with an optional d/D/f/F
# suffix, or exactly NaN or Infinity, each with an optional sign.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\z"

# A coordinate: plain decimal notation, optionally surrounded by spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_int(c: Column) -> Column:
    """The int value of a text field, or NULL when it is not a valid int."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column) -> Column:
    """The double value of a text field, or NULL when it is not a valid double."""
    t = control_trim(c)
    return F.when(t.rlike(DOUBLE_PATTERN), F.regexp_replace(t, r"[dDfF]\z", "").try_cast("double"))


def parse_decimal_text(c: Column) -> Column:
    """A coordinate text as a double, or NULL for junk, empty or non-decimal text."""
    t = control_trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
