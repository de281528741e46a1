"""Text predicates and transforms shared by reports, tags and dictionaries.

All are JVM-side column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Character.isWhitespace set, which includes tab and the ideographic space U+3000
# but not the no-break spaces.
_BLANK_PATTERN = r"^\p{javaWhitespace}*\z"

# Java's String.trim removes every character up to and including U+0020 at both ends.
_CONTROL_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def is_blank(c: Column) -> Column:
    """NULL, empty, or made only of whitespace."""
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def is_blank_expr(c: Column) -> Column:
    """Like is_blank but safe inside higher-order function lambdas."""
    return F.coalesce(c.rlike(_BLANK_PATTERN), F.lit(True))


def is_empty(c: Column) -> Column:
    """NULL or the empty string; whitespace counts as a value."""
    return c.isNull() | (c == F.lit(""))


def control_trim(c: Column) -> Column:
    """Trim characters up to U+0020 from both ends, as Java's String.trim does."""
    return F.regexp_replace(c, _CONTROL_TRIM_PATTERN, "")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts as two."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("int")


def split_keep_empty(c: Column, pattern: str) -> Column:
    """Split on a regex keeping empty and trailing pieces."""
    return F.split(c, pattern, -1)
