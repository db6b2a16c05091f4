"""Strict string parsers that return null for invalid input.

Spark's built-in casts are too lenient for rating files: they accept padded ids, ``inf`` and ``3f``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, when

# Accepted formats for ids and ratings.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# The space character and all control characters below it.
_PADDING = "".join(map(chr, range(0x21)))


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing characters in the range U+0000 to U+0020."""
    return btrim(text, lit(_PADDING))


def is_finite(number: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    number = col(number) if isinstance(number, str) else number
    return (number > -math.inf) & (number < math.inf)


def parse_id(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, rejecting padding."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_rating(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing padding."""
    trimmed = strip_padding(text)
    number = trimmed.try_cast("double")
    return when(trimmed.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)
