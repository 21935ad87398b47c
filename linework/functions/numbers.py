"""Strict number recognition for parsed text fields.

Spark's casts trim whitespace and accept forms the line formats do not allow,
so every numeric field is matched against an exact pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then digits.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
# A decimal number: optional sign, digits with an optional fraction, or a
# fraction alone (1, -2.5, 3., .25).
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
# An initial page rank: zero or more digits, an optional point, then one or
# more digits (1, 1.0, .25; not 1. or 1e-3).
RANK_PATTERN = "^[0-9]*\\.?[0-9]+\\z"


def as_long(field: Column) -> Column:
    """``field`` as a signed 64-bit integer, or NULL if it is not one."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def as_int(field: Column) -> Column:
    """``field`` as a signed 32-bit integer, or NULL if it is not one."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def as_double(field: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """``field`` read as a double when it matches ``pattern``, else NULL."""
    return F.when(field.rlike(pattern), field.try_cast("double"))


def all_longs(fields: Column) -> Column:
    """True when every element of the string array ``fields`` is a 64-bit integer."""
    return F.forall(fields, lambda f: as_long(f).isNotNull())
