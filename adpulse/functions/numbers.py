"""Strict number parsing for raw log fields.

A raw field becomes a number only when the whole text is one: integers are optional sign
and ASCII digits that fit in 32 bits (no spaces, fractions, hex or exponents); doubles
are a decimal literal with optional exponent and optional Java-style 'd'/'f' suffix,
surrounding white space allowed, and finite. Anything else is stored as 0, so one bad
field never drops a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\z"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_int_text(c: Column) -> Column:
    """True when the text is a valid 32-bit integer literal."""
    return c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull()


def _double_value(c: Column) -> Column:
    s = _strip(c)
    v = F.regexp_replace(s, "[dDfF]$", "").try_cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(s.rlike(DOUBLE_PATTERN) & finite, v)


def is_double_text(c: Column) -> Column:
    """True when the text is a valid finite double literal."""
    return _double_value(c).isNotNull()


def parse_int_field(c: Column) -> Column:
    """Integer value of a raw field, 0 when the text is not a valid integer."""
    return F.coalesce(F.when(c.rlike(INT_PATTERN), c.try_cast("int")), F.lit(0))


def parse_double_field(c: Column) -> Column:
    """Double value of a raw field, 0.0 when the text is not a valid finite number."""
    return F.coalesce(_double_value(c), F.lit(0.0))
