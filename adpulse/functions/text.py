"""Blank tests. The log writes missing text as '' but other producers write null, and
some values are only spaces; all three count as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty or only spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == F.lit(""))


def non_blank(c: Column | str) -> Column:
    """True when the value holds something other than spaces (never null)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.trim(c) != F.lit(""))
