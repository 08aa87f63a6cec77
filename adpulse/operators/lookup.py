"""Lookup joins against dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionaries up to about this size are shipped whole to every task; larger ones are
# joined with a shuffle on the key.
BROADCAST_MAX_BYTES = 64_000_000


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether `df` measures at most `max_bytes`."""
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    return (df.agg(F.sum(row)).head()[0] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """`df` marked for broadcast when it measures at most `max_bytes`.

    The size is taken on the dictionary, never on the log, so the check is cheap; past
    the bound the join falls back to a shuffle join, which adaptive execution can still
    split when a key is hot."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
