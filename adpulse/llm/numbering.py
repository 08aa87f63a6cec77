"""Consecutive numbers for the rows of a table that is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.workspace import materialize


def numbered(rows: DataFrame, purpose: str) -> DataFrame:
    """`rows`, stored, with a column `position`: 0, 1, 2 and so on through all partitions, in
    the order the rows have there. Sort by range first to number by an order."""
    # The upper bits of Spark's own row numbers are the partition, the lower 33 the row in it.
    stored = materialize(rows.withColumn("position", F.monotonically_increasing_id()), rows.sparkSession, purpose)
    part = F.shiftright("position", 33)
    # One row per partition.
    counts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    firsts = counts.select("_part", (before - F.shiftleft("_part", 33)).alias("_first"))
    return (
        stored.join(F.broadcast(firsts), part == F.col("_part"))
        .withColumn("position", F.col("position") + F.col("_first")).drop("_part", "_first")
    )
