"""A store of the typed log by request day, into which repeated deliveries go once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.time_buckets import calendar_day
from adpulse.sinks.tables import latest_version, read_parts, write_parts
from adpulse.workspace import materialize

# The part of rows without a valid day, by the name that Spark gives it.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _same_day(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
    # There are never more days than the calendar has, so they can go to all tasks.
    b = F.broadcast(b.withColumnRenamed("day", "_day"))
    return a.join(b, F.col("day").eqNullSafe(F.col("_day")), how)


def file_by_day(log: DataFrame, path: str) -> None:
    """Adds the log's rows to the store at `path`, each to the part of its request day. Rows
    that are equal in all columns are stored once, also if an earlier run stored them.

    Only the days that gain rows are written; filing a log again writes nothing."""
    spark, day = log.sparkSession, calendar_day("requestdate")
    rows = log.distinct().withColumn("day", day)
    stored = read_parts(spark, path, "day")
    if stored is not None:
        held = _same_day(stored.select(log.columns).withColumn("day", day), log.select(day.alias("day")).distinct(), "left_semi")
        rows = materialize(held.unionByName(rows).distinct(), spark, "daily_log")
        sizes = held.groupBy("day").agg((-F.count(F.lit(1))).alias("n")).unionByName(rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")))
        grown = materialize(sizes.groupBy("day").agg(F.sum("n").alias("n")).where("n > 0").select("day"), spark, "daily_log")
        if grown.isEmpty():
            return
        rows = _same_day(rows, grown, "left_semi")
    version = latest_version(spark, path)
    # Few files a day, and several for a day that holds much of the log.
    write_parts(rows.hint("rebalance", "day"), path, "day", 0 if version is None else version + 1)


def read_day(spark: SparkSession, path: str, day: str | None) -> DataFrame | None:
    """The stored rows of one day ('yyyy-MM-dd'), or those without a valid day for None. Reads no
    other day's files. None if the store has no such rows."""
    return read_parts(spark, path, "day", day or NO_DAY)
