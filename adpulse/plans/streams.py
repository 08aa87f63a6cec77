"""Streaming jobs over the typed log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.common import Tables
from adpulse.plans.users import AD_EVENTS_SQL
from adpulse.streaming import run_area_funnel_stream, run_click_attribution_stream, run_user_profile_stream
from adpulse.workspace import scratch_path


# The log is one file or a folder of part files; as a pattern, the name stands for either.
LOG = "{ad_log.parquet}"


def streaming_area_funnel_job(
    spark: SparkSession, tables_dir: str, checkpoint: str | None = None, table: str | None = None
) -> DataFrame:
    """The province/city funnel kept by a stream over the log; returns the result table
    after all input has been processed."""
    run = scratch_path(spark, "streaming_area_funnel")
    return run_area_funnel_stream(
        spark, f"{tables_dir}/{LOG}", checkpoint or f"{run}/checkpoint", table or f"{run}/table"
    )


def streaming_user_profiles_job(
    spark: SparkSession, tables_dir: str, checkpoint: str | None = None, table: str | None = None
) -> DataFrame:
    """User profiles kept by a stream over the log with static dictionaries; returns the
    profile table after all input has been processed."""
    run = scratch_path(spark, "streaming_user_profiles")
    return run_user_profile_stream(
        spark,
        f"{tables_dir}/{LOG}",
        Tables(spark, tables_dir).taggers(),
        checkpoint or f"{run}/checkpoint",
        table or f"{run}/table",
    )


def live_click_attribution_job(
    spark: SparkSession, tables_dir: str, checkpoint: str | None = None, table: str | None = None
) -> DataFrame:
    """Every impression with the first click it led to within a day, kept by a stream over the
    log; returns the result after all input has been processed."""
    run = scratch_path(spark, "live_click_attribution")
    settled = run_click_attribution_stream(spark, f"{tables_dir}/{LOG}", checkpoint or f"{run}/checkpoint", table or f"{run}/table")
    columns = "impression_id string, user_key string, advertisersid int, click_id string, delay_seconds bigint"
    if settled is None:
        return spark.createDataFrame([], columns)
    return settled.select([c.split()[0] for c in columns.split(", ")])


# Reference SQL (DuckDB dialect, tables as views under their names).

LIVE_CLICK_ATTRIBUTION_SQL = f"""
WITH events AS ({AD_EVENTS_SQL}), pairs AS (
  SELECT i.n, c.sessionid AS click_id, date_diff('second', i.t, c.t) AS delay_seconds,
    row_number() OVER (PARTITION BY i.n ORDER BY c.t, c.sessionid) AS place
  FROM events i JOIN events c ON c.user_key = i.user_key AND c.advertisersid = i.advertisersid
    AND date_diff('second', i.t, c.t) BETWEEN 0 AND 86400
  WHERE i.requestmode = 2 AND c.requestmode = 3 AND i.advertisersid <> 0
)
SELECT i.sessionid AS impression_id, i.user_key, i.advertisersid, p.click_id, p.delay_seconds
FROM events i LEFT JOIN pairs p ON i.n = p.n AND p.place = 1 WHERE i.requestmode = 2
"""
