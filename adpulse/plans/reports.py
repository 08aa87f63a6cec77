"""Funnel and count reports over the typed ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions import non_blank, request_day, request_hour
from adpulse.operators import funnel
from adpulse.sources.tables import read_log_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_table(spark, tables_dir)


def area_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: the independent-rule funnel per province and city."""
    return funnel.area_funnel(_log(spark, tables_dir), "independent")


def area_funnel_exclusive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exclusive-rule funnel per province and city."""
    return funnel.area_funnel(_log(spark, tables_dir), "exclusive")


def area_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of log records per province and city."""
    return funnel.area_counts(_log(spark, tables_dir))


def funnel_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A funnel over caller-chosen dimensions: here slot type and device type under the
    exclusive rules, the breakdown a placement team looks at."""
    return funnel.funnel_report(
        _log(spark, tables_dir), ["adspacetype", "devicetype"], rules="exclusive"
    )


def channel_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent-rule funnel per channel id."""
    return funnel.funnel_report(_log(spark, tables_dir), ["channelid"])


def os_network_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent-rule funnel per operating system (client code) and network type."""
    return funnel.funnel_report(_log(spark, tables_dir), ["client", "networkmannername"])


def hourly_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent-rule funnel per request day and hour."""
    log = _log(spark, tables_dir).withColumns(
        {"day": request_day("requestdate"), "hour": request_hour("requestdate")}
    )
    return funnel.funnel_report(log, ["day", "hour"])


def daily_area_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent-rule funnel per request day, province and city."""
    log = _log(spark, tables_dir).withColumn("day", request_day("requestdate"))
    return funnel.funnel_report(log, ["day", "provincename", "cityname"])


def top_apps_by_spend(log: DataFrame, n: int = 10) -> DataFrame:
    """The `n` app ids with the highest spend (independent rules), ranked 1..n.

    Ties are broken by app id. Each task keeps only its own top `n` before the final
    merge, so the ranking never moves more than `n` rows per task."""
    win = (
        (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    )
    per_app = (
        log.where(non_blank("appid") & win)
        .groupBy("appid")
        .agg(
            (F.sum(F.coalesce(F.col("winprice"), F.lit(0.0))) / 1000.0).alias("spend"),
            F.count(F.lit(1)).alias("wins"),
        )
    )
    top = per_app.orderBy(F.col("spend").desc(), F.col("appid").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("appid").asc()))
    return top.select(rank.cast("int").alias("rank"), "appid", "spend", "wins")


def top_apps_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten app ids with the highest spend."""
    return top_apps_by_spend(_log(spark, tables_dir), 10)


def funnel_measures_per_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's nine funnel values under both rule sets."""
    log = _log(spark, tables_dir)
    ind = funnel.funnel_measure_columns("independent")
    exc = funnel.funnel_measure_columns("exclusive")
    cols = [F.col("sessionid")]
    for prefix, measures in (("ind_", ind), ("exc_", exc)):
        for m in funnel.MEASURES:
            c = measures[m]
            cols.append((c if m in funnel.MONEY_MEASURES else c.cast("int")).alias(prefix + m))
    return log.select(*cols)


def bucket_by_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request day and hour buckets of every record."""
    return _log(spark, tables_dir).select(
        "sessionid", "requestdate",
        request_day("requestdate").alias("day"), request_hour("requestdate").alias("hour"),
    )


# Reference SQL (DuckDB dialect, tables as views named after them).

FUNNEL_INDEPENDENT_SQL_MEASURES = """
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN COALESCE(winprice, 0) ELSE 0 END) / 1000.0 AS spend,
  SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN COALESCE(adpayment, 0) ELSE 0 END) / 1000.0 AS cost,
  CAST(SUM(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(SUM(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks
"""

FUNNEL_EXCLUSIVE_SQL_MEASURES = """
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
                 AND NOT (isbid = 1 AND adorderid <> 0) THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT (isbid = 1 AND adorderid <> 0)
           THEN COALESCE(winprice, 0) ELSE 0 END) / 1000.0 AS spend,
  SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT (isbid = 1 AND adorderid <> 0)
           THEN COALESCE(adpayment, 0) ELSE 0 END) / 1000.0 AS cost,
  CAST(SUM(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(SUM(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks
"""

AREA_FUNNEL_SQL = f"""
SELECT provincename, cityname, {FUNNEL_INDEPENDENT_SQL_MEASURES}
FROM ad_log GROUP BY provincename, cityname
"""

AREA_FUNNEL_EXCLUSIVE_SQL = f"""
SELECT provincename, cityname, {FUNNEL_EXCLUSIVE_SQL_MEASURES}
FROM ad_log GROUP BY provincename, cityname
"""

AREA_COUNTS_SQL = """
SELECT provincename, cityname, CAST(COUNT(*) AS BIGINT) AS ct
FROM ad_log GROUP BY provincename, cityname
"""

CHANNEL_FUNNEL_SQL = f"""
SELECT channelid, {FUNNEL_INDEPENDENT_SQL_MEASURES}
FROM ad_log GROUP BY channelid
"""

OS_NETWORK_FUNNEL_SQL = f"""
SELECT client, networkmannername, {FUNNEL_INDEPENDENT_SQL_MEASURES}
FROM ad_log GROUP BY client, networkmannername
"""

REQUEST_TIME_TOKENS_SQL = "string_split(rtrim(requestdate), ' ')"

REQUEST_DAY_SQL = (
    f"CASE WHEN len({REQUEST_TIME_TOKENS_SQL}) >= 2 "
    f"THEN replace({REQUEST_TIME_TOKENS_SQL}[1], '-', '') END"
)

REQUEST_HOUR_SQL = (
    f"CASE WHEN length({REQUEST_TIME_TOKENS_SQL}[2]) >= 2 "
    f"THEN substr({REQUEST_TIME_TOKENS_SQL}[2], 1, 2) END"
)

HOURLY_FUNNEL_SQL = f"""
SELECT day, hour, {FUNNEL_INDEPENDENT_SQL_MEASURES}
FROM (SELECT *, {REQUEST_DAY_SQL} AS day, {REQUEST_HOUR_SQL} AS hour FROM ad_log)
GROUP BY day, hour
"""

DAILY_AREA_FUNNEL_SQL = f"""
SELECT day, provincename, cityname, {FUNNEL_INDEPENDENT_SQL_MEASURES}
FROM (SELECT *, {REQUEST_DAY_SQL} AS day FROM ad_log)
GROUP BY day, provincename, cityname
"""

BUCKET_BY_TIME_SQL = f"""
SELECT sessionid, requestdate, {REQUEST_DAY_SQL} AS day, {REQUEST_HOUR_SQL} AS hour FROM ad_log
"""

TOP_APPS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY spend DESC, appid ASC) AS INTEGER) AS rank, appid, spend, wins
FROM (
  SELECT appid, SUM(COALESCE(winprice, 0)) / 1000.0 AS spend, CAST(COUNT(*) AS BIGINT) AS wins
  FROM ad_log
  WHERE appid IS NOT NULL AND trim(appid) <> '' AND iseffective = 1 AND isbilling = 1 AND iswin = 1
  GROUP BY appid
)
ORDER BY spend DESC, appid ASC
LIMIT 10
"""

FUNNEL_MEASURES_PER_RECORD_SQL = """
SELECT sessionid,
  CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END::INTEGER AS ind_raw_requests,
  CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END::INTEGER AS ind_valid_requests,
  CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END::INTEGER AS ind_ad_requests,
  CASE WHEN bid THEN 1 ELSE 0 END::INTEGER AS ind_bids,
  CASE WHEN win THEN 1 ELSE 0 END::INTEGER AS ind_wins,
  CASE WHEN win THEN COALESCE(winprice, 0) ELSE 0 END / 1000.0 AS ind_spend,
  CASE WHEN win THEN COALESCE(adpayment, 0) ELSE 0 END / 1000.0 AS ind_cost,
  CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END::INTEGER AS ind_impressions,
  CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END::INTEGER AS ind_clicks,
  CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END::INTEGER AS exc_raw_requests,
  CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END::INTEGER AS exc_valid_requests,
  CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END::INTEGER AS exc_ad_requests,
  CASE WHEN bid THEN 1 ELSE 0 END::INTEGER AS exc_bids,
  CASE WHEN win AND NOT bid THEN 1 ELSE 0 END::INTEGER AS exc_wins,
  CASE WHEN win AND NOT bid THEN COALESCE(winprice, 0) ELSE 0 END / 1000.0 AS exc_spend,
  CASE WHEN win AND NOT bid THEN COALESCE(adpayment, 0) ELSE 0 END / 1000.0 AS exc_cost,
  CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END::INTEGER AS exc_impressions,
  CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END::INTEGER AS exc_clicks
FROM (
  SELECT *,
    COALESCE(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0, FALSE) AS bid,
    COALESCE(iseffective = 1 AND isbilling = 1 AND iswin = 1, FALSE) AS win
  FROM ad_log
)
"""
