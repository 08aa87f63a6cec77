"""User behaviour jobs: click attribution, ad frequency, retention, visits and campaign reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import users
from adpulse.plans.records import USER_KEY_SQL_EXPR
from adpulse.sources.tables import read_log_table


def click_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad click with the latest impression that can have led to it."""
    return users.attribute_clicks(read_log_table(spark, tables_dir))


def advertiser_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users saw each advertiser's ads once, twice and so on."""
    return users.advertiser_frequency(read_log_table(spark, tables_dir))


def user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new users come back on later days."""
    return users.user_retention(read_log_table(spark, tables_dir))


def user_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, separated by half an hour of silence."""
    return users.user_visits(read_log_table(spark, tables_dir))


def campaign_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach, clicks and spend of each advertiser by city, with subtotals."""
    return users.campaign_report(read_log_table(spark, tables_dir))


def app_click_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, the clicks that look faked: without an impression before them, or in bursts."""
    return users.app_click_quality(read_log_table(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views under their names).

AD_EVENTS_SQL = f"""
  SELECT row_number() OVER () AS n, sessionid, advertisersid, requestmode, {USER_KEY_SQL_EXPR} AS user_key,
    CASE WHEN regexp_full_match(trim(requestdate), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(trim(requestdate), '%Y-%m-%d %H:%M:%S') END AS t
  FROM ad_log WHERE iseffective = 1 AND requestmode IN (2, 3)
"""

CLICK_ATTRIBUTION_SQL = f"""
WITH events AS ({AD_EVENTS_SQL}), pairs AS (
  SELECT c.n, i.sessionid AS impression_id, date_diff('second', i.t, c.t) AS delay_seconds,
    row_number() OVER (PARTITION BY c.n ORDER BY i.t DESC, i.sessionid) AS place
  FROM events c JOIN events i ON c.user_key = i.user_key AND c.advertisersid = i.advertisersid AND i.t <= c.t
  WHERE c.requestmode = 3 AND i.requestmode = 2 AND c.advertisersid <> 0
)
SELECT c.sessionid AS click_id, c.user_key, c.advertisersid, p.impression_id, p.delay_seconds
FROM events c LEFT JOIN pairs p ON c.n = p.n AND p.place = 1 WHERE c.requestmode = 3
"""

ADVERTISER_FREQUENCY_SQL = f"""
SELECT advertisersid, impressions, count(*) AS users, CAST(sum(clicks) AS BIGINT) AS clicks FROM (
  SELECT advertisersid, {USER_KEY_SQL_EXPR} AS user_key,
    count_if(requestmode = 2) AS impressions, count_if(requestmode = 3) AS clicks
  FROM ad_log WHERE iseffective = 1 GROUP BY ALL
) WHERE user_key IS NOT NULL AND impressions >= 1 GROUP BY advertisersid, impressions
"""

USER_RETENTION_SQL = f"""
WITH days AS (
  SELECT DISTINCT {USER_KEY_SQL_EXPR} AS user_key, CAST(coalesce(
    try_strptime(substr(ltrim(requestdate), 1, 10), '%Y-%m-%d'),
    try_strptime(substr(ltrim(requestdate), 1, 10), '%Y/%m/%d')) AS DATE) AS day
  FROM ad_log
), users AS (
  SELECT user_key, min(day) AS first_day FROM days WHERE user_key IS NOT NULL AND day IS NOT NULL GROUP BY user_key
), sizes AS (SELECT first_day, count(*) AS new_users FROM users GROUP BY first_day)
SELECT first_day, day, count(*) AS users, any_value(new_users) AS new_users
FROM users JOIN days USING (user_key) JOIN sizes USING (first_day) WHERE day IS NOT NULL GROUP BY first_day, day
"""

USER_VISITS_SQL = f"""
WITH events AS (
  SELECT appid, {USER_KEY_SQL_EXPR} AS user_key, requestmode = 2 AND iseffective = 1 AS seen, requestmode = 3 AND iseffective = 1 AS click,
    CASE WHEN regexp_full_match(trim(requestdate), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(trim(requestdate), '%Y-%m-%d %H:%M:%S') END AS t
  FROM ad_log
), steps AS (
  SELECT *, coalesce(date_diff('second', lag(t) OVER (PARTITION BY user_key ORDER BY t), t) > 1800, true) AS begins
  FROM events WHERE user_key IS NOT NULL AND t IS NOT NULL
), visits AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_key ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM steps
)
SELECT user_key, strftime(min(t), '%Y-%m-%d %H:%M:%S') AS visit_start, strftime(max(t), '%Y-%m-%d %H:%M:%S') AS visit_end,
  count(*) AS records, count(DISTINCT appid) FILTER (trim(appid) <> '') AS apps, count_if(seen) AS impressions, count_if(click) AS clicks
FROM visits GROUP BY user_key, visit
"""

CAMPAIGN_REPORT_SQL = f"""
SELECT CASE grouping(advertisersid, provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'advertiser' ELSE 'total' END AS level,
  advertisersid, provincename, cityname,
  count(DISTINCT {USER_KEY_SQL_EXPR}) FILTER (requestmode = 2 AND iseffective = 1) AS users,
  count_if(requestmode = 2 AND iseffective = 1) AS impressions, count_if(requestmode = 3 AND iseffective = 1) AS clicks,
  coalesce(sum(winprice) FILTER (iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) / 1000 AS spend
FROM ad_log WHERE advertisersid <> 0
GROUP BY GROUPING SETS ((advertisersid, provincename, cityname), (advertisersid, provincename), (advertisersid), ())
"""

APP_CLICK_QUALITY_SQL = f"""
WITH events AS (
  SELECT row_number() OVER () AS n, appid, advertisersid, requestmode, {USER_KEY_SQL_EXPR} AS user_key,
    CASE WHEN regexp_full_match(trim(requestdate), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN epoch(try_strptime(trim(requestdate), '%Y-%m-%d %H:%M:%S')) END AS t
  FROM (SELECT DISTINCT * FROM ad_log) WHERE iseffective = 1 AND requestmode IN (2, 3)
), judged AS (
  SELECT * FROM events WHERE requestmode = 3 AND t IS NOT NULL AND advertisersid <> 0
    AND user_key NOT IN ('IM#000000000000000', 'MC#02:00:00:00:00:00')
), bursts AS (
  SELECT a.user_key, a.t FROM judged a JOIN judged b ON a.user_key = b.user_key AND b.t BETWEEN a.t AND a.t + 600
  GROUP BY a.n, a.user_key, a.t HAVING count(*) >= 3
)
SELECT e.appid, count(*) AS clicks, count(j.n) AS judged,
  count(j.n) FILTER (NOT EXISTS (SELECT 1 FROM events i WHERE i.requestmode = 2 AND i.user_key = j.user_key
    AND i.advertisersid = j.advertisersid AND i.t <= j.t)) AS unseen,
  count(j.n) FILTER (EXISTS (SELECT 1 FROM bursts b WHERE b.user_key = j.user_key AND j.t BETWEEN b.t AND b.t + 600)) AS burst
FROM events e LEFT JOIN judged j USING (n) WHERE e.requestmode = 3 GROUP BY e.appid
"""
