"""Per-record enrichment: app names, device codes, user keys, aliases, clean IMEIs, and
the dictionaries behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import clean_imei, user_aliases, user_key
from adpulse.operators import funnel
from adpulse.operators.apps import filter_has_app, resolve_app_name
from adpulse.operators.devices import with_device_codes
from adpulse.plans.common import Tables
from adpulse.sources.dictionaries import stop_word_set


def app_dictionary_tab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tab-layout app dictionary: one name per app id, last line winning."""
    return Tables(spark, tables_dir).app_dict("tab")


def app_dictionary_colon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The colon-layout app dictionary: one name per app id, last line winning."""
    return Tables(spark, tables_dir).app_dict("colon")


def stopword_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stop words, exact text."""
    return stop_word_set(Tables(spark, tables_dir).stop_words)


def _resolved(spark: SparkSession, tables_dir: str, layout: str, policy: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    named = resolve_app_name(t.ad_log, t.app_dict(layout), policy)
    return named.select("sessionid", "appid", "appname", "app")


def resolve_app_name_unknown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged name, else tab-dictionary name, else '未知'."""
    return _resolved(spark, tables_dir, "tab", "unknown")


def resolve_app_name_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged name, else colon-dictionary name, else null."""
    return _resolved(spark, tables_dir, "colon", "null")


def resolve_app_name_logged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged name, else non-empty dictionary name, else app id."""
    return _resolved(spark, tables_dir, "colon", "logged")


def resolve_app_name_canonical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary name first (an empty one gives null), else logged name."""
    return _resolved(spark, tables_dir, "colon", "canonical")


def app_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule funnel per resolved app name, unresolved apps under '未知'."""
    t = Tables(spark, tables_dir)
    named = resolve_app_name(filter_has_app(t.ad_log), t.app_dict("tab"), "unknown")
    return funnel.funnel_report(named, ["app"], "exclusive")


def app_funnel_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule funnel per app name resolved by lookup, unresolved apps null."""
    t = Tables(spark, tables_dir)
    named = resolve_app_name(filter_has_app(t.ad_log), t.app_dict("colon"), "null")
    return funnel.funnel_report(named, ["app"], "exclusive")


def device_codes_per_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-system, network and carrier codes of every record."""
    t = Tables(spark, tables_dir)
    return with_device_codes(t.ad_log, t.device_dict()).select(
        "sessionid", "os_code", "network_code", "carrier_code"
    )


def user_key_per_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's user key (null without identifiers)."""
    return Tables(spark, tables_dir).ad_log.select("sessionid", user_key().alias("user_key"))


def user_aliases_per_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's prefixed identifiers."""
    return Tables(spark, tables_dir).ad_log.select("sessionid", user_aliases().alias("aliases"))


def records_without_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with and without any device identifier."""
    has = user_key().isNotNull()
    return Tables(spark, tables_dir).ad_log.agg(
        F.count_if(has).alias("with_user"), F.count_if(~has).alias("without_user")
    )


def clean_device_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMEI/MEID values normalised so 14- and 15-character forms agree."""
    return Tables(spark, tables_dir).ad_log.select("sessionid", "imei", clean_imei("imei").alias("clean_imei"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# jobs above return.

APP_DICTIONARY_TAB_SQL = """
WITH f AS (
  SELECT line_no, string_split(line, chr(9)) AS p
  FROM app_catalog WHERE file_name = 'dict/app_dict.tsv'
)
SELECT p[5] AS appid, arg_max(p[2], line_no) AS appname
FROM f WHERE len(p) >= 5 GROUP BY p[5]
"""

APP_DICTIONARY_COLON_SQL = """
WITH f AS (
  SELECT line_no, substr(line, 1, strpos(line, ':') - 1) AS appid, substr(line, strpos(line, ':') + 1) AS appname
  FROM app_catalog WHERE file_name = 'dict/app_mapping.txt' AND strpos(line, ':') > 0
)
SELECT appid, arg_max(appname, line_no) AS appname FROM f GROUP BY appid
"""

STOPWORD_SET_SQL = "SELECT DISTINCT word FROM stop_words"

_RESOLVE_SQL = """
WITH d AS ({dictionary})
SELECT l.sessionid, l.appid, l.appname, {app} AS app
FROM ad_log l LEFT JOIN d ON l.appid = d.appid
"""

RESOLVE_APP_NAME_UNKNOWN_SQL = _RESOLVE_SQL.format(
    dictionary=APP_DICTIONARY_TAB_SQL,
    app="CASE WHEN trim(l.appname) <> '' THEN l.appname WHEN d.appid IS NOT NULL THEN d.appname ELSE '未知' END",
)

RESOLVE_APP_NAME_NULL_SQL = _RESOLVE_SQL.format(
    dictionary=APP_DICTIONARY_COLON_SQL,
    app="CASE WHEN trim(l.appname) <> '' THEN l.appname WHEN d.appid IS NOT NULL THEN d.appname END",
)

RESOLVE_APP_NAME_LOGGED_SQL = _RESOLVE_SQL.format(
    dictionary=APP_DICTIONARY_COLON_SQL,
    app="CASE WHEN trim(l.appname) <> '' THEN l.appname WHEN d.appname <> '' THEN d.appname "
    "WHEN trim(l.appid) <> '' THEN l.appid END",
)

RESOLVE_APP_NAME_CANONICAL_SQL = _RESOLVE_SQL.format(
    dictionary=APP_DICTIONARY_COLON_SQL,
    app="CASE WHEN d.appid IS NOT NULL THEN nullif(d.appname, '') WHEN trim(l.appname) <> '' THEN l.appname END",
)

APP_FUNNEL_SQL = """
WITH d AS ({dictionary}),
r AS (
  SELECT l.*, CASE WHEN trim(l.appname) <> '' THEN l.appname WHEN d.appid IS NOT NULL THEN d.appname
    ELSE '未知' END AS app
  FROM ad_log l LEFT JOIN d ON l.appid = d.appid
  WHERE trim(l.appid) <> '' OR trim(l.appname) <> ''
)
SELECT app,
  count_if(requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
  count_if(requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
  count_if(requestmode = 1 AND processnode = 3) AS ad_requests,
  count_if(bid) AS bids,
  count_if(win) AS wins,
  coalesce(sum(winprice) FILTER (WHERE win), 0) / 1000.0 AS spend,
  coalesce(sum(adpayment) FILTER (WHERE win), 0) / 1000.0 AS cost,
  count_if(requestmode = 2 AND iseffective = 1) AS impressions,
  count_if(requestmode = 3 AND iseffective = 1) AS clicks
FROM (
  SELECT *, iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 AS bid,
    iseffective = 1 AND isbilling = 1 AND iswin = 1
      AND NOT (isbid = 1 AND adorderid <> 0) AS win
  FROM r
) x
GROUP BY app
""".format(dictionary=APP_DICTIONARY_TAB_SQL)

APP_FUNNEL_LOOKUP_SQL = APP_FUNNEL_SQL.replace(APP_DICTIONARY_TAB_SQL, APP_DICTIONARY_COLON_SQL).replace(
    "\n    ELSE '未知' END AS app", " END AS app"
)

DEVICE_CODES_PER_RECORD_SQL = """
SELECT l.sessionid,
  coalesce(o.code, (SELECT code FROM device_codes WHERE dict_key = '4')) AS os_code,
  coalesce(n.code, (SELECT code FROM device_codes WHERE dict_key = 'NETWORKOTHER')) AS network_code,
  coalesce(c.code, (SELECT code FROM device_codes WHERE dict_key = 'OPERATOROTHER')) AS carrier_code
FROM ad_log l
LEFT JOIN device_codes o ON o.dict_key = CAST(l.client AS VARCHAR)
LEFT JOIN device_codes n ON n.dict_key = l.networkmannername
LEFT JOIN device_codes c ON c.dict_key = l.ispname
"""

_KEY_COLUMNS = [
    ("imei", "IM#"), ("mac", "MC#"), ("idfa", "ID#"), ("androidid", "AD#"), ("openudid", "OU#"),
    ("imeimd5", "IMM#"), ("macmd5", "MCM#"), ("idfamd5", "IDM#"), ("androididmd5", "ADM#"), ("openudidmd5", "OUM#"),
    ("imeisha1", "IMS#"), ("macsha1", "MCS#"), ("idfasha1", "IDS#"), ("androididsha1", "ADS#"),
    ("openudidsha1", "OUS#"),
]

USER_KEY_SQL_EXPR = "CASE " + " ".join(
    f"WHEN trim({c}) <> '' THEN '{p}' || {c}" for c, p in _KEY_COLUMNS
) + " END"

USER_KEY_PER_RECORD_SQL = f"SELECT sessionid, {USER_KEY_SQL_EXPR} AS user_key FROM ad_log"

USER_ALIASES_PER_RECORD_SQL = (
    "SELECT sessionid, list_sort(list_distinct(list_filter(["
    + ", ".join(f"CASE WHEN trim({c}) <> '' THEN '{p}' || {c} END" for c, p in _KEY_COLUMNS)
    + "], lambda x: x IS NOT NULL))) AS aliases FROM ad_log"
)

RECORDS_WITHOUT_USER_SQL = f"""
SELECT count_if(({USER_KEY_SQL_EXPR}) IS NOT NULL) AS with_user,
       count_if(({USER_KEY_SQL_EXPR}) IS NULL) AS without_user
FROM ad_log
"""
