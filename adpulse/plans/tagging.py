"""Tagging jobs: per-record tags, user profiles and their text exports, reach counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import request_day, user_key
from adpulse.operators import tags as T
from adpulse.operators.profiles import profile_lines, records_with_user, user_profiles
from adpulse.plans.common import Tables
from adpulse.plans.records import USER_KEY_SQL_EXPR
from adpulse.sinks.files import write_text_lines
from adpulse.sinks.tables import add_weights, read_table_version, upsert
from adpulse.sources.text_formats import parse_profile_lines
from adpulse.workspace import materialize, scratch_path


def _per_record(log: DataFrame, tagger: T.Tagger) -> DataFrame:
    return T.sorted_tags(log, tagger).select("sessionid", "tags")


def tag_slot_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(Tables(spark, tables_dir).ad_log, T.tag_slot_type)


def tag_slot_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(Tables(spark, tables_dir).ad_log, T.tag_slot_name)


def tag_app_logged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _per_record(t.ad_log, T.app_logged_tagger(t.app_dict("colon")))


def tag_app_canonical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _per_record(t.ad_log, T.app_canonical_tagger(t.app_dict("colon")))


def tag_provider_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(Tables(spark, tables_dir).ad_log, T.tag_provider)


def tag_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(Tables(spark, tables_dir).ad_log, T.tag_channel)


def tag_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _per_record(t.ad_log, T.device_tagger(t.device_dict()))


def tag_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _per_record(t.ad_log, T.keyword_tagger(t.stop_words))


def tag_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(Tables(spark, tables_dir).ad_log, T.tag_area)


def tag_business_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _per_record(t.ad_log, T.business_tagger(t.business_areas()))


def tag_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default tag set of every record (records without a user key included)."""
    t = Tables(spark, tables_dir)
    return T.tag_records(t.ad_log, t.taggers()).select("sessionid", "tags")


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user key, the number of records carrying each tag of the default set."""
    t = Tables(spark, tables_dir)
    return user_profiles(t.ad_log, t.taggers())


def daily_user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User profiles per request day: the batches that a daily profile upsert applies.
    Records without a valid request time form a batch of their own, with a null day."""
    t = Tables(spark, tables_dir)
    return user_profiles(t.ad_log.withColumn("day", request_day("requestdate")), t.taggers(), by=["day"])


def profiles_with_device_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User profiles whose tag set also holds the device codes."""
    t = Tables(spark, tables_dir)
    return user_profiles(t.ad_log, t.taggers(device=True))


def save_profiles_as_text(spark: SparkSession, profiles: DataFrame, target: str) -> DataFrame:
    """Writes profiles as text lines (key, then tab-separated tag:weight) and returns the
    profiles from the same materialised copy, so they are computed once."""
    stored = materialize(profiles, spark, "profiles")
    write_text_lines(profile_lines(stored), target)
    return stored


def user_tag_profiles_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """User profiles with stop words applied to keywords, saved as text lines."""
    t = Tables(spark, tables_dir)
    profiles = user_profiles(t.ad_log, t.taggers(stop_words=True))
    return save_profiles_as_text(spark, profiles, target or scratch_path(spark, "user_tag_profiles"))


def profile_text_export_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """User profiles as text lines; returns the lines read back from the files."""
    t = Tables(spark, tables_dir)
    path = target or scratch_path(spark, "profile_text")
    write_text_lines(profile_lines(user_profiles(t.ad_log, t.taggers())), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_profile_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile lines in long form."""
    return parse_profile_lines(Tables(spark, tables_dir).profile_lines)


def profile_upsert_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Stored profiles plus today's profiles from the log, merged into a keyed profile
    table by adding weights; returns the new table version."""
    t = Tables(spark, tables_dir)
    path = table or scratch_path(spark, "profile_table")
    keys = ["user_key", "tag"]
    if read_table_version(spark, path) is None:
        upsert(spark, path, parse_profile_lines(t.profile_lines), keys)
    upsert(spark, path, user_profiles(t.ad_log, t.taggers()), keys, merge=add_weights(keys))
    return read_table_version(spark, path)


def keyword_tag_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and records per keyword tag (stop words applied)."""
    t = Tables(spark, tables_dir)
    tagged = T.keyword_tagger(t.stop_words)(records_with_user(t.ad_log), "tags")
    pairs = tagged.select("user_key", F.explode("tags").alias("tag"))
    return pairs.groupBy("tag").agg(
        F.count_distinct("user_key").alias("users"), F.count(F.lit(1)).alias("records")
    )


# log2 of the distinct-count sketches' size: a standard error of about 0.7%, and exact
# counts for small groups.
SKETCH_BITS = 14


def _distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def approx_tag_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users and exact records per tag, in one aggregation over the
    tagged records (sketches merge map-side; no per-user shuffle)."""
    t = Tables(spark, tables_dir)
    tagged = T.tag_records(records_with_user(t.ad_log), t.taggers())
    pairs = tagged.select("user_key", F.explode("tags").alias("tag"))
    return pairs.groupBy("tag").agg(
        _distinct_estimate("user_key").alias("users_estimate"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_users_per_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct user keys and exact records per province and city."""
    log = Tables(spark, tables_dir).ad_log.withColumn("user_key", user_key())
    return (
        log.where(F.col("user_key").isNotNull())
        .groupBy("provincename", "cityname")
        .agg(
            _distinct_estimate("user_key").alias("users_estimate"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def approx_winprice_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of win price per province."""
    log = Tables(spark, tables_dir).ad_log
    wins = log.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1))
    q = F.percentile_approx(F.col("winprice") / 1000.0, [0.5, 0.9, 0.99], 10000)
    return (
        wins.groupBy("provincename")
        .agg(F.count(F.lit(1)).alias("wins"), q.alias("_q"))
        .select("provincename", "wins", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )




# Reference SQL (DuckDB dialect, tables as views under their names) for the taggers
# that need no geohash: each gives one sorted, distinct tag list per record.

def _tags_sql(items: str, joins: str = "") -> str:
    return (
        "SELECT l.sessionid, coalesce(list_sort(list_distinct(list_filter("
        f"{items}, lambda x: x IS NOT NULL))), []::VARCHAR[]) AS tags FROM ad_log l {joins}"
    )


TAG_SLOT_TYPE_SQL = _tags_sql("[CASE WHEN l.adspacetype >= 0 THEN printf('LC%02d', l.adspacetype) END]")

TAG_SLOT_NAME_SQL = _tags_sql("[CASE WHEN trim(l.adspacetypename) <> '' THEN 'LN' || l.adspacetypename END]")

TAG_PROVIDER_SQL = _tags_sql(
    "[CASE WHEN l.adplatformproviderid > 0 THEN 'CN' || CAST(l.adplatformproviderid AS VARCHAR) END]"
)

TAG_CHANNEL_SQL = _tags_sql("[CASE WHEN trim(l.channelid) <> '' THEN 'CN' || l.channelid END]")

TAG_AREA_SQL = _tags_sql(
    "[CASE WHEN trim(l.provincename) <> '' THEN 'ZP' || l.provincename END, "
    "CASE WHEN trim(l.cityname) <> '' THEN 'ZC' || l.cityname END]"
)

_COLON_DICTIONARY_SQL = """(
  SELECT appid, arg_max(appname, line_no) AS appname FROM (
    SELECT line_no, substr(line, 1, strpos(line, ':') - 1) AS appid, substr(line, strpos(line, ':') + 1) AS appname
    FROM app_catalog WHERE file_name = 'dict/app_mapping.txt' AND strpos(line, ':') > 0
  ) GROUP BY appid
)"""

TAG_APP_LOGGED_SQL = _tags_sql(
    "['APP' || CASE WHEN trim(l.appname) <> '' THEN l.appname WHEN d.appname <> '' THEN d.appname "
    "WHEN trim(l.appid) <> '' THEN l.appid END]",
    f"LEFT JOIN {_COLON_DICTIONARY_SQL} d ON l.appid = d.appid",
)

TAG_APP_CANONICAL_SQL = _tags_sql(
    "['APP' || CASE WHEN d.appid IS NOT NULL THEN nullif(d.appname, '') "
    "WHEN trim(l.appname) <> '' THEN l.appname END]",
    f"LEFT JOIN {_COLON_DICTIONARY_SQL} d ON l.appid = d.appid",
)

TAG_DEVICE_SQL = _tags_sql(
    "[coalesce(o.code, (SELECT code FROM device_codes WHERE dict_key = '4')), "
    "coalesce(n.code, (SELECT code FROM device_codes WHERE dict_key = 'NETWORKOTHER')), "
    "coalesce(c.code, (SELECT code FROM device_codes WHERE dict_key = 'OPERATOROTHER'))]",
    "LEFT JOIN device_codes o ON o.dict_key = CAST(l.client AS VARCHAR) "
    "LEFT JOIN device_codes n ON n.dict_key = l.networkmannername "
    "LEFT JOIN device_codes c ON c.dict_key = l.ispname",
)

TAG_KEYWORDS_SQL = _tags_sql(
    "list_transform(list_filter(string_split(l.keywords, '|'), lambda x: length(x) BETWEEN 3 AND 8 "
    "AND NOT list_contains(sw.words, x)), lambda x: 'K' || replace(x, ':', ''))",
    ", (SELECT coalesce(list(word), []) AS words FROM stop_words) sw",
)

PARSE_PROFILE_LINES_SQL = """
WITH items AS (
  SELECT s[1] AS user_key, unnest(s[2:]) AS item FROM (SELECT string_split(line, chr(9)) AS s FROM profile_lines)
), parsed AS (
  SELECT user_key, regexp_extract(item, '^(.*):([^:]*)$', 1) AS tag,
         regexp_extract(item, '^(.*):([^:]*)$', 2) AS n
  FROM items WHERE strpos(item, ':') > 0
)
SELECT user_key, tag, CAST(sum(TRY_CAST(n AS BIGINT)) AS BIGINT) AS weight
FROM parsed WHERE regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS BIGINT) IS NOT NULL
GROUP BY user_key, tag
"""

KEYWORD_TAG_REACH_SQL = """
WITH sw AS (SELECT coalesce(list(word), []) AS words FROM stop_words),
k AS (
  SELECT """ + USER_KEY_SQL_EXPR + """ AS user_key,
    list_distinct(list_transform(list_filter(string_split(keywords, '|'), lambda x: length(x) BETWEEN 3 AND 8
      AND NOT list_contains(sw.words, x)), lambda x: 'K' || replace(x, ':', ''))) AS tags
  FROM ad_log, sw
)
SELECT tag, count(DISTINCT user_key) AS users, count(*) AS records
FROM (SELECT user_key, unnest(tags) AS tag FROM k WHERE user_key IS NOT NULL)
GROUP BY tag
"""
