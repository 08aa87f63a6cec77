"""Identity jobs: persons from device identifiers, and person-level profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import user_key
from adpulse.operators import identity
from adpulse.operators.funnel import MEASURES, funnel_report
from adpulse.operators.graph import connected_components
from adpulse.operators.profiles import merge_profiles, profile_lines, records_with_user, user_profiles
from adpulse.plans.common import Tables
from adpulse.sinks.files import write_text_lines
from adpulse.sources.text_formats import (
    parse_identity_lines, parse_profile_lines, parse_record_link_lines, record_link_lines,
)
from adpulse.plans.tagging import PARSE_PROFILE_LINES_SQL
from adpulse.workspace import materialize, scratch_path


def resolve_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alias with its person (smallest alias of its linked set)."""
    return identity.resolve_identities(Tables(spark, tables_dir).ad_log)


def resolve_identities_without_placeholders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity resolution that ignores placeholder identifiers."""
    return identity.resolve_identities(Tables(spark, tables_dir).ad_log, ignore_placeholders=True)


def identity_graph_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The identity job: writes the record-link edges and the identity map as text, and
    returns the map (user_key, person_id)."""
    log = Tables(spark, tables_dir).ad_log
    base = target or scratch_path(spark, "identity_graph")
    edges = identity.link_records(log)
    write_text_lines(record_link_lines(edges), f"{base}/record_links")
    persons = materialize(identity.resolve_identities(log), spark, "identity_map")
    write_text_lines(identity.identity_map_lines(persons), f"{base}/identity_map")
    return persons


def identity_map_update_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The stored person map updated with the log, written as text and returned."""
    t = Tables(spark, tables_dir)
    updated = identity.update_identity_map(parse_identity_lines(t.identity_lines), t.ad_log)
    updated = materialize(updated, spark, "identity_map")
    write_text_lines(identity.identity_map_lines(updated), target or scratch_path(spark, "identity_map_text"))
    return updated


def person_map_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the log changes in the stored person map, as pairs to add and to remove."""
    t = Tables(spark, tables_dir)
    return identity.identity_map_changes(parse_identity_lines(t.identity_lines), t.ad_log)


def record_groups_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every log record with the smallest record of its person. The links between records are
    written as text, and the groups are built from what the files hold."""
    path = target or scratch_path(spark, "record_links")
    write_text_lines(record_link_lines(identity.link_records(Tables(spark, tables_dir).ad_log)), path)
    links = parse_record_link_lines(spark.read.text(path).withColumnRenamed("value", "line"))
    return connected_components(links).select(F.col("id").alias("sessionid"), "component")


def person_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The independent-rule funnel per resolved person. Records are summed per user key first,
    so a key that very many records share joins its person as one row."""
    log = Tables(spark, tables_dir).ad_log
    per_key = funnel_report(records_with_user(log), ["user_key"])
    joined = per_key.join(identity.resolve_identities(log), "user_key")
    return joined.groupBy("person_id").agg(*[F.sum(m).alias(m) for m in MEASURES])


def link_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star edges between records sharing an identifier."""
    return identity.link_records(Tables(spark, tables_dir).ad_log)


def shared_identifier_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, rows and user keys per alias."""
    return identity.shared_identifier_counts(Tables(spark, tables_dir).ad_log)


def person_reach_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct persons, user keys and records per province and city."""
    log = Tables(spark, tables_dir).ad_log
    persons = identity.resolve_identities(log)
    keyed = log.select("provincename", "cityname", user_key().alias("user_key")).where(
        F.col("user_key").isNotNull()
    )
    # One row per area and key, so that a key that very many records share is one row.
    keyed = keyed.groupBy("provincename", "cityname", "user_key").agg(F.count(F.lit(1)).alias("n"))
    joined = keyed.join(persons, "user_key", "left")
    return joined.groupBy("provincename", "cityname").agg(
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct("user_key").alias("user_keys"),
        F.sum("n").alias("records"),
    )


def parse_identity_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored person-to-alias map, one row per (alias, person)."""
    return parse_identity_lines(Tables(spark, tables_dir).identity_lines)


def save_person_profiles(spark: SparkSession, profiles: DataFrame, target: str) -> DataFrame:
    stored = materialize(profiles, spark, "person_profiles")
    write_text_lines(profile_lines(stored, key="person_id"), target)
    return stored


def person_profiles_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stored user profiles merged into person profiles through the stored identity map,
    written as text lines (person, then tab-separated tag:weight)."""
    t = Tables(spark, tables_dir)
    merged = merge_profiles(parse_profile_lines(t.profile_lines), parse_identity_lines(t.identity_lines))
    return save_person_profiles(spark, merged, target or scratch_path(spark, "person_profiles"))


def person_profiles_from_log_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """End to end: log to user profiles, log to persons, merged person profiles as text."""
    t = Tables(spark, tables_dir)
    profiles = user_profiles(t.ad_log, t.taggers())
    persons = identity.resolve_identities(t.ad_log)
    merged = merge_profiles(profiles, persons)
    return save_person_profiles(spark, merged, target or scratch_path(spark, "person_profiles_from_log"))


# Reference SQL (DuckDB dialect, tables as views under their names).

PARSE_IDENTITY_LINES_SQL = """
SELECT DISTINCT user_key, person_id FROM (
  SELECT s[1] AS person_id, unnest(s[2:]) AS user_key FROM (SELECT string_split(line, chr(9)) AS s FROM identity_lines)
) WHERE user_key <> ''
"""

PERSON_PROFILES_SQL = f"""
SELECT i.person_id, p.tag, CAST(sum(p.weight) AS BIGINT) AS weight
FROM ({PARSE_PROFILE_LINES_SQL}) p JOIN ({PARSE_IDENTITY_LINES_SQL}) i USING (user_key)
GROUP BY i.person_id, p.tag
"""
