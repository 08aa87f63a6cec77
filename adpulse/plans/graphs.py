"""Graph jobs: friend circles, close ties, central people and groups of co-occurring names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import friends, graph
from adpulse.plans.common import Tables
from adpulse.sources.text_formats import parse_name_groups


def _friend_components(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    people = t.people
    return graph.connected_components(t.friend_links, people.select("id")), people


def connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component (smallest member id) of every person and link endpoint."""
    return _friend_components(spark, tables_dir)[0]


def component_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids of each friendship component."""
    return graph.component_members(_friend_components(spark, tables_dir)[0])


def component_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person with their component and name."""
    cc, people = _friend_components(spark, tables_dir)
    return graph.component_names(cc, people)


def friend_circles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend circles with member ids and names."""
    cc, people = _friend_components(spark, tables_dir)
    return graph.component_circles(cc, people)


def cooccurrence_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name with the smallest name of its group."""
    return graph.cooccurrence_groups(parse_name_groups(Tables(spark, tables_dir).name_groups))


def name_group_circles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of linked names."""
    return graph.name_group_circles(parse_name_groups(Tables(spark, tables_dir).name_groups))


def mutual_friends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many friends each pair of friends has in common."""
    return friends.mutual_friends(Tables(spark, tables_dir).friend_links)


def friend_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central everyone is among their friends, with their names."""
    t = Tables(spark, tables_dir)
    people = t.people
    scores = friends.friend_rank(t.friend_links, people.select("id"))
    return scores.join(people.select("id", "name").hint("merge"), "id", "left").select("id", "name", "score")


# Reference SQL (DuckDB dialect, tables as views under their names).

MUTUAL_FRIENDS_SQL = """
WITH pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_links WHERE src <> dst),
friends AS (SELECT a AS x, b AS y FROM pairs UNION ALL SELECT b, a FROM pairs)
SELECT a AS id_a, b AS id_b, count(g.y) AS common
FROM pairs JOIN friends f ON f.x = a LEFT JOIN friends g ON g.x = b AND g.y = f.y GROUP BY a, b
"""
