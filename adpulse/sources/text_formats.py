"""Readers for stored text files: profiles, the person-to-alias map and name groups.

All formats are tab-separated lines whose first item is a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT64_PATTERN = r"\A[+-]?[0-9]+\z"


def _items(line: str = "line"):
    return F.split(F.col(line), "\t", -1)


def _keyed_items(lines: DataFrame, key: str, item: str) -> DataFrame:
    """(key, item) for every item after the key. The key is taken before the items are
    dealt out: beside them, it would be split off the whole line again for each one."""
    parts = _items()
    split = lines.where(F.col("line").isNotNull()).select(
        F.get(parts, 0).alias(key), F.slice(parts, 2, F.size(parts) - 1).alias("_rest")
    )
    return split.select(key, F.explode("_rest").alias(item))


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """(user_key, tag, weight) from lines 'key<TAB>tag:count<TAB>...'.

    Each item splits at its last ':' (tags may contain ':'). Items without ':' or whose
    count is not a 64-bit base-10 integer are skipped. Weights of a repeated (user_key,
    tag) add up, repeated lines included."""
    exploded = _keyed_items(lines, "user_key", "item")
    tag = F.regexp_extract("item", r"(?s)^(.*):([^:]*)$", 1)
    count_text = F.regexp_extract("item", r"(?s)^(.*):([^:]*)$", 2)
    count = F.when(count_text.rlike(INT64_PATTERN), count_text.try_cast("bigint"))
    parsed = exploded.where(F.col("item").contains(":")).select(
        "user_key", tag.alias("tag"), count.alias("count")
    )
    return (
        parsed.where(F.col("count").isNotNull())
        .groupBy("user_key", "tag")
        .agg(F.sum("count").cast("bigint").alias("weight"))
    )


def parse_identity_lines(lines: DataFrame) -> DataFrame:
    """(user_key, person_id) from lines 'person<TAB>alias<TAB>...', one row per distinct
    pair; empty aliases are skipped."""
    pairs = _keyed_items(lines, "person_id", "user_key")
    return pairs.where(F.col("user_key") != "").select("user_key", "person_id").distinct()


def parse_name_groups(lines: DataFrame) -> DataFrame:
    """(line_no, names): each line's tab-separated names, empty names dropped."""
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(*keep, F.array_remove(_items(), "").alias("names"))


def record_link_lines(links: DataFrame) -> DataFrame:
    """Text lines 'src dst' of links between records. Ids are URL-encoded, which leaves letters,
    digits and '-' as they are and keeps spaces and line breaks within an id apart from the
    format's own."""
    return links.select(F.concat_ws(" ", F.url_encode("src"), F.url_encode("dst")).alias("line"))


def parse_record_link_lines(lines: DataFrame) -> DataFrame:
    """(src, dst) from lines of `record_link_lines`, the ids exactly as they were."""
    ids = F.split("line", " ", -1)
    return lines.select(F.url_decode(F.get(ids, 0)).alias("src"), F.url_decode(F.get(ids, 1)).alias("dst"))


def parse_edge_lines(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(src, dst) from whitespace-separated 'src dst' lines whose ids are of `id_type`
    ("string" for record links); other lines are skipped."""
    parts = F.split(F.trim(F.col("line")), r"\s+", -1)
    edges = lines.select(
        F.get(parts, 0).try_cast(id_type).alias("src"),
        F.get(parts, 1).try_cast(id_type).alias("dst"),
    )
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
