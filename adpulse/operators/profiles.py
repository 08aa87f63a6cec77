"""User and person tag profiles.

A profile is kept long: one row per (user_key, tag) with an integer weight, the number
of the user's records carrying the tag. Long form lets Spark combine counts map-side,
so a very active device adds rows to the shuffle only once per task and tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import user_key
from adpulse.operators.tags import Tagger, tag_records


def with_user_key(log: DataFrame, out: str = "user_key") -> DataFrame:
    """Adds the record's user key (first non-blank identifier with its kind prefix)."""
    return log.withColumn(out, user_key())


def records_with_user(log: DataFrame) -> DataFrame:
    """Records that carry a user key, with the key added."""
    return with_user_key(log).where(F.col("user_key").isNotNull())


def user_profiles(log: DataFrame, taggers: Sequence[Tagger], by: Sequence[str] = ()) -> DataFrame:
    """(user_key, tag, weight): per user, the number of records carrying each tag.

    Records without a user key are skipped; a tag counts once per record. With `by`, columns
    of the log that come first in the result, there is a profile for each of their values."""
    tagged = tag_records(records_with_user(log), taggers)
    pairs = tagged.select(*by, "user_key", F.explode("tags").alias("tag"))
    return pairs.groupBy(*by, "user_key", "tag").agg(F.count(F.lit(1)).alias("weight"))


def merge_profiles(profiles: DataFrame, identity_map: DataFrame) -> DataFrame:
    """(person_id, tag, weight): user profiles summed over each person's aliases.

    An alias mapped to several persons counts for each; unmapped profiles are dropped."""
    joined = profiles.join(identity_map.select("user_key", "person_id").hint("merge"), "user_key", "inner")
    return joined.groupBy("person_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def profile_lines(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """One text line per key: the key, then a tab and 'tag:weight' per tag in ascending
    tag order. The format asks for a whole profile on one line; the long form has no such
    limit."""
    items = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.transform(items, lambda s: F.concat(s["tag"], F.lit(":"), s["weight"].cast("string")))
    grouped = profiles.groupBy(key).agg(F.array_join(text, "\t").alias("_items"))
    return grouped.select(F.concat(F.col(key), F.lit("\t"), F.col("_items")).alias("line"))
