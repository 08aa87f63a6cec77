"""What tags have in common: sets of tags that records often carry together, and users that two
tags share."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.lookup import bounded_broadcast
from adpulse.workspace import materialize

# 2 ** 14 values a sketch: estimates are off by about 0.8% of the users of both tags.
SKETCH_BITS = 14


def tag_combinations(tagged: DataFrame, percent: int = 1) -> DataFrame:
    """(tags, records, clicks) for each set of two or more tags that at least `percent` percent of
    all records of `tagged` carry together; `clicks` counts those whose `click` is true.

    `tagged` has a sorted array `tags` without repeats and a boolean `click`. Sets grow by one tag
    at a time, and only sets that are frequent themselves grow. Records with the same tags left to
    add are one row with a count, so a common set of tags is no hot group."""
    spark = tagged.sparkSession
    sums = [F.sum("records").alias("records"), F.sum("clicks").alias("clicks")]
    whole = materialize(
        tagged.groupBy("tags").agg(F.count(F.lit(1)).alias("records"), F.count_if("click").alias("clicks")), spark, "tag_sets"
    )
    total = whole.agg(F.sum("records")).head()[0] or 0
    often = F.col("records") * 100 >= total * percent
    singles = whole.select(F.explode("tags").alias("tag"), "records").groupBy("tag").agg(F.sum("records").alias("records"))
    # At most 100 / percent times as many as a record has tags on average.
    frequent = [r.tag for r in singles.where(often).select("tag").collect()]
    # `later` holds the tags by which a set can still grow; each set is built in ascending order.
    grown = whole.select(
        F.array().cast("array<string>").alias("tags"),
        F.array_intersect("tags", F.array(*map(F.lit, frequent)).cast("array<string>")).alias("later"), "records", "clicks",
    ).groupBy("tags", "later").agg(*sums)
    found = []
    while True:
        longer = grown.select("tags", "later", "records", "clicks", F.posexplode("later").alias("at", "tag")).select(
            F.concat("tags", F.array("tag")).alias("tags"), F.expr("slice(later, at + 2, size(later))").alias("later"), "records", "clicks"
        )
        longer = materialize(longer.groupBy("tags", "later").agg(*sums), spark, "tag_sets")
        sets = materialize(longer.groupBy("tags").agg(*sums).where(often), spark, "tag_sets")
        found.append(sets)
        if sets.isEmpty():
            break
        grown = longer.where(F.size("later") > 0).join(bounded_broadcast(sets.select("tags")), "tags", "left_semi")
    result = found[0]
    for sets in found[1:]:
        result = result.unionByName(sets)
    return result.where(F.size("tags") > 1)


def daily_audiences(carried: DataFrame) -> DataFrame:
    """(day, tag, users): a sketch of the distinct users of each tag and day, from rows of day,
    user_key and tag. A null day is a day of its own."""
    return carried.groupBy("day", "tag").agg(F.theta_sketch_agg("user_key", SKETCH_BITS).alias("users"))


def wide_tags(carried: DataFrame, percent: int = 2) -> DataFrame:
    """The tags that at least `percent` percent of all distinct users carry, by exact counts."""
    pairs = carried.select("user_key", "tag").distinct()
    users = carried.select("user_key").distinct().count()
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * 100 >= users * percent).select("tag")


def audience_overlap(
    audiences: DataFrame, tags: list[str], first_day: datetime.date | None = None, last_day: datetime.date | None = None
) -> DataFrame:
    """(tag_a, tag_b, shared_users, either_users) for each pair of `tags`: about how many users
    carry both and at least one of them, from the sketches that `daily_audiences` gives.

    With `first_day` or `last_day` only days in that range count, without them the null day too.
    Users of several days count once. A tag without users there shares none."""
    if first_day:
        audiences = audiences.where(F.col("day") >= F.lit(first_day))
    if last_day:
        audiences = audiences.where(F.col("day") <= F.lit(last_day))
    spark = audiences.sparkSession
    names = spark.createDataFrame([(t,) for t in sorted(set(tags))], "tag string")
    whole = audiences.join(F.broadcast(names), "tag").groupBy("tag").agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
    whole = materialize(whole, spark, "audiences")
    listed = F.array(*map(F.lit, sorted(set(tags)))).cast("array<string>")
    pairs = names.select(F.col("tag").alias("tag_a"), F.explode(F.filter(listed, lambda t: t > F.col("tag"))).alias("tag_b"))
    a, b = (whole.select(F.col("tag").alias(f"tag_{x}"), F.col("users").alias(x)) for x in "ab")
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    either = F.theta_sketch_estimate(F.coalesce(F.theta_union("a", "b", SKETCH_BITS), "a", "b"))
    return pairs.join(a, "tag_a", "left").join(b, "tag_b", "left").select(
        "tag_a", "tag_b", *(F.coalesce(n.cast("double"), F.lit(0.0)).alias(c) for n, c in ((both, "shared_users"), (either, "either_users")))
    )
