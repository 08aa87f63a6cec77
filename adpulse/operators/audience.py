"""Audience building on tag profiles: lookalike scores and click propensity.

Both work on the long profile form (user_key, tag, weight) and stay distributed: tag
statistics are aggregations keyed by tag, user statistics aggregations keyed by user,
and the two meet in joins where the tag-keyed side is broadcast only after its row
count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.lookup import bounded_broadcast
from adpulse.workspace import materialize


def most_common_tag(profiles: DataFrame, prefix: str) -> str | None:
    """The tag with `prefix` carried by the most users (ties: smallest tag), as the
    default seed of a lookalike audience. One row reaches the driver."""
    top = (
        profiles.where(F.col("tag").startswith(prefix))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.col("users").desc(), F.col("tag"))
        .first()
    )
    return top["tag"] if top else None


def tfidf_profiles(profiles: DataFrame, exclude_tags: list[str] | None = None) -> DataFrame:
    """(user_key, tag, x) with x = (1 + ln weight) * idf(tag), scaled so each user's
    vector has length 1. idf = ln((1 + users) / (1 + users with the tag)) + 1, so a tag
    every user carries still counts a little and a rare one counts most."""
    p = profiles.select("user_key", "tag", "weight").where(F.col("weight") > 0)
    if exclude_tags:
        p = p.where(~F.col("tag").isin(*exclude_tags))
    n_users = p.select("user_key").distinct().count()
    idf = p.groupBy("tag").agg(
        (F.log((1.0 + F.lit(n_users)) / (1.0 + F.count(F.lit(1)))) + 1.0).alias("idf")
    )
    x = p.join(bounded_broadcast(idf), "tag").select(
        "user_key", "tag", ((1.0 + F.log(F.col("weight").cast("double"))) * F.col("idf")).alias("x")
    )
    # The norm is a window over the user's rows: one shuffle by user, reused by the
    # aggregations by user downstream.
    norm = F.sqrt(F.sum(F.col("x") * F.col("x")).over(_by_user()))
    return x.withColumn("x", F.col("x") / norm)


def _by_user():
    from pyspark.sql import Window

    return Window.partitionBy("user_key")


def lookalike_scores(profiles: DataFrame, seed_users: DataFrame, exclude_tags: list[str] | None = None) -> DataFrame:
    """(user_key, in_seed, score): cosine similarity of every user's TF-IDF profile to
    the mean profile of the seed users (`seed_users` has a user_key column).

    Tags that define the seed should be passed in `exclude_tags`, or every seed user
    would match on them alone. Users sharing no tag with the seed score 0. No user is
    dropped; a segment is the users above a score or the top ones by score."""
    x = tfidf_profiles(profiles, exclude_tags)
    seed = seed_users.select("user_key").distinct().withColumn("in_seed", F.lit(True))
    n_seed = seed.count()
    if n_seed == 0:
        raise ValueError("the seed audience is empty")
    # Both are stored, since each is read several times below.
    spark = profiles.sparkSession
    seeded = materialize(x.join(seed, "user_key", "left"), spark, "lookalike_scores")
    centroid = materialize(
        seeded.where(F.col("in_seed"))
        .groupBy("tag")
        .agg((F.sum("x") / F.lit(n_seed)).alias("c")),
        spark, "lookalike_scores",
    )
    c_norm = centroid.agg(F.sqrt(F.sum(F.col("c") * F.col("c")))).first()[0] or 0.0
    scored = seeded.join(bounded_broadcast(centroid), "tag", "left")
    contrib = F.coalesce(F.col("x") * F.col("c"), F.lit(0.0))
    per_user = scored.groupBy("user_key").agg(
        F.coalesce(F.max("in_seed"), F.lit(False)).alias("in_seed"),
        F.sum(contrib).alias("dot"),
    )
    score = (F.col("dot") / F.lit(c_norm)) if c_norm > 0 else F.lit(0.0)
    return per_user.select("user_key", "in_seed", score.alias("score"))


def user_click_stats(records: DataFrame) -> DataFrame:
    """(user_key, impressions, clicks) over records that carry a user key."""
    return records.groupBy("user_key").agg(
        F.count_if((F.col("requestmode") == 2) & (F.col("iseffective") == 1)).alias("impressions"),
        F.count_if((F.col("requestmode") == 3) & (F.col("iseffective") == 1)).alias("clicks"),
    )


# Users whose key hashes to this bucket (of 5) are held out from training.
HOLDOUT_BUCKET = 0
HASH_FEATURES = 1 << 18


def in_training(key: str = "user_key") -> F.Column:
    """Deterministic 80/20 split of users by a hash of their key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(5)) != HOLDOUT_BUCKET


def click_propensity(
    profiles: DataFrame, stats: DataFrame, past: DataFrame | None = None, later: DataFrame | None = None,
    max_iter: int = 50, reg: float = 0.01,
) -> DataFrame:
    """(user_key, impressions, clicks, in_training, propensity) of each user in `profiles`.

    `past` are profiles of an earlier period and `later` the click counts that followed it. The
    model learns from these, so that no tag comes from the very clicks it is to foretell; without
    them it learns from `profiles` and `stats` themselves. With nobody to learn from, the
    propensity is null.

    A logistic regression learns P(user clicks at least once) from which tags the user
    carries (hashed into 2^18 binary features, so no vocabulary passes through the
    driver). It is fitted on 80% of users chosen by key hash and applied to all, so the
    other 20% measure how well it generalises. Training is MLlib's distributed L-BFGS:
    each iteration is one aggregation of gradients over the partitions."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    hashing = HashingTF(inputCol="tags", outputCol="features", numFeatures=HASH_FEATURES, binary=True)

    def users(tags: DataFrame, clicks: DataFrame) -> DataFrame:
        tag_sets = tags.groupBy("user_key").agg(F.collect_set("tag").alias("tags"))
        return hashing.transform(tag_sets.join(clicks, "user_key").withColumns({
            "label": (F.col("clicks") > 0).cast("double"),
            "in_training": in_training(),
        }))

    features = users(profiles, stats)
    learned = (features if past is None else users(past, later)).where(F.col("in_training"))
    # Stored, since training reads them more than once before it keeps them.
    learned = materialize(learned.select("label", "features"), profiles.sparkSession, "click_propensity")
    if learned.isEmpty():
        return features.select("user_key", "impressions", "clicks", "in_training", F.lit(None).cast("double").alias("propensity"))
    model = LogisticRegression(maxIter=max_iter, regParam=reg, standardization=False, family="binomial").fit(learned)
    scored = model.transform(features)
    return scored.select(
        "user_key", "impressions", "clicks", "in_training",
        vector_to_array("probability")[1].alias("propensity"),
    )
