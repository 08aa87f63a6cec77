"""Close ties and central people in a graph of friends.

Two people are friends if a link joins them in either direction; repeated links and links of a
person to themselves change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import materialize


def friend_pairs(links: DataFrame) -> DataFrame:
    """Distinct (a, b) with a < b of links (src, dst). Links without both ends are left out."""
    return links.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("friend")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("a").alias("friend"))
    )


def mutual_friends(links: DataFrame) -> DataFrame:
    """(id_a, id_b, common) for each pair of friends, id_a < id_b: how many people are friends of
    both; 0 if nobody is.

    People are ranked by their number of friends. Each keeps a list of the friends that rank
    higher, which is short even for someone whom everybody knows: with m pairs in all, at most
    sqrt(2 m) people can rank above anyone. Three people who know each other are then found just
    once, where the lists of the lower two have the third in common."""
    spark = links.sparkSession
    pairs = materialize(friend_pairs(links), spark, "mutual-friends")
    # Stored, so that joins can split the rows of people with very many friends.
    degrees = materialize(_both_ways(pairs).groupBy("id").agg(F.count(F.lit(1)).alias("friends")), spark, "mutual-friends")
    a, b = (degrees.select(F.col("id").alias(x), F.struct("friends", "id").alias(f"rank_{x}")) for x in "ab")
    ranked = pairs.join(a, "a").join(b, "b")
    higher = materialize(
        ranked.select(F.least("rank_a", "rank_b")["id"].alias("id"), F.greatest("rank_a", "rank_b")["id"].alias("friend"))
        .groupBy("id").agg(F.collect_list("friend").alias("higher")), spark, "mutual-friends",
    )
    met = (
        higher.select(F.col("id").alias("low"), F.col("higher").alias("known"), F.explode("higher").alias("mid"))
        .join(higher.select(F.col("id").alias("mid"), "higher"), "mid")
        .select("low", "mid", F.array_intersect("known", "higher").alias("top"))
        .where(F.size("top") > 0)
    )

    def tie(x, y, n):
        return F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), n.cast("bigint").alias("n"))

    # Every three friends count once for each of their three ties.
    ties = F.concat(
        F.array(tie(F.col("low"), F.col("mid"), F.size("top"))),
        F.transform("top", lambda t: tie(F.col("low"), t, F.lit(1))),
        F.transform("top", lambda t: tie(F.col("mid"), t, F.lit(1))),
    )
    common = met.select(F.explode(ties).alias("tie")).groupBy("tie.a", "tie.b").agg(F.sum("tie.n").alias("n"))
    return pairs.join(common, ["a", "b"], "left").select(
        F.col("a").alias("id_a"), F.col("b").alias("id_b"), F.coalesce("n", F.lit(0)).cast("bigint").alias("common")
    )


def friend_rank(links: DataFrame, people: DataFrame, follow: float = 0.85, error: float = 1e-5, max_rounds: int = 200) -> DataFrame:
    """(id, score) of everyone in `people` (id) or `links`: how often a piece of news is with them
    that passes from friend to friend with probability `follow`, and else, or from someone
    without friends, to anybody. Scores add up to 1.

    People without friends all score the same, which follows from their number alone. It is also
    what everybody has at least; the rest is solved by Chebyshev iteration, which needs about a
    third of the rounds of passing scores on, since friendship has no direction. Each round writes
    one table, by merge joins: to broadcast scores in every round would pass them through the driver.
    The largest change left, measured by that least score, bounds the relative error of every
    score, so the loop ends once it is below `error`. RuntimeError after `max_rounds`."""
    spark = links.sparkSession
    pairs = materialize(friend_pairs(links), spark, "friend-rank")
    friends = materialize(_both_ways(pairs), spark, "friend-rank")
    ids = people.select("id").unionByName(links.select(F.col("src").alias("id"))).unionByName(links.select(F.col("dst").alias("id")))
    degrees = friends.groupBy("id").agg(F.count(F.lit(1)).alias("friends"))
    everyone = materialize(
        ids.where(F.col("id").isNotNull()).distinct().join(degrees.hint("merge"), "id", "left"), spark, "friend-rank"
    )
    total, alone = everyone.agg(F.count(F.lit(1)), F.count_if(F.col("friends").isNull())).head()
    if not total:
        return everyone.select("id", F.lit(0.0).alias("score"))
    least = (1 - follow) / (total - follow * alone)

    # Scores in units of the least one; `before` is the round before.
    state = everyone.where("friends is not null").select("id", "friends", F.lit(1.0).alias("score"), F.lit(0.0).alias("before"))
    weight = 1.0
    for step in range(max_rounds):
        received = (
            friends.join(state.select("id", (F.col("score") / F.col("friends")).alias("part")).hint("merge"), "id")
            .groupBy(F.col("friend").alias("id")).agg(F.sum("part").alias("received"))
        )
        passed = 1 + follow * F.col("received")
        state = materialize(
            state.join(received.hint("merge"), "id").select(
                "id", "friends", (weight * (passed - F.col("before")) + F.col("before")).alias("score"),
                F.col("score").alias("before"), F.abs(passed - F.col("score")).alias("left"),
            ), spark, "friend-rank",
        )
        # `left` belongs to the scores of the round before.
        if (state.agg(F.max("left")).head()[0] or 0.0) <= error:
            break
        weight = 1 / (1 - follow**2 / 2) if step == 0 else 1 / (1 - follow**2 * weight / 4)
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    return state.select("id", (F.col("before") * least).alias("score")).unionByName(
        everyone.where("friends is null").select("id", F.lit(least).alias("score"))
    )
