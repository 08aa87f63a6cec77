"""Formats preference data: pairs of a chosen and a rejected conversation.

The turns that both conversations begin with are the prompt, rendered once. The rest of each
conversation is a completion, of which only some roles' turns are trained on; the others are
masked. The result has one row per turn, so a conversation of any length is never gathered
into one row or task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import materialize

TURN = "<|im_start|>%s\n%s<|im_end|>\n"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained_roles: Sequence[str] = ("assistant",), template: str = TURN,
) -> DataFrame:
    """(key, part, turn, content, trained): the turns of each pair, in the order of `turn`.

    `part` is "prompt" for turns in the longest prefix that both conversations share, else
    "chosen" or "rejected"; `content` is the turn in `template`; `trained` is the mask, true for
    the turns of `trained_roles` outside the prompt.

    Both tables have one row per turn. Null roles and texts render as empty strings, and null
    equals null. Turns repeated under one number count as one if they are equal, and end the
    shared prefix if not. A conversation without its counterpart, or one that is all of the
    other's beginning, leaves one side without completion rows. Rows with a null key or turn
    belong to no conversation and are left out. Other columns are ignored."""

    def turns(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
            F.lit(side).alias("side"),
        ).where(F.col("key").isNotNull() & F.col("turn").isNotNull())

    spark = chosen.sparkSession
    both = turns(chosen, 1).unionByName(turns(rejected, 2)).distinct()
    # A turn belongs to both sides if each has it once and the two are equal.
    at = both.groupBy("key", "turn").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("side").alias("sides"),
        F.count_distinct(F.struct(F.coalesce(F.xxhash64("role", "text", F.isnull("role"), F.isnull("text")), F.lit(0)))).alias("texts"),
    )
    shared = (F.col("rows") == 2) & (F.col("sides") == 3) & (F.col("texts") == 1)
    splits = materialize(at.groupBy("key").agg(F.min(F.when(~shared, F.col("turn"))).alias("split")), spark, "chat-pairs")
    in_prompt = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    placed = both.join(splits, "key").where(~in_prompt | (F.col("side") == 1))
    return placed.select(
        F.col("key").alias(key),
        F.when(in_prompt, "prompt").when(F.col("side") == 1, "chosen").otherwise("rejected").alias("part"),
        F.col("turn").alias(turn),
        _render(F.col("role"), F.col("text"), template).alias("content"),
        (~in_prompt & F.coalesce(F.col("role").isin(*trained_roles), F.lit(False))).alias("trained"),
    )


def _render(role: Column, text: Column, template: str) -> Column:
    return F.format_string(template, F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
