"""Placement of rows in shards with a hierarchical weighted hash tree.

The tree has regions, racks and shards. At every level each child draws
`-ln(u) / weight` from a hash of the row's key and the child's path, and the smallest draw
wins, so a child receives rows in proportion to its weight. A child's draw depends on
nothing but its own path and weight: changing a weight moves rows only into or out of the
subtrees whose weights change. A shard that is added as a region of its own therefore takes
rows only into itself.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one sorting group of the slot numbering holds on average.
ROWS_PER_BIN = 10_000


@dataclass(frozen=True)
class Node:
    """A shard (`shard` is set) or a group of nodes. A group weighs what its children weigh."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    shard_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.shard_weight


def storage_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0: `regions` regions of `racks` racks of `shards`."""
    return Node("", tuple(
        Node(f"region{g}", tuple(
            Node(f"rack{r}", tuple(
                Node(f"shard{s}", shard=(g * racks + r) * shards + s) for s in range(shards)
            )) for r in range(racks)
        )) for g in range(regions)
    ))


def add_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """`tree` with one more shard in a region of its own."""
    region = f"region{len(tree.children)}"
    leaf = Node("shard0", shard=shard, shard_weight=weight)
    return Node(tree.name, (*tree.children, Node(region, (Node("rack0", (leaf,)),))))


def shard_of(key: Column, node: Node, path: str = "") -> Column:
    """The shard number of each key. A null key is a key like any other."""
    if not node.children:
        return F.lit(node.shard)
    draws, places = [], []
    for i, child in enumerate(node.children):
        at = f"{path}/{child.name}"
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(at), key), 11)
        draws.append(F.struct((-F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / child.weight).alias("draw"), F.lit(i).alias("child")))
        places.append(shard_of(key, child, at))
    if len(places) == 1:
        return places[0]
    return F.get(F.array(*places), F.array_min(F.array(*draws))["child"])


def number_rows(df: DataFrame, group: str, order: Sequence[str], into: str) -> DataFrame:
    """Numbers the rows of each `group` from 0 without gaps.

    A group is dealt over bins by a hash of `order`; rows are sorted inside their bin only,
    and a bin starts where the bins before it end. So no task sorts a whole group. Rows that
    are equal in all of `order` share a bin and are numbered arbitrarily."""
    bins = math.ceil(max(1, df.count()) / ROWS_PER_BIN)
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(F.lit(into), *order), F.lit(bins)))
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bin").orderBy(*order))
    return (
        binned.withColumn("_rank", inside).join(starts, [group, "_bin"])
        .withColumn(into, F.col("_start") + F.col("_rank") - 1)
        .drop("_bin", "_rank", "_start")
    )


def assign_shards(documents: DataFrame, tree: Node, grown: Node, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, `size` (UTF-8 bytes of the text plus 1), `text_crc32`,
    its `shard` in `tree`, its `grown_shard` in the larger tree `grown`, and its `slot`, the
    gapless position in its shard. The text itself is not moved.

    A null text counts as an empty one; rows with a null key share one shard. Rows repeated
    as a whole keep one slot each. Other columns are ignored."""
    body = F.coalesce(F.col(text), F.lit(""))
    placed = documents.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).cast("int").alias("shard"),
        shard_of(F.col(key), grown).cast("int").alias("grown_shard"),
    )
    return number_rows(placed, "shard", [key, "text_crc32", "size"], "slot")
