"""A Merkle manifest of a table: one digest that vouches for every row, and a proof per row.

The rows of a group (say, a language) are the leaves of a binary tree in the order of their
keys; the groups' roots are the leaves of one more tree. A node without a partner is hashed
alone.

Trees are cut into aligned subtrees of 256 leaves, one stored row each. A subtree's digests lie
in van Emde Boas order: the upper half of its levels first, then the subtrees below them one
after the other, each laid out the same way. So a path from leaf to root touches few stretches
of memory, whatever their size. The subtrees' roots are the leaves of the next layer, which is
cut in the same way until one root is left; 256 times fewer rows remain with each layer.

A proof is text: level by level from the leaf up, `<` or `>` and the digest of the partner on
that side, or `-` where there is none.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.llm.numbering import numbered
from adpulse.operators.lookup import bounded_broadcast
from adpulse.workspace import materialize

HEIGHT = 8  # of a stored subtree of 256 leaves
DIGEST = 32  # bytes


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values as text, each with its length in bytes; `-` for null."""
    parts = []
    for c in columns:
        value = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def join_digests(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each depth from the root down, where a tree of that many levels keeps its nodes."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    upper, lower = addresses(top), addresses(levels - top)
    begins = (1 << top) - 1 + np.arange(1 << top) * ((1 << (levels - top)) - 1)
    return upper + [(begins[:, None] + places).reshape(-1) for places in lower]


def top_depth(size: int, height: int) -> int:
    """The depth at which a subtree ends that belongs to a layer of `size` nodes: 0, or deeper if
    these are fewer than a subtree holds."""
    return max(0, height - (size - 1).bit_length())


def build_subtree(leaves: list[str], size: int, height: int) -> tuple[str, bytes]:
    """(digest at the top, the digests of all nodes in their layout)."""
    store = np.zeros(((2 << height) - 1, DIGEST), np.uint8)
    nodes = leaves
    for depth in range(height, top_depth(size, height) - 1, -1):
        if depth < height:
            nodes = [join_digests(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        store[addresses(height + 1)[depth][:len(nodes)]] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, DIGEST)
    return nodes[0], store.tobytes()


def subtree_proofs(store: bytes, leaves: int, size: int, height: int, above: str) -> list[str]:
    """The proof of each leaf; `above` is that of the subtree's top."""
    digests = np.frombuffer(store, np.uint8).reshape(-1, DIGEST)
    proofs = [above]
    for depth in range(top_depth(size, height) + 1, height + 1):
        count = -(-leaves >> (height - depth))
        text = digests[addresses(height + 1)[depth][:count]].tobytes().hex()
        partner = [("<" if p & 1 else ">") + text[64 * (p ^ 1):64 * (p ^ 1) + 64] if p ^ 1 < count else "-" for p in range(count)]
        proofs = [partner[p] + proofs[p >> 1] for p in range(count)]
    return proofs


def fold_proof(leaf: str, proof: str) -> str:
    """The root that a leaf's digest and its proof lead to."""
    at = 0
    while at < len(proof):
        side, partner = proof[at], proof[at + 1:at + 65]
        if side == "-":
            leaf, at = join_digests(leaf), at + 1
        else:
            leaf, at = join_digests(partner, leaf) if side == "<" else join_digests(leaf, partner), at + 65
    return leaf


LAYER = "tree string, position bigint, size bigint, digest string, store binary"


def _build_layers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The stored subtrees over `leaves` (tree, position, size, digest), those over their tops,
    and so on. `size` is how many nodes the tree has in a layer; at 1 the tree is done."""

    def build(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        size = int(nodes["size"].iloc[0])
        top, store = build_subtree(nodes["digest"].tolist(), size, height)
        return pd.DataFrame([(*key, -(-size >> height), top, store)], columns=["tree", "position", "size", "digest", "store"])

    layers, open_ = [], leaves
    while not layers or not open_.isEmpty():
        subtrees = open_.select("tree", "position", "size", "digest").groupBy("tree", F.shiftright("position", height).alias("block")).applyInPandas(build, LAYER)
        layers.append(materialize(subtrees, leaves.sparkSession, "merkle"))
        open_ = layers[-1].where("size > 1")
    return layers


def _prove(leaves: DataFrame, layers: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """`leaves` with `subroot`, `root` and `proof`, given those of the trees' tops by `tree`."""

    def prove_below(rows: DataFrame, subtrees: DataFrame) -> DataFrame:
        def prove(nodes: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            nodes, top = nodes.sort_values("position"), held.iloc[0]
            proofs = subtree_proofs(top["store"], len(nodes), int(nodes["size"].iloc[0]), height, top["proof"])
            return nodes.assign(subroot=top["subroot"], root=top["root"], proof=proofs)

        schema = StructType([*rows.schema, *(StructField(c, StringType()) for c in ("subroot", "root", "proof"))])
        return rows.groupBy("tree", F.shiftright("position", height).alias("block")).cogroup(subtrees.groupBy("tree", "position")).applyInPandas(prove, schema)

    held = None
    for below, layer in zip(reversed([leaves, *(x.where("size > 1") for x in layers[:-1])]), reversed(layers)):
        done = layer.where("size = 1").join(tops, "tree")
        held = done if held is None else held.unionByName(done)
        held = prove_below(below, held)
    return held


def verify_rows(
    rows: DataFrame, group: str, key: str, recorded: str = "recorded", found: str = "found", height: int = HEIGHT
) -> DataFrame:
    """Builds the manifest of `rows` and checks each row against it.

    `recorded` is the digest of each row when the manifest is made, `found` its digest at the
    time of the check. Returns `key`, `leaf` (as recorded), `subroot` of its group, `root`,
    `proof`, `folded_root` (where the digest found and the proof lead) and `verified`.

    Groups are in the order of their text, null first; rows in the order of their keys, null
    first, and of their digests. Repeated rows are leaves of their own. An empty table has no
    root and gives no row. Other columns are ignored."""
    chosen = materialize(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.col(recorded).alias("digest"), F.col(found).alias("found"),
    ), rows.sparkSession, "merkle")
    order = ["tree", "key", "digest", "found"]
    leaves = numbered(chosen.repartitionByRange(*order).sortWithinPartitions(*order), "merkle")
    trees = materialize(
        leaves.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")), rows.sparkSession, "merkle"
    )
    leaves = leaves.join(bounded_broadcast(trees), "tree").withColumn("position", F.col("position") - F.col("first")).drop("first")
    layers = _build_layers(leaves, height)

    subroots = layers[0].where("size = 1")
    for layer in layers[1:]:
        subroots = subroots.unionByName(layer.where("size = 1"))
    subroots = numbered(subroots.select("tree", "digest").repartitionByRange("tree").sortWithinPartitions("tree"), "merkle")
    subroots = subroots.select(
        F.lit("").alias("tree"), "position", F.lit(trees.count()).cast("bigint").alias("size"), "digest", F.col("tree").alias("group")
    )
    upper = _build_layers(subroots, height)
    root = upper[-1].select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.lit("").alias("proof"))
    tops = materialize(
        _prove(subroots, upper, root, height).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"),
        rows.sparkSession, "merkle",
    )

    @F.pandas_udf("string")
    def fold(digests: pd.Series, proofs: pd.Series) -> pd.Series:
        return pd.Series([fold_proof(d, p) for d, p in zip(digests, proofs)], dtype=object)

    return (
        _prove(leaves, layers, tops, height)
        .select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", fold("found", "proof").alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
