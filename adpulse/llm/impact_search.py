"""Exact search for the vectors with the highest inner products, by an impact-ordered index.

A vector's components are postings: dimension, vector, value. The index groups them into
segments by impact, the binary magnitude of the value. A search adds up scores for all vectors
and many queries at once, segments of high impact first; a segment is kept as a matrix, so adding
it is one matrix product. After each level of impact, what the
remaining components can still add is bounded by their length times the query's. The search
stops when these bounds prove that few vectors can be among the best, and works out the exact
scores of those alone.

Queries and vectors meet in blocks, each a group of its own, so neither side is ever held whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most vectors and queries that a group holds, and that are scored at once.
BLOCK_ROWS, BLOCK_QUERIES = 65_536, 4096
SLICE_ROWS, SLICE_QUERIES = 8192, 256
# A search stops once this share of the vectors at most can be among the best.
POSSIBLE = 0.01


class ImpactIndex:
    """Segments of the postings of some integer vectors, by falling impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors).astype(np.float64)
        impact = np.frexp(size)[1]  # 2 ** (impact - 1) <= |value| < 2 ** impact; 0 for 0
        self.levels = []
        for level in sorted(set(np.unique(impact).tolist()) - {0}, reverse=True):
            segment = np.where(impact == level, vectors, 0).astype(np.float64)
            rest = np.sqrt((np.where(impact < level, size, 0.0) ** 2).sum(axis=1))
            self.levels.append((segment, rest))
        self.length = np.sqrt((size**2).sum(axis=1))

    def possible(self, queries: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
        """For each vector and query, whether the vector can be among the query's `k` best with a
        score of `least` or more. Some that can't may be left, none that can is missing."""
        weights = queries.T.astype(np.float64)
        length = np.sqrt((weights**2).sum(axis=0))
        scores = np.zeros((len(self.vectors), len(queries)))
        found = np.ones(scores.shape, bool)
        slack = 1e-9 * self.length  # far above the rounding of the sums
        unknown = len(scores) > k and np.isinf(least).any()
        for segment, rest in self.levels:
            scores += segment @ weights
            bound = (rest + slack)[:, None] * length
            if unknown:
                # The k-th best of the scores that are certain already.
                certain = np.partition((scores - bound).T, len(scores) - k)[:, len(scores) - k]
                least = np.maximum(least, certain)
            found = scores + bound >= least
            if found.mean() <= POSSIBLE:
                break
        return found


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of the `k` best vectors of each query, but for its own id."""
    if np.linalg.norm(queries.astype(float), axis=1).max() * np.linalg.norm(vectors.astype(float), axis=1).max() >= 2.0**63:
        raise OverflowError("an inner product may not fit into 64 bits")
    # Of equal vectors, only the k smallest ids and one that may be the query's own can be in a result.
    same = np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)
    order = np.lexsort((ids, same))
    first = np.flatnonzero(np.diff(same[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    kept = np.sort(order[place <= k])
    ids, vectors = ids[kept], vectors[kept]

    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    least = np.full(len(query_ids), -np.inf)
    for at in range(0, len(ids), SLICE_ROWS):
        index = ImpactIndex(vectors[at:at + SLICE_ROWS])
        for q in range(0, len(query_ids), SLICE_QUERIES):
            # One more than k, since the query's own row may be among them.
            found = index.possible(queries[q:q + SLICE_QUERIES], least[q:q + SLICE_QUERIES], k + 1)
            for j in np.flatnonzero(found.any(axis=0)):
                rows = np.flatnonzero(found[:, j])
                own = q + j
                scored = zip((-(index.vectors[rows] @ queries[own])).tolist(), ids[at + rows].tolist())
                best[own] = sorted([*best[own], *(x for x in scored if x[1] != query_ids[own])])[:k]
                if len(best[own]) == k:
                    least[own] = -best[own][-1][0]
    return [(int(query), i, -s) for query, rows in zip(query_ids, best) for s, i in rows]


def search(queries: DataFrame, vectors: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, `key`, score): the `k` rows of `vectors` with the highest inner products
    for each row of `queries`, its own key left out; ties go to the smaller key.

    Both tables hold `key` and `vector`, an array of integers; other columns are ignored. Rows
    with a null key, vector or component take no part. Vectors of different lengths don't meet.
    A query key that repeats is asked once, with its smallest vector; a key that repeats among
    `vectors` is found as often. A product that may exceed 64 bits stops the job."""

    def whole(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
        return kept.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))

    asked = whole(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    held = whole(vectors)
    n, m = held.count(), asked.count()
    parts = max(1, math.ceil(n / BLOCK_ROWS), math.isqrt(n) // 16)  # enough groups for small tables too
    query_parts = max(1, math.ceil(m / BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.select(
            "id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(own_parts)).alias(own),
            F.explode(F.expr(f"sequence(0L, {other_parts - 1}L)")).alias(other),
        )

    def match(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            rows = best_matches(
                left["id"].to_numpy(), np.stack(left["vector"].to_numpy()), right["id"].to_numpy(), np.stack(right["vector"].to_numpy()), k
            )
        return pd.DataFrame(rows, columns=["query_id", "id", "score"])

    groups = ("length", "part", "query_part")
    found = (
        dealt(asked, "query_part", query_parts, "part", parts).groupBy(*groups)
        .cogroup(dealt(held, "part", parts, "query_part", query_parts).groupBy(*groups))
        .applyInPandas(match, "query_id bigint, id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
