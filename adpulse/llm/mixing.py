"""Mixes sources of documents to target weights.

Documents may belong to several sources. They are summed by membership pattern, and a
min-cost flow routes the words of the patterns to the quotas of their sources: the first use
of a word is free and each repetition costs more than the one before, so documents repeat
only where a quota can't be met otherwise. Each pattern then goes through its documents in the
order of a seeded hash and takes each that still fits its share.

The driver holds one row per pattern, never documents.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.workspace import materialize

ROWS_PER_BIN = 10_000
LAST = 1 << 62  # beyond every bin


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: dict[str | None, int], share: float = 1.5, weights: Sequence[float] = (3, 1, 2), most: float = 2.0
) -> dict[str | None, float]:
    """Words to take from each source: `share` of all words, divided by weight. Sources in the
    order of their code points, null last, take the weights in turn. No source gives more than
    `most` times its size; what it can't give is shared among the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s] if full else unit * weight[s])
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(patterns: dict[str, tuple[list, int]], targets: dict[str | None, float], copies: int) -> dict[str, int]:
    """Words to take from each pattern, given (sources, words) of each.

    Min-cost flow by successive cheapest paths from the patterns' words, of which the k-th
    copy costs k, to the sources' quotas."""
    cost: dict[tuple, dict[tuple, int]] = {}
    room: dict[tuple, dict[tuple, int]] = {}

    def edge(a: tuple, b: tuple, capacity: int, price: int) -> None:
        cost.setdefault(a, {})[b], cost.setdefault(b, {})[a] = price, -price
        room.setdefault(a, {})[b] = capacity
        room.setdefault(b, {}).setdefault(a, 0)

    start, end = ("start",), ("end",)
    endless = sum(n for _, n in patterns.values()) * copies + 1
    for name, (members, words) in patterns.items():
        for k in range(copies):
            edge(start, ("copy", name, k), words, k)
            edge(("copy", name, k), ("pattern", name), words, 0)
        for s in members:
            edge(("pattern", name), ("source", s), endless, 0)
    for s, words in targets.items():
        edge(("source", s), end, round(words), 0)
    while True:
        dist, via, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for b, free in room.get(a, {}).items():
                if free > 0 and dist[a] + cost[a][b] < dist.get(b, math.inf):
                    dist[b], via[b] = dist[a] + cost[a][b], a
                    queue.append(b)
        if end not in via:
            break
        path, b = [], end
        while b != start:
            path.append((via[b], b))
            b = via[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    return {n: sum(room[("pattern", n)][("copy", n, k)] for k in range(copies)) for n in patterns}


def fill(group: pd.DataFrame) -> pd.DataFrame:
    """Takes the documents of one bin that still fit, in the order of the draw."""
    group = group.sort_values(["_draw", "mix_size"], kind="stable").reset_index(drop=True)
    room, extra = int(group["_room"].iloc[0]) if len(group) else 0, []
    for size in group["mix_size"]:
        extra.append(int(size <= room))
        room -= size * extra[-1]
    return group.assign(mix_copies=group["mix_copies"] + extra)


def fill_steps(draws: DataFrame, shares: dict[str, int]) -> list[tuple[str, int, int, int, int]]:
    """(pattern, bin before, mark, most, room) of each step by which the patterns fill their
    shares: between the two bins every document of at most `most` words fits; in the bin at the
    mark, `room` words are left for those that fit one by one. What that bin can't use passes on
    to the bins behind it, as a further step."""
    spark = draws.sparkSession
    steps, open_ = [], {p: (-1, room) for p, room in shares.items()}
    while any(room for _, room in open_.values()):
        at = spark.createDataFrame([(p, *x) for p, x in open_.items() if x[1]], "_pattern string, _after bigint, _most bigint")
        fits = draws.join(F.broadcast(at), "_pattern").where(
            (F.col("_bin") > F.col("_after")) & F.col("mix_size").between(F.lit(1), F.col("_most"))
        )
        sums = fits.groupBy("_pattern", "_bin", "_most").agg(F.sum("mix_size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("_pattern").orderBy("_bin")) - F.col("words")
        marks = (
            sums.withColumn("before", before)
            .where((F.col("before") <= F.col("_most")) & (F.col("_most") < F.col("before") + F.col("words")))
            .select("_pattern", "_bin", (F.col("_most") - F.col("before")).alias("_room"))
        )
        there = fits.select("_pattern", "_bin", "_draw", "mix_size", F.lit(0).alias("mix_copies")).join(F.broadcast(marks), ["_pattern", "_bin"])
        used = there.groupBy("_pattern", "_bin").applyInPandas(fill, there.schema).groupBy("_pattern", "_bin", "_room").agg(
            F.sum(F.col("mix_size") * F.col("mix_copies")).alias("used")
        )
        marked = {p: (b, room, room - n) for p, b, room, n in used.collect()}
        for p, (after, most) in open_.items():
            mark, room, left = marked.get(p, (LAST, 0, 0)) if most else (LAST, 0, 0)
            steps.append((p, after, mark, most, room))
            open_[p] = (mark, left)
        open_ = {p: x for p, x in open_.items() if x[0] < LAST}
    return steps + [(p, after, LAST, 0, 0) for p, (after, _) in open_.items()]


def mix_sources(
    documents: DataFrame, sources: Column, share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
    copies: int = 2, seed: int = 42, key: str = "doc_id", text: str = "text",
) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """(documents with `mix_size`, their words, and `mix_copies`, how often the mix takes them;
    words of each source; target of each source).

    `sources` is the array of a document's sources; null is a source like any other. A document
    is taken whole, at most `copies` times. Documents without words fill no quota and may be
    taken or not. Equal keys draw equal hashes. Columns of those two names are replaced."""
    pattern = F.to_json(F.array_sort(F.array_distinct(sources)))
    # Each pattern has bins by its own size, so that a small one is filled from all its documents.
    bins = documents.sparkSession.createDataFrame(
        [(p, math.ceil(n / ROWS_PER_BIN)) for p, n in documents.groupBy(pattern).count().collect()], "_pattern string, _bins int"
    )
    # The documents' own columns are numbered on the way, so that no name can clash.
    carried = {f"_{i}": c for i, c in enumerate(documents.columns) if c not in ("mix_size", "mix_copies")}
    sized = (
        documents.select(
            *(F.col(f"`{c}`").alias(n) for n, c in carried.items()), word_count(F.col(text)).alias("mix_size"),
            pattern.alias("_pattern"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1).alias("_draw"),
        )
        .join(F.broadcast(bins), "_pattern")
        .withColumn("_bin", F.floor(F.col("_draw") / F.lit(2.0**63) * F.col("_bins")).cast("bigint"))
    )
    draws = materialize(sized.select("_pattern", "_bin", "_draw", "mix_size"), documents.sparkSession, "mixing")
    patterns = {r[0]: (json.loads(r[0]), r[1]) for r in draws.groupBy("_pattern").agg(F.sum("mix_size")).collect()}
    sizes: dict[str | None, int] = {}
    for members, words in patterns.values():
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, share, weights, float(copies))
    taken = route(patterns, targets, copies)

    # Whole copies for all, one more for the documents that fit the rest.
    whole = {p: divmod(taken[p], n) if n else (0, 0) for p, (_, n) in patterns.items()}
    steps = fill_steps(draws, {p: rest for p, (_, rest) in whole.items()})
    plan = documents.sparkSession.createDataFrame(
        [(*step, whole[step[0]][0]) for step in steps], "_of string, _after bigint, _mark bigint, _most bigint, _room bigint, _whole int"
    )
    planned = sized.join(
        F.broadcast(plan), (F.col("_pattern") == F.col("_of")) & (F.col("_bin") > F.col("_after")) & (F.col("_bin") <= F.col("_mark"))
    )
    clear = planned.where(F.col("_bin") < F.col("_mark")).withColumn(
        "mix_copies", F.col("_whole") + ((F.col("_most") > 0) & (F.col("mix_size") <= F.col("_most"))).cast("int")
    )
    marked = planned.where(F.col("_bin") == F.col("_mark")).withColumn("mix_copies", F.col("_whole"))
    filled = marked.groupBy("_pattern", "_bin").applyInPandas(fill, marked.schema)
    columns = [*(F.col(n).alias(c) for n, c in carried.items()), F.col("mix_size"), F.col("mix_copies")]
    return clear.select(columns).unionByName(filled.select(columns)), sizes, targets
