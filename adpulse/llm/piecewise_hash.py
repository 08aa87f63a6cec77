"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes ends a piece wherever its value meets a condition, so
an edit changes only the pieces around it. Each piece becomes one character of the signature.
The block size, the expected length of a piece, follows the text's length; a fingerprint holds
the signatures at that block size and at twice it:

    block size:signature:signature at twice the block size

Fingerprints are compared where they have a block size in common, by the edit distance of
the signatures (insertions and deletions).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.workspace import materialize

WINDOW = 7
LEAST_BLOCK = 3
# Pieces that a signature is expected to have at least; at most twice as many.
PIECES = 48
# In repetitive texts the condition holds too often or never. So a piece has at least a quarter
# of a block, and is cut where it reaches this many blocks.
LONGEST = 8
# Characters that two signatures must share in a row to be compared at all; fewer if they are
# shorter than three times that.
COMMON_RUN = 5
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

_STEP = np.uint32(0x01000193)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of each byte and the six before it."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data])
    value = np.zeros(len(data), np.uint32)
    for i in range(WINDOW):
        value = value * _STEP + padded[i:i + len(data)]
    return value ^ (value >> np.uint32(15))


def _starts(rolling: np.ndarray, block: int) -> np.ndarray:
    """Where the pieces start."""
    cuts = np.flatnonzero(rolling[:-1] % np.uint32(block) == block - 1) + 1
    cuts = np.concatenate([[0], cuts[np.diff(cuts, prepend=-block) > block // 4]])
    forced = np.diff(np.append(cuts, len(rolling))) // (LONGEST * block)
    first = np.repeat(np.cumsum(forced + 1) - forced - 1, forced + 1)
    return np.repeat(cuts, forced + 1) + (np.arange(len(first)) - first) * LONGEST * block


def _signature(data: np.ndarray, rolling: np.ndarray, block: int) -> str:
    starts = _starts(rolling, block)
    starts = starts[starts < len(data)]
    # A piece's hash: its bytes weighted by their place in the piece.
    place = np.arange(len(data), dtype=np.uint32) - np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.uint32)
    mixed = np.add.reduceat((data + np.uint32(1)) * (place * np.uint32(2654435761) + np.uint32(40503)), starts, dtype=np.uint32)
    return ALPHABET[(mixed ^ (mixed >> np.uint32(13))) * np.uint32(2246822519) >> np.uint32(26)].tobytes().decode()


@lru_cache(maxsize=1)  # of neighbours, the second text of a pair is the first of the next
def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null and empty texts have "3::"."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if not len(data):
        return f"{LEAST_BLOCK}::"
    rolling, block = _rolling(data), LEAST_BLOCK
    while len(data) > 2 * PIECES * block:
        block *= 2
    return f"{block}:{_signature(data, rolling, block)}:{_signature(data, rolling, 2 * block)}"


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, a bit per character of `a`."""
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    every = (1 << len(a)) - 1
    free = every
    for c in b:
        hit = free & at.get(c, 0)
        free = ((free + hit) | (free - hit)) & every
    return len(a) - free.bit_count()


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    shorter = min(len(a), len(b))
    run = min(COMMON_RUN, 1 + shorter // 3)
    if not shorter or {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    distance = len(a) + len(b) - 2 * common_length(a, b)
    return 1 - distance / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """0 (nothing in common, or no common block size) to 1 (equal fingerprints)."""
    (x, x1, x2), (y, y1, y2) = a.split(":"), b.split(":")
    if a == b:
        return 1.0
    pairs = {int(x): x1, 2 * int(x): x2}, {int(y): y1, 2 * int(y): y2}
    # The finer common block size has more to compare.
    common = sorted(pairs[0].keys() & pairs[1].keys())
    return min(0.999, _likeness(pairs[0][common[0]], pairs[1][common[0]])) if common else 0.0


def compare_with_next(documents: DataFrame, compare, result: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and the columns `result` that `compare(text, next text)` makes of each document and
    the one after it in ascending order of `key`; the first follows the last. Null texts are
    empty, null keys come first, equal keys follow in the order of their texts.

    Texts are sorted once over all partitions. A partition compares neighbours as they stream
    by; its last text and the first of the next partition meet in a table of one row each per
    partition."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
    fields = [pa.field(n, kinds[k]) for n, k in (f.split() for f in result.split(", "))]
    schema = pa.schema([pa.field("key", pa.int64()), *fields, pa.field("part", pa.int32()), pa.field("head", pa.string()), pa.field("tail", pa.string())])
    nothing = (None,) * len(fields)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                t = t.as_py() or ""
                if held is None:
                    rows.append((None, *nothing, part, t, None))
                else:
                    rows.append((held[0], *compare(held[1], t), None, None, None))
                held = k, t
            columns = zip(*rows) if rows else [[] for _ in schema]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        if held is not None:
            last = (held[0], *nothing, part, None, held[1])
            yield pa.record_batch([pa.array([c], f.type) for c, f in zip(last, schema)], schema=schema)

    ordered = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    found = materialize(
        ordered.mapInArrow(neighbours, f"key bigint, {result}, part int, head string, tail string"),
        documents.sparkSession, "neighbours",
    )
    tails = found.where(F.col("tail").isNotNull()).select("key", "part", "tail")
    heads = found.where(F.col("head").isNotNull()).select("part", "head")
    # One row per partition.
    numbers = heads.select("part", F.row_number().over(Window.orderBy("part")).alias("n"), F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("all"))
    following = numbers.select((F.when(F.col("n") == 1, F.col("all")).otherwise(F.col("n") - 1)).alias("n"), F.col("part").alias("next"))
    pairs = (
        tails.join(numbers.select("part", "n"), "part").join(following, "n")
        .join(heads.select(F.col("part").alias("next"), "head"), "next").select("key", "tail", "head")
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = (row["key"], *compare(row["tail"], row["head"]))
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], names=["key", *(f.name for f in fields)])

    inner = found.where(F.col("part").isNull()).drop("part", "head", "tail")
    return inner.unionByName(pairs.mapInArrow(meet, f"key bigint, {result}")).withColumnRenamed("key", key)
