"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of the
document's word shingles. Two fingerprints link if they differ in at most `max_distance` bits.

To find the links, a fingerprint is cut into `max_distance + 1` segments, set out in a ring.
If two fingerprints differ in at most `max_distance` bits, then some segment starts a chain
whose running number of differences stays within its share of the distance at every step:
0 in the first segment, at most 1 in the first two, at most 2 in the first three, and so on.
So the first segment and at least one half of the second are equal, which gives the key that
brings candidates together; the rest of the chain prunes them before the full comparison.

Equal fingerprints are merged before any comparison. Fingerprints that share a key are
compared in blocks of bounded size, and a block yields only the links of a spanning forest:
everything that is linked stays connected, without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.graph import connected_components
from adpulse.workspace import materialize

BITS = 64
# Fingerprints that one comparison block holds; a larger group is compared block by block.
BLOCK_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of the text's word shingles as a signed 64-bit integer. A-Z is
    lower-cased; fewer words than a shingle has make one shingle; no word gives 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(shingle_words: int):
    """A column function: text to fingerprint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of each segment of the ring."""
    m = max_distance + 1
    ends = [BITS * i // m for i in range(m + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _bits(fp: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))


def chain_keys(fp: Column, max_distance: int) -> Column:
    """Structs (start, half, a, b) of which two linked fingerprints have at least one in common."""
    ring = segments(max_distance)
    keys = []
    for i, (first, width) in enumerate(ring):
        nxt, nxt_width = ring[(i + 1) % len(ring)]
        half = nxt_width // 2
        # With one segment the whole fingerprint must agree.
        parts = [(nxt, half), (nxt + half, nxt_width - half)] if len(ring) > 1 else [(first, width)]
        for h, (at, w) in enumerate(parts):
            keys.append(F.struct(
                F.lit(i).alias("start"), F.lit(h).alias("half"),
                _bits(fp, first, width).alias("a"), _bits(fp, at, w).alias("b"),
            ))
    return F.array(*keys)


def chain_masks(start: int, max_distance: int) -> list[tuple[np.uint64, int]]:
    """(mask, allowed differences) of the chains of 2, 3, ... segments from `start`; the last
    covers all bits."""
    ring = segments(max_distance)
    masks, mask = [], 0
    for k in range(len(ring)):
        first, width = ring[(start + k) % len(ring)]
        mask |= ((1 << width) - 1) << first
        masks.append((np.uint64(mask), (k + 1) * max_distance // len(ring)))
    return masks[1:] or masks


def forest(fps: np.ndarray, masks: list[tuple[np.uint64, int]]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among `fps` by pairs that pass all masks."""
    left = fps
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.arange(len(left))
            for mask, most in masks:
                near = near[np.bitwise_count((left[near] ^ at) & mask) <= most]
            for other in left[near]:
                yield int(at), int(other)
            frontier.extend(left[near])
            left = np.delete(left, near)


def near_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """(src, dst) links that connect the distinct fingerprints in column `fp` wherever a path
    of links of at most `max_distance` bits does."""
    keyed = fps.select("fp", F.explode(chain_keys(F.col("fp"), max_distance)).alias("key"))
    crowded = (
        keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_ROWS)
        .select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    # Each pair of blocks of a crowded key is a group of its own.
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    blocked = (
        keyed.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fp", F.col("key.start").alias("start"),
                F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("grp"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        fp, start, grp = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
        cuts = np.flatnonzero(np.diff(grp)) + 1
        begins, ends = np.append(0, cuts), np.append(cuts, len(grp))
        links: list[tuple[int, int]] = []
        for a, b in zip(begins[ends - begins > 1], ends[ends - begins > 1]):
            links.extend(forest(np.unique(fp[a:b]).view(np.uint64), chain_masks(int(start[a]), max_distance)))
        ids = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.record_batch([pa.array(ids[:, 0]), pa.array(ids[:, 1])], ["src", "dst"])

    return (
        blocked.repartition("grp").sortWithinPartitions("grp")
        .mapInArrow(compare, "src bigint, dst bigint").distinct()
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, `fp` (its fingerprint) and `component`, the smallest key that
    it reaches by links of at most `max_distance` differing bits.

    Texts without words, null ones included, have fingerprint 0 and link like any other.
    Rows that repeat a key count as one document. A null key names no component: a document
    without a key takes the smallest key that it reaches, or null. Other columns are ignored."""
    spark = documents.sparkSession
    printed = materialize(
        documents.select(F.col(key), fingerprints(shingle_words)(F.col(text)).alias("fp")), spark, "simhash"
    )
    fps = materialize(printed.groupBy("fp").agg(F.min(key).alias("first"), F.max(key).alias("last")), spark, "simhash")
    labels = connected_components(near_links(fps, max_distance), fps.select(F.col("fp").alias("id")))
    named = fps.join(labels, fps["fp"] == labels["id"])
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = materialize(named.join(smallest, "component").select("fp", F.col("smallest").alias("component")), spark, "simhash")
    return printed.join(groups, "fp").select(key, "fp", "component")
