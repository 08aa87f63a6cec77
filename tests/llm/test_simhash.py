import random

import numpy as np
import pytest
import xxhash
from llm.rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from adpulse.llm import simhash


def brute_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ")
             .replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(fps, distance):
    label = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= distance and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    base = [prose(rng, 300) for _ in range(6)]
    near = []
    for i in range(120):
        words = base[i % 6].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(["one", "two"])
        near.append(" ".join(words))
    texts = odd_texts() + near + [prose(rng, rng.randrange(1, 60)) for _ in range(100)]
    got = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    fps = [brute_fingerprint(t) for t in texts]
    assert [r.fp % 2**64 for r in got] == fps
    assert [r.component for r in got] == brute_components(fps, 3)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_no_link_is_lost_between_blocks(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    rng = random.Random(distance)
    fps = {rng.getrandbits(64) for _ in range(20)}
    for seed in list(fps):
        for _ in range(25):
            fps.add(seed ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    fps = sorted(fps)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fp bigint"), distance).collect()
    assert all((r.src ^ r.dst).bit_count() <= distance or ((r.src ^ r.dst) % 2**64).bit_count() <= distance for r in links)
    at = {x: i for i, x in enumerate(signed)}
    label = list(range(len(fps)))
    for r in links:
        a, b = sorted((label[at[r.src]], label[at[r.dst]]))
        label = [a if x == b else x for x in label]
    assert label == brute_components(fps, distance)


def test_empty_table_and_null_keys(spark):
    empty = documents(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    odd = documents(spark, ["a b c", "a b c", "d e f"]).withColumn("doc_id", F.when(F.col("doc_id") != 0, F.col("doc_id")))
    odd = odd.withColumn("fp", F.lit("clash")).withColumn("component", F.lit(1))
    assert {tuple(r[::2]) for r in simhash.near_duplicates(odd).collect()} == {(None, 1), (1, 1), (2, 2)}
