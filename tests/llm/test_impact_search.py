import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import impact_search as s
from adpulse.llm.queries import similar_vectors_job


def brute_force(query_ids, queries, ids, vectors, k):
    rows = []
    for q, v in zip(query_ids, queries):
        scored = sorted((-int(a), int(i)) for a, i in zip(vectors @ v, ids) if i != q)
        rows += [(int(q), i, -a) for a, i in scored[:k]]
    return rows


@pytest.mark.parametrize("spread", [0, 3, 1000, 1 << 25])
def test_best_matches_equal_brute_force(monkeypatch, spread):
    monkeypatch.setattr(s, "SLICE_ROWS", 700)
    monkeypatch.setattr(s, "SLICE_QUERIES", 13)
    rng = np.random.default_rng(spread)
    vectors = np.rint(rng.normal(0, spread, (2000, 16))).astype(np.int64)
    vectors[::3] = vectors[5]  # a third of all rows are alike
    ids = rng.permutation(2000)
    queries = np.flatnonzero(ids % 50 == 0)
    got = s.best_matches(ids[queries], vectors[queries], ids, vectors, 10)
    assert got == brute_force(ids[queries], vectors[queries], ids, vectors, 10)


def test_search_stops_early_on_spread_out_vectors():
    rng = np.random.default_rng(1)
    vectors = np.rint(rng.normal(0, 128, (4000, 64))).astype(np.int64)
    found = s.ImpactIndex(vectors).possible(vectors[:50], np.full(50, -np.inf), 11)
    exact = vectors[:50] @ vectors.T
    best = exact >= np.sort(exact, axis=1)[:, -11:-10]
    assert found.T[best].all() and 0 < found.mean() <= s.POSSIBLE


def test_job_equals_brute_force_with_odd_rows(spark, out_dir):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(700)]
    rows[100] = (100, rows[0][1])
    rows[200] = (200, None)
    rows[300] = (300, [None] + rows[3][1][1:])
    rows[301] = (301, [float("nan")] * 8)
    rows[302] = (302, [float("-inf")] * 8)
    rows[400] = (400, [0.5, 0.5])  # fewer than ten of its length
    rows[401] = (401, [0.5, -0.00001])
    rows[500] = (500, [])
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{out_dir}/embeddings.parquet")
    got = sorted(tuple(r) for r in similar_vectors_job(spark, out_dir).collect())
    whole = {
        i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(np.int64) for i, v in rows
        if v is not None and None not in v and np.isfinite(v).all()
    }
    want = []
    for q in range(0, 700, 100):
        if q in whole:
            ids = [i for i, v in whole.items() if len(v) == len(whole[q])]
            found = brute_force([q], [whole[q]], ids, np.stack([whole[i] for i in ids]), 10)
            want += [(a, place, b, c) for place, (a, b, c) in enumerate(found, 1)]
    assert got == want and [r[2:] for r in got if r[0] == 400] == [(401, 512 * 512 - 512)]


def test_repeated_and_null_keys_other_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (1, [1, 1]), (2, [3, 3]), (2, [3, 3]), (None, [9, 9])], "vec_id bigint, vector array<bigint>")
    rows = rows.select("*", *(F.lit("x").alias(c) for c in ("id", "part", "rank", "score", "length")))
    got = sorted(tuple(r) for r in s.search(rows.where("vec_id = 1"), rows).collect())
    assert got == [(1, 1, 2, 6), (1, 2, 2, 6)]
    assert s.search(rows.limit(0), rows).count() == s.search(rows, rows.limit(0)).count() == 0
    large = rows.withColumn("vector", F.array(F.lit(1 << 40)))
    with pytest.raises(Exception, match="64 bits"):
        s.search(large, large).collect()
