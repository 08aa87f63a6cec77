import hashlib
import random
import zlib
from functools import partial
from itertools import groupby

import pytest
from llm.rows import documents, odd_texts
from pyspark.sql import functions as F

from adpulse.llm import merkle, queries


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more=0):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """(root, siblings of each leaf from its level up), by plain recursion over whole levels."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    pairs = [leaves[i:i + 2] for i in range(0, len(leaves), 2)]
    root, above = tree_of([h(*p) for p in pairs])
    return root, [[x for j, x in enumerate(p) if j != i] + above[n] for n, p in enumerate(pairs) for i in range(len(p))]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    groups = [[leaf_of(r) for r in g] for _, g in groupby(rows, key=lambda r: r[2])]
    trees = [tree_of(g) for g in groups]
    root, above = tree_of([t[0] for t in trees])
    return {
        r[0]: (leaf, subroot, root, h(*path, *upper))
        for r, (leaf, path, subroot, upper) in zip(rows, (
            (leaf, path, subroot, upper) for g, (subroot, paths), upper in zip(groups, trees, above) for leaf, path in zip(g, paths)
        ))
    }


def test_addresses_place_every_node_once_and_keep_subtrees_together():
    for levels in range(1, 10):
        places = merkle.addresses(levels)
        assert [len(p) for p in places] == [1 << d for d in range(levels)]
        assert sorted(x for p in places for x in p) == list(range((1 << levels) - 1))
    # Four levels: the upper two first, then four subtrees of three nodes.
    assert [p.tolist() for p in merkle.addresses(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize("height", [2, 8])
def test_manifest_equals_plain_recursion(spark, out_dir, monkeypatch, height):
    monkeypatch.setattr(queries, "verify_rows", partial(merkle.verify_rows, height=height))
    rng = random.Random(height)
    langs = [None, "de", "en", "zß", "z", "", *["hot"] * 9]
    texts = odd_texts() + [f"text {i}" for i in range(600 if height == 8 else 40)]
    rows = [(3 * i, t, rng.choice(langs), rng.choice([None, "a"]), rng.choice([None, i])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{out_dir}/documents.parquet"
    )
    got = {r.doc_id: r for r in queries.manifest_job(spark, out_dir).collect()}
    want = expected(rows)
    assert {k: tuple(r)[1:5] for k, r in got.items()} == want
    changed = {r[0] for r in rows if r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0}
    assert changed and {k for k, r in got.items() if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_repeated_rows_null_keys_clashing_columns_and_an_empty_table(spark):
    docs = documents(spark, ["a", "b"]).withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = docs.union(docs).select("*", *(F.lit("x").alias(c) for c in ("tree", "position", "size", "digest", "proof", "key")))
    docs = docs.withColumn("recorded", merkle.row_digest(F.col("text"))).withColumn("found", F.col("recorded"))
    got = merkle.verify_rows(docs, "lang", "doc_id").collect()
    a, b = h("1:a"), h("1:b")
    first, second = sorted((a, b))
    assert sorted(r.leaf for r in got) == sorted([a, a, b, b]) and all(r.verified for r in got)
    assert {r.root for r in got} == {h(h(first, first), h(second, second))}
    assert merkle.verify_rows(docs.limit(0), "lang", "doc_id").count() == 0
