import zlib
from collections import Counter, defaultdict

from llm.rows import documents, odd_texts

from adpulse.llm import sharding


def test_new_region_takes_rows_only_into_itself_and_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BIN", 50)
    texts = odd_texts() + [f"text {i % 7}" for i in range(4000)]
    tree = sharding.storage_tree(2, 2, 4)
    rows = sharding.assign_shards(documents(spark, texts), tree, sharding.add_region(tree, 16)).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 1, zlib.crc32(body))
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.35 * len(texts) / 16
    assert 0.8 < Counter(r.grown_shard for r in rows)[16] / (len(texts) / 17) < 1.2


def test_weights_move_rows_only_in_their_subtree(spark):
    a = sharding.Node("", (sharding.Node("r0", (sharding.Node("s0", shard=0), sharding.Node("s1", shard=1))),
                           sharding.Node("r1", (sharding.Node("s0", shard=2), sharding.Node("s1", shard=3)))))
    b = sharding.Node("", (a.children[0], sharding.Node("r1", (sharding.Node("s0", shard=2), sharding.Node("s1", shard=3, shard_weight=3.0)))))
    rows = sharding.assign_shards(documents(spark, ["x"] * 6000), a, b).collect()
    share = Counter(r.grown_shard for r in rows)
    assert abs(share[3] / 6000 - 0.5) < 0.03 and abs(share[0] / 6000 - 1 / 6) < 0.03
    assert all(r.grown_shard == r.shard or r.grown_shard in (2, 3) for r in rows)


def test_repeated_rows_null_keys_and_empty_table(spark):
    docs = documents(spark, ["a"] * 5)
    tree = sharding.storage_tree(1, 1, 2)
    nulls = docs.selectExpr("cast(null as bigint) doc_id", "text", "'clash' shard")
    rows = sharding.assign_shards(nulls, tree, tree).collect()
    assert len({r.shard for r in rows}) == 1 and sorted(r.slot for r in rows) == [0, 1, 2, 3, 4]
    assert sharding.assign_shards(docs.limit(0), tree, tree).count() == 0
