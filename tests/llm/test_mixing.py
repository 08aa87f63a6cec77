import random
import re

from llm.rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from adpulse.llm import mixing


def test_targets_share_by_weight_below_the_cap():
    targets = mixing.source_targets({"b": 100, "a": 1000, None: 10, "c": 500})
    assert targets["a"] + targets["b"] + targets["c"] + targets[None] == 1.5 * 1610
    # a weighs 3, b 1, c 2, null 3; null is full at 20.
    assert targets[None] == 20 and targets["b"] == 200 and targets["c"] == 2 / 5 * (2415 - 220)
    assert mixing.source_targets({}) == {}


def test_flow_prefers_first_copies_and_serves_shared_documents():
    patterns = {"a": (["a"], 100), "ab": (["a", "b"], 100), "b": (["b"], 10)}
    taken = mixing.route(patterns, {"a": 100.0, "b": 110.0}, 2)
    assert taken == {"a": 100, "ab": 100, "b": 10}
    taken = mixing.route(patterns, {"a": 150.0, "b": 160.0}, 2)
    assert sum(taken.values()) == 310 and taken["b"] <= 20 and taken["ab"] <= 200


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BIN", 100)
    rng = random.Random(2)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 80)) for _ in range(3000)]
    sources = [rng.choice(["a", "a", "b", "B", None]) for _ in texts]
    docs = documents(spark, texts, sources).withColumn("mix_size", F.lit("clash"))
    mixed, sizes, targets = mixing.mix_sources(docs, F.array("source"))
    rows = mixed.collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert sorted((r.doc_id, r.mix_size) for r in rows) == list(enumerate(words))
    assert sizes == {s: sum(n for n, x in zip(words, sources) if x == s) for s in set(sources)}
    for s in sizes:
        taken = sum(r.mix_size * r.mix_copies for r in rows if r.source == s)
        assert abs(taken - targets[s]) <= 80, s
    assert {r.mix_copies for r in rows} <= {0, 1, 2}
    again = mixing.mix_sources(docs.repartition(7), F.array("source"))[0].collect()
    assert sorted((r.doc_id, r.mix_copies) for r in again) == sorted((r.doc_id, r.mix_copies) for r in rows)


def test_small_source_in_a_large_table_is_filled_from_all_its_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BIN", 50)
    rng = random.Random(4)
    sources = ["large"] * 4000 + [f"small{i % 8}" for i in range(240)]
    docs = documents(spark, [prose(rng, rng.randrange(1, 80)) for _ in sources], sources)
    mixed, _, targets = mixing.mix_sources(docs, F.array("source"), 1.0, [60] + [1] * 8)
    rows = mixed.collect()
    for s in set(sources) - {"large"}:
        own = [r for r in rows if r.source == s]
        missing = round(targets[s]) - sum(r.mix_size * r.mix_copies for r in own)
        least = min(r.mix_copies for r in own)
        assert 0 <= missing < min(r.mix_size for r in own if r.mix_copies == least), s


def test_empty_table(spark):
    assert mixing.mix_sources(documents(spark, []), F.array("source"))[0].count() == 0
