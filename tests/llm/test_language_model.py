import math
import random
from collections import Counter

import numpy as np
import pytest
from llm.rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from adpulse.llm import language_model as lm


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    return [w for w in lower.split(" ") if w] + ["<end>"]


@pytest.mark.parametrize("block", [8_000_000, 900])
def test_counts_match_brute_force_and_the_model_beats_word_frequencies(spark, monkeypatch, block):
    monkeypatch.setattr(lm, "BLOCK_CHARS", block)
    monkeypatch.setattr(lm, "DOCUMENTS_PER_BUCKET", 40)
    rng = random.Random(1)
    # Every text brings some words of its own, as texts do.
    ends = ["", "", "", "ab", "eb"]
    texts = odd_texts() + [
        " ".join(w + rng.choice([*ends, f"{rng.choice(ends)}{i:x}"]) for w in prose(rng, rng.randrange(60)).split()) for i in range(200)
    ]
    docs = documents(spark, texts).withColumn("out", F.col("doc_id") % 5 == 1).withColumn("score", F.lit("clash"))
    rows = sorted(lm.score_texts(docs.repartition(3), "out").collect())
    train = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in tokens(t))
    n, v = sum(train.values()), len(train)
    for row, text in zip(rows, texts, strict=True):
        words = tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in train for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert -1e9 < row.score < 0
    held = [r for r in rows if r.held_out]
    # The base takes all new words for one; to compare like with like, it spells them here by the same letters.
    spelling = lm.Spelling(*np.unique(lm.spelling_cells(sorted(w.replace("<end>", "").encode() for w in train))[0], return_counts=True))
    new = [w.encode() for r in held for w in tokens(texts[r.doc_id]) if w not in train]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + spelling.words(new).sum()


def test_random_strings_are_less_likely_than_prose(spark):
    rng = random.Random(3)
    # Made up for the test: strings of random letters, which no text holds twice.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=7)) for _ in range(30)) for _ in range(5)]
    docs = documents(spark, [prose(rng, 30) for _ in range(100)] + noise).withColumn("out", F.col("doc_id") >= 95)
    rows = sorted(r for r in lm.score_texts(docs, "out").collect() if r.held_out)
    per_word = [r.score / r.n_tokens for r in rows]
    assert max(per_word[5:]) < min(per_word[:5]) - 2


def test_word_order_counts(spark):
    rng = random.Random(4)
    # Made up for the test: each word is followed by one of three, whatever the text.
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(300):
        at, text = rng.randrange(60), []
        for _ in range(50):
            text.append(words[at])
            at = (at * 7 + rng.randrange(3)) % 60
        texts.append(text)
    shuffled = [rng.sample(t, len(t)) for t in texts[-20:]]
    docs = documents(spark, [" ".join(t) for t in texts + shuffled]).withColumn("out", F.col("doc_id") >= 280)
    rows = sorted(r for r in lm.score_texts(docs, "out").collect() if r.held_out)
    for plain, mixed in zip(rows[:20], rows[20:], strict=True):
        assert plain.base_score == pytest.approx(mixed.base_score)
        assert plain.score > mixed.score + 20 and plain.score > plain.base_score + 20


def test_probabilities_of_all_letters_add_up_to_one():
    cells, begins = lm.spelling_cells([b"abba", b"", b"cab", "é".encode()])
    assert begins.tolist() == [0, 5, 6, 10]
    keys, n = np.unique(cells, return_counts=True)
    spelling = lm.Spelling(keys, n)
    sums = (10 ** spelling.log10.astype(float)).reshape(-1, 256).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-4)
    assert spelling.words([b"abba"])[0] > spelling.words([b"zzzz"])[0]


def test_seats_are_between_one_and_all():
    rng = np.random.default_rng(1)
    customers = np.array([0, 1, 5, 1000, 10**7])
    tables = lm.seat(rng, customers, np.full(5, 0.01), 100.0, 0.5)
    assert tables[0] == 0 and tables[1] == 1 and (tables <= customers).all() and (tables[1:] >= 1).all()


def test_no_training_text_and_empty_table(spark):
    docs = documents(spark, ["a b", None]).withColumn("out", F.lit(True))
    rows = lm.score_texts(docs, "out").collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0)] * 2 and all(math.isfinite(r.score) for r in rows)
    assert lm.score_texts(docs.limit(0), "out").count() == 0


def test_rare_words_tell_what_comes_after_them(spark):
    rng = random.Random(5)
    # Made up for the test: 6,000 words, each with one word that always follows it; none is frequent.
    couples = [(f"a{i}", f"b{i * 7 % 6000}") for i in range(6000)]
    texts = []
    for _ in range(3):
        rng.shuffle(couples)
        texts += [couples[i:i + 50] for i in range(0, 6000, 50)]
    held = [rng.sample(couples, 50) for _ in range(10)]
    mixed = [list(zip([a for a, _ in t], [b for _, b in t[1:] + t[:1]])) for t in held]
    docs = documents(spark, [" ".join(f"{a} {b}" for a, b in t) for t in texts + held + mixed])
    rows = sorted(r for r in lm.score_texts(docs.withColumn("out", F.col("doc_id") >= len(texts)), "out").collect() if r.held_out)
    for right, wrong in zip(rows[:10], rows[10:], strict=True):
        assert right.base_score == pytest.approx(wrong.base_score)
        assert right.score > wrong.score + 50
