"""Held-out accuracy of both text models on texts made up for the tests."""

import random
import zlib

from llm.rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from adpulse.llm import labelled, quality, toxicity


def labelled_rows(spark, make, n=900, seed=1):
    rng = random.Random(seed)
    truth = [rng.random() < 0.3 for _ in range(n)]
    docs = documents(spark, [make(rng, y) for y in truth])
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(truth)] + [(5000, 1), (1, None)], "doc_id bigint, y int")
    return docs, labels, truth


def held_out_accuracy(rows, truth):
    held = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(held) > 100
    return sum((r.score >= 0.5) == truth[r.doc_id] for r in held) / len(held)


def test_quality_of_held_out_texts(spark):
    def make(rng, good):
        text = prose(rng, 60)
        return text if good else rng.choice([text.upper().replace(" ", "!! "), " ".join(w for w in text.split()[:6] for _ in range(9))])

    docs, labels, truth = labelled_rows(spark, make)
    model = quality.fit_classifier(labelled.labelled_sample(docs, labels, "y", 5, 600))
    assert held_out_accuracy(labelled.with_score(docs, model).collect(), truth) > 0.97
    odd = labelled.with_score(documents(spark, odd_texts()).withColumn("score", F.lit("clash")), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    # A text longer than one piece scores as its parts do.
    long = prose(random.Random(3), 100_000)
    assert len(long) > quality.PIECE and abs(model.score(long) - model.score(long[:quality.PIECE // 2])) < 0.05


def test_toxicity_of_held_out_texts(spark):
    def make(rng, toxic):
        words = prose(rng, 80).split()
        if toxic:
            for _ in range(3):
                words[rng.randrange(80)] = rng.choice(["blurgh", "snorkelface", "snorkelhead"])
        return " ".join(words)

    docs, labels, truth = labelled_rows(spark, make)
    model = toxicity.fit_grammar(labelled.labelled_sample(docs, labels, "y", 5, 600))
    assert held_out_accuracy(labelled.with_score(docs, model).collect(), truth) > 0.97
    assert all(0 <= r.score <= 1 for r in labelled.with_score(documents(spark, odd_texts()), model).collect())


def test_clauses_weigh_by_context(spark):
    none = spark.createDataFrame([], "text string, label int")
    model = toxicity.fit_grammar(none)
    weigh = lambda text: sum(model.evidence(text)[:2])
    plain = weigh("such an idiot")
    assert weigh("you idiot") > plain > weigh("she said that some idiot came") > 0
    assert plain > weigh("not an idiot") > 0
    assert weigh("not here. an idiot") == plain
    assert weigh("i will kill you") > 0 == weigh("a kind word")
    assert model.score("you are a stupid worthless idiot") > 0.5 > model.score("a kind word")


def test_composed_transducer_equals_its_parts_in_turn():
    rng = random.Random(9)
    first, second = toxicity.context("denial", 3, 0.3), toxicity.context("target", 2, 1.5)
    both = first.compose(second)
    for _ in range(100):
        a, b, ab = first.start, second.start, both.start
        for s in rng.choices(toxicity.SYMBOLS, k=20):
            a, middle, x = first.arcs[a][s]
            b, out, y = second.arcs[b][middle]
            ab, got, z = both.arcs[ab][s]
            assert (got, z) == (out, x * y)


def test_empty_tables(spark):
    docs, labels, _ = labelled_rows(spark, lambda rng, y: "a", n=3)
    for fit in (quality.fit_classifier, toxicity.fit_grammar):
        model = fit(labelled.labelled_sample(docs, labels.limit(0), "y", 5, 10))
        assert labelled.with_score(docs, model).count() == 3
        assert labelled.with_score(docs.limit(0), model).count() == 0
