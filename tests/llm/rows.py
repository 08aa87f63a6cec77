"""Small document tables that the tests build. All texts are made up for the tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "s", "x9"]) for _ in range(n))


def documents(spark, texts, sources=None):
    rows = [
        (i, t, "en", sources[i] if sources else f"src{i % 3}", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, white space, one word, capitals, non-ASCII text, ties and a very long text."""
    rng = random.Random(5)
    return [
        None, "", " \n\t ", "one", "ONE", "ÉTÉ é naïve ΣΑΣ 日本語 a b", "same text here twice", "same text here twice",
        prose(rng, 40_000), "a,, b.,c don't x's <|endoftext|> Z <|ENDOFTEXT|>", "\x1c\x85 odd\x0bspaces\x0c here",
    ]
