import random
import re
from collections import Counter

from llm.rows import documents, odd_texts
from pyspark.sql import functions as F

from adpulse.llm import collocations as c


def expected(rows, least, longest=5, most=2000):
    """Brute force over tuples of words."""
    count, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            tokens = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]+", lambda m: m[0].lower(), piece))
            words[lang] += len(tokens)
            for k in range(1, longest + 1):
                count.update((lang, tuple(tokens[i:i + k])) for i in range(len(tokens) - k + 1))
    found = {}
    frequent = {k: n for k, n in count.items() if len(k[1]) > 1 and n >= least}
    for (lang, p), a in frequent.items():
        if any(n >= a and q != p and x == lang and any(q[i:i + len(p)] == p for i in range(len(q))) for (x, q), n in frequent.items()):
            continue
        cuts = [(1000 * a * words[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return sorted(
        (lang, i, p.decode(), -a, left, right, words[lang], -score)
        for lang, rows in found.items() for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)
    )


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    common = "new York city of the Ünion x a a".split()
    texts = [
        "".join(rng.choice(common) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  ", "\r\n", "! "]) for _ in range(rng.randrange(60)))
        + rng.choice(["", " once upon a time", " in the new york city hall"]) for _ in range(300)
    ] + odd_texts() + ["\x1c\x85 a\x1cb a\x1cb"] * 9
    docs = documents(spark, texts).withColumn("lang", F.expr("case doc_id % 3 when 0 then 'en' when 1 then 'fr' end"))
    docs = docs.select("*", *(F.lit("x").alias(n) for n in ("block", "word", "n", "id", "pair", "phrase"))).repartition(5)
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    got = sorted(map(tuple, c.collocations(docs, least=8).collect()))
    assert got == expected(rows, 8) and len(got) > 100
    few = sorted(map(tuple, c.collocations(docs, least=8, longest=3, most=7, most_bytes=0).collect()))
    assert few == expected(rows, 8, 3, 7)


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["Big data, big data"] * 4 + [None, ""])
    assert [tuple(r) for r in c.collocations(docs, least=8).collect()] == [("en", 1, "big data", 8, 8, 8, 16, 2000)]
    assert c.collocations(docs.limit(0), least=1).count() == 0
    assert c.collocations(docs, least=9).count() == 0
