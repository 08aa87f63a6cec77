import random
import re

from llm.rows import documents, odd_texts, prose

from adpulse.llm import decontaminate


def brute(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, ids = set(), set()
    for item, body in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        n = min(window, len(w))
        for i in range(len(w) - n + 1) if w else ():
            for j in range(len(words) - n + 1):
                if words[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    ids.add(str(item))
    return len(words), sorted(hit), sorted(ids)


def test_matches_brute_force_in_one_or_many_passes(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.choice([1, 2, 5, 10, 11, 25]))) for i in range(12)] + [(20, None), (21, ""), (22, "zz ZZ zz zz")]
    items += [(3, items[3][1])]
    texts = [t for t in odd_texts() if not t or len(t) < 1000] + ["zz zz zz zz zz zz"]
    for _ in range(60):
        body = items[rng.randrange(12)][1].split()
        cut = rng.randrange(len(body))
        texts.append(f"{prose(rng, rng.randrange(30))} -- {' '.join(body[cut // 2:]).upper()}! {prose(rng, rng.randrange(30))}")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, texts)
    expected = [brute(t, items, 10) for t in texts]
    for block in (32_000_000, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        got = sorted(decontaminate.find_benchmark_text(docs, benchmark).collect())
        for row, (n, hit, ids) in zip(got, expected, strict=True):
            c = row.contamination
            spans = list(zip(c.spans[::2], c.spans[1::2]))
            assert (c.n_words, [i for a, b in spans for i in range(a, b)], c["items"]) == (n, hit, ids), row.text


def test_empty_tables(spark):
    docs = documents(spark, ["a b c"])
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_benchmark_text(docs, none).head().contamination == (3, [], [])
    assert decontaminate.find_benchmark_text(docs.limit(0), none).count() == 0
