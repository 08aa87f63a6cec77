"""Conversations here are made up for the tests."""

import random

from pyspark.sql import functions as F

from adpulse.llm.chat_pairs import format_preferences

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute(chosen, rejected):
    out = []
    for conv in {r[0] for r in chosen + rejected} - {None}:
        a, b = ({r[1]: r[2:] for r in rows if r[0] == conv} for rows in (chosen, rejected))
        turns, same = sorted(a.keys() | b.keys()), True
        for t in turns:
            same = same and t in a and t in b and a[t] == b[t]
            for part, side in (("prompt", a),) if same else (("chosen", a), ("rejected", b)):
                if t in side:
                    role, text = side[t]
                    out.append((conv, part, t, f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n", part != "prompt" and role == "assistant"))
    return sorted(out)


def test_matches_brute_force(spark):
    rng = random.Random(6)
    chosen, rejected = [], []
    for conv in range(60):
        turns = [(conv, t, ["user", "assistant"][t % 2], rng.choice([None, "", "hi", "50% off", "long " * 500])) for t in range(rng.randrange(7))]
        chosen += turns
        if rng.random() < 0.9:
            rejected += [(*r[:3], "other") if rng.random() < 0.2 else r for r in turns[:len(turns) - rng.randrange(2)]]
    odd = [(None, 1, "user", "x")]
    tables = [spark.createDataFrame(rows + odd, SCHEMA).withColumn("side", F.lit("clash")) for rows in (chosen, rejected)]
    got = format_preferences(tables[0].union(tables[0]), tables[1])
    assert sorted(tuple(r) for r in got.collect()) == brute(chosen, rejected)


def test_conflicting_turns_end_the_prompt_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 1, "assistant", "c")], SCHEMA)
    got = sorted((r.part, r.turn) for r in format_preferences(rows, rows).collect())
    assert got == [("chosen", 1), ("chosen", 1), ("prompt", 0), ("rejected", 1), ("rejected", 1)]
    assert format_preferences(rows.limit(0), rows.limit(0)).count() == 0
    assert {r.part for r in format_preferences(rows, rows.limit(0)).collect()} == {"chosen"}
