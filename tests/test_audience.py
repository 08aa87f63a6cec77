"""Lookalike scores against a brute-force computation; click propensity on held-out users."""

import math
import random

import pytest
from pyspark.sql import functions as F

from adpulse.operators.audience import click_propensity, lookalike_scores


def _brute_lookalike(rows, seed, exclude):
    rows = [(u, t, w) for u, t, w in rows if w > 0 and t not in exclude]
    users = sorted({u for u, _, _ in rows})
    df = {}
    for u, t, _ in rows:
        df.setdefault(t, set()).add(u)
    vec = {u: {} for u in users}
    for u, t, w in rows:
        vec[u][t] = (1 + math.log(w)) * (math.log((1 + len(users)) / (1 + len(df[t]))) + 1)
    for u in users:
        n = math.sqrt(sum(v * v for v in vec[u].values()))
        vec[u] = {t: v / n for t, v in vec[u].items()}
    seed = sorted(set(seed))
    centroid = {}
    for u in seed:
        for t, v in vec.get(u, {}).items():
            centroid[t] = centroid.get(t, 0.0) + v / len(seed)
    cn = math.sqrt(sum(v * v for v in centroid.values()))
    return {u: (sum(v * centroid.get(t, 0.0) for t, v in vec[u].items()) / cn, u in seed) for u in users}


def test_lookalike_matches_brute_force(spark):
    # Made-up profiles: repeated tags across users, a weight of 0, a user sharing
    # nothing with the seed, and a seed tag that is excluded from the similarity.
    rows = [
        ("u1", "APPx", 3), ("u1", "K_a", 2), ("u1", "K_b", 1),
        ("u2", "APPx", 1), ("u2", "K_a", 5), ("u2", "ZP_p", 1),
        ("u3", "K_a", 1), ("u3", "K_b", 7),
        ("u4", "K_c", 2), ("u4", "ZP_p", 0),
        ("u5", "K_b", 1), ("u5", "K_c", 1), ("u5", "ZP_p", 2),
    ]
    profiles = spark.createDataFrame(rows, "user_key string, tag string, weight bigint")
    seed = spark.createDataFrame([("u1",), ("u2",), ("u2",)], "user_key string")
    got = {r.user_key: (r.score, r.in_seed) for r in lookalike_scores(profiles, seed, ["APPx"]).collect()}
    want = _brute_lookalike(rows, ["u1", "u2"], {"APPx"})
    assert set(got) == set(want)
    for u, (score, in_seed) in want.items():
        assert got[u][1] == in_seed
        assert got[u][0] == pytest.approx(score, abs=1e-9)
    assert got["u4"][0] == pytest.approx(0.0)


def test_click_propensity_ranks_held_out_users(spark):
    # Made-up users: carrying tag K_hot makes a click likely, other tags are noise.
    rnd = random.Random(7)
    prof, stats = [], []
    for i in range(3000):
        u = f"IM#{i:06d}"
        hot = rnd.random() < 0.3
        tags = {f"K_noise{rnd.randrange(40)}" for _ in range(3)} | ({"K_hot"} if hot else set())
        prof += [(u, t, 1) for t in tags]
        clicked = rnd.random() < (0.8 if hot else 0.1)
        stats.append((u, 10, 1 if clicked else 0))
    profiles = spark.createDataFrame(prof, "user_key string, tag string, weight bigint")
    st = spark.createDataFrame(stats, "user_key string, impressions bigint, clicks bigint")
    out = click_propensity(profiles, st, max_iter=30)
    assert out.count() == 3000
    held = out.where(~F.col("in_training")).select("propensity", (F.col("clicks") > 0).alias("y")).collect()
    assert 400 < len(held) < 800
    pos = [r.propensity for r in held if r.y]
    neg = [r.propensity for r in held if not r.y]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.75


def auc(rows):
    pos, neg = ([r.propensity for r in rows if (r.clicks > 0) == y] for y in (True, False))
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_click_propensity_learns_from_what_came_before_the_clicks(spark):
    # Made-up users: K_before foretells clicks; K_click comes only with the clicks themselves.
    rnd = random.Random(9)
    past, now, later = [], [], []
    for i in range(2000):
        u, likely = f"IM#{i:06d}", rnd.random() < 0.4
        clicked = rnd.random() < (0.8 if likely else 0.1)
        tags = [f"K_noise{rnd.randrange(20)}"] + ["K_before"] * likely
        past += [(u, t, 1) for t in tags]
        now += [(u, t, 1) for t in tags + ["K_click"] * clicked]
        later.append((u, 5, int(clicked)))
    make = lambda rows: spark.createDataFrame(rows, "user_key string, tag string, weight bigint")
    stats = spark.createDataFrame(later, "user_key string, impressions bigint, clicks bigint")
    rows = click_propensity(make(now), stats, make(past), stats, max_iter=30).collect()
    held = [r for r in rows if not r.in_training]
    # The tag of the clicks themselves adds nothing: both kinds of user differ by K_before alone.
    assert len(rows) == 2000 and 0.75 < auc(held) < 0.95
    none = click_propensity(make(now), stats, make(past).limit(0), stats).collect()
    assert len(none) == 2000 and all(r.propensity is None for r in none)


def test_lookalike_profiles_are_scaled_once(spark):
    profiles = spark.createDataFrame([("a", "K1", 1), ("b", "K1", 1), ("c", "K2", 1)], "user_key string, tag string, weight bigint")
    scores = lookalike_scores(profiles, profiles.where("user_key = 'a'").select("user_key"))
    assert {r.user_key: round(r.score, 6) for r in scores.collect()} == {"a": 1.0, "b": 1.0, "c": 0.0}
    # The scaled profiles are read back, not derived again.
    assert "Window" not in scores._jdf.queryExecution().executedPlan().toString()
