"""Close ties and central people against reference SQL and brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from adpulse.operators import friends
from adpulse.plans import graphs
from conftest import assert_same, duck

LINKS = "src bigint, dst bigint"


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_mutual_friends_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(graphs.mutual_friends_job(spark, d), duck(d).sql(graphs.MUTUAL_FRIENDS_SQL).fetchall(), ["id_a", "id_b", "common"])


def test_mutual_friends_of_dense_groups_and_a_hub(spark):
    rng = random.Random(3)
    links = [(0, i) for i in range(1, 400)] + [(i, rng.randrange(1, 400)) for i in range(1, 400)]
    links += list(combinations(range(500, 520), 2)) + [(7, 7), (7, 0), (None, 3), (3, None)]
    near = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {(a, b): len(near[a] & near[b]) for a in near for b in near[a] if a < b}
    got = friends.mutual_friends(spark.createDataFrame(links, LINKS)).collect()
    assert {(r.id_a, r.id_b): r.common for r in got} == want and len(got) == len(want)
    assert friends.mutual_friends(spark.createDataFrame([], LINKS)).count() == 0


def exact_scores(links, ids):
    ids = sorted({*ids, *(x for link in links for x in link)})
    at = {x: i for i, x in enumerate(ids)}
    near = np.zeros((len(ids), len(ids)))
    for a, b in links:
        if a != b:
            near[at[a], at[b]] = near[at[b], at[a]] = 1
    degree = near.sum(axis=0)
    moves = np.where(degree, near / np.maximum(degree, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * moves, np.full(len(ids), 0.15 / len(ids)))))


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_friend_rank_solves_its_equation(spark, request, which):
    d = request.getfixturevalue(which)
    links = duck(d).sql("SELECT src, dst FROM friend_links").fetchall()
    names = dict(duck(d).sql("SELECT id, name FROM people").fetchall())
    want = exact_scores(links, names)
    got = graphs.friend_rank_job(spark, d).collect()
    assert len(got) == len(want) and abs(sum(r.score for r in got) - 1) < 1e-4
    assert all(r.name == names.get(r.id) and abs(r.score / want[r.id] - 1) < 1e-4 for r in got)


def test_friend_rank_of_few_people(spark):
    people = spark.createDataFrame([(1,), (2,), (9,)], "id bigint")
    got = dict(friends.friend_rank(spark.createDataFrame([(1, 2), (2, 3), (3, 2)], LINKS), people).collect())
    want = exact_scores([(1, 2), (2, 3)], [9])
    assert got.keys() == want.keys() and all(abs(got[i] / want[i] - 1) < 1e-4 for i in got)
    none = spark.createDataFrame([], LINKS)
    assert dict(friends.friend_rank(none, people).collect()) == pytest.approx({1: 1 / 3, 2: 1 / 3, 9: 1 / 3})
    assert friends.friend_rank(none, people.limit(0)).count() == 0


def test_no_round_broadcasts_the_scores(spark, monkeypatch):
    plans, store = [], friends.materialize
    monkeypatch.setattr(friends, "materialize", lambda df, *more: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, *more))
    links = spark.createDataFrame([(1, 2), (2, 3)], LINKS)
    scores = friends.friend_rank(links, spark.createDataFrame([(1,), (2,), (3,)], "id bigint"))
    assert dict(scores.collect()) == pytest.approx({1: 0.256757, 2: 0.486486, 3: 0.256757}, rel=1e-4)
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)
