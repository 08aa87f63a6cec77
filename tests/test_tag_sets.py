"""Tag combinations and shared audiences against counts in plain Python."""

import datetime
import itertools
from collections import Counter

import pytest

from adpulse.operators.tag_sets import audience_overlap, daily_audiences, tag_combinations, wide_tags
from adpulse.operators.tags import tag_records


def frequent_sets(rows, percent):
    """Every set of two or more tags with its records and clicks, level by level."""
    found, level = {}, [()]
    while level:
        counts, clicks = Counter(), Counter()
        for tags, click in rows:
            for base in level:
                if set(base) <= set(tags):
                    for t in tags:
                        if not base or t > base[-1]:
                            counts[(*base, t)] += 1
                            clicks[(*base, t)] += click
        level = [s for s, n in counts.items() if n * 100 >= percent * len(rows)]
        found |= {s: (counts[s], clicks[s]) for s in level if len(s) > 1}
    return found


def test_tag_combinations_match_brute_force(spark):
    # Made-up tags; some records have none, some all, and case and spaces tell tags apart.
    sets = [[], ["a"], ["a", "b", "c"], ["A", "a", "a "], ["a", "b", "c", "d", "é"], ["b", "d"], ["z"]]
    rows = [(s, i % 3 == 0) for i, s in enumerate(s for n, s in enumerate(sets) for _ in range(3 * n + 2))]
    tagged = spark.createDataFrame(rows, "tags array<string>, click boolean")
    for percent in (1, 15, 90):
        got = {tuple(r.tags): (r.records, r.clicks) for r in tag_combinations(tagged, percent).collect()}
        assert got == frequent_sets(rows, percent)
    assert tag_combinations(tagged.limit(0)).count() == 0


def test_audiences_of_a_range_of_days(spark):
    one, two = datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)
    # Made-up users and tags
    rows = [(one, "u", "a"), (two, "u", "a"), (two, "u", "b"), (None, "v", "a"), (None, "v", "b"), (one, "w", "b")]
    carried = spark.createDataFrame(rows, "day date, user_key string, tag string")
    stored = daily_audiences(carried)
    assert audience_overlap(stored, ["b", "a"]).collect() == [("a", "b", 2.0, 3.0)]
    assert audience_overlap(stored, ["a", "b"], two, two).collect() == [("a", "b", 1.0, 1.0)]
    assert audience_overlap(stored, ["a", "b"], last_day=one).collect() == [("a", "b", 0.0, 2.0)]
    assert audience_overlap(stored, ["a", "none"], one).collect() == [("a", "none", 0.0, 1.0)]
    assert sorted(r.tag for r in wide_tags(carried, 67).collect()) == ["b"]
