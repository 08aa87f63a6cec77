"""Raw lines, stored text formats, geocoder answers and report exports."""

import pytest

from adpulse.operators.profiles import user_profiles
from adpulse.plans import  tagging
from adpulse.plans.common import Tables
from adpulse.sources.text_formats import parse_profile_lines
from conftest import  rows_of


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_profile_text_round_trip(spark, request, which):
    d = request.getfixturevalue(which)
    t = Tables(spark, d)
    lines = tagging.profile_text_export_job(spark, d)
    back = parse_profile_lines(lines)
    assert rows_of(back.collect()) == rows_of(user_profiles(t.ad_log, t.taggers()).collect())


def test_profile_item_parsing(spark):
    # Made-up profile lines: a tag holding ':', a bad count, an item without ':', a repeat.
    lines = spark.createDataFrame(
        [("IM#1\tAPPa:b:3\tKx:abc\tLC01\tZPx:2",), ("IM#1\tZPx:5",), ("MC#2\tK:+4\tK9:99999999999999999999",)],
        "line string",
    )
    got = sorted(tuple(r) for r in parse_profile_lines(lines).collect())
    assert got == [("IM#1", "APPa:b", 3), ("IM#1", "ZPx", 7), ("MC#2", "K", 4)]


def test_large_profile_is_one_line(spark):
    from adpulse.operators.profiles import profile_lines

    big = spark.range(150_000).selectExpr("'IM#big' user_key", "concat('K', id) tag", "id + 1 weight")
    profiles = big.union(spark.createDataFrame([("MC#small", "LC01", 2)], big.schema))
    lines = profile_lines(profiles)
    assert lines.count() == 2
    assert parse_profile_lines(lines).exceptAll(profiles).isEmpty()


def test_tags_with_line_separators_are_kept(spark):
    # A made-up tag.
    lines = spark.createDataFrame([("IM#1\tKa\rb:3\tKc\u2028d:4",)], "line string")
    assert sorted(tuple(r)[1:] for r in parse_profile_lines(lines).collect()) == [("Ka\rb", 3), ("Kc\u2028d", 4)]


def test_counts_with_line_breaks_are_no_numbers(spark):
    lines = spark.createDataFrame([("IM#1\ta:3\tb:3\n\tc:3\r",)], "line string")
    assert [tuple(r) for r in parse_profile_lines(lines).collect()] == [("IM#1", "a", 3)]
