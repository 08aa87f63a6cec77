"""Taggers against their reference SQL, and the geohash cell against known cells."""

import pytest
from pyspark.sql import functions as F

from adpulse.operators import tags as T
from adpulse.functions.geohash import geohash, parse_coordinate
from adpulse.plans import tagging
from conftest import assert_same, duck

CASES = [
    (tagging.tag_slot_type_job, tagging.TAG_SLOT_TYPE_SQL),
    (tagging.tag_slot_name_job, tagging.TAG_SLOT_NAME_SQL),
    (tagging.tag_provider_job, tagging.TAG_PROVIDER_SQL),
    (tagging.tag_channel_job, tagging.TAG_CHANNEL_SQL),
    (tagging.tag_area_job, tagging.TAG_AREA_SQL),
    (tagging.tag_app_logged_job, tagging.TAG_APP_LOGGED_SQL),
    (tagging.tag_app_canonical_job, tagging.TAG_APP_CANONICAL_SQL),
    (tagging.tag_device_job, tagging.TAG_DEVICE_SQL),
    (tagging.tag_keywords_job, tagging.TAG_KEYWORDS_SQL),
    (tagging.keyword_tag_reach_job, tagging.KEYWORD_TAG_REACH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_tagger_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d).sql(sql).fetchall())


def test_geohash_known_cells(spark):
    pts = [("57.64911", "10.40744", "u4pruydq"), ("0", "0", "s0000000"), ("45", "90", "y0000000"),
           ("90", "180", "zzzzzzzz"), (" 31.2", "121.5", None), ("n/a", "1", None), ("91", "0", None)]
    df = spark.createDataFrame(pts, "lat string, lon string, want string")
    got = df.select(geohash(parse_coordinate("lat"), parse_coordinate("lon")).alias("g"), "want", "lat").collect()
    for r in got:
        if r.want is not None:
            assert r.g == r.want
    assert got[4].g is not None and got[5].g is None and got[6].g is None


APPROX_CASES = [
    (tagging.approx_users_per_area_job, ["provincename", "cityname"], "users_estimate"),
    (tagging.approx_tag_reach_job, ["tag"], "users_estimate"),
]


@pytest.mark.parametrize("job,keys,col", APPROX_CASES, ids=[c[0].__name__ for c in APPROX_CASES])
def test_approx_distinct_users_close_to_exact(spark, tables_dir, job, keys, col):
    from adpulse.operators.profiles import user_profiles
    from adpulse.plans.common import Tables

    t = Tables(spark, tables_dir)
    if keys == ["tag"]:
        exact = user_profiles(t.ad_log, t.taggers()).groupBy("tag").agg(F.count("user_key").alias("n"))
    else:
        from adpulse.functions import user_key

        exact = (t.ad_log.withColumn("user_key", user_key()).where(F.col("user_key").isNotNull())
                 .groupBy(*keys).agg(F.count_distinct("user_key").alias("n")))
    got = job(spark, tables_dir).join(exact, keys, "full").collect()
    assert got
    for r in got:
        assert r[col] is not None and r["n"] is not None
        assert abs(r[col] - r["n"]) <= 0.05 * r["n"]


def test_approx_winprice_quantiles_close_to_exact(spark, tables_dir):
    got = {r.provincename: r for r in tagging.approx_winprice_quantiles_job(spark, tables_dir).collect()}
    rows = duck(tables_dir).sql(
        "SELECT provincename, count(*), quantile_disc(winprice / 1000.0, 0.5) FROM ad_log "
        "WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 GROUP BY provincename"
    ).fetchall()
    assert {p for p, _, _ in rows} == set(got)
    for p, n, p50 in rows:
        assert got[p].wins == n
        assert got[p].p50 == pytest.approx(p50, rel=0.05, abs=1e-9)


def test_any_number_of_stop_words(spark):
    # Made-up keywords and stop words.
    log = spark.createDataFrame([("w00005|good|w99999|a:bc",), ("",), (None,), ("w00005",), ("good|x",)], "keywords string")
    stop = spark.range(100_001).selectExpr("format_string('w%05d', id) word")
    for words in (stop, stop.where("word in ('w00005', 'w99999')")):
        got = T.keyword_tagger(words)(log, "tags").collect()
        assert sorted((r.keywords or "", r.tags) for r in got) == [
            ("", []), ("", []), ("good|x", ["Kgood"]), ("w00005", []), ("w00005|good|w99999|a:bc", ["Kgood", "Kabc"]),
        ]
    tagged = T.keyword_tagger(stop.limit(0))(log, "tags").where("keywords = 'w00005'")
    assert tagged.head().tags == ["Kw00005"]
