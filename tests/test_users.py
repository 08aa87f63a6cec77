"""User behaviour jobs against their reference SQL, and person-level jobs against a
brute-force union-find."""

import pytest
from pyspark.sql import functions as F
from adpulse.operators.users import app_click_quality, attribute_clicks, user_visits
from adpulse.plans import identity, records, reports, tagging, users
from adpulse.schema import DEVICE_ID_PREFIXES
from adpulse.sources.text_formats import parse_record_link_lines, record_link_lines
from conftest import assert_same, duck, rows_of
from test_graphs import UnionFind

CASES = [
    (users.click_attribution_job, users.CLICK_ATTRIBUTION_SQL),
    (users.advertiser_frequency_job, users.ADVERTISER_FREQUENCY_SQL),
    (users.user_retention_job, users.USER_RETENTION_SQL),
    (users.user_visits_job, users.USER_VISITS_SQL),
    (users.campaign_report_job, users.CAMPAIGN_REPORT_SQL),
    (users.app_click_quality_job, users.APP_CLICK_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d).sql(sql).fetchall())


def test_click_finds_impressions_of_earlier_hours_and_the_smallest_of_a_tie(spark):
    # Made-up records: id, time, requestmode, advertiser, device
    rows = [
        ("i2", "2026-03-01 10:00:00", 2, 7, "d"), ("i1", " 2026-03-01 10:00:00", 2, 7, "d"),
        ("i3", "2026-03-01 13:30:00", 2, 7, "d"), ("i4", "2026-03-01 11:00:00", 2, 8, "d"),
        ("same hour", "2026-03-01 10:00:05", 3, 7, "d"), ("later hour", "2026-03-01 13:29:59", 3, 7, "d"),
        ("same second", "2026-03-01 13:30:00", 3, 7, "d"), ("too early", "2026-03-01 09:59:59", 3, 7, "d"),
        ("no time", "2026-03-01", 3, 7, "d"), ("bad time", "2026-02-30 10:00:00", 3, 7, "d"),
        ("no advertiser", "2026-03-01 14:00:00", 3, 0, "d"), ("no user", "2026-03-01 14:00:00", 3, 7, ""),
    ]
    log = spark.createDataFrame(rows, "sessionid string, requestdate string, requestmode int, advertisersid int, imei string")
    log = log.withColumn("iseffective", F.lit(1))
    log = log.withColumns({c: F.lit("") for c, _ in DEVICE_ID_PREFIXES if c != "imei"})
    got = {r.click_id: (r.impression_id, r.delay_seconds) for r in attribute_clicks(log).collect()}
    assert got == {
        "same hour": ("i1", 5), "later hour": ("i1", 12599), "same second": ("i3", 0), "too early": (None, None),
        "no time": (None, None), "bad time": (None, None), "no advertiser": (None, None), "no user": (None, None),
    }


def test_visits_cross_hours_and_midnight_and_end_after_the_silence(spark):
    # Made-up records: time, app
    times = [("2026-03-01 23:20:00", "a"), ("2026-03-01 23:50:00", " "), ("2026-03-02 00:20:00", "b"), ("2026-03-02 00:20:00", "b"),
             ("2026-03-02 00:50:01", "a"), ("2026-03-02 01:20:01", "a"), ("2026-03-02 05:00:00", "a"), ("2026-03-02", "a")]
    log = spark.createDataFrame(times, "requestdate string, appid string").selectExpr("*", "'d' imei", "2 requestmode", "1 iseffective")
    log = log.withColumns({c: F.lit("") for c, _ in DEVICE_ID_PREFIXES if c != "imei"})
    got = sorted(tuple(r)[1:] for r in user_visits(log).collect())
    assert got == [
        ("2026-03-01 23:20:00", "2026-03-02 00:20:00", 4, 2, 4, 0), ("2026-03-02 00:50:01", "2026-03-02 01:20:01", 2, 1, 2, 0),
        ("2026-03-02 05:00:00", "2026-03-02 05:00:00", 1, 1, 1, 0),
    ]


def _aliases(d):
    return duck(d).sql(records.USER_ALIASES_PER_RECORD_SQL).fetchall()


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_record_groups(spark, request, which):
    d = request.getfixturevalue(which)
    links = UnionFind()
    for record, aliases in _aliases(d):
        for a in aliases:
            links.union((0, record), (1, a))
    want = {v[1]: c[1] for v, c in links.labels().items() if v[0] == 0}
    got = identity.record_groups_job(spark, d).collect()
    assert dict(got) == want and len(got) == len(want)


def test_record_links_keep_any_id(spark):
    rows = [("a b", "c\nd"), ("", " 100%41+ "), ("007", "甲\t")]
    links = spark.createDataFrame(rows, "src string, dst string")
    assert rows_of(parse_record_link_lines(record_link_lines(links)).collect()) == rows_of(rows)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_identity_map_update_and_its_changes(spark, request, which):
    d = request.getfixturevalue(which)
    links, stored = UnionFind(), set()
    for (line,) in duck(d).sql("SELECT line FROM identity_lines WHERE line IS NOT NULL").fetchall():
        person, *aliases = line.split("\t")
        for a in filter(None, aliases):
            links.union((0, person), (1, a))
            stored.add((a, person))
    for _, aliases in _aliases(d):
        for a in aliases:
            links.union((1, aliases[0]), (1, a))
    want = {v[1]: c[1] for v, c in links.labels().items() if v[0] == 1}
    got = identity.identity_map_update_job(spark, d).collect()
    assert dict(got) == want and len(got) == len(want)
    changes = [(*pair, "add") for pair in want.items() - stored] + [(*pair, "remove") for pair in stored - want.items()]
    assert sorted(map(tuple, identity.person_map_delta_job(spark, d).collect())) == sorted(changes)


def test_bursts_cross_hours_and_shared_keys_are_not_judged(spark):
    # Made-up clicks: time, app, advertiser, device
    rows = [("2026-03-01 10:55:00", "a", 1, "d"), ("2026-03-01 11:00:00", "b", 2, "d"), ("2026-03-01 11:05:00", "a", 3, "d"),
            ("2026-03-01 11:15:01", "b", 1, "d"), ("2026-03-01 11:15:01", "b", 1, "d"), ("2026-03-01 11:15:01", "b", 1, "0" * 15),
            ("2026-03-01", "c", 1, "d"), ("2026-03-01 12:00:00", "c", 0, "d")]
    log = spark.createDataFrame(rows, "requestdate string, appid string, advertisersid int, imei string").selectExpr("*", "3 requestmode", "1 iseffective")
    log = log.withColumns({c: F.lit("") for c, _ in DEVICE_ID_PREFIXES if c != "imei"})
    got = sorted(map(tuple, app_click_quality(log).collect()))
    assert got == [("a", 2, 2, 2, 2), ("b", 3, 2, 2, 1), ("c", 2, 0, 0, 0)]


def test_person_funnel_adds_up(spark, tables_dir):
    persons = {}
    for key, person in identity.resolve_identities_job(spark, tables_dir).collect():
        persons[key] = person
    con = duck(tables_dir)
    con.execute(f"CREATE TABLE keyed AS SELECT {records.USER_KEY_SQL_EXPR} AS user_key, * FROM ad_log")
    con.execute("CREATE TABLE persons (user_key VARCHAR, person VARCHAR)")
    con.executemany("INSERT INTO persons VALUES (?, ?)", list(persons.items()))
    con.execute("CREATE OR REPLACE VIEW ad_log AS SELECT person AS provincename, '' AS cityname, "
                "keyed.* EXCLUDE (provincename, cityname) FROM keyed JOIN persons USING (user_key)")
    want = [(r[0], *r[2:]) for r in con.sql(reports.AREA_FUNNEL_SQL).fetchall()]
    assert_same(identity.person_funnel_job(spark, tables_dir), want)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_daily_profiles_add_up_to_user_profiles(spark, request, which):
    d = request.getfixturevalue(which)
    daily = tagging.daily_user_profiles_job(spark, d)
    assert daily.columns == ["day", "user_key", "tag", "weight"]
    total = daily.groupBy("user_key", "tag").agg(F.sum("weight"))
    assert rows_of(total.collect()) == rows_of(tagging.user_profiles_job(spark, d).collect())
    # A record has one slot type at most, so these weights count records per day.
    slots = daily.where(F.col("tag").startswith("LC")).groupBy("day").agg(F.sum("weight")).collect()
    sql = f"""SELECT d.day, count(*) FROM (SELECT row_number() OVER () AS n, * FROM ({reports.BUCKET_BY_TIME_SQL})) d
      JOIN (SELECT row_number() OVER () AS n, {records.USER_KEY_SQL_EXPR} AS k, adspacetype FROM ad_log) l USING (n)
      WHERE k IS NOT NULL AND adspacetype >= 0 GROUP BY d.day"""
    assert rows_of(slots) == rows_of(duck(d).sql(sql).fetchall())
