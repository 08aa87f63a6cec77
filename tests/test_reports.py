import pytest

from adpulse.operators import funnel
from adpulse.plans import reports
from conftest import assert_same, duck

FUNNEL_COLUMNS = list(funnel.MEASURES)

CASES = [
    (reports.area_funnel_job, reports.AREA_FUNNEL_SQL),
    (reports.area_funnel_exclusive_job, reports.AREA_FUNNEL_EXCLUSIVE_SQL),
    (reports.area_counts_job, reports.AREA_COUNTS_SQL),
    (reports.channel_funnel_job, reports.CHANNEL_FUNNEL_SQL),
    (reports.os_network_funnel_job, reports.OS_NETWORK_FUNNEL_SQL),
    (reports.hourly_funnel_job, reports.HOURLY_FUNNEL_SQL),
    (reports.daily_area_funnel_job, reports.DAILY_AREA_FUNNEL_SQL),
    (reports.top_apps_by_spend_job, reports.TOP_APPS_BY_SPEND_SQL),
    (reports.funnel_measures_per_record_job, reports.FUNNEL_MEASURES_PER_RECORD_SQL),
    (reports.bucket_by_time_job, reports.BUCKET_BY_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    df = job(spark, d)
    assert_same(df, duck(d).sql(sql).fetchall())


def test_area_funnel_schema(spark, tables_dir):
    df = reports.area_funnel_job(spark, tables_dir)
    assert df.columns == ["provincename", "cityname", *FUNNEL_COLUMNS]
    types = dict(df.dtypes)
    assert types["spend"] == "double" and types["bids"] == "bigint"


def test_exclusive_win_that_bids_counts_as_bid_only(spark):
    rows = [
        # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
        (1, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0),
        (1, 4, 1, 1, 0, 1, 0, 3000.0, 500.0),
        (2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
        (3, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
        (None, None, None, None, None, None, None, None, None),
    ]
    cols = "requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double"
    df = spark.createDataFrame(rows, cols)
    ind = funnel.funnel_report(df, [], "independent").collect()[0]
    exc = funnel.funnel_report(df, [], "exclusive").collect()[0]
    assert (ind.raw_requests, ind.valid_requests, ind.ad_requests) == (2, 2, 1)
    assert (exc.raw_requests, exc.valid_requests, exc.ad_requests) == (1, 1, 1)
    assert (ind.bids, ind.wins, ind.spend, ind.cost) == (1, 2, 5.0, 1.5)
    assert (exc.bids, exc.wins, exc.spend, exc.cost) == (1, 1, 3.0, 0.5)
    assert (ind.impressions, ind.clicks) == (1, 1)


def test_funnel_plan_has_one_shuffle_and_pruned_scan(spark, tables_dir):
    df = reports.area_funnel_job(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "keywords" not in read_schema and "title" not in read_schema
