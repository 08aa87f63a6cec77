"""The streaming jobs end where the batch jobs end, across a stop and a restart."""

import os

from pyspark.sql import functions as F

from adpulse.operators.funnel import area_funnel
from adpulse.operators.profiles import user_profiles
from adpulse.plans.common import Tables
from adpulse.sinks.tables import latest_version
from adpulse.plans import streams
from adpulse.streaming import run_area_funnel_stream, run_click_attribution_stream, run_user_profile_stream
from conftest import assert_same, duck, rows_of


def _split_log(spark, tables_dir, landing, parts=3):
    """Writes the log as `parts` Parquet folders part=0.. under `landing`, by a hash of
    the session id, and returns their paths in arrival order."""
    log = spark.read.parquet(f"{tables_dir}/ad_log.parquet")
    bucket = F.pmod(F.xxhash64("sessionid", "requestdate"), F.lit(parts))
    paths = []
    for i in range(parts):
        p = f"{landing}/staging/part={i}"
        log.where(bucket == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(path, landing):
    """Moves a staged part's data file into the watched folder, as a delivery would."""
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.rename(os.path.join(path, name), os.path.join(landing, "in", os.path.basename(path) + ".parquet"))


def test_area_funnel_stream_restarts_without_double_counting(spark, tables_dir, out_dir):
    os.makedirs(f"{out_dir}/in")
    parts = _split_log(spark, tables_dir, out_dir)
    ckpt, table = f"{out_dir}/ckpt", f"{out_dir}/table"
    _arrive(parts[0], out_dir)
    _arrive(parts[1], out_dir)
    run_area_funnel_stream(spark, f"{out_dir}/in", ckpt, table, max_files_per_trigger=1)
    first = latest_version(spark, table)
    # Restart with nothing new: no batch runs, the table is unchanged.
    run_area_funnel_stream(spark, f"{out_dir}/in", ckpt, table)
    assert latest_version(spark, table) == first
    _arrive(parts[2], out_dir)
    result = run_area_funnel_stream(spark, f"{out_dir}/in", ckpt, table)
    assert latest_version(spark, table) > first
    expected = area_funnel(spark.read.parquet(f"{tables_dir}/ad_log.parquet"))
    assert rows_of(result.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_user_profile_stream_matches_batch_profiles(spark, tables_dir, out_dir):
    os.makedirs(f"{out_dir}/in")
    parts = _split_log(spark, tables_dir, out_dir, parts=2)
    t = Tables(spark, tables_dir)
    taggers = t.taggers()
    ckpt, table = f"{out_dir}/ckpt", f"{out_dir}/table"
    _arrive(parts[0], out_dir)
    run_user_profile_stream(spark, f"{out_dir}/in", taggers, ckpt, table)
    _arrive(parts[1], out_dir)
    result = run_user_profile_stream(spark, f"{out_dir}/in", taggers, ckpt, table)
    expected = user_profiles(t.ad_log, taggers)
    assert rows_of(result.select("user_key", "tag", "weight").collect()) == rows_of(expected.collect())


def test_streams_read_a_folder_of_part_files(spark, tables_dir, out_dir):
    from adpulse.plans import reports, streams, tagging

    for name in os.listdir(tables_dir):
        if name != "ad_log.parquet":
            os.symlink(f"{tables_dir}/{name}", f"{out_dir}/{name}")
    spark.read.parquet(f"{tables_dir}/ad_log.parquet").repartition(3).write.parquet(f"{out_dir}/ad_log.parquet")
    for stream, batch in (
        (streams.streaming_area_funnel_job, reports.area_funnel_job),
        (streams.streaming_user_profiles_job, tagging.user_profiles_job),
    ):
        expected = batch(spark, tables_dir)
        assert rows_of(stream(spark, out_dir).select(expected.columns).collect()) == rows_of(expected.collect())


def test_live_click_attribution_matches_sql_whatever_the_order_of_arrival(spark, odd_dir, out_dir):
    want = duck(odd_dir).sql(streams.LIVE_CLICK_ATTRIBUTION_SQL).fetchall()
    assert_same(streams.live_click_attribution_job(spark, odd_dir), want)
    os.makedirs(f"{out_dir}/in")
    parts = _split_log(spark, odd_dir, out_dir)
    run = (spark, f"{out_dir}/in", f"{out_dir}/ckpt", f"{out_dir}/table")
    _arrive(parts[2], out_dir)
    before = run_click_attribution_stream(*run).count()
    _arrive(parts[0], out_dir)
    _arrive(parts[1], out_dir)
    got = run_click_attribution_stream(*run, max_files_per_trigger=1)
    assert 0 < before < len(want)
    columns = ["impression_id", "user_key", "advertisersid", "click_id", "delay_seconds"]
    assert_same(got.select(columns), want)
    # A batch that runs again changes nothing.
    assert_same(run_click_attribution_stream(*run).select(columns), want)
