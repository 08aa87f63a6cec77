"""Keyed tables and their upserts."""

import os

import pytest

from adpulse.sinks.tables import latest_version, read_table_version, upsert


def test_half_written_version_loses_no_key(spark, out_dir):
    table = f"{out_dir}/table"
    row = lambda k, v: spark.createDataFrame([(k, v)], "k string, v int")
    upsert(spark, table, row("a", 1), ["k"])
    upsert(spark, table, row("b", 2), ["k"])
    os.remove(f"{table}/version=1/_SUCCESS")  # as if the writer had been lost
    assert latest_version(spark, table) == 0
    upsert(spark, table, row("b", 3), ["k"])
    upsert(spark, table, row("c", 4), ["k"])
    assert sorted(map(tuple, read_table_version(spark, table).collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_missing_table_has_no_version_but_other_errors_stop_the_job(spark, out_dir):
    assert latest_version(spark, f"{out_dir}/none") is None
    with pytest.raises(Exception):
        latest_version(spark, "nosuchstore://host/table")
