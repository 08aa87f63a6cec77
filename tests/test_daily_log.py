"""The daily log store: distinct rows by day, filed once however often they are delivered."""

import glob

import pytest
from adpulse.sinks.daily_log import file_by_day, read_day
from conftest import rows_of


def test_late_rows_join_their_day_and_other_days_stay(spark, out_dir):
    path = f"{out_dir}/store"
    # Made-up records
    log = spark.createDataFrame([("2026-03-01 1", 0.0), ("2026-03-01 1", -0.0), (" 2026/03/02", float("nan")), ("x", 1.0)], "requestdate string, price double")
    file_by_day(log, path)
    late = spark.createDataFrame([("2026-03-01 2", 5.0), ("2026-03-01 1", 0.0), ("", 2.0), (" 2026/03/02", float("nan"))], log.schema)
    file_by_day(late, path)
    assert rows_of(read_day(spark, path, "2026-03-01").collect()) == [("2026-03-01 1", 0.0), ("2026-03-01 2", 5.0)]
    assert rows_of(read_day(spark, path, None).collect()) == [("", 2.0), ("x", 1.0)]
    assert read_day(spark, path, "2026-03-02").count() == 1 and read_day(spark, path, "2026-03-03") is None
    assert len(glob.glob(f"{path}/version=1/day=*")) == 2
