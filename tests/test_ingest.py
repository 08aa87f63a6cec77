"""Ingest: typed rows written as raw lines come back unchanged; bad fields become 0."""

import pytest
from pyspark.sql import functions as F
from adpulse.schema import LOG_FIELDS
from adpulse.sources.raw_log import convert_log, parse_raw_log
from adpulse.sources.tables import read_log
from conftest import rows_of


def test_typed_rows_round_trip_through_raw_lines(spark, tables_dir, out_dir):
    log = spark.read.parquet(f"{tables_dir}/ad_log.parquet")
    strings = [n for n, k in LOG_FIELDS if k == "s"]
    # Rows whose text holds no comma can be written as one raw line each.
    clean = log.where(~F.exists(F.array(*[F.col(c) for c in strings]), lambda s: s.contains(",")))
    lines = clean.select(F.concat_ws(",", *[F.col(n).cast("string") for n, _ in LOG_FIELDS]).alias("line"))
    convert_log(lines, f"{out_dir}/typed")
    back = spark.read.parquet(f"{out_dir}/typed")
    assert back.columns == [n for n, _ in LOG_FIELDS]
    assert clean.count() > 0.9 * log.count()
    assert rows_of(back.collect()) == rows_of(clean.select(*back.columns).collect())


def test_bad_numbers_become_zero_and_extra_fields_are_ignored(spark):
    # Made-up raw lines: bad integers and doubles in numeric fields, one extra field,
    # one short line.
    names = [n for n, _ in LOG_FIELDS]
    base = {n: ("0" if k != "s" else "") for n, k in LOG_FIELDS}

    def line(**values):
        row = dict(base, **values)
        return ",".join(row[n] for n in names)

    lines = [
        line(sessionid="a", requestmode=" 1 ", processnode="+2", winprice="1.5e3", adpayment="NaN"),
        line(sessionid="b", requestmode="2147483648", processnode="0x10", winprice=" 7d ", adpayment="abc"),
        line(sessionid="c", requestmode="1e3", processnode="３", winprice="Infinity", adpayment="") + ",extra",
        line(sessionid="e", requestmode="12\n", processnode="12\r", winprice="1x\n"),
        "d,1,2",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.sessionid: r for r in parse_raw_log(df).collect()}
    assert set(got) == {"a", "b", "c", "e"}
    assert (got["e"].requestmode, got["e"].processnode, got["e"].winprice) == (0, 0, 0.0)
    assert (got["a"].requestmode, got["a"].processnode, got["a"].winprice, got["a"].adpayment) == (0, 2, 1500.0, 0.0)
    assert (got["b"].requestmode, got["b"].processnode, got["b"].winprice, got["b"].adpayment) == (0, 0, 7.0, 0.0)
    assert (got["c"].requestmode, got["c"].processnode, got["c"].winprice, got["c"].adpayment) == (0, 0, 0.0, 0.0)


def _valid_int(f):
    import re

    return re.fullmatch(r"[+-]?[0-9]+", f) is not None and -(2**31) <= int(f) < 2**31


def _valid_double(f):
    import math
    import re

    s = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", f)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?", s):
        return False
    return math.isfinite(float(s.rstrip("dDfF")))


def test_read_log_accepts_older_longitude_names(spark, out_dir):
    spark.createDataFrame([("1.5", "a")], "long1 string, sessionid string").write.parquet(f"{out_dir}/old")
    assert read_log(spark, f"{out_dir}/old", view="old_log").columns == ["long", "sessionid"]
    assert spark.sql("SELECT long FROM old_log").collect() == [("1.5",)]
