"""Cleaned device ids against plain Python."""

from collections import Counter

import pytest

from adpulse.functions.identifiers import clean_imei
from adpulse.plans import records
from conftest import duck


def cleaned(imei):
    imei = imei or ""
    lettered = any(c.isascii() and c.isalpha() for c in imei)
    decimal = imei.isascii() and imei.isdigit()
    if len(imei) == 15 and (decimal or lettered):
        return imei
    if len(imei) != 14 or not (decimal or lettered):
        return ""
    imei, base = imei.upper(), 16 if lettered else 10
    if not set(imei) <= set("0123456789ABCDEF"):
        return imei
    # Every second digit counts twice, and its double as the sum of its digits.
    total = sum(sum(divmod(int(c, 16) * (1 + i % 2), base)) for i, c in enumerate(imei))
    return imei + "0123456789ABCDEF"[-total % base]


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_clean_device_ids_of_the_log(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duck(d).sql("SELECT sessionid, imei FROM ad_log").fetchall()
    assert Counter(map(tuple, records.clean_device_ids_job(spark, d).collect())) == Counter((s, i, cleaned(i)) for s, i in rows)


def test_forms_of_one_device(spark):
    # Made-up device ids; the first two have well-known check digits.
    ids = ["49015420323751", "AF0123450ABCDE", "af0123450abcde", "zz0123450abcde", "490154203237518", "a23456789012345",
           "4901542032375187", "-------------_", "---------------", "", " ", None]
    got = spark.createDataFrame([(i,) for i in ids], "imei string").select("imei", clean_imei("imei").alias("c")).collect()
    assert got[0].c == "490154203237518" and got[1].c == got[2].c == "AF0123450ABCDEC"
    assert [r.c for r in got] == [cleaned(r.imei) for r in got]
