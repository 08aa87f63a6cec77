"""Nearest business districts against brute force over all entries."""

import math

import pytest

from adpulse.functions.geohash import BASE32
from adpulse.operators import geo


def centre(cell):
    spans = [[-180.0, 180.0], [-90.0, 90.0]]
    for i, bit in enumerate(b for c in cell for b in f"{BASE32.index(c):05b}"):
        lo, hi = spans[i % 2]
        spans[i % 2][bit == "0"] = (lo + hi) / 2
    (west, east), (south, north) = spans
    return (south + north) / 2, (west + east) / 2


def metres(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def nearest(point, cell, entries):
    """(geohash, distance) by comparing a point with every entry."""
    if cell in entries:
        return cell, metres(point, entries[cell])
    near = min(((metres(point, c), g) for g, c in entries.items()), default=(9e9, ""))
    return (near[1], near[0]) if near[0] <= 1000 else (None, None)


def test_edges_of_the_radius_and_ties(spark):
    areas = spark.createDataFrame([("wtw3sjq6", "a,,b"), ("wtw3sjqd", "c")], "geohash string, business string")
    y, x = centre("wtw3sjq6")
    y2, x2 = centre("wtw3sjqd")
    far = math.degrees(1000 / 6_371_000)
    rows = [("in", y + far * 0.9999), ("out", min(y, y2) - far * 1.0001), ("middle", (y + y2) / 2)]
    log = spark.createDataFrame([(n, repr(v), repr(x)) for n, v in rows] + [("none", "n/a", "")], "sessionid string, lat string, long string")
    got = {r.sessionid: r for r in geo.with_nearest_areas(log, areas).collect()}
    want = {n: nearest((v, x), None, {"wtw3sjq6": (y, x), "wtw3sjqd": (y2, x2)})[0] for n, v in rows}
    assert {n: r.geohash for n, r in got.items()} == want | {"none": None} and want["in"] and not want["out"]
    assert geo.with_nearest_areas(log, areas.limit(0)).where("geohash is null").count() == 4
