"""Geohash cells as pure Spark expressions.

A geohash bisects longitude [-180, 180] and latitude [-90, 90] alternately, longitude
first; a point on a midpoint goes to the upper half. After b bisections of one axis the
cell index is the number of cell edges at or below the value, floor((v - lo) / width)
with width = span / 2^b, and the top edge (v = hi) folds into the last cell.

The index is computed exactly with one division: width is 45 * 2^-k, so
v / width = (v * 2^k) / 45, and scaling by 2^k is exact in floating point. The rounded
quotient of a double by 45 never reaches the next integer from below (neighbouring
doubles around 45 * n lie at least 32 units in the last place of n apart, more than
rounding can bridge), so floor gives the exact index.

Each character takes five interleaved bits: three from one axis and two from the other
(longitude first on even characters, latitude first on odd ones). Both cases interleave
the same way, so one 32-entry table, indexed by (3-bit chunk * 4 + 2-bit chunk), turns
the two chunks into the character. Every character refers to each axis index once, which
keeps the expression small even where the optimizer inlines it into pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"  # the standard geohash alphabet

COORDINATE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _chunk_table() -> str:
    """Character for every (3-bit chunk a, 2-bit chunk b): the 5-bit code a2 b1 a1 b0 a0."""
    chars = []
    for i in range(32):
        a, b = i >> 2, i & 3
        code = ((a >> 2) & 1) << 4 | ((b >> 1) & 1) << 3 | ((a >> 1) & 1) << 2 | (b & 1) << 1 | (a & 1)
        chars.append(BASE32[code])
    return "".join(chars)


CHUNK_TABLE = _chunk_table()


def parse_coordinate(c: Column | str) -> Column:
    """A coordinate written as text: a decimal number after trimming spaces, else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(COORDINATE_PATTERN), t.try_cast("double"))


def _cell_index(v: Column, half_span_log2_45: int, bits: int) -> Column:
    """Cell index of v on an axis of span 45 * 2^s after `bits` bisections (lon s=3, lat s=2)."""
    scale = float(2 ** (bits - half_span_log2_45))
    idx = F.floor(v * F.lit(scale) / F.lit(45.0)) + F.lit(1 << (bits - 1))
    return F.least(idx, F.lit((1 << bits) - 1)).cast("long")


def _chunk(idx: Column, total_bits: int, first: int, width: int) -> Column:
    """Bits first..first+width-1 (counted from the most significant) of an axis index."""
    return F.shiftright(idx, total_bits - first - width).bitwiseAND(F.lit((1 << width) - 1))


def geohash(lat: Column, lon: Column, precision: int = 8) -> Column:
    """The base-32 geohash of numeric `lat`/`lon` expressions, null when either is null
    or outside [-90, 90] x [-180, 180]."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    n_bits = 5 * precision
    lon_bits, lat_bits = (n_bits + 1) // 2, n_bits // 2
    in_range = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    ilon = _cell_index(lon, 3, lon_bits)
    ilat = _cell_index(lat, 2, lat_bits)
    chars = []
    for i in range(precision):
        if i % 2 == 0:  # lon, lat, lon, lat, lon
            a = _chunk(ilon, lon_bits, 5 * i // 2, 3)
            b = _chunk(ilat, lat_bits, 5 * i // 2, 2)
        else:  # lat, lon, lat, lon, lat
            a = _chunk(ilat, lat_bits, (5 * i - 1) // 2, 3)
            b = _chunk(ilon, lon_bits, (5 * i + 1) // 2, 2)
        chars.append(F.substring(F.lit(CHUNK_TABLE), (a * 4 + b + 1).cast("int"), 1))
    return F.when(in_range, F.concat(*chars))


def geohash_centre(cell: Column, precision: int = 8) -> tuple[Column, Column]:
    """(latitude, longitude) of the middle of a geohash cell of that many characters."""
    n_bits = 5 * precision
    lon_bits, lat_bits = (n_bits + 1) // 2, n_bits // 2
    # The bits of both axes alternate; the first is longitude's.
    lat = lon = F.lit(0).cast("bigint")
    for i in range(precision):
        code = F.instr(F.lit(BASE32), F.substring(cell, i + 1, 1)) - 1
        for k in range(5):
            bit = F.shiftright(code, 4 - k).bitwiseAND(F.lit(1))
            if (5 * i + k) % 2 == 0:
                lon = lon + bit * F.lit(1 << (lon_bits - 1 - (5 * i + k) // 2))
            else:
                lat = lat + bit * F.lit(1 << (lat_bits - 1 - (5 * i + k) // 2))
    return (lat + 0.5) * F.lit(180 / 2**lat_bits) - 90, (lon + 0.5) * F.lit(360 / 2**lon_bits) - 180


def with_geohash(
    df: DataFrame, lat: Column, lon: Column, out: str = "geohash", precision: int = 8
) -> DataFrame:
    """Adds column `out` = geohash(lat, lon). The numbers are computed in a projection of
    their own so the text parsing runs once per row."""
    t_lat, t_lon = "_gh_lat", "_gh_lon"
    df = df.withColumns({t_lat: lat, t_lon: lon})
    return df.withColumn(out, geohash(F.col(t_lat), F.col(t_lon), precision)).drop(t_lat, t_lon)
