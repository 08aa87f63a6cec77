"""Log points, geohash cells and the business-district dictionary.

The dictionary maps an 8-character geohash cell (about 38 m x 19 m) to the comma-joined
names of the commercial districts the geocoder reported there. It is built from the
distinct in-range points of the log and stored geocoder answers, and looked up per
record by the record's own cell, or by the nearest cell that has an entry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import parse_coordinate, with_geohash
from adpulse.functions.geohash import geohash_centre
from adpulse.operators.lookup import bounded_broadcast, fits_broadcast
from adpulse.sources.geocoder import extract_business
from adpulse.workspace import materialize

CELL_PRECISION = 8

EARTH_RADIUS_M = 6_371_000.0

# Service area of the geocoder: latitude 3..54 and longitude 73..136.
LAT_MIN, LAT_MAX, LON_MIN, LON_MAX = 3.0, 54.0, 73.0, 136.0


def _lat_lon(lat: str, lon: str) -> tuple[Column, Column]:
    return parse_coordinate(lat), parse_coordinate(lon)


def in_service_area(lat: Column, lon: Column, inclusive: bool) -> Column:
    """Points the geocoder covers. The dictionary job includes the south, west and east
    edges (3 <= lat < 54, 73 <= lon <= 136); the per-record lookup excludes every edge."""
    if inclusive:
        return (lat >= LAT_MIN) & (lat < LAT_MAX) & (lon >= LON_MIN) & (lon <= LON_MAX)
    return (lat > LAT_MIN) & (lat < LAT_MAX) & (lon > LON_MIN) & (lon < LON_MAX)


def in_range_points(log: DataFrame) -> DataFrame:
    """Distinct (lat, lon) text pairs of the log inside the service area: the points to
    send to the geocoder. Text is compared exactly, so '31.2' and '31.20' are two points."""
    return (
        log.select("lat", F.col("long").alias("lon"))
        .where(in_service_area(*_lat_lon("lat", "lon"), inclusive=True))
        .distinct()
    )


def assign_geo_cells(points: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Adds `geohash` to rows with text `lat` and `lon`; rows that are not valid
    coordinates (non-numbers, |lat| > 90, |lon| > 180) are dropped."""
    lat, lon = _lat_lon("lat", "lon")
    return with_geohash(points, lat, lon, "geohash", precision).where(F.col("geohash").isNotNull())


def distinct_log_cells(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Distinct log points with their cells."""
    pts = log.select("lat", F.col("long").alias("lon")).distinct()
    return assign_geo_cells(pts, precision)


def business_answers(responses: DataFrame) -> DataFrame:
    """Answers that name at least one district: (lat, lon, business)."""
    return extract_business(responses).where(F.col("business") != "")


def build_business_areas(responses: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """(geohash, business) from stored answers: per cell, the greatest business string.

    Several points of one cell may have different answers; taking the maximum makes the
    choice independent of task order."""
    cells = assign_geo_cells(business_answers(responses), precision)
    return cells.groupBy("geohash").agg(F.max("business").alias("business"))


def business_area_dictionary(points: DataFrame, responses: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """The dictionary for a log's own points (lat, lon) inside the service area: matched to
    their stored answers by exact text, and reduced to one business string per cell."""
    answers = business_answers(responses).select("lat", "lon", "business")
    matched = points.join(answers, ["lat", "lon"], "inner")
    cells = assign_geo_cells(matched, precision)
    return cells.groupBy("geohash").agg(F.max("business").alias("business"))


def latest_business_areas(responses: DataFrame, day: str, precision: int = CELL_PRECISION) -> DataFrame:
    """(geohash, business, <day>) from stored answers: per cell, the greatest business string
    of the latest day that names one. That is what applying the days' answers one after
    another leaves, in one aggregation. Answers without a day are left out."""
    answers = extract_business(responses.where(F.col(day).isNotNull()), keep=[day]).where(F.col("business") != "")
    latest = assign_geo_cells(answers, precision).groupBy("geohash").agg(F.max(F.struct(day, "business")).alias("_last"))
    return latest.select("geohash", "_last.business", f"_last.{day}")


def with_record_cell(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Adds `geohash`: the cell of a record's point when strictly inside the service
    area, else null."""
    la, lo = _lat_lon("lat", "long")
    inside = in_service_area(la, lo, inclusive=False)
    return with_geohash(log, F.when(inside, la), F.when(inside, lo), "geohash", precision)


def with_business_areas(log: DataFrame, areas: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Adds `geohash` (the record's cell or null) and `business_areas` (the cell's
    district names, empty names dropped, in order; null without an entry).

    The dictionary is broadcast when its measured size allows. Otherwise it is a shuffle
    join; records without a cell are given distinct non-matching keys so they spread over
    all tasks instead of landing together on the null key's partition."""
    tagged = with_record_cell(log, precision)
    d = areas.select(F.col("geohash").alias("_area_cell"), F.col("business").alias("_area_business"))
    if fits_broadcast(d):
        joined = tagged.join(F.broadcast(d), F.col("geohash") == F.col("_area_cell"), "left")
    else:
        spread = F.coalesce(
            F.col("geohash"), F.concat(F.lit("~"), F.xxhash64("sessionid").cast("string"))
        )
        joined = tagged.join(d, spread == F.col("_area_cell"), "left")
    return joined.withColumn("business_areas", _names("_area_business")).drop("_area_cell", "_area_business")


def _names(business: str) -> Column:
    return F.filter(F.split(F.col(business), ",", -1), lambda x: x != "")


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""

    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))

    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _square(lat: Column, lon: Column, radius: float) -> tuple[Column, Column]:
    """Row and column of a point in a grid whose squares are at least `radius` metres wide
    anywhere in the service area."""
    height = math.degrees(radius / EARTH_RADIUS_M) * 1.01
    return F.floor(lat / height), F.floor(lon / (height / math.cos(math.radians(LAT_MAX + 0.1))))


def nearest_areas(points: DataFrame, areas: DataFrame, radii: Sequence[float], precision: int = CELL_PRECISION) -> DataFrame:
    """(lat, lon, area, business, distance_m) for each of the distinct `points` (lat, lon, geohash)
    that has an entry of `areas` (geohash, business) in its own cell, or else within the last of
    `radii`, metres in rising order: the one whose cell's centre is nearest, of equals the
    smallest geohash.

    Points meet only the entries in their own and the eight squares around it of a grid as wide
    as the radius. Small radii come first, so that where entries are dense a point meets few, and
    only points that found none go on."""
    spark = points.sparkSession
    y, x = geohash_centre(F.col("area"), precision)
    entries = materialize(
        areas.select(F.col("geohash").alias("area"), "business").withColumns({"area_lat": y, "area_lon": x}), spark, "nearest-areas"
    )
    distance = distance_m(F.col("lat"), F.col("lon"), F.col("area_lat"), F.col("area_lon"))
    own = points.join(entries, F.col("geohash") == F.col("area"), "left").withColumn("distance_m", distance)
    stage = materialize(own.select("lat", "lon", "area", "business", "distance_m"), spark, "nearest-areas")
    found, rest = stage.where("area is not null"), stage.where("area is null").select("lat", "lon")
    around = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    for radius in radii:
        row, column = _square(F.col("lat"), F.col("lon"), radius)
        asked = rest.withColumn("row", F.explode(F.transform(around, lambda i: row + i))).withColumn(
            "column", F.explode(F.transform(around, lambda i: column + i))
        )
        row, column = _square(F.col("area_lat"), F.col("area_lon"), radius)
        near = (
            asked.join(entries.withColumns({"row": row, "column": column}), ["row", "column"])
            .withColumn("distance_m", distance).where(F.col("distance_m") <= radius)
            .groupBy("lat", "lon").agg(F.min(F.struct("distance_m", "area", "business")).alias("near"))
        )
        stage = materialize(
            rest.join(near, ["lat", "lon"], "left").select("lat", "lon", "near.area", "near.business", "near.distance_m"),
            spark, "nearest-areas",
        )
        found = found.unionByName(stage.where("area is not null"))
        rest = stage.where("area is null").select("lat", "lon")
    return found


def with_nearest_areas(
    log: DataFrame, areas: DataFrame, radii: Sequence[float] = (100.0, 1000.0), precision: int = CELL_PRECISION
) -> DataFrame:
    """Adds `geohash`, `business_areas` and `distance_m`: the entry of the record's own cell, or
    else the nearest one (see `nearest_areas`), its district names, and how far its centre is from
    the record's point. All three are null without an entry or outside the service area.

    Each distinct point is looked up once, however many records share it."""
    lat, lon = _lat_lon("lat", "long")
    located = with_record_cell(log, precision).withColumns({
        "_at_lat": F.when(F.col("geohash").isNotNull(), lat), "_at_lon": F.when(F.col("geohash").isNotNull(), lon),
    })
    points = located.where("geohash is not null").select(F.col("_at_lat").alias("lat"), F.col("_at_lon").alias("lon"), "geohash")
    # Stored, so that a join can split the records of a point that very many share.
    found = materialize(nearest_areas(points.distinct(), areas, radii, precision), log.sparkSession, "nearest-areas").select(
        F.col("lat").alias("_at_lat"), F.col("lon").alias("_at_lon"), F.col("area").alias("geohash"),
        _names("business").alias("business_areas"), "distance_m",
    )
    return (
        located.drop("geohash", "business_areas", "distance_m")
        .join(bounded_broadcast(found), ["_at_lat", "_at_lon"], "left").drop("_at_lat", "_at_lon")
    )
