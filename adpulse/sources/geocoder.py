"""Stored reverse-geocoder answers: (lat, lon, status, body JSON, fetched_at).

Only answers with HTTP status 200 are read. The body is parsed strictly: truncated or
otherwise malformed JSON yields no business names rather than partial ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _string_at(v: Column, path: str) -> Column:
    """The value at `path` of a parsed JSON variant when it is a JSON string, else null."""
    item = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.try_variant_get(item, "$", "string"))


def business_column(body: Column, poi_fallback: bool = False) -> Column:
    """`result.business` of a geocoder body when it is a string (possibly '').

    With `poi_fallback`, an absent or empty business falls back to the `Tag` of the first
    point of interest (`pois[0].Tag`) when that is a non-empty string."""
    v = F.try_parse_json(body)
    business = _string_at(v, "$.result.business")
    if not poi_fallback:
        return business
    poi_tag = _string_at(v, "$.pois[0].Tag")
    return F.when(business != "", business).when(poi_tag != "", poi_tag)


def extract_business(responses: DataFrame, poi_fallback: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """(lat, lon, business) of every answer with status 200, repeats kept; columns named in
    `keep` follow."""
    return responses.where(F.col("status") == 200).select(
        "lat", "lon", business_column(F.col("body"), poi_fallback).alias("business"), *keep
    )
