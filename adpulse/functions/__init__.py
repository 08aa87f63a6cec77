"""Column expressions shared by the operators: blank tests, strict number parsing,
device identifiers, time buckets and geohash cells. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from adpulse.functions.text import is_blank, non_blank
from adpulse.functions.numbers import parse_int_field, parse_double_field, is_int_text, is_double_text
from adpulse.functions.identifiers import (
    user_key,
    user_aliases,
    clean_imei,
    is_placeholder_alias,
)
from adpulse.functions.time_buckets import request_day, request_hour
from adpulse.functions.geohash import parse_coordinate, with_geohash

__all__ = [
    "is_blank", "non_blank", "parse_int_field", "parse_double_field", "is_int_text",
    "is_double_text", "user_key", "user_aliases", "clean_imei", "is_placeholder_alias",
    "request_day", "request_hour", "parse_coordinate", "with_geohash",
]
