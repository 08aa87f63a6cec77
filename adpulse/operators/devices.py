"""Operating-system, network and carrier codes of log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.lookup import bounded_broadcast

# (output column, record column, dictionary key used when the value has no entry)
DEVICE_LOOKUPS = (
    ("os_code", "client", "4"),
    ("network_code", "networkmannername", "NETWORKOTHER"),
    ("carrier_code", "ispname", "OPERATOROTHER"),
)


def with_device_codes(log: DataFrame, device_dict: DataFrame) -> DataFrame:
    """Adds os_code, network_code and carrier_code.

    Each is the dictionary code of the record's value (exact match), else the code of
    that kind's default key. The lookups are hash joins against the broadcast dictionary,
    so the log is never shuffled; the three default codes are read once as constants."""
    d = bounded_broadcast(device_dict.select("dict_key", "code"))
    default_keys = [k for _, _, k in DEVICE_LOOKUPS]
    defaults = {
        r["dict_key"]: r["code"]
        for r in device_dict.where(F.col("dict_key").isin(*default_keys)).select("dict_key", "code").collect()
    }
    out = log
    for i, (name, column, default_key) in enumerate(DEVICE_LOOKUPS):
        hit = d.select(F.col("dict_key").alias(f"_k{i}"), F.col("code").alias(f"_c{i}"))
        out = out.join(hit, F.col(column).cast("string") == F.col(f"_k{i}"), "left")
        fallback = F.lit(defaults.get(default_key)).cast("string")
        out = out.withColumn(name, F.coalesce(F.col(f"_c{i}"), fallback)).drop(f"_k{i}", f"_c{i}")
    return out


def device_code_tags() -> Column:
    """The three device codes as a distinct tag array (no prefix)."""
    return F.array_distinct(
        F.array_compact(F.array(F.col("os_code"), F.col("network_code"), F.col("carrier_code")))
    )
