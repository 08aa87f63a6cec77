"""App names of log records.

Four policies are in use, differing in which source wins and what a miss gives:

=============  ==============================  ===========================  ============
policy         first choice                    second choice                otherwise
=============  ==============================  ===========================  ============
``unknown``    logged name                     dictionary name (even '')    '未知'
``null``       logged name                     dictionary name (even '')    null
``logged``     logged name                     non-empty dictionary name    app id
``canonical``  dictionary name ('' gives null)  logged name                 null
=============  ==============================  ===========================  ============
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import non_blank
from adpulse.operators.lookup import bounded_broadcast

UNKNOWN_APP = "未知"  # the report label for an app whose name cannot be resolved ("unknown")

POLICIES = ("unknown", "null", "logged", "canonical")

DICT_HIT = "_app_dict_hit"
DICT_NAME = "_app_dict_name"


def with_app_dictionary(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Adds the dictionary entry of each record's appid (left join; the row count is
    unchanged because the dictionary holds one row per app id)."""
    d = bounded_broadcast(
        app_dict.select(
            F.col("appid").alias("_app_dict_id"),
            F.col("appname").alias(DICT_NAME),
            F.lit(True).alias(DICT_HIT),
        )
    )
    return log.join(d, log["appid"] == d["_app_dict_id"], "left").drop("_app_dict_id")


def app_name_column(policy: str) -> Column:
    """The resolved name, given the columns added by `with_app_dictionary`."""
    logged = F.col("appname")
    hit = F.col(DICT_HIT).isNotNull()
    name = F.col(DICT_NAME)
    if policy == "unknown":
        return F.when(non_blank(logged), logged).when(hit, name).otherwise(F.lit(UNKNOWN_APP))
    if policy == "null":
        return F.when(non_blank(logged), logged).when(hit, name)
    if policy == "logged":
        return (
            F.when(non_blank(logged), logged)
            .when(hit & (name != ""), name)
            .when(non_blank("appid"), F.col("appid"))
        )
    if policy == "canonical":
        return F.when(hit, F.when(name != "", name)).when(non_blank(logged), logged)
    raise ValueError(f"policy must be one of {POLICIES}")


def resolve_app_name(log: DataFrame, app_dict: DataFrame, policy: str, out: str = "app") -> DataFrame:
    """Adds column `out` with each record's app name under `policy`."""
    joined = log if DICT_HIT in log.columns else with_app_dictionary(log, app_dict)
    res = joined.withColumn(out, app_name_column(policy))
    return res if DICT_HIT in log.columns else res.drop(DICT_HIT, DICT_NAME)


def filter_has_app(log: DataFrame) -> DataFrame:
    """Records that name an app by id or by name."""
    return log.where(non_blank("appid") | non_blank("appname"))
