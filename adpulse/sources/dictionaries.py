"""Side dictionaries read from text lines: app names, stop words, device codes.

Dictionary files arrive as rows of (file_name, line_no, line). A dictionary must hold
one value per key, or a lookup join would multiply log records, so each reader reduces
repeated keys to the last line (highest file name, then line number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APP_DICT_TAB_FILE = "dict/app_dict.tsv"
APP_DICT_COLON_FILE = "dict/app_mapping.txt"


def _order_key(lines: DataFrame):
    parts = [F.col(c) for c in ("file_name", "line_no") if c in lines.columns]
    return F.struct(*parts)


def _last_per_appid(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("appid").agg(F.max_by("appname", "_order").alias("appname"))


def app_dictionary(lines: DataFrame, layout: str) -> DataFrame:
    """(appid, appname), one row per app id, last line winning.

    `layout='tab'`: tab-separated lines with the app id in field 4 and the name in field 1
    (counting from 0); lines with fewer than 5 fields are skipped. `layout='colon'`:
    `appid:name` lines split at the first ':' (the name keeps any later ':'); lines
    without ':' are skipped. Names are kept exactly, even when empty."""
    order = _order_key(lines)
    if layout == "tab":
        f = F.split(F.col("line"), "\t", -1)
        pairs = lines.where(F.size(f) >= 5).select(
            F.get(f, 4).alias("appid"), F.get(f, 1).alias("appname"), order.alias("_order")
        )
    elif layout == "colon":
        pos = F.instr(F.col("line"), ":")
        pairs = lines.where(pos > 0).select(
            F.substring_index(F.col("line"), ":", 1).alias("appid"),
            F.expr("substr(line, instr(line, ':') + 1)").alias("appname"),
            order.alias("_order"),
        )
    else:
        raise ValueError("layout must be 'tab' or 'colon'")
    return _last_per_appid(pairs)


def app_dictionary_from_catalog(catalog: DataFrame, layout: str) -> DataFrame:
    """The app dictionary from the catalog table holding both dictionary files."""
    name = APP_DICT_TAB_FILE if layout == "tab" else APP_DICT_COLON_FILE
    return app_dictionary(catalog.where(F.col("file_name") == name), layout)


def stop_word_set(words: DataFrame) -> DataFrame:
    """Distinct stop words, exactly as written (no trimming, case kept)."""
    return words.select("word").where(F.col("word").isNotNull()).distinct()


def device_dictionary(codes: DataFrame) -> DataFrame:
    """(dict_key, code) with one code per key."""
    return codes.groupBy("dict_key").agg(F.max("code").alias("code"))
