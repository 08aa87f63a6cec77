"""Tagging: every log record gets a set of string tags.

A tagger is a function ``(log, out) -> log`` that adds an ``array<string>`` column
named ``out`` and neither drops nor multiplies records. `tag_records` runs a list of
taggers and keeps the set union of their tags, so a tag counts once per record. Custom
taggers plug in the same way.

Tag prefixes: LC slot type, LN slot name, APP app name, CN provider or channel,
K keyword, ZP province, ZC city, B business district; device codes have none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import non_blank
from adpulse.operators import apps, devices, geo

Tagger = Callable[[DataFrame, str], DataFrame]

KEYWORD_MIN_CHARS, KEYWORD_MAX_CHARS = 3, 8
# Stop words up to this number become part of the tagging expression.
LISTED_STOP_WORDS = 5000


def _one(cond: Column, tag: Column) -> Column:
    return F.when(cond, F.array(tag)).otherwise(F.array().cast("array<string>"))


def tag_slot_type(log: DataFrame, out: str = "tags", keep_zero: bool = True) -> DataFrame:
    """'LC' + ad slot type as at least two digits (0 gives LC00, 123 gives LC123);
    negative types, and 0 when `keep_zero` is False, give no tag."""
    t = F.col("adspacetype")
    cond = (t >= 0) if keep_zero else (t > 0)
    return log.withColumn(out, _one(cond, F.format_string("LC%02d", t)))


def tag_slot_name(log: DataFrame, out: str = "tags") -> DataFrame:
    """'LN' + ad slot type name when it is not blank (text kept exactly)."""
    return log.withColumn(
        out, _one(non_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))
    )


class AppTagger:
    """'APP' + the record's app name under one name-resolution policy."""

    def __init__(self, app_dict: DataFrame, policy: str):
        self.app_dict = app_dict
        self.policy = policy

    def __call__(self, log: DataFrame, out: str = "tags") -> DataFrame:
        named = apps.resolve_app_name(log, self.app_dict, self.policy, out="_app_tag_name")
        name = F.col("_app_tag_name")
        return named.withColumn(out, _one(name.isNotNull(), F.concat(F.lit("APP"), name))).drop(
            "_app_tag_name"
        )


def app_logged_tagger(app_dict: DataFrame) -> Tagger:
    """'APP' + logged name, else non-empty dictionary name, else app id."""
    return AppTagger(app_dict, "logged")


def app_canonical_tagger(app_dict: DataFrame) -> Tagger:
    """'APP' + dictionary name (none if it is ''), else logged name."""
    return AppTagger(app_dict, "canonical")


def tag_provider(log: DataFrame, out: str = "tags") -> DataFrame:
    """'CN' + ad platform provider id when it is positive."""
    p = F.col("adplatformproviderid")
    return log.withColumn(out, _one(p > 0, F.concat(F.lit("CN"), p.cast("string"))))


def tag_channel(log: DataFrame, out: str = "tags") -> DataFrame:
    """'CN' + channel id when it is not blank (optional tagger)."""
    return log.withColumn(out, _one(non_blank("channelid"), F.concat(F.lit("CN"), F.col("channelid"))))


def device_tagger(device_dict: DataFrame) -> Tagger:
    """The record's operating-system, network and carrier codes, without prefix."""

    def tagger(log: DataFrame, out: str = "tags") -> DataFrame:
        coded = devices.with_device_codes(log, device_dict)
        return coded.withColumn(out, devices.device_code_tags()).drop(
            "os_code", "network_code", "carrier_code"
        )

    return tagger


def keyword_tagger(stop_words: DataFrame | None = None) -> Tagger:
    """'K' + each keyword of 3 to 8 characters (code points, counted on the raw item)
    that is not a stop word, with every ':' removed. Keywords are '|'-separated.

    Few stop words are looked up record by record. More than `LISTED_STOP_WORDS` are taken out
    of the distinct keyword texts with a join, and the texts' tags are joined back."""

    def fits(item: Column) -> Column:
        return F.char_length(item).between(KEYWORD_MIN_CHARS, KEYWORD_MAX_CHARS)

    def as_tags(items: Column) -> Column:
        return F.array_distinct(F.transform(items, lambda x: F.concat(F.lit("K"), F.replace(x, F.lit(":"), F.lit("")))))

    def tagger(log: DataFrame, out: str = "tags") -> DataFrame:
        items = F.filter(F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1), fits)
        if stop_words is None:
            return log.withColumn(out, as_tags(items))
        distinct = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
        listed = [r.word for r in distinct.limit(LISTED_STOP_WORDS + 1).collect()]
        if len(listed) <= LISTED_STOP_WORDS:
            return log.withColumn(out, as_tags(F.filter(items, lambda x: ~x.isin(listed))))
        texts = log.where(F.size(items) > 0).select(F.col("keywords").alias("_keywords"), items.alias("_items")).distinct()
        words = texts.select("_keywords", F.posexplode("_items").alias("_at", "word"))
        kept = (
            words.join(stop_words.select("word"), "word", "left_anti")
            .groupBy("_keywords").agg(F.sort_array(F.collect_list(F.struct("_at", "word"))).alias("_kept"))
            .select("_keywords", as_tags(F.col("_kept.word")).alias("_keyword_tags"))
        )
        joined = log.drop(out).join(kept, F.col("keywords") == F.col("_keywords"), "left")
        tags = F.coalesce("_keyword_tags", F.array().cast("array<string>"))
        return joined.withColumn(out, tags).drop("_keywords", "_keyword_tags")

    return tagger


def tag_keywords(log: DataFrame, out: str = "tags", stop_words: DataFrame | None = None) -> DataFrame:
    return keyword_tagger(stop_words)(log, out)


def tag_area(log: DataFrame, out: str = "tags") -> DataFrame:
    """'ZP' + province and 'ZC' + city, each when not blank (text kept exactly)."""
    p, c = F.col("provincename"), F.col("cityname")
    tags = F.array_compact(
        F.array(
            F.when(non_blank(p), F.concat(F.lit("ZP"), p)),
            F.when(non_blank(c), F.concat(F.lit("ZC"), c)),
        )
    )
    return log.withColumn(out, tags)


def business_tagger(areas: DataFrame) -> Tagger:
    """'B' + each business district of the record's geohash cell."""

    def tagger(log: DataFrame, out: str = "tags") -> DataFrame:
        had_cell = "geohash" in log.columns
        base = log.drop("geohash") if had_cell else log
        looked = geo.with_business_areas(base, areas)
        tags = F.transform(
            F.coalesce(F.col("business_areas"), F.array().cast("array<string>")),
            lambda x: F.concat(F.lit("B"), x),
        )
        res = looked.withColumn(out, tags).drop("business_areas")
        return res if had_cell else res.drop("geohash")

    return tagger


def default_taggers(
    app_dict: DataFrame,
    areas: DataFrame,
    stop_words: DataFrame | None = None,
    device_dict: DataFrame | None = None,
    with_channel: bool = False,
) -> list[Tagger]:
    """The standard tag set: slot type and name, both app-name taggers, provider,
    keywords, area and business district; device codes when a device dictionary is
    given, channel on request."""
    taggers: list[Tagger] = [
        tag_slot_type,
        tag_slot_name,
        app_logged_tagger(app_dict),
        app_canonical_tagger(app_dict),
        tag_provider,
        keyword_tagger(stop_words),
        tag_area,
        business_tagger(areas),
    ]
    if device_dict is not None:
        taggers.append(device_tagger(device_dict))
    if with_channel:
        taggers.append(tag_channel)
    return taggers


def tag_records(log: DataFrame, taggers: Sequence[Tagger], out: str = "tags") -> DataFrame:
    """Adds `out`: the sorted set union of all taggers' tags for each record.

    Both app-name taggers share one dictionary join."""
    parts = [f"_tags_{i}" for i in range(len(taggers))]
    df = log
    app_dicts = {id(t.app_dict): t.app_dict for t in taggers if isinstance(t, AppTagger)}
    if len(app_dicts) == 1 and apps.DICT_HIT not in log.columns:
        df = apps.with_app_dictionary(df, next(iter(app_dicts.values())))
    for tagger, name in zip(taggers, parts):
        df = tagger(df, name)
    union = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p) for p in parts]))))
    df = df.withColumn(out, union).drop(*parts)
    if apps.DICT_HIT in df.columns and apps.DICT_HIT not in log.columns:
        df = df.drop(apps.DICT_HIT, apps.DICT_NAME)
    return df


def sorted_tags(log: DataFrame, tagger: Tagger, out: str = "tags") -> DataFrame:
    """One tagger's tags as a sorted distinct array."""
    return tagger(log, out).withColumn(out, F.array_sort(F.array_distinct(F.col(out))))
