"""What users did over time: attributed clicks, ad frequency, retention, visits and campaign reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import non_blank, user_key
from adpulse.functions.time_buckets import calendar_day, request_second, second_text
from adpulse.workspace import materialize

IMPRESSION = (2, 1)
CLICK = (3, 1)
# Keys that very many devices report in place of their own.
SHARED_KEYS = ("IM#000000000000000", "MC#02:00:00:00:00:00")


def _is(kind: tuple[int, int]) -> Column:
    mode, effective = kind
    return F.coalesce((F.col("requestmode") == mode) & (F.col("iseffective") == effective), F.lit(False))


def is_click() -> Column:
    """Whether a record is an effective click."""
    return _is(CLICK)


def ad_events(log: DataFrame) -> DataFrame:
    """Impressions and clicks (`click`) with their user and the second of their request."""
    return log.where(_is(IMPRESSION) | _is(CLICK)).select(
        "sessionid", user_key().alias("user_key"), "advertisersid", _is(CLICK).alias("click"),
        request_second("requestdate").alias("second"),
    )


def attribute_clicks(log: DataFrame) -> DataFrame:
    """(click_id, user_key, advertisersid, impression_id, delay_seconds), a row per click: the
    latest impression of the same advertiser that the same user saw no later than the click.

    Of impressions in the same second the one with the smallest sessionid counts. Clicks
    without a user key, a valid time or an advertiser have no impression."""
    return _latest_before(ad_events(log)).select(
        F.col("id").alias("click_id"), "user_key", "advertisersid", F.col("found").alias("impression_id"),
        F.col("apart").alias("delay_seconds"),
    )


def settle_impressions(events: DataFrame, within: int = 86_400) -> DataFrame:
    """(impression_id, user_key, advertisersid, second, click_id, delay_seconds), a row per
    impression of `events` (see `ad_events`): the earliest click of the same user and advertiser
    from the impression's second until `within` seconds later; of clicks in one second, the one
    with the smallest sessionid. Impressions without a user key, a valid time or an advertiser
    have no click."""
    # Seen backwards in time, the earliest click after an impression is the latest one before it.
    turned = events.withColumns({"second": -F.col("second"), "click": ~F.col("click")})
    in_time = F.col("apart") <= within
    return _latest_before(turned).select(
        F.col("id").alias("impression_id"), "user_key", "advertisersid", (-F.col("second")).alias("second"),
        F.when(in_time, F.col("found")).alias("click_id"), F.when(in_time, F.col("apart")).alias("delay_seconds"),
    )


def _latest_before(events: DataFrame) -> DataFrame:
    """(id, user_key, advertisersid, second, found, apart) for each event whose `click` is true:
    the latest one without `click` of the same user and advertiser that isn't after it, and the
    seconds between the two.

    The search runs within each hour of a user and advertiser; the last one of earlier hours
    comes from a table with a row per hour. So an identifier that very many devices share is
    dealt out by the hour."""
    usable = F.coalesce(
        F.col("user_key").isNotNull() & F.col("second").isNotNull() & (F.col("advertisersid") != 0), F.lit(False)
    )
    hour = F.floor(F.col("second") / 3600).alias("hour")
    key = ["user_key", "advertisersid"]
    clicks = events.where(F.col("click"))
    timed = clicks.where(usable).select(*key, hour, "second", F.col("sessionid").alias("click_id"))
    shown = (
        events.where(~F.col("click") & usable)
        .groupBy(*key, hour, "second")
        .agg(F.min("sessionid").alias("impression_id"))
        .withColumn("seen", F.struct("second", "impression_id"))
    )

    hours = shown.groupBy(*key, "hour").agg(F.max("seen").alias("last")).unionByName(
        timed.select(*key, "hour").distinct(), allowMissingColumns=True
    ).groupBy(*key, "hour").agg(F.max("last").alias("last"))
    before = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(*key, "hour", F.max("last").over(before).alias("earlier"))

    so_far = Window.partitionBy(*key, "hour").orderBy("second").rangeBetween(Window.unboundedPreceding, 0)
    both = shown.select(*key, "hour", "second", "seen").unionByName(timed, allowMissingColumns=True)
    found = (
        both.withColumn("seen", F.max("seen").over(so_far))
        .where(F.col("click_id").isNotNull())
        .join(earlier, [*key, "hour"], "left")
        .withColumn("seen", F.coalesce("seen", "earlier"))
    )
    attributed = found.select(
        F.col("click_id").alias("id"), *key, "second", F.col("seen.impression_id").alias("found"),
        (F.col("second") - F.col("seen.second")).alias("apart"),
    )
    rest = clicks.where(~usable).select(F.col("sessionid").alias("id"), *key, "second")
    return attributed.unionByName(rest, allowMissingColumns=True)


def advertiser_frequency(log: DataFrame) -> DataFrame:
    """(advertisersid, impressions, users, clicks): how many users saw an advertiser's ads
    exactly so many times, and how often these users clicked on them."""
    per_user = (
        log.where(_is(IMPRESSION) | _is(CLICK))
        .select("advertisersid", user_key().alias("user_key"), _is(IMPRESSION).alias("seen"), _is(CLICK).alias("click"))
        .where(F.col("user_key").isNotNull())
        .groupBy("advertisersid", "user_key")
        .agg(F.count_if("seen").alias("impressions"), F.count_if("click").alias("clicks"))
    )
    return per_user.where(F.col("impressions") >= 1).groupBy("advertisersid", "impressions").agg(
        F.count(F.lit(1)).alias("users"), F.sum("clicks").alias("clicks")
    )


def user_retention(log: DataFrame) -> DataFrame:
    """(first_day, day, users, new_users): of the users who first appear on first_day, how
    many have a record on `day`, and how many there are. Rows without a user key or a valid
    date are left out."""
    days = (
        log.select(user_key().alias("user_key"), calendar_day("requestdate").alias("day"))
        .where(F.col("user_key").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    # One row per user and day at most, so a user's window stays small.
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_key")))
    counts = first.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("users"))
    on_first_day = F.when(F.col("day") == F.col("first_day"), F.col("users"))
    return counts.withColumn("new_users", F.max(on_first_day).over(Window.partitionBy("first_day")))


def user_visits(log: DataFrame, silence: int = 1800) -> DataFrame:
    """(user_key, visit_start, visit_end, records, apps, impressions, clicks): each user's records
    in visits, which end when more than `silence` seconds pass without a record. Records without a
    user key or a valid time are left out.

    Gaps are looked for within each hour of a user. A table with a row per user and hour tells
    which visit goes on from the hours before. So a placeholder identifier that very many devices
    share, and whose visits may last for days, is dealt out by the hour."""
    key = ["user_key", "hour"]
    events = (
        log.select(user_key().alias("user_key"), request_second("requestdate").alias("second"), "appid",
                   _is(IMPRESSION).alias("seen"), _is(CLICK).alias("click"))
        .where(F.col("user_key").isNotNull() & F.col("second").isNotNull())
        .groupBy("user_key", F.floor(F.col("second") / 3600).alias("hour"), "second", "appid")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("seen").alias("impressions"), F.count_if("click").alias("clicks"))
    )
    in_order = Window.partitionBy(*key).orderBy("second")
    events = events.withColumn(
        "begins", F.when(F.col("second") - F.lag("second").over(in_order) > silence, F.col("second"))
    )
    hours = events.groupBy(*key).agg(F.min("second").alias("first"), F.max("second").alias("last"), F.max("begins").alias("latest"))
    by_hour = Window.partitionBy("user_key").orderBy("hour")
    goes_on = F.coalesce(F.col("first") - F.lag("last").over(by_hour) <= silence, F.lit(False))
    hours = hours.withColumn("opening", F.when(~goes_on, F.col("first")))
    earlier = F.last(F.coalesce("latest", "opening"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*key, F.coalesce("opening", earlier).alias("carried"))
    so_far = F.max("begins").over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    return (
        events.withColumn("begun", so_far).join(hours, key)
        .groupBy("user_key", F.coalesce("begun", "carried").alias("start"))
        .agg(F.max("second").alias("end"), F.sum("records").alias("records"),
             F.count_distinct(F.when(non_blank("appid"), F.col("appid"))).alias("apps"),
             F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
        .select("user_key", second_text(F.col("start")).alias("visit_start"), second_text(F.col("end")).alias("visit_end"),
                "records", "apps", "impressions", "clicks")
    )


def campaign_report(log: DataFrame) -> DataFrame:
    """(level, advertisersid, provincename, cityname, users, impressions, clicks, spend) by city,
    with subtotals by province and advertiser and for all (`level` tells which). `users` counts
    those who saw an ad, each once per row. Columns that a level doesn't group by are null; a
    place without a name is a place of its own. Records without an advertiser are left out.

    The log is summed once per user and place; all levels come from that table in one pass."""
    paid = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    place = ["advertisersid", "provincename", "cityname"]
    per_user = (
        log.where(F.col("advertisersid") != 0).groupBy(*place, user_key().alias("user_key"))
        .agg(F.count_if(_is(IMPRESSION)).alias("impressions"), F.count_if(_is(CLICK)).alias("clicks"),
             F.sum(F.when(paid, F.col("winprice")).otherwise(0.0)).alias("paid"))
    )
    levels = F.element_at(F.create_map(*(F.lit(x) for x in (0, "city", 1, "province", 3, "advertiser", 7, "total"))), F.grouping_id().cast("int"))
    sets = [[F.col(c) for c in place[:n]] for n in (3, 2, 1, 0)]
    return per_user.groupingSets(sets, *place).agg(
        levels.alias("level"), F.count_distinct(F.when(F.col("impressions") > 0, F.col("user_key"))).alias("users"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), (F.sum("paid") / 1000).alias("spend"),
    ).select("level", *place, "users", "impressions", "clicks", "spend")


def app_click_quality(log: DataFrame, within: int = 600, burst: int = 3) -> DataFrame:
    """(appid, clicks, judged, unseen, burst): per app, its clicks, how many can be judged, and how
    many of these came without an earlier impression of the same user and advertiser (`unseen`) or
    as one of at least `burst` clicks of a user, in any apps, within `within` seconds.

    Clicks without a time, an advertiser or a user key of their own can't be judged. Repeated rows
    count once. Bursts are looked for hour by hour, with copies of the clicks near an hour's ends,
    so a very busy user is dealt out by the hour."""
    usable = F.coalesce(
        F.col("second").isNotNull() & (F.col("advertisersid") != 0) & ~F.col("user_key").isin(*SHARED_KEYS), F.lit(False)
    )
    event = ["advertisersid", user_key().alias("user_key"), request_second("requestdate").alias("second")]
    clicks = (
        log.where(_is(CLICK)).distinct().select("appid", *event).withColumn("judged", usable)
        .groupBy("appid", "advertisersid", "user_key", "second", "judged").agg(F.count(F.lit(1)).alias("n"))
    )
    clicks = materialize(clicks, log.sparkSession, "click_quality")
    # Stored, so that the join can split a user and advertiser with very many clicks.
    first = materialize(
        log.where(_is(IMPRESSION)).select(*event).where(usable).groupBy("user_key", "advertisersid").agg(F.min("second").alias("first")),
        log.sparkSession, "click_quality",
    )
    hour = F.floor(F.col("second") / 3600)
    near = F.array_distinct(F.array(*(F.floor((F.col("second") + d) / 3600) for d in (-within, 0, within))))
    in_order = Window.partitionBy("user_key", "hour").orderBy("second")
    judged = (
        clicks.where("judged").withColumn("hour", F.explode(near))
        .withColumn("ahead", F.sum("n").over(in_order.rangeBetween(0, within)))
        .withColumn("most", F.max("ahead").over(in_order.rangeBetween(-within, 0)))
        .where(F.col("hour") == hour)
        .join(first, ["user_key", "advertisersid"], "left")
        .select("appid", "n", "judged", F.coalesce(F.col("first") > F.col("second"), F.lit(True)).alias("unseen"), (F.col("most") >= burst).alias("burst"))
    )
    rest = clicks.where("not judged").select("appid", "n", "judged", F.lit(False).alias("unseen"), F.lit(False).alias("burst"))
    return judged.unionByName(rest).groupBy("appid").agg(
        F.sum("n").alias("clicks"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("judged", "unseen", "burst"))
    )
