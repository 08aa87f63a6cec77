"""Streaming jobs over a folder of arriving log files.

The funnel and the profiles are stateful streaming aggregations: the running totals live in the state
store under the query's checkpoint folder, next to the source offsets. Each micro-batch
emits the groups it changed (update mode), and `foreachBatch` upserts them into a
versioned keyed table (`adpulse.sinks.tables`) as version = batch id. A batch that is
replayed after a crash or a stop is re-planned from the same offsets and state, and
rewrites the same version from the same base, so nothing is counted twice.

The aggregations have no event-time window, so no watermark applies: the state holds
one row per group (province and city, or user key and tag) for the life of the query.
For the profile stream that grows with the user base; on a cluster, run it with the
RocksDB state store provider so state lives off-heap and checkpoints are incremental.

Click attribution looks a day ahead and takes rows that are late by any time, so a watermark
doesn't fit it. It keeps the impressions and clicks themselves, filed by batch and day, and each
batch settles anew only the days that it brings news for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.funnel import funnel_aggregations
from adpulse.operators.profiles import records_with_user
from adpulse.operators.tags import Tagger, tag_records
from adpulse.operators.users import ad_events, settle_impressions
from adpulse.sinks.tables import read_parts, read_table_version, upsert, write_parts

AREA_KEYS = ["provincename", "cityname"]
PROFILE_KEYS = ["user_key", "tag"]


def read_log_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The typed log files in `source`, a folder or a pattern of paths, as a stream. The schema is taken from the files already there, so at least
    one must exist."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run_upserting(
    updates: DataFrame, keys: Sequence[str], checkpoint: str, table: str, name: str, available_now: bool
) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table, batch, keys, version=batch_id)

    writer = (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()


def run_area_funnel_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    rules: str = "independent",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | None:
    """Keeps the province/city funnel of the log files under `source` in the keyed
    table `table`. With `available_now` the query processes what has arrived and stops;
    started again on the same checkpoint it resumes after the last committed batch.
    Returns the table's latest version (None before the first batch)."""
    stream = read_log_stream(spark, source, max_files_per_trigger)
    totals = stream.groupBy(*AREA_KEYS).agg(*funnel_aggregations(rules))
    _run_upserting(totals, AREA_KEYS, checkpoint, table, "area_funnel", available_now)
    return read_table_version(spark, table)


def run_user_profile_stream(
    spark: SparkSession,
    source: str,
    taggers: Sequence[Tagger],
    checkpoint: str,
    table: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | None:
    """Keeps the (user_key, tag, weight) profiles of the log files under `source` in the
    keyed table `table`. The dictionaries behind `taggers` are static; each record is
    tagged as it arrives and its tags are counted into the running per-user totals."""
    stream = read_log_stream(spark, source, max_files_per_trigger)
    tagged = tag_records(records_with_user(stream), taggers)
    counts = (
        tagged.select("user_key", F.explode("tags").alias("tag"))
        .groupBy(*PROFILE_KEYS)
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    _run_upserting(counts, PROFILE_KEYS, checkpoint, table, "user_profiles", available_now)
    return read_table_version(spark, table)


DAY = 86_400
EVENTS = "sessionid string, user_key string, advertisersid int, click boolean, second bigint, batch bigint, day int"


def run_click_attribution_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame | None:
    """Keeps, for each impression in the log files under `source`, the first click that the same
    user gave the same advertiser within a day (see `settle_impressions`).

    A batch files its events under `<table>/events` and then settles the days that have news:
    those of its impressions, and for its clicks the same day and the day before. So late rows
    correct what was stored. A batch that runs again, after a crash or a stop, writes the same
    files again. Returns all impressions as settled (None before the first)."""
    events, settled = f"{table.rstrip('/')}/events", f"{table.rstrip('/')}/settled"

    def settle(batch: DataFrame, batch_id: int) -> None:
        # Events without a time share day -1; no click is ever found for them.
        day = F.coalesce(F.floor(F.col("second") / DAY), F.lit(-1)).cast("int")
        ad_events(batch).withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{events}/batch={batch_id}")
        filed = batch.sparkSession.read.schema(EVENTS).option("basePath", events).parquet(events)
        brought = filed.where(F.col("batch") == batch_id).select("day", "click").distinct().collect()
        days = {r.day - back for r in brought for back in ((0, 1) if r.click and r.day >= 0 else (0,))}
        # The day after holds the rest of the clicks.
        wanted = F.when(F.col("click"), F.col("day").isin([*days, *(d + 1 for d in days)])).otherwise(F.col("day").isin([*days]))
        near = filed.where((F.col("batch") <= batch_id) & F.col("day").between(min(days, default=0), max(days, default=0) + 1) & wanted)
        rows = settle_impressions(near.select("sessionid", "user_key", "advertisersid", "click", "second"), DAY)
        write_parts(rows.withColumn("day", day), settled, "day", batch_id)

    writer = (
        read_log_stream(spark, source, max_files_per_trigger).writeStream.queryName("click_attribution")
        .option("checkpointLocation", checkpoint).foreachBatch(settle)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return read_parts(spark, settled, "day")
