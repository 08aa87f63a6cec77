"""Raw log lines to the typed log.

A raw line is the 85 log fields joined by commas: no header, no quoting, no escaping.
Lines with fewer than 85 fields cannot be typed and are quarantined; lines with more keep
their first 85 (a comma inside a late free-text field adds fields past the 85th). Each
typed field is parsed strictly (see `adpulse.functions.numbers`); a bad number becomes 0.

Everything here is one narrow stage: read, split, filter, select. No shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numbers import is_double_text, is_int_text, parse_double_field, parse_int_field
from adpulse.functions.time_buckets import request_day
from adpulse.schema import LOG_FIELDS, N_LOG_FIELDS


def read_raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files (plain or compressed; the codec follows the file extension)
    as rows of (file_name, line)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(line, ",", -1)


def raw_log_fields(lines: DataFrame) -> DataFrame:
    """Lines that hold at least 85 fields, with all their fields as an array."""
    fields = split_fields(F.col("line"))
    keep = [c for c in lines.columns if c != "line"]
    return lines.where(F.size(fields) >= N_LOG_FIELDS).select(*keep, fields.alias("fields"))


def raw_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines with fewer than 85 fields, which ingest drops, with their field count."""
    n = F.size(split_fields(F.col("line")))
    keep = [c for c in lines.columns if c != "line"]
    return lines.where(n < N_LOG_FIELDS).select(*keep, n.alias("n_fields"), "line")


def _typed(field: Column, kind: str) -> Column:
    if kind == "i":
        return parse_int_field(field)
    if kind == "d":
        return parse_double_field(field)
    return field


def type_log(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Names and types the first 85 fields of each row of `fields` (an array column),
    ignoring any extra ones. `keep` lists other columns to carry along."""
    cols = [
        _typed(F.col("fields")[i], kind).alias(name)
        for i, (name, kind) in enumerate(LOG_FIELDS)
    ]
    return fields.select(*keep, *cols)


def parse_raw_log(lines: DataFrame) -> DataFrame:
    """Raw lines (a `line` column) straight to the typed log."""
    return type_log(raw_log_fields(lines.select("line")))


def convert_log(lines: DataFrame, target: str, partition_by_day: bool = False) -> None:
    """The ingest job: raw lines to typed Parquet at `target`, which must not exist yet.

    With `partition_by_day`, files are laid out by request day so reports over a date
    range read only those days."""
    log = parse_raw_log(lines)
    writer = log.write.mode("errorifexists")
    if partition_by_day:
        writer = log.withColumn("day", request_day("requestdate")).write.mode(
            "errorifexists"
        ).partitionBy("day")
    writer.parquet(target)


def _zero_filled(fields: Column) -> Column:
    """True when a numeric field among the first 85 is non-empty but not a number. The test
    stands once for all fields of a type: one for each makes more code than Spark compiles."""

    def any_bad(kind: str, is_number) -> Column:
        texts = F.array(*[F.get(fields, i) for i, (_, k) in enumerate(LOG_FIELDS) if k == kind])
        return F.exists(texts, lambda f: (f != "") & ~is_number(f))

    return any_bad("i", is_int_text) | any_bad("d", is_double_text)


def ingest_file_summary(lines: DataFrame) -> DataFrame:
    """Per source file: lines read, kept, dropped, kept with extra fields, and kept with
    at least one numeric field that was not a number and so stored as 0."""
    fields = split_fields(F.col("line"))
    n = F.size(fields)
    kept = n >= N_LOG_FIELDS
    flags = lines.select(
        "file_name",
        kept.alias("kept"),
        (n > N_LOG_FIELDS).alias("extra"),
        F.when(kept, _zero_filled(fields)).otherwise(False).alias("zero_filled"),
    )
    return flags.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("kept").alias("kept"),
        F.count_if(~F.col("kept")).alias("dropped"),
        F.count_if("extra").alias("extra_fields"),
        F.count_if("zero_filled").alias("zero_filled"),
    )
