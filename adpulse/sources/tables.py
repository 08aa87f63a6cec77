"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in `tables_dir` (stored as `<name>.parquet`)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad log of a data folder, under the names of the log format."""
    return read_log(spark, f"{tables_dir.rstrip('/')}/ad_log.parquet")


def read_log(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """The typed ad log at `path`; optionally registered as a temporary SQL view.

    Older writers named the longitude column `long1` or `lon`; both are renamed to the
    log-format name `long` so every reader sees one schema."""
    df = spark.read.parquet(path)
    for alias in ("long1", "lon"):
        if alias in df.columns and "long" not in df.columns:
            df = df.withColumnRenamed(alias, "long")
    if view:
        df.createOrReplaceTempView(view)
    return df
