"""Keyed Parquet tables that are updated by upsert.

A table is a folder of immutable versions, `<path>/version=<n>/`. An upsert reads the
latest version, merges the updates into it and writes version n+1, so readers never see
a half-written table and a failed write can simply be repeated. Writing version n is
deterministic given version n-1 and the updates, which makes replays (for example of a
streaming micro-batch) idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"/version=(\d+)/")

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions: those whose writer left its completion marker. A missing table has
    none; any other failure to list the folder is raised."""
    context = spark.sparkContext
    markers = context._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = markers.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(markers) or []
    return sorted(int(_VERSION.search(str(f.getPath())).group(1)) for f in found)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    vs = [v for v in _versions(spark, path) if below is None or v < below]
    return vs[-1] if vs else None


def read_table_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The given (default: latest) version of a keyed table, or None if it has none."""
    v = latest_version(spark, path) if version is None else version
    if v is None:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/version={v}")


def replace_keys(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `updates` replace rows of `current` with the same keys."""
    kept = current.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    merge: Merge | None = None,
    version: int | None = None,
) -> int:
    """Merges `updates` into the keyed table at `path` and returns the new version.

    `merge(current, updates)` gives the new contents; by default update rows replace
    rows with equal keys. `version` fixes the number of the version to write (its base
    is then the latest version below it); by default it is the latest plus one."""
    base = latest_version(spark, path, below=version)
    new_version = version if version is not None else (0 if base is None else base + 1)
    if base is None:
        contents = updates
    else:
        current = spark.read.parquet(f"{path.rstrip('/')}/version={base}")
        contents = (merge or (lambda c, u: replace_keys(c, u, keys)))(current, updates)
    contents.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={new_version}")
    return new_version


def write_parts(rows: DataFrame, path: str, by: str, version: int) -> None:
    """Writes new contents for the parts of a table (values of column `by`) that `rows` holds;
    other parts stay. Writing a version again replaces it."""
    rows.write.mode("overwrite").partitionBy(by).parquet(f"{path.rstrip('/')}/version={version}")


def read_parts(spark: SparkSession, path: str, by: str, part: str = "*") -> DataFrame | None:
    """A table written by `write_parts`: the latest version of each part, or None if it has none.
    `part` names a single part to read."""
    context, path = spark.sparkContext, path.rstrip("/")
    latest = {}
    for v in _versions(spark, path):
        parts = context._jvm.org.apache.hadoop.fs.Path(f"{path}/version={v}/{by}={part}")
        for f in parts.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(parts) or []:
            latest[f.getPath().getName()] = f"{path}/version={v}/{f.getPath().getName()}"
    return spark.read.parquet(*latest.values()) if latest else None


def add_weights(keys: Sequence[str], weight: str = "weight") -> Merge:
    """A merge that adds `weight` over equal keys; keys on one side keep their weight."""

    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        cols = [*keys, weight]
        both = current.select(*cols).unionByName(updates.select(*cols))
        return both.groupBy(*keys).agg(F.sum(weight).cast("bigint").alias(weight))

    return merge
