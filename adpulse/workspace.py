"""The shared folder a job writes intermediate tables and streaming state to.

On a cluster this is the folder named by `spark.checkpoint.dir`, which every executor can
reach, so lineage cut there survives the loss of an executor. The library never invents a
local folder: if the session names none, the job stops with a clear message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/adpulse/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Used where a plan would otherwise grow without bound (iterations) or be recomputed by
    several consumers; the written copy survives executor loss."""
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
