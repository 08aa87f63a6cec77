"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TextModel(Protocol):
    def score(self, text: str | None) -> float: ...


def held_out(key: Column, folds: int) -> Column:
    """True for the share of keys that is kept from learning: CRC-32 of the key as text is a
    multiple of `folds`. A null key is held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(True))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, folds: int, rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(text, label) of at most `rows` labelled documents that are not held out, chosen by a
    hash of their keys. Rows without a label are left out."""
    chosen = (
        labels.where(~held_out(F.col(key), folds) & F.col(label).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key", "label").limit(rows)
    )
    # Bounded by `rows`.
    return documents.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key").select("text", "label")


def with_score(documents: DataFrame, model: TextModel, text: str = "text", into: str = "score") -> DataFrame:
    """`documents` with the model's score of each whole text. A column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return documents.withColumn(into, score(F.col(text)))
