"""The corpus pipeline: raw documents to token records ready for training.

Each stage takes `(spark, docs, tables_dir)` and works on all documents that the stage before
it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontaminate import find_benchmark_text
from adpulse.llm.labelled import with_score
from adpulse.llm.mixing import mix_sources
from adpulse.llm.queries import (
    END_ID, MAX_DISTANCE, SHINGLE_WORDS, ids_digest, tokenizer_definition, toxicity_model,
)
from adpulse.llm.simhash import near_duplicates
from adpulse.llm.token_records import read_token_records, write_token_records
from adpulse.sources.tables import read_table
from adpulse.workspace import materialize, scratch_path

TOXIC_FROM = 0.5


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that the toxicity grammar scores below one half."""
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    score = unused_name(docs, "toxicity")
    return with_score(docs, model, into=score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest doc_id.
    Documents without a doc_id can't be told apart and stay."""
    groups = near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)
    copies = groups.where(F.col("doc_id") != F.col("component")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents without a passage of a benchmark item."""
    found = unused_name(docs, "found")
    checked = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"), into=found)
    return checked.where(F.size(f"{found}.spans") == 0).drop(found)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    mixed, _, _ = mix_sources(docs, F.array("source"))
    copies = F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))
    return mixed.select(F.struct(*docs.columns).alias("document"), copies.alias("copy")).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the documents as token records and returns what the files hold of each."""
    path = scratch_path(spark, "token-records")
    index = write_token_records(docs, path, tokenizer_definition(), END_ID)
    back = read_token_records(index, path, "n_tokens bigint, ids_crc32 bigint", ids_digest)
    return back.select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), spark, f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
