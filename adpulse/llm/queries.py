"""Jobs over the document tables: each takes `(spark, tables_dir)` and returns one row per
document."""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import piecewise_hash, quality, toxicity
from adpulse.llm.collocations import collocations
from adpulse.llm.decontaminate import find_benchmark_text
from adpulse.llm.impact_search import search
from adpulse.llm.labelled import held_out, labelled_sample, with_score
from adpulse.llm.language_model import score_texts
from adpulse.llm.merkle import row_digest, verify_rows
from adpulse.llm.mixing import mix_sources
from adpulse.llm.sharding import add_region, assign_shards, storage_tree
from adpulse.llm.simhash import near_duplicates
from adpulse.llm.token_records import read_token_records, write_token_records
from adpulse.sources.tables import read_table
from adpulse.workspace import scratch_path

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
END_ID = 2


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in at most 3 bits."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with source weights 3, 1, 2 takes of each document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed, sizes, targets = mix_sources(documents, F.array("source"))
    per_source = spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "of string, source_size bigint, target double"
    )
    return mixed.join(F.broadcast(per_source), mixed["source"].eqNullSafe(per_source["of"])).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target",
        (F.col("mix_size") * F.col("mix_copies")).cast("bigint").alias("taken"),
    )


def tokenizer_definition() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def ids_digest(ids: np.ndarray) -> tuple[int, int]:
    return len(ids), zlib.crc32(ids.tobytes())


def token_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token records and reads them back: where each document begins,
    how many ids it has and their checksum."""
    path = scratch_path(spark, "token-records")
    index = write_token_records(read_table(spark, tables_dir, "documents"), path, tokenizer_definition(), END_ID)
    back = read_token_records(index, path, "n_tokens bigint, ids_crc32 bigint", ids_digest)
    return back.select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places documents in 16 shards, and in 17 to show which of them a new shard takes."""
    tree = storage_tree(regions=2, racks=2, shards=4)
    placed = assign_shards(read_table(spark, tables_dir, "documents"), tree, add_region(tree, 16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = find_benchmark_text(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    # Ends minus starts of the spans.
    hit = F.aggregate(
        F.transform("contamination.spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0), lambda a, x: a + x
    ).cast("bigint")
    items = F.col("contamination.items")
    return found.select(
        "doc_id", "contamination.n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


LABEL_FOLDS = 5


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document; every fifth key is kept from learning."""
    documents = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(documents, read_table(spark, tables_dir, "labels"), "quality", LABEL_FOLDS, quality.SAMPLE_ROWS)
    return _scores(with_score(documents, quality.fit_classifier(sample)), 0.3)


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document; every fifth key is kept from learning."""
    documents = read_table(spark, tables_dir, "documents")
    return _scores(with_score(documents, toxicity_model(documents, read_table(spark, tables_dir, "labels"))), 0.5)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityGrammar:
    return toxicity.fit_grammar(labelled_sample(documents, labels, "toxic", LABEL_FOLDS, toxicity.SAMPLE_ROWS))


def _scores(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), LABEL_FOLDS).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def edit_and_compare(text: str, following: str) -> tuple:
    """Fingerprints of a text and of an edited copy, whose last quarter gives way to the
    beginning of the next text, and how alike they and the next text are."""
    n = len(text) // 4
    edited = text[:len(text) - n] + following[:n]
    own, changed, other = map(piecewise_hash.fingerprint, (text, edited, following))
    return (
        len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
        piecewise_hash.likeness(own, changed), piecewise_hash.likeness(own, other),
    )


def piecewise_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints all documents and checks them against an edited copy and the next document."""
    result = (
        "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return piecewise_hash.compare_with_next(read_table(spark, tables_dir, "documents"), edit_and_compare, result)


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of each document; the model learns from nine tenths of them."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 10))
    return score_texts(documents, "held_out")


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, and a trial of it: some documents claim one character
    more when they are checked, which their proofs must reveal."""
    documents = read_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    rows = documents.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("recorded"),
        F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"),
    ).withColumn("found", F.coalesce("changed", "recorded"))
    return verify_rows(rows, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.translate("proof", "<>-", "").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified",
    )


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows with the highest inner products for every hundredth embedding, whose
    components count in 1024ths, rounded down."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = embeddings.where(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors = finite.select("vec_id", F.transform("x", lambda x: F.floor(1024 * x)).alias("vector"))
    return search(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language among those that occur 100 times or more."""
    return collocations(read_table(spark, tables_dir, "documents"))
