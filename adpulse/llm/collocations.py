"""Phrases whose words keep company more often than chance, by set-oriented relational mining.

The miner works on occurrence relations. The relation of length 1 lists, sorted by place, where
the frequent words are; the relation of length k + 1 is the merge join of the relation of length
k with itself on adjacent places of one piece of text. The joined phrases are counted over the
whole corpus, and a semi-join with the frequent ones leaves the next relation. Whatever part of a
phrase one looks at is at least as frequent as the phrase, so nothing is lost on the way.

A relation is stored as one row per block of documents: sorted places and the numbers of the
phrases there. The end of a piece takes up a place, so that no phrase reaches across it. The
counts are Spark aggregations of one row per block and distinct phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.arrays import pack, pack_sorted, unpack, unpack_sorted
from adpulse.llm.numbering import numbered
from adpulse.operators.lookup import BROADCAST_MAX_BYTES, fits_broadcast
from adpulse.workspace import materialize

# Text that one block holds, but for a longer single text.
BLOCK_BYTES = 8_000_000

# A-Z in lower case, tabs as spaces, and a full stop for all that ends a piece of text.
END = b"."
_BYTES = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" "))

BLOCKS = "block string, tokens binary, lang string, number int, word string, n bigint"


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of a text with an `END` after each piece."""
    return [*(text or b"").translate(_BYTES).replace(END, b" . ").split(), END]


class Words(dict):
    """Numbers of words; -1 for others."""

    def __missing__(self, word: bytes) -> int:
        return -1


def number_blocks(batches: Iterator[pa.RecordBatch], start: Callable[[], dict[str, dict[bytes, int]]]) -> Iterator[tuple]:
    """(name, numbers, tokens) of each block of (lang, text) rows. `start` gives a block its
    numbers of words by language, which also number the tokens."""
    part, serial, size, parts, numbers = TaskContext.get().partitionId(), 0, 0, [], start()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py()
            tokens = tokens_of(text)
            parts.append(np.fromiter(map(numbers[lang].__getitem__, tokens), np.int32, len(tokens)))
            size += len(text or b"")
            if size >= BLOCK_BYTES:
                yield f"{part}-{serial}", numbers, np.concatenate(parts)
                serial, size, parts, numbers = serial + 1, 0, [], start()
    if parts:
        yield f"{part}-{serial}", numbers, np.concatenate(parts)


def _cut_blocks(documents: DataFrame) -> DataFrame:
    """A row per block (its tokens as numbers, 0 for `END`) and a row per block and distinct word."""
    schema = pa.schema([("block", pa.string()), ("tokens", pa.binary()), ("lang", pa.string()),
                        ("number", pa.int32()), ("word", pa.string()), ("n", pa.int64())])

    def new_numbers() -> dict[str, dict[bytes, int]]:
        fresh = count(1)
        return defaultdict(lambda: defaultdict(fresh.__next__, {END: 0}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, numbers, tokens in number_blocks(batches, new_numbers):
            counts = np.bincount(tokens)
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip((block, pack(tokens), None, None, None, None), schema)], schema=schema)
            for lang, known in numbers.items():
                known.pop(END)
                of = np.fromiter(known.values(), np.int32, len(known))
                words = pa.array(known.keys(), pa.binary()).cast(pa.string())
                rows = len(known)
                yield pa.record_batch([
                    pa.array([block] * rows, pa.string()), pa.nulls(rows, pa.binary()), pa.array([lang] * rows, pa.string()),
                    pa.array(of), words, pa.array(counts[of], pa.int64()),
                ], schema=schema)

    return documents.mapInArrow(cut, BLOCKS)


RELATION = "block string, places binary, phrases binary"


def _relation(block: str, places: np.ndarray, phrases: np.ndarray) -> pd.DataFrame:
    rows = [(block, pack_sorted(places), pack(phrases.astype(np.int32)))] if len(places) else []
    return pd.DataFrame(rows, columns=["block", "places", "phrases"])


def first_relation(documents: DataFrame, frequent: DataFrame, most_bytes: int) -> DataFrame:
    """The relation of length 1, of the `frequent` words (lang, word, id). Up to `most_bytes` these
    go to all tasks; of more, each block receives its own."""
    if fits_broadcast(frequent, most_bytes):
        known: dict[str, dict[bytes, int]] = defaultdict(Words)
        for lang, word, number in frequent.toPandas().itertuples(index=False):
            known[lang][word.encode()] = number
        shared = documents.sparkSession.sparkContext.broadcast(known)
        schema = pa.schema([("block", pa.string()), ("places", pa.binary()), ("phrases", pa.binary())])

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, _, phrases in number_blocks(batches, lambda: shared.value):
                places = np.flatnonzero(phrases >= 0)
                yield pa.RecordBatch.from_pandas(_relation(block, places, phrases[places]), schema, preserve_index=False)

        return documents.mapInArrow(find, RELATION)

    def choose(tokens: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        numbers = unpack(tokens["tokens"].iloc[0])
        phrase = np.full(numbers.max() + 1, -1)
        phrase[own["number"]] = own["id"]
        places = np.flatnonzero(phrase[numbers] >= 0)
        return _relation(tokens["block"].iloc[0], places, phrase[numbers[places]])

    blocks = materialize(_cut_blocks(documents), documents.sparkSession, "collocations")
    found = blocks.where(F.col("word").isNotNull()).join(frequent, ["lang", "word"]).select("block", "number", "id")
    # Named anew, since both sides of the cogroup come from the same table.
    tokens = blocks.where(F.col("tokens").isNotNull()).select(F.col("block").alias("block"), "tokens")
    return tokens.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(choose, RELATION)


def join_neighbours(places: bytes, phrases: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase is followed by one at the next place, and both phrases in one number."""
    places, phrases = unpack_sorted(places), unpack(phrases).astype(np.int64)
    first = np.flatnonzero(np.diff(places) == 1)
    return places[first], phrases[first] << 32 | phrases[first + 1]


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block, places, phrases in zip(batch["block"], batch["places"], batch["phrases"]):
            pairs, n = np.unique(join_neighbours(places, phrases)[1], return_counts=True)
            yield pd.DataFrame({"block": block, "pair": pairs, "n": n})


def frequent_pairs(relation: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
    """The relation of the next length: the joined phrases that are in `frequent` (pair, id),
    which is sorted by pair."""
    known, ids, blocks = frequent["pair"].to_numpy(), frequent["id"].to_numpy(), []
    for block, places, phrases in zip(relation["block"], relation["places"], relation["phrases"]):
        places, pairs = join_neighbours(places, phrases)
        at = np.searchsorted(known, pairs)
        kept = np.append(known, -1)[at] == pairs
        blocks.append(_relation(block, places[kept], ids[at[kept]]))
    return pd.concat(blocks) if blocks else _relation("", np.zeros(0), np.zeros(0))


def next_relation(relation: DataFrame, pairs: DataFrame, frequent: DataFrame, most_bytes: int) -> DataFrame:
    """Semi-join of the joined phrases with the frequent ones (pair, id). Up to `most_bytes` these
    go to all tasks; of more, each block receives its own."""
    if fits_broadcast(frequent, most_bytes):
        known = relation.sparkSession.sparkContext.broadcast(frequent.toPandas().sort_values("pair"))

        def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield frequent_pairs(batch, known.value)

        return relation.mapInPandas(join, RELATION)
    found = pairs.join(frequent, "pair").select("block", "pair", "id")
    return relation.select(F.col("block").alias("block"), "places", "phrases").groupBy("block").cogroup(found.groupBy("block")).applyInPandas(
        lambda left, right: frequent_pairs(left, right.sort_values("pair")), RELATION
    )


def _numbered(phrases: DataFrame) -> DataFrame:
    """With an `id`; two of them fit into one 64-bit number."""
    ids = numbered(phrases, "collocations").withColumnRenamed("position", "id")
    return ids.where(F.when(F.col("id") < 1 << 31, True).otherwise(F.raise_error(F.lit("more than 2^31 frequent phrases")).cast("boolean")))


def frequent_phrases(
    documents: DataFrame, lang: str, text: str, least: int, longest: int, most_bytes: int
) -> tuple[list[DataFrame], DataFrame]:
    """(for each length from 1 up: id, lang, phrase, n and the ids `head` and `tail` of the phrase
    without its last and its first word; words of each lang)."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(lang, F.lit("und")), F.col(text))
    words = materialize(
        _cut_blocks(texts).where(F.col("word").isNotNull()).groupBy("lang", "word").agg(F.sum("n").alias("n")), spark, "collocations"
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    level = _numbered(words.where(F.col("n") >= least).withColumnRenamed("word", "phrase"))
    none = F.lit(None).cast("bigint")
    levels = [level.select("id", "lang", "phrase", "n", none.alias("head"), none.alias("tail"))]
    relation = first_relation(texts, level.select("lang", F.col("phrase").alias("word"), "id"), most_bytes)
    for length in range(2, longest + 1):
        relation = materialize(relation, spark, "collocations")
        pairs = relation.mapInPandas(count_pairs, "block string, pair bigint, n bigint")
        level = _numbered(pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        head, tail = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
        shorter = levels[-1]
        levels.append(materialize(
            level.select("id", "n", head.alias("head"), tail.alias("tail"))
            .join(shorter.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("begin")), "head")
            .join(shorter.select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("last")), "tail")
            .select("id", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "n", "head", "tail"), spark, "collocations",
        ))
        if length < longest:
            relation = next_relation(relation, pairs, level.select("pair", "id"), most_bytes)
    return levels, totals


def collocations(
    documents: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = 5, most: int = 2000, covered: int = 100,
    most_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """The first `most` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Candidates are phrases of 2 to `longest` words that occur at least `least` times (`a`, with
    overlaps) within pieces of text. Cut in two, a phrase scores floor(1000 * a * n / (l * r)),
    where `l` and `r` count its parts and `n` all words of the language; the lowest score of all
    cuts counts, of equals that with the shortest first part. A candidate is left out if a longer
    one holds it and occurs in at least `covered` percent of its places.

    Null and empty texts have no words. Null languages are `und`. Repeated rows count each time.
    Other columns are ignored; an empty table gives no rows. Tables of frequent phrases of at most
    `most_bytes` are sent to all tasks whole; it changes no result."""
    levels, totals = frequent_phrases(documents, lang, text, least, longest, most_bytes)
    phrases, scored = levels[0].select("lang", "phrase", "n"), []
    for level in levels[1:]:
        phrases = phrases.unionByName(level.select("lang", "phrase", "n"))
    for length, level in enumerate(levels[1:], 2):
        rows = level
        if length < longest:
            # Of all longer phrases around this one, none is more frequent than those by one word.
            longer = levels[length].select(F.explode(F.array("head", "tail")).alias("id"), F.col("n").alias("around"))
            rows = level.join(longer.groupBy("id").agg(F.max("around").alias("around")), "id", "left").where(
                F.col("around").isNull() | (100 * F.col("around") < covered * F.col("n"))
            )
        scored.append(rows.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.lit(length - 1))).alias("cut"), F.lit(length).alias("length")))
    cuts = scored[0]
    for more in scored[1:]:
        cuts = cuts.unionByName(more)
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', cut - length)")
    )
    parts = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals.select("lang", F.col("words").alias("n")), "lang")
    )
    score = F.expr("(1000 * cast(a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    best = parts.groupBy("lang", "phrase", "a", "n").agg(lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
