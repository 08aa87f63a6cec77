"""Finds passages of benchmark texts in documents with Wu-Manber multi-pattern search.

Patterns are runs of consecutive benchmark words. Patterns of one length share a table that
says, for each pair of words, how far the search may shift when it sees that pair; pairs that
end no pattern are skipped over. Where the shift is zero, the pair at the end and the pair at
the start of the window select a bucket of patterns, and a direct comparison confirms.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import materialize

# Benchmark text held in memory at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32_000_000

FOUND = "struct<n_words: bigint, spans: array<int>, items: array<string>>"

# Keeps 0-9 and a-z, lower-cases A-Z, keeps every non-ASCII byte; the rest separates words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


class PatternTable:
    """The shift and bucket tables of patterns that are all `length` words long."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[str]]] = {}

    def add(self, pattern: tuple, item: str | None) -> None:
        b = self.block
        for end in range(b, self.length + 1):
            pair = pattern[end - b:end]
            self.shift[pair] = min(self.length - end, self.shift.get(pair, self.length))
        items = self.buckets.setdefault(pattern[-b:] + pattern[:b], {}).setdefault(pattern, set())
        if item is not None:
            items.add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of every occurrence."""
        length, b, shift, buckets = self.length, self.block, self.shift, self.buckets
        skip = length - b + 1
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - b:end])
            step = shift.get(pair, skip)
            if step:
                end += step
                continue
            start = end - length
            bucket = buckets.get(pair + tuple(words[start:start + b]))
            if bucket and (items := bucket.get(tuple(words[start:end]))) is not None:
                yield start, items
            end += 1


def build_tables(items: list[tuple], window: int) -> list[PatternTable]:
    """Tables of all `window`-word windows of (item_id, text) rows. An item with fewer
    words is one pattern as a whole; one without words is none."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        for i in range(len(words) - length + 1) if words else ():
            tables.setdefault(length, PatternTable(length)).add(words[i:i + length], None if item is None else str(item))
    return list(tables.values())


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint [start, end, start, end, ...] of overlapping (start, end) pairs."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = 10,
    text: str = "text", item: str = "item_id", item_text: str = "text", into: str = "contamination",
) -> DataFrame:
    """`documents` with a struct column `into`: `n_words`, `spans` (word positions inside any
    occurrence of a benchmark window, as start, end, start, end, ...) and `items` (ids of the
    benchmark items that occur, sorted as strings).

    A null or empty text has no words and no hits. An item without an id marks words, but
    isn't listed. Repeated items count once. A column already named `into` is replaced."""
    found = documents.withColumn(into, F.lit(None).cast(FOUND))
    sc = documents.sparkSession.sparkContext
    for i, block in enumerate(_blocks(benchmark, item, item_text)):
        if i:  # what the passes before have found is kept, so that one block is in memory at a time
            found = materialize(found, documents.sparkSession, "decontaminate")
        tables = sc.broadcast(build_tables(block, window))
        found = found.withColumn(into, _search(tables)(F.col(text), F.col(into)))
    return found


def _search(tables):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, items in zip(texts, earlier["spans"], earlier["items"]):
            words = words_of(text)
            hits = [] if spans is None else list(zip(spans[::2].tolist(), spans[1::2].tolist()))
            ids = set() if items is None else set(items)
            for table in tables.value:
                for start, found in table.search(words):
                    hits.append((start, start + table.length))
                    ids |= found
            rows.append((len(words), merge_spans(hits), sorted(ids)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search
