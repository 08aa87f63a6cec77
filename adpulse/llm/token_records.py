"""Token ids of documents in length-delimited binary record files with an offset index.

A record is one document's token ids:

    8 bytes   length of the data, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    n bytes   the data: bytes per id (2 or 4) as one byte, then the ids, little-endian
    4 bytes   masked CRC-32 of the data

A mask (rotate right by 15 bits, add a constant) keeps a checksum from matching data that
holds checksums itself. The index is a Parquet table with one row per record: key, file,
offset, length and the tokens before it in its file. It serves reads in any order.
"""

from __future__ import annotations

import itertools
import json
import posixpath
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, TAIL = struct.Struct("<QI"), struct.Struct("<I")
# Encodings of words that a worker remembers.
CACHED_WORDS = 600_000
# How tokenizers whose words can be encoded one by one split a text, after lower-casing it.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def pack_record(ids: np.ndarray, width: int) -> bytes:
    data = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(data))
    return size + TAIL.pack(masked_crc(size)) + data + TAIL.pack(masked_crc(data))


def unpack_record(record: bytes) -> np.ndarray:
    """The ids of a record as unsigned 32-bit integers; ValueError if it is damaged."""
    size, crc = HEAD.unpack_from(record)
    data = record[HEAD.size:HEAD.size + size]
    if crc != masked_crc(record[:8]) or len(record) != HEAD.size + size + TAIL.size:
        raise ValueError("the record's length is damaged")
    if TAIL.unpack_from(record, HEAD.size + size)[0] != masked_crc(data):
        raise ValueError("the record's data is damaged")
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def encodes_by_word(definition: str) -> bool:
    """Whether the tokenizer lower-cases, splits at `WORD_SPLIT` and merges bytes."""
    parts = json.loads(definition)
    normal, split = parts.get("normalizer") or {}, parts.get("pre_tokenizer") or {}
    steps = split.get("pretokenizers", [])
    return (
        [n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_SPLIT} and not steps[1]["add_prefix_space"]
    )


class WordEncoder:
    """Encodes texts and remembers the ids of words, if the tokenizer is one of those that never
    join what white space divides; with any other, each text is encoded as a whole.

    Words of letters alone go straight to the tokenizer's merges; the longer way through its
    normalisation and splitting is left to all others."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.letters = byte_letters()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}
        self.by_word = encodes_by_word(definition)

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha():
            text = unicodedata.normalize("NFC", text)
            low = text.lower()
            # Letters whose lower case depends on their place or is two characters take the long way.
            if text == low or (low.isalpha() and len(low) == len(text) and "\u03a3" not in text):
                tokens = self.merges.tokenize(low.encode().decode("latin-1").translate(self.letters))
                return np.array([t.id for t in tokens], f"<u{self.width}").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        known = self.known
        if len(known) > CACHED_WORDS:  # common words come early
            self.known = known = dict(itertools.islice(known.items(), CACHED_WORDS // 4))
        for w in words:
            if w in known:
                continue
            # Commas and full stops after a letter or digit are tokens of their own.
            stem = w.rstrip(b",.")
            if stem != w and stem[-1:].isalnum():
                end = w[len(stem):]
                for part in (stem, end):
                    if part not in known:
                        known[part] = self._ids(part)
                known[w] = known[stem] + known[end]
            else:
                known[w] = self._ids(w)

    def encode(self, text: str | None) -> np.ndarray:
        if not self.by_word:
            return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, f"<u{self.width}")
        raw = (text or "").encode()
        # The tokenizer lower-cases anyway, but for its special tokens, which hold "<|".
        words = (raw if b"<|" in raw else raw.lower()).split()
        try:
            ids = b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn(set(words))
            ids = b"".join(map(self.known.__getitem__, words))
        return np.frombuffer(ids, f"<u{self.width}")


@lru_cache(maxsize=1)
def kept_encoder(definition: str) -> WordEncoder:
    """A Python worker serves many tasks; the words that it has learned stay."""
    return WordEncoder(definition)


INDEX = "key bigint, file_no int, file string, offset bigint, length bigint, n_tokens bigint, before bigint"


def write_token_records(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Writes `documents` under `path`, a new folder that all executors reach, in ascending
    order of `key` (null first, equal keys by text), and returns the index, stored there too.

    `tokenizer` is the definition (JSON) of a tokenizers-library tokenizer; `end_id` ends every
    document. A null or empty text is the end id alone. Other columns are ignored. A file is
    part of the data only if the index names it, so a repeated task leaves no double rows."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = kept_encoder(shared.value), None
        number = TaskContext.get().partitionId()
        name = f"part-{number:05d}-{uuid.uuid4().hex}.records"
        offset = before = 0
        try:
            for batch in batches:
                if out is None:
                    store, folder = fs.FileSystem.from_uri(path)
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(posixpath.join(folder, name))
                rows = []
                for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(encoder.encode(t.as_py()), end_id)
                    record = pack_record(ids, encoder.width)
                    out.write(record)
                    rows.append((k, number, name, offset, len(record), len(ids), before))
                    offset += len(record)
                    before += len(ids)
                yield to_batch(rows, INDEX)
        finally:
            if out is not None:
                out.close()

    ordered = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    index = f"{path.rstrip('/')}/index"
    ordered.mapInArrow(write, INDEX).write.mode("errorifexists").parquet(index)
    return documents.sparkSession.read.parquet(index)


def to_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [pa.field(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def read_token_records(index: DataFrame, path: str, result: str, of: Callable[[np.ndarray], tuple]) -> DataFrame:
    """`key`, `start` (ids of all documents before it) and the columns `result`, which `of`
    makes of the ids that each record of the index holds."""
    schema = f"key bigint, file_no int, before bigint, {result}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            rows, source, opened = [], None, None
            for r in batch.to_pylist():
                if r["file"] != opened:
                    if source is not None:
                        source.close()
                    opened = r["file"]
                    source = store.open_input_file(posixpath.join(folder, opened))
                ids = unpack_record(source.read_at(r["length"], r["offset"]))
                rows.append((r["key"], r["file_no"], r["before"], *of(ids)))
            if source is not None:
                source.close()
            yield to_batch(rows, schema)

    # One row per file: where the file's ids begin among all.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("file_no")
    starts = index.sparkSession.createDataFrame(
        list(zip(files["file_no"].tolist(), (files["n"].cumsum() - files["n"]).tolist())), "file_no int, first bigint"
    )
    return (
        index.mapInArrow(read, schema).join(F.broadcast(starts), "file_no")
        .withColumn("start", F.col("first") + F.col("before")).drop("file_no", "first", "before")
    )
