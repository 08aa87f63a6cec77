import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from llm.rows import documents, odd_texts, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import token_records
from adpulse.llm.queries import END_ID, ids_digest, tokenizer_definition


def test_round_trip_matches_the_tokenizer(spark, out_dir, monkeypatch):
    monkeypatch.setattr(token_records, "CACHED_WORDS", 30)
    rng = random.Random(4)
    texts = odd_texts() + [prose(rng, rng.randrange(50)) for _ in range(200)]
    docs = documents(spark, texts).repartition(5).withColumn("key", F.lit("clash"))
    index = token_records.write_token_records(docs, f"{out_dir}/records", tokenizer_definition(), END_ID)
    back = token_records.read_token_records(index, f"{out_dir}/records", "n bigint, crc bigint", ids_digest)
    tokenizer, start = Tokenizer.from_str(tokenizer_definition()), 0
    for row, text in zip(sorted(back.collect()), texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
        assert (row.start, row.n, row.crc) == (start, len(ids), zlib.crc32(ids.tobytes())), text[:80]
        start += len(ids)
    # Files follow each other in key order.
    order = [r.key for r in index.orderBy("file_no", "offset").collect()]
    assert order == sorted(order)


def test_other_tokenizers_encode_whole_texts():
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoder, tokenizer = token_records.WordEncoder(definition), Tokenizer.from_str(definition)
    for text in odd_texts():
        assert encoder.encode(text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_damage_is_found():
    record = bytearray(token_records.pack_record(np.arange(9), 2))
    assert token_records.unpack_record(bytes(record)).tolist() == list(range(9))
    for at in (0, 9, 14, len(record) - 1):
        bad = record.copy()
        bad[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unpack_record(bytes(bad))


def test_empty_table_and_repeated_keys(spark, out_dir):
    def run(docs, name):
        index = token_records.write_token_records(docs, f"{out_dir}/{name}", tokenizer_definition(), END_ID)
        return token_records.read_token_records(index, f"{out_dir}/{name}", "n bigint, crc bigint", ids_digest).collect()

    docs = documents(spark, ["a", "b"])
    assert run(docs.limit(0), "none") == []
    rows = run(docs.union(docs).withColumn("doc_id", F.lit(None).cast("bigint")), "nulls")
    assert sorted(r.start for r in rows) == [0, 2, 4, 6]
    assert os.path.isdir(Path(out_dir, "nulls", "index"))
