import random

from llm.rows import documents, prose
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_out_what_they_should(spark, out_dir):
    rng = random.Random(8)
    clean = [prose(rng, 120) for _ in range(60)]
    passage = prose(rng, 30)
    # Insults made up for the test.
    toxic = [f"{prose(rng, 20)} you stupid worthless idiot {prose(rng, 20)}" for _ in range(30)]
    texts = clean + toxic + [clean[0], clean[0]] + [f"{clean[1]} {passage}"] + [None, ""]
    docs = documents(spark, texts, ["a"] * len(texts))
    clashing = ("label", "_key", "key", "fp", "component", "toxicity", "found", "_pattern", "_bin", "_draw", "_of", "_copy")
    docs = docs.select("*", *(F.lit(c).alias(c) for c in clashing))
    docs.write.parquet(f"{out_dir}/documents.parquet")
    labels = [(i, 1, int(60 <= i < 90)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    kept, ids = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, out_dir)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert all(r[c] == c for r in rows for c in clashing), name
        ids.append(sorted(r.doc_id for r in rows))
    every = list(range(60))
    assert ids[0] == every + [90, 91, 92, 93, 94]
    assert ids[1] == every + [92, 93]
    assert ids[2] == every + [93]
    assert set(ids[3]) <= set(ids[2]) and len(ids[3]) > len(ids[2])
    rows = corpus_pipeline.run(spark, out_dir).collect()
    assert sorted(r.doc_id for r in rows) == ids[3]


def test_stages_take_an_empty_table(spark, out_dir):
    none = documents(spark, [])
    none.write.parquet(f"{out_dir}/documents.parquet")
    none.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{out_dir}/labels.parquet")
    none.selectExpr("doc_id item_id", "text").write.parquet(f"{out_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0
