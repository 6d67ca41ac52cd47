"""Pipeline stages with repeated ids and columns that have the names of their own. Texts are made up for the test."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from arledger.llm.scratch import BATCH_BYTES, BATCH_LIMIT, stored

WORDS = [f"word{i}" for i in range(60)]
DOCS = "doc_id bigint, text string, source string, n_chars bigint, part string, text_key string, copies int, key int, row int"


def test_stages_keep_clashing_columns_and_repeated_ids(spark, scratch_dir):
    text, near, other = " ".join(WORDS), " ".join([*WORDS[:-1], "changed"]), " ".join(reversed(WORDS))
    texts = [(1, text), (1, near), (1, other), (None, text), (2, ""), (3, None), (4, other + " and more"), (5, "a clean text"), (5, "a clean text")]
    rows = [(i, t, "s", 0, "p", "k", 3, 4, 5) for i, t in texts]
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([(1, " ".join(WORDS[::2]))], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch_dir)
    left = [r["text"] for r in kept.collect()]
    assert len(left) == 5 and sum(t in (text, near) for t in left if t) == 1 and left.count("a clean text") == 1
    assert sum(t is not None and t.startswith(other) for t in left) == 1
    out = corpus_pipeline.masked(spark, corpus_pipeline.without_benchmarks(spark, kept, scratch_dir), scratch_dir)
    assert out.columns == docs.columns and out.count() == 5
    mixed = corpus_pipeline.mixed(spark, out, scratch_dir)
    assert mixed.columns == [*docs.columns, "copy"]
    assert all((r["part"], r["text_key"], r["copies"], r["key"], r["row"]) == ("p", "k", 3, 4, 5) for r in mixed.collect())


def test_long_texts_reach_python_in_small_batches(spark, scratch_dir):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "size": [batch.nbytes]})

    docs = spark.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 800).alias("text"), F.lit("en").alias("lang"))
    spark.conf.set(BATCH_LIMIT, str(64 << 20))
    table = stored(docs.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r["n"] for r in table) == 6000 and max(r["size"] for r in table) < BATCH_BYTES + 100_000
    assert spark.conf.get(BATCH_LIMIT) == str(64 << 20)
    corpus_pipeline.known_language(spark, docs.limit(10), scratch_dir)
    later = docs.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r["n"] for r in later) == 6000 and max(r["size"] for r in later) < BATCH_BYTES + 100_000
