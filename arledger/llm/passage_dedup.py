"""Removing long word passages that an earlier document already has.

Each window of words is assigned to the gram in it that has the least hash, and neighbouring windows
of one gram form a path. Where all texts run alike around a gram, the whole path is settled by one
join on the gram; where they do not, the source coordinates lead back to the text and its windows
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.llm import repeats, tokens
from arledger.llm.scratch import join_side, stored

WINDOW_WORDS = 50
GRAM_WORDS = 16


def repeated_word_spans(texts: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """rank, part and the runs of window starts whose words also start in a text of lower rank."""
    unit = repeats.Unit("words", window, min(gram, window))
    found = repeats.repeated_paths(texts, unit)
    columns = ["rank", "part", "start", "n"]
    later = found.settled.filter("rank > first").select(*columns)
    later = later.unionByName(found.forked.filter("rank > first").select(*columns))
    single = repeats.compare_windows(texts, found.sources, unit).filter("rank > first").withColumn("n", F.lit(1))
    # Windows were compared where their path occurs first; the same text may hold the path again.
    places = found.forked.filter("copies > 1 and rank = first").select("path", "part", F.col("start").alias("low")).distinct()
    again = single.filter("copies > 1").drop("part", "start").join(places, "path").withColumn("start", F.col("low") + F.col("along"))
    single = single.filter("copies = 1").select(*columns).unionByName(again.select(*columns))
    return repeats.spans(later.unionByName(single))


def _keep(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tokens.pieces(batch.column(1)):
                count = len(offsets) - 1
                begins, ends, firsts = tokens.words(data, offsets)
                row, start, stop = repeats.span_rows(batch.column(2), first, count)
                gone = repeats.covered(firsts[row] + start, firsts[row] + stop, window, len(begins))
                kept = np.flatnonzero(~gone)
                text = np.searchsorted(firsts, kept, side="right") - 1
                followed = kept[:-1][text[:-1] == text[1:]]
                change = np.zeros(len(data) + 1, dtype=np.int8)
                change[begins[kept]] += 1
                change[ends[kept]] -= 1
                mask = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
                out = data.copy()
                out[ends[followed]], mask[ends[followed]] = 0x20, True
                removed = np.append(0, np.cumsum(gone))[firsts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count), pa.array(np.diff(firsts)), pa.array(np.diff(removed)),
                        tokens.cut(out, mask, offsets, pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return run


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, gram: int = GRAM_WORDS
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and text, the kept words joined by one space.

    A word goes if it lies in ``window`` consecutive words that also start in a document with a
    smaller id. Windows are judged on the input. A null text has no words. A document without an
    id counts as the last one. Rows that repeat an id are treated alike and do not remove each
    other's words. Other columns are not read.
    """
    texts = repeats.keyed(docs, id_col, text_col)
    runs = stored(repeated_word_spans(texts, window, gram), "word-spans")
    whole = texts.withColumn("id", F.when(F.col("rank") != repeats.LAST, F.col("rank")))
    marked = whole.join(join_side(runs, "spans"), ["rank", "part"], "left").select("id", "text", "spans")
    return marked.mapInArrow(_keep(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what is left of each document of the corpus."""
    kept = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
