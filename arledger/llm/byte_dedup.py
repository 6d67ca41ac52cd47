"""Removing long byte strings that occur more than once.

Each window of bytes is assigned to the gram in it that has the least hash. Where all texts run alike
around a gram, counting its occurrences settles its windows. Only the others are sorted: sampled
splitters deal them out by the hash of their gram, and those of one gram are sorted by their eight
leading bytes and then by a hash of the window, so that equal neighbours are repeats. Equal windows
have equal grams, so none are parted by the border of a bucket; those of one gram that reach over a
batch border are held back and compared together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.llm import repeats, tokens
from arledger.llm.scratch import join_side, stored

WINDOW_BYTES = 200
GRAM_BYTES = 64
WIDE_PATHS = 20_000
SUFFIXES = "gram bigint, rank bigint, part int, start int, n int, copies bigint, body binary"


def _bodies(window: int):
    """The bytes of each source path, cut out of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, data, offsets in tokens.pieces(batch.column(2)):
                row, at = repeats.source_rows(batch, first, len(offsets) - 1)
                size = at["n"].astype(np.int64) + window - 1
                _, where = repeats.expand(offsets[row] + at["start"], size)
                ends = np.append(0, np.cumsum(size)).astype(np.int32)
                body = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data[where])])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(at["gram"]), pa.array(rank[first + row]), pa.array(part[first + row]), pa.array(at["start"]),
                        pa.array(at["n"]), pa.array(at["copies"]), body,
                    ],
                    names=["gram", "rank", "part", "start", "n", "copies", "body"],
                )

    return run


def _equal_suffixes(table: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of windows of single paths that another row of ``table`` holds too."""
    columns = {k: table[k].to_numpy() for k in ("rank", "part", "start", "n", "copies")}
    _, data, offsets = next(tokens.pieces(table["body"], limit=1 << 40))
    which, start = repeats.expand(offsets[:-1], columns["n"])
    lead = tokens.leading_bytes(data)[start]
    rest = tokens.span_sums(tokens.byte_codes(data), start, start + window)
    order = np.lexsort((rest, lead))
    same = (lead[order][1:] == lead[order][:-1]) & (rest[order][1:] == rest[order][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    twice &= columns["copies"][which] == 1
    before = np.append(False, twice[:-1] & (which[1:] == which[:-1]))
    after = np.append(twice[1:] & (which[1:] == which[:-1]), False)
    begins, ends = np.flatnonzero(twice & ~before), np.flatnonzero(twice & ~after)
    path = which[begins]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(columns["rank"][path]), pa.array(columns["part"][path]),
            pa.array((columns["start"][path] + start[begins] - offsets[path]).astype(np.int32)),
            pa.array((ends - begins + 1).astype(np.int32)),
        ],
        names=["rank", "part", "start", "n"],
    )


def _compare_bucket(window: int):
    """Read a bucket in gram order; suffixes of its last gram wait for the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch.column(0).to_numpy()
            if not len(grams):
                continue
            if held and held[0].column(0)[0].as_py() != grams[0]:
                yield _equal_suffixes(pa.Table.from_batches(held), window)
                held = []
            last = int(np.searchsorted(grams, grams[-1]))
            if last:
                yield _equal_suffixes(pa.Table.from_batches([*held, batch.slice(0, last)]), window)
                held = []
            held.append(batch.slice(last))
        if held:
            yield _equal_suffixes(pa.Table.from_batches(held), window)

    return run


def repeated_byte_spans(texts: DataFrame, window: int = WINDOW_BYTES, gram: int = GRAM_BYTES, wide: int = WIDE_PATHS) -> DataFrame:
    """rank, part and the runs of window starts whose bytes also start anywhere else.

    A gram with more than ``wide`` distinct paths would make too large a bucket; its windows are
    counted by a shuffle on the window itself instead.
    """
    unit = repeats.Unit("bytes", window, min(gram, window))
    found = repeats.repeated_paths(texts, unit)
    columns = ["rank", "part", "start", "n"]
    again = found.settled.select(*columns).unionByName(found.forked.filter("copies > 1").select(*columns))
    width = found.sources.groupBy("gram").agg(F.count(F.lit(1)).alias("paths"))
    crowded = stored(width.filter(F.col("paths") > wide).select("gram"), "wide-grams")
    bodies = repeats.read_sources(texts, found.sources.join(crowded, "gram", "left_anti"), _bodies(window), SUFFIXES)
    buckets = bodies.repartitionByRange("gram").sortWithinPartitions("gram")
    single = buckets.mapInArrow(_compare_bucket(window), "rank bigint, part int, start int, n int")
    rest = repeats.compare_windows(texts, found.sources.join(crowded, "gram", "left_semi"), unit)
    rest = rest.filter("copies = 1").withColumn("n", F.lit(1)).select(*columns)
    return repeats.spans(again.unionByName(single).unionByName(rest))


def _keep(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tokens.pieces(batch.column(1)):
                count = len(offsets) - 1
                row, start, stop = repeats.span_rows(batch.column(2), first, count)
                gone = repeats.covered(offsets[row] + start, offsets[row] + stop, window, len(data))
                opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
                inner = offsets[:-1][offsets[:-1] < len(data)]
                opens[inner] = gone[inner]
                total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count), pa.array(np.diff(offsets)), pa.array(total(gone)),
                        pa.array(total(opens)), tokens.cut(data, ~gone, offsets, pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def drop_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES, gram: int = GRAM_BYTES,
    wide: int = WIDE_PATHS,
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are left.

    A byte goes if it lies in a string of ``window`` UTF-8 bytes that also starts anywhere else, in
    the same document or another, overlaps included; matches never cross documents. All copies go,
    so two equal rows empty each other of everything as long as a window. ``n_spans`` counts the
    maximal removed runs. A null text is empty, a null id stays null, other columns are not read.
    """
    texts = repeats.keyed(docs, id_col, text_col)
    runs = stored(repeated_byte_spans(texts, window, gram, wide), "byte-spans")
    whole = texts.withColumn("id", F.when(F.col("rank") != repeats.LAST, F.col("rank")))
    marked = whole.join(join_side(runs, "spans"), ["rank", "part"], "left").select("id", "text", "spans")
    return marked.mapInArrow(_keep(window), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Byte counts and a digest of what is left of each document of the corpus."""
    kept = drop_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
