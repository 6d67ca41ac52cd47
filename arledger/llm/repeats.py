"""Finding every window of words or bytes that occurs more than once in a corpus.

Comparing all windows would shuffle the corpus many times over. Instead each window is assigned to
one short gram inside it, the one with the least hash, so equal windows always name equal grams.
Neighbouring windows mostly share their gram; together they form a *path* through the text. Three
cases follow, and only the last looks at single windows:

- the gram occurs once: none of its windows repeats;
- all occurrences of the gram lie on the same path: all its windows repeat together;
- the paths branch around the gram: their windows are compared one by one, once per distinct path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.llm import tokens
from arledger.llm.scratch import join_side, stored

LAST = 2**63 - 1
PATHS = "rank bigint, part int, start int, n int, gram bigint, path bigint"


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``words`` or ``bytes``, the window size and the gram size."""

    kind: str
    window: int
    gram: int

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.kind == "words":
            return tokens.word_hashes(data, offsets)
        return tokens.byte_codes(data), offsets


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """rank, part and text: rows without an id rank last; ``part`` tells rows apart that repeat an id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)).alias("rank"), F.hash(text).alias("part"), text.alias("text")
    )


def _paths(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, data, offsets in tokens.pieces(batch.column(2)):
                symbols, firsts = unit.symbols(data, offsets)
                grams = tokens.run_hashes(symbols, unit.gram)
                least = tokens.window_minima(grams, unit.window - unit.gram + 1)
                starts = np.arange(len(least))
                row = np.searchsorted(firsts, starts, side="right") - 1
                whole = starts + unit.window <= firsts[row + 1]
                least, starts, row = least[whole], starts[whole], row[whole]
                if not len(least):
                    continue
                begins = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
                count = np.diff(np.r_[begins, len(least)])
                low, gram, row = starts[begins], least[begins], row[begins]
                around = tokens.span_sums(symbols, low, low + count + unit.window - 1)
                path = tokens.mix(around ^ tokens.mix((gram - low).astype(np.uint64)) ^ count.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rank[first + row]), pa.array(part[first + row]),
                        pa.array((low - firsts[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                        pa.array(grams[gram].view(np.int64)), pa.array(path.view(np.int64)),
                    ],
                    names=["rank", "part", "start", "n", "gram", "path"],
                )

    return run


@dataclass(frozen=True)
class Repeats:
    """``settled``: paths on a gram that never branches, with ``first`` and ``copies`` of the path.
    ``forked``: paths on a gram with several paths, likewise. ``sources``: one row per distinct
    forked path, with the coordinates of its first occurrence."""

    settled: DataFrame
    forked: DataFrame
    sources: DataFrame


def repeated_paths(texts: DataFrame, unit: Unit) -> Repeats:
    """All paths whose gram occurs more than once. ``texts`` comes from ``keyed``."""
    found = stored(texts.mapInArrow(_paths(unit), PATHS), "paths")
    grams = (
        found.groupBy("gram")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("rank").alias("first"), F.min("path").alias("low"), F.max("path").alias("high"))
        .filter("copies > 1")
        .select("gram", "copies", "first", (F.col("low") != F.col("high")).alias("forks"))
    )
    hits = stored(found.join(grams, "gram"), "repeated-paths")
    forked = hits.filter("forks").drop("copies", "first", "forks")
    sources = stored(
        forked.groupBy("gram", "path")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("rank", "part", "start", "n")).alias("at"))
        .select("gram", "path", "copies", "at.*"),
        "forked-paths",
    )
    each = sources.select("path", "copies", F.col("rank").alias("first"))
    return Repeats(hits.filter("not forks").drop("forks"), forked.join(each, "path"), sources)


def read_sources(texts: DataFrame, sources: DataFrame, read: Callable, schema: str) -> DataFrame:
    """Go back to the texts of ``sources`` and apply ``read`` to Arrow batches of text and source rows."""
    per_text = stored(
        sources.groupBy("rank", "part").agg(F.collect_list(F.struct("start", "n", "gram", "path", "copies")).alias("at")), "sources"
    )
    return texts.join(join_side(per_text, "at"), ["rank", "part"]).select("rank", "part", "text", "at").mapInArrow(read, schema)


def source_rows(batch: pa.RecordBatch, first: int, count: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The source rows of ``count`` texts from ``first`` on: the text each belongs to, and their columns."""
    lists = batch.column(3).slice(first, count)
    flat = lists.flatten()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    names = ("start", "n", "gram", "path", "copies")
    return np.repeat(np.arange(count), sizes), {k: flat.field(k).to_numpy(zero_copy_only=False) for k in names}


def expand(begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range: its number, repeated, and begin, begin+1, ... of all ranges in turn."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[which]


def _windows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, data, offsets in tokens.pieces(batch.column(2)):
                symbols, firsts = unit.symbols(data, offsets)
                row, at = source_rows(batch, first, len(offsets) - 1)
                which, start = expand(firsts[row] + at["start"], at["n"])
                window = tokens.mix(tokens.span_sums(symbols, start, start + unit.window))
                text = row[which]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window.view(np.int64)), pa.array(rank[first + text]), pa.array(part[first + text]),
                        pa.array((start - firsts[text]).astype(np.int32)), pa.array(at["copies"][which]),
                        pa.array(at["path"][which]), pa.array((start - firsts[text] - at["start"][which]).astype(np.int32)),
                    ],
                    names=["window", "rank", "part", "start", "copies", "path", "along"],
                )

    return run


def compare_windows(texts: DataFrame, sources: DataFrame, unit: Unit) -> DataFrame:
    """Every window of the ``sources`` that another source holds too, with the first text holding it.

    ``path`` is the source's path and ``along`` the window's distance from where the path starts.
    """
    schema = "window bigint, rank bigint, part int, start int, copies bigint, path bigint, along int"
    rows = stored(read_sources(texts, sources, _windows(unit), schema), "windows")
    shared = (
        rows.groupBy("window").agg(F.count(F.lit(1)).alias("paths"), F.min("rank").alias("first")).filter("paths > 1").drop("paths")
    )
    return rows.join(shared, "window")


def spans(removed: DataFrame) -> DataFrame:
    """Runs of removed window starts per text: rank, part and an array of (start, stop).

    ``removed`` has rank, part, start and n (how many windows in a row).
    """
    rows = removed.select("rank", "part", "start", (F.col("start") + F.col("n")).alias("stop"))
    order = Window.partitionBy("rank", "part").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(before.isNull() | (F.col("start") > before), 1).otherwise(0)
    runs = rows.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("rank", "part", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.groupBy("rank", "part").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def covered(begins: np.ndarray, stops: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in one of the given runs."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, stops + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def span_rows(column: pa.Array, first: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and stop of all spans of ``count`` texts from ``first`` on; null means none."""
    lists = column.slice(first, count)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    start, stop = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "stop"))
    return np.repeat(np.arange(count), sizes), start, stop
