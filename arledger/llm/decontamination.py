"""Finding benchmark items in training documents, small changes of wording included.

Fixed masks select four of up to five neighbouring words; the hashes of the selected words of the
documents are joined with those of the items. The masks are such that an item of four words or more
always shares a hash with its copy as long as four fifths of the words are unchanged. Each hash travels with
the words around it, so a hit shows at once which words of the item stand in place there; the hits of an
item in a document are then added up. Shorter items are looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arledger.llm import tokens
from arledger.llm.scratch import join_side, stored

MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 2, 3, 4), (0, 1, 3, 4))
WHOLE = ((0,), (0, 1), (0, 1, 2))
SHIFT = 8
# Words compared before and after a seed, and all words compared, with those of the longest mask.
REACH = 24
AROUND = 2 * REACH + 5
BROADCAST_SEEDS = 1_000_000
SEEDS = "id bigint, key bigint, seed bigint, place int, size int, around binary"
HITS = "doc_id bigint, doc_key bigint, item_id bigint, item_key bigint, n_words int, shift int, part int, equal bigint"

_PLACES = tokens.mix(np.arange(1, 6, dtype=np.uint64)) | np.uint64(1)
# The filter of known seeds has 2**26 bits, eight megabytes, whatever the size of the benchmark.
_FILTER_SHIFT = 38
_CHUNK = 1 << 15
# Begin and end of the ranges of characters that are written without spaces between words: Thai to
# Burmese, Khmer, Chinese and Japanese. Then those of the punctuation among them.
_UNSPACED = np.array([0xE00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0x3130, 0x31A0, 0x3200, 0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF00, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFFA0, 0x20000, 0x40000])
_MARKS = np.array([0x3000, 0x3005, 0x3008, 0x3021, 0x3030, 0x3031, 0x30FB, 0x30FC, 0xFF00, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with a space for each such mark, and where each character that is a word by itself begins and ends."""
    at = np.flatnonzero(data >= 0xE0)
    lead, *rest = (data.take(at + i, mode="clip").astype(np.int64) for i in range(4))
    a, b, c = (r & 0x3F for r in rest)
    wide = lead >= 0xF0
    code = np.where(wide, (lead & 7) << 18 | a << 12 | b << 6 | c, (lead & 15) << 12 | a << 6 | b)
    within = lambda ranges: np.searchsorted(ranges, code, side="right") % 2 == 1
    marks = at[within(_MARKS)]
    if len(marks):
        data = data.copy()
        data[marks[:, None] + np.arange(3)] = 0x20
    alone = within(_UNSPACED)
    return data, np.concatenate([at[alone], (at + 3 + wide)[alone]])


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-cased words without punctuation: first row, hashes, first word of each text.

    In scripts without spaces each character is a word.
    """
    for first, data, offsets in tokens.pieces(pc.utf8_lower(texts)):
        data, edges = _unspaced(data)
        bounds = np.union1d(offsets, edges) if len(edges) else offsets
        hashes, firsts = tokens.word_hashes(data, bounds, breaks=tokens.PUNCTUATION)
        yield first, hashes, firsts[np.searchsorted(bounds, offsets)] if len(edges) else firsts


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The mask's hash at each position where it fits."""
    count = max(0, len(words) - mask[-1])
    return tokens.mix(reduce(np.add, (words[p : p + count] * _PLACES[p] for p in mask)))


def _around(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray, at: np.ndarray) -> pa.Array:
    """Two bytes for each word from ``REACH`` before to ``REACH`` after each seed, zero outside the text."""
    index = at[:, None] + np.arange(-REACH, AROUND - REACH)
    inside = (index >= begins[:, None]) & (index < ends[:, None])
    near = np.where(inside, codes.take(index, mode="clip"), 0).astype("<u2")
    bounds = np.arange(len(at) + 1, dtype=np.int32) * (2 * AROUND)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(near)])


def _seed_rows(known: np.ndarray | None = None, shortest: int = 1):
    """Rows of seeds from (id, key, text): all those of items, or those of documents that the filter knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, firsts in _words(batch.column(2)):
                codes = np.maximum(words >> np.uint64(48), 1).astype(np.uint16)
                for mask in (*WHOLE[shortest - 1 :], *MASKS):
                    seeds = _seeds(words, mask)
                    at = np.arange(len(seeds))
                    if known is not None:
                        bit = (seeds >> np.uint64(_FILTER_SHIFT)).astype(np.int64)
                        at = np.flatnonzero(known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                    row = np.searchsorted(firsts, at, side="right") - 1
                    fits = at + mask[-1] < firsts[row + 1]
                    if mask in WHOLE and known is None:
                        fits &= firsts[row + 1] - firsts[row] == len(mask)
                    at, row = at[fits], row[fits]
                    if mask in WHOLE and len(at):
                        # Short items can be frequent; one place in each text is enough.
                        once = np.unique(np.stack([row.astype(np.uint64), seeds[at]]), axis=1, return_index=True)[1]
                        at, row = at[once], row[once]
                    for k in range(0, len(at), _CHUNK):
                        a, r = at[k : k + _CHUNK], row[k : k + _CHUNK]
                        text = pa.array(first + r)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(text), batch.column(1).take(text), pa.array(seeds[a].view(np.int64)),
                                pa.array((a - firsts[r]).astype(np.int32)), pa.array((firsts[r + 1] - firsts[r]).astype(np.int32)),
                                _around(codes, firsts[r], firsts[r + 1], a),
                            ],
                            names=["id", "key", "seed", "place", "size", "around"],
                        )

    return run


def _contexts(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, AROUND)


def _equal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hit, which of the item's words stand in place around it: a bit for each, in parts of 64 words.

    Hits with less than a quarter of the words around them equal are chance.
    """
    for batch in batches:
        item = _contexts(batch.column("item_around"))
        equal = (item == _contexts(batch.column("doc_around"))) & (item > 0)
        hit = np.flatnonzero(4 * equal.sum(axis=1) >= (item > 0).sum(axis=1))
        place = batch.column("item_place").to_numpy()[hit].astype(np.int64)
        word = np.maximum(place[:, None] + np.arange(-REACH, AROUND - REACH), 0)
        bits = equal[hit].astype(np.uint64) << (word & 63).astype(np.uint64)
        shift = batch.column("doc_place").to_numpy()[hit] - place
        low = word[:, 0] >> 6
        for part in (low, low + 1):
            found = np.bitwise_or.reduce(np.where(word >> 6 == part[:, None], bits, np.uint64(0)), axis=1)
            some = np.flatnonzero(found)
            kept = batch.select(["doc_id", "doc_key", "item_id", "item_key", "n_words"]).take(pa.array(hit[some]))
            columns = [pa.array(shift[some].astype(np.int32)), pa.array(part[some].astype(np.int32)), pa.array(found[some].view(np.int64))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, "shift", "part", "equal"])


def _keyed(table: DataFrame, name: str) -> DataFrame:
    """The rows of a table by id and text, so that texts that share an id are told apart."""
    return table.select(F.col(name).cast("bigint").alias("id"), F.xxhash64(name, "text").alias("key"), "text")


def _known_seeds(seeds: DataFrame) -> np.ndarray:
    """A filter that knows all seeds of the items: a table of fixed size, one bit for each value of their leading bits."""
    bit = F.shiftrightunsigned("seed", _FILTER_SHIFT) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(bit).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros((1 << (64 - _FILTER_SHIFT - 15), 1 << 12), dtype=np.uint8)
    for part in parts.collect():
        known[part["n"] - 1] = np.frombuffer(part["bits"], dtype=np.uint8)
    return known.ravel()


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, n_words, n_equal, overlap.

    A document holds an item if at least ``least`` of the item's words stand in it in place,
    compared without case and punctuation. Items of fewer than four words must stand in it unchanged;
    those without words are in no document. Each character of a script without spaces, such as Chinese
    or Thai, counts as a word. Words count if four of five neighbours within 24 words of them are unchanged. The
    documents are read once, whatever the size of the benchmark; of its seeds, up to ``broadcast_seeds`` are sent to
    all executors, more are shuffled. Rows that repeat an id count as one document or item. Other columns are not read.
    """
    items = _keyed(benchmark, "item_id").distinct()
    seeds = stored(items.mapInArrow(_seed_rows(), SEEDS), "item-seeds")
    shortest = seeds.agg(F.min("size")).first()[0] or len(WHOLE) + 1
    found = _keyed(docs, "doc_id").mapInArrow(_seed_rows(_known_seeds(seeds), min(shortest, len(WHOLE) + 1)), SEEDS)
    sides = [
        side.select("seed", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "key", "place", "around")], *more)
        for side, name, more in ((found, "doc", []), (seeds, "item", [F.col("size").alias("n_words")]))
    ]
    hits = sides[0].join(join_side(sides[1], limit=broadcast_seeds), "seed").mapInArrow(_equal_words, HITS)

    pair = ["doc_id", "doc_key", "item_id", "item_key", "n_words"]
    equal = F.bit_or("equal").alias("equal")
    shifts = hits.groupBy(*pair, "shift", "part").agg(equal)
    # Neighbouring shifts are one passage in which a few words were added or dropped.
    order = Window.partitionBy(*pair).orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(order) > SHIFT, F.lit(False)).cast("int")
    passages = shifts.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order))
    counted = passages.groupBy(*pair, "passage", "part").agg(equal).groupBy(*pair, "passage").agg(F.sum(F.bit_count("equal")).cast("int").alias("n_equal"))
    held = counted.withColumn("overlap", F.col("n_equal") / F.col("n_words")).filter(F.col("n_equal") >= F.lit(least) * F.col("n_words"))
    best = F.max(F.struct("overlap", "n_equal", "n_words")).alias("b")
    return held.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "b.n_words", "b.n_equal", "b.overlap")


def decontaminate(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that the documents of the corpus hold."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
