"""Removing lines that many documents repeat, such as menus and notices, from all documents but one.

Hashes of lines are dealt out by ranges of (hash, document) and sorted by hash, latest document
first, so each task streams through whole runs of equal lines and a very common line spreads over
many tasks. What is returned are the lines to keep, as a compressed bitmap for each document that
loses some; texts are not shuffled for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from arledger.llm import tokens
from arledger.llm.scratch import join_side, stored

BEFORE_ALL = -(2**63)
LINE = "key bigint, doc bigint, text_key bigint, line int"
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _line_hashes(least_chars: int):
    """One row for each line whose stripped text has at least ``least_chars`` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tokens.pieces(batch.column(2)):
                breaks = np.flatnonzero(data == 0x0A)
                starts, ends = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(breaks, offsets[1:]))
                opening = np.arange(len(offsets) - 1) + np.searchsorted(breaks, offsets[:-1])
                solid = np.flatnonzero(~_BLANK[data])
                begin, end = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
                filled = np.flatnonzero(begin < end)
                begin, end = solid[begin[filled]], solid[end[filled] - 1] + 1
                chars = tokens.character_index(data)
                long = chars[end] - chars[begin] >= least_chars
                filled, begin, end = filled[long], begin[long], end[long]
                folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
                keys = tokens.mix(tokens.span_sums(tokens.byte_codes(folded), begin, end) + (end - begin).astype(np.uint64))
                row = np.searchsorted(opening, filled, side="right") - 1
                of_row = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.view(np.int64)), batch.column(0).take(of_row), batch.column(1).take(of_row),
                        pa.array((filled - opening[row]).astype(np.int32)),
                    ],
                    names=["key", "doc", "text_key", "line"],
                )

    return run


def _repeated(least_docs: int):
    """Stream sorted lines and return those that must go, and the ones that a neighbouring task has to help judge.

    A line after the first ``least_docs`` documents of its run surely goes. The rows before are held
    until the run ends. Runs at the borders of the partition may go on elsewhere: what is held of
    them is returned as ``open``, a few documents for each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first_key = None, None
        names = ["key", "doc", "text_key", "line"]
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks()
            key, doc = table.column(0).to_numpy(), table.column(1).to_numpy()
            first_key = key[0] if first_key is None else first_key
            new_key = np.append(True, key[1:] != key[:-1])
            starts = np.flatnonzero(new_key)
            docs = np.cumsum(new_key | np.append(True, doc[1:] != doc[:-1]))
            run_of = np.cumsum(new_key) - 1
            place = docs - docs[starts][run_of]
            many = place[np.append(starts[1:], len(key)) - 1] >= least_docs - 1
            ended, border = run_of < len(starts) - 1, key == first_key
            gone = (place >= least_docs) | (ended & ~border & many[run_of] & (place > 0))
            is_open = ended & border & ~gone
            yield _lines(table, gone | is_open, is_open)
            held = table.filter(pa.array(~ended & ~gone)).combine_chunks().to_batches()[0]
        if held:
            yield _lines(pa.Table.from_batches([held]), np.ones(len(held), dtype=bool), np.ones(len(held), dtype=bool))

    def _lines(table: pa.Table, chosen: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
        out = table.append_column("open", pa.array(is_open)).filter(pa.array(chosen)).combine_chunks()
        return next(iter(out.to_batches()), pa.RecordBatch.from_pylist([], schema=out.schema))

    return run


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    """Compressed bits, 1 for a line to keep, up to the byte of the last line that goes."""

    def one(gone: np.ndarray) -> bytes:
        keep = np.ones((int(gone.max()) // 8 + 1) * 8, dtype=bool)
        keep[gone] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return lines.map(one)


@F.pandas_udf(ArrayType(BooleanType()))
def kept_lines(bitmaps: pd.Series) -> pd.Series:
    """The flags of a bitmap, one for each line; lines after the last flag are kept."""
    return bitmaps.map(lambda bits: np.unpackbits(np.frombuffer(zlib.decompress(bits), dtype=np.uint8)).astype(bool) if bits else None)


def keyed(docs: DataFrame) -> DataFrame:
    """doc, text_key and text of every row; rows without an id are one document before all others."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(BEFORE_ALL)).alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def repeated_line_bitmaps(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """doc, text_key and ``keep``, a bitmap of the lines to keep, for every document that loses lines.

    Lines are compared without ASCII white space at their ends and with A-Z in lower case, by a
    64-bit hash. A line of at least ``least_chars`` characters that at least ``least_docs`` documents hold stays
    only in the one with the greatest doc_id, there as often as it stands. Rows that share a doc_id
    count as one document, and ``text_key`` tells their texts apart. A null text is empty.
    """
    source = keyed(docs).select("doc", "text_key", "text")
    lines = stored(source.mapInArrow(_line_hashes(least_chars), LINE), "lines")
    runs = lines.repartitionByRange("key", F.desc("doc")).sortWithinPartitions("key", F.desc("doc"))
    found = stored(runs.mapInArrow(_repeated(least_docs), f"{LINE}, open boolean"), "repeated-lines")
    unsettled = found.filter("open")
    whole = unsettled.groupBy("key").agg(F.max("doc").alias("holder"), F.count_distinct("doc").alias("docs")).filter(F.col("docs") >= least_docs)
    settled = unsettled.join(whole, "key").filter("doc < holder").select("doc", "text_key", "line")
    gone = found.filter("not open").select("doc", "text_key", "line").unionByName(settled)
    return gone.groupBy("doc", "text_key").agg(F.collect_list("line").alias("lines")).select("doc", "text_key", _bitmap("lines").alias("keep"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """doc_id, text without the repeated lines, n_lines before and n_dropped, for every row of ``docs``.

    An empty text is one empty line; if every line goes, the text is empty. Other columns are not read.
    """
    bitmaps = stored(repeated_line_bitmaps(docs, least_chars, least_docs), "line-bitmaps")
    flags = join_side(bitmaps.select("doc", "text_key", kept_lines("keep").alias("kept")), items="kept")
    rows = keyed(docs).join(flags, ["doc", "text_key"], "left")
    lines = F.split("text", "\n")
    stay = F.filter(lines, lambda _, i: F.coalesce(F.get("kept", i), F.lit(True)))
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    dropped = F.coalesce(F.size(F.filter("kept", lambda k: ~k)), F.lit(0))
    return rows.select("doc_id", text.alias("text"), F.size(lines).cast("bigint").alias("n_lines"), F.when(F.col("kept").isNull(), 0).otherwise(dropped).cast("bigint").alias("n_dropped"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop repeated lines from all documents and return counts and a digest of what is left."""
    out = drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


LINE_DEDUP_SQL = r"""
with lines as (
  select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as place
  from documents
), keys as (
  select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines
), repeated as (
  select key, max(doc_id) as holder from keys where length(key) >= 40 group by key having count(distinct doc_id) >= 5
), judged as (
  select k.*, r.key is not null and k.doc_id < r.holder as gone from keys k left join repeated r using (key)
)
select doc_id, count(*) as n_lines, count(*) filter (gone) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (not gone), '')) as kept_sha256
from judged group by doc_id
"""
