"""How the sources of each language differ in their words.

The terms that enough documents of a language use are its vocabulary. It is sorted, cut into blocks
of bounded size, and each block becomes a minimal transducer that gives a term its place in the
vocabulary. The texts' terms are then dealt out to the blocks and stream through them to be counted
by source. No vocabulary is ever held whole: a task loads one block at a time, and a block whose terms are
used a lot is copied to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arledger.llm import term_index, tokens
from arledger.llm.scratch import stored

BLOCK_TERMS = 50_000
UNIT = 1_000_000_000
PIECE_BYTES = 4 << 20
# Everything in ASCII but letters.
_NOT_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
# How often a source, given by its place among the sources of the language, uses a term.
_USE = np.dtype([("source", np.int32), ("n", np.int64)])


def _spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as one binary value."""
    offsets = np.append(0, np.cumsum(ends - begins))
    at = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], ends - begins)
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Bytes with A-Z in lower case, and begin, end, hash and text of each term, for every few megabytes of text."""
    for first, data, offsets in tokens.pieces(texts, PIECE_BYTES):
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        begins, ends, firsts = tokens.words(data, offsets, _NOT_LETTER)
        if len(begins):
            yield data, begins, ends, tokens.span_hashes(data, begins, ends), np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(firsts))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take lang and text; return each term of a language with how many of some texts hold it."""
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        codes = lang.indices.to_numpy()
        for data, begins, ends, hashes, row in _terms(batch.column(1)):
            order = np.lexsort((row, hashes, codes[row]))
            code, term = codes[row][order], hashes[order]
            starts = np.flatnonzero(_changes(code, term))
            held = np.add.reduceat(_changes(code, term, row[order]).astype(np.int64), starts)
            at = order[starts]
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(code[starts])), _spans(data, begins[at], ends[at]), pa.array(held)], names=["lang", "term", "n"]
            )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transducers of sorted terms, cut where the language changes, or the first eight bytes once a block is full.

    Takes lang, term and the number of documents.
    """
    names = ["lang", "head", "terms", "documents", "automaton"]

    def block(table: pa.Table) -> pa.RecordBatch:
        terms = table.column("term").combine_chunks()
        ((_, data, offsets),) = tokens.pieces(terms, 1 << 62)
        head = terms[0].as_py()[:8]
        row = [table.column("lang")[0].as_py(), head, len(terms), sum(table.column("n").to_pylist()), term_index.build(data, offsets).pack()]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=names
        )

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        lang = batch.column("lang").to_pylist()
        heads = [term[:8] for term in batch.column("term").to_pylist()]
        start = 0
        last = (held[-1].column("lang")[-1].as_py(), held[-1].column("term")[-1].as_py()[:8]) if held else None
        for i, key in enumerate(zip(lang, heads, strict=True)):
            if last and (key[0] != last[0] or (size >= BLOCK_TERMS and key[1] != last[1])):
                yield block(pa.Table.from_batches([*held, batch.slice(start, i - start)]))
                held, start, size = [], i, 0
            size += 1
            last = key
        if start < len(batch):
            held.append(batch.slice(start))
    if held:
        yield block(pa.Table.from_batches(held))


def vocabulary(texts: DataFrame, least_docs: int = 3) -> DataFrame:
    """The terms that at least ``least_docs`` texts of their language hold, as sorted blocks.

    Returned are lang, block, first (the place of its first term in the language), terms, documents
    (the sum over its terms), head (the first eight bytes of its first term) and automaton.
    """
    found = texts.select("lang", "text").mapInArrow(_documents, "lang string, term binary, n bigint")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_docs), "terms")
    head = F.substring("term", 1, 8)
    ranges = kept.repartitionByRange("lang", head).sortWithinPartitions("lang", "term")
    blocks = stored(ranges.mapInArrow(_blocks, "lang string, head binary, terms bigint, documents bigint, automaton binary"), "vocabulary")
    # One row for each block from here on.
    before = Window.partitionBy("lang").orderBy("head").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("terms").over(before), F.lit(0))
    numbered = blocks.select("lang", "head", "terms", "documents", first.alias("first"), F.row_number().over(Window.orderBy("lang", "head")).alias("block"))
    return stored(numbered, "blocks").join(blocks.select("lang", "head", "automaton"), ["lang", "head"])


class _Language(NamedTuple):
    """The sources of a language, and the first eight bytes, number and copies of each block of its vocabulary."""

    sources: list[str]
    heads: np.ndarray
    blocks: np.ndarray
    copies: np.ndarray


def _routed(languages: dict[str, _Language]):
    """Take lang, source and text; return the uses of each term with the block it belongs to and a copy of that block.

    Terms before the first one of their language are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            codes, names = lang.indices.to_numpy(), lang.dictionary.to_pylist()
            places = np.zeros(len(batch), dtype=np.int32)
            for code, name in enumerate(names):
                if name in languages:
                    of_source = pc.index_in(source.dictionary, pa.array(languages[name].sources)).fill_null(0).to_numpy()
                    mine = codes == code
                    places[mine] = of_source[source.indices.to_numpy()[mine]]
            for data, begins, ends, hashes, row in _terms(batch.column(2)):
                order = np.lexsort((places[row], hashes, codes[row]))
                code, term, place = codes[row][order], hashes[order], places[row][order]
                entries = np.flatnonzero(_changes(code, term, place))
                uses = np.empty(len(entries), dtype=_USE)
                uses["source"], uses["n"] = place[entries], np.diff(np.append(entries, len(order)))
                starts = np.flatnonzero(_changes(code[entries], term[entries]))
                at = order[entries[starts]]
                begins, ends, code, term = begins[at], ends[at], code[entries[starts]], term[entries[starts]]
                heads = np.zeros(len(at), dtype=np.uint64)
                for i in range(8):
                    heads = heads << np.uint64(8) | np.where(begins + i < ends, data[np.minimum(begins + i, ends - 1)], 0).astype(np.uint64)
                block, copy = np.full(len(at), -1, dtype=np.int32), np.zeros(len(at), dtype=np.int32)
                for i, name in enumerate(names):
                    if name in languages:
                        mine = np.flatnonzero(code == i)
                        found = np.searchsorted(languages[name].heads, heads[mine], side="right") - 1
                        mine, found = mine[found >= 0], found[found >= 0]
                        block[mine] = languages[name].blocks[found]
                        copy[mine] = term[mine] % languages[name].copies[found]
                ends_of = np.append(starts, len(entries)).astype(np.int32) * _USE.itemsize
                packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends_of), pa.py_buffer(uses)])
                routed = pa.RecordBatch.from_arrays(
                    [pa.array(block), pa.array(copy), _spans(data, begins, ends), packed], names=["block", "copy", "term", "uses"]
                )
                yield routed.filter(pa.array(block >= 0))

    return run


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(_changes(keys[order]))
    return keys[order][starts], np.add.reduceat(n[order], starts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream terms through the transducer of their block, which comes before them, and sum their uses by place and source."""
    index, block, sums = None, None, []

    def results() -> Iterator[pa.RecordBatch]:
        if not sums:
            return
        keys, n = _summed(*map(np.concatenate, zip(*sums, strict=True)))
        starts = np.flatnonzero(_changes(keys >> 32))
        for first in range(0, len(starts), 10_000):
            some = starts[first : first + 10_001]
            last = some[-1] if len(some) > 10_000 else len(keys)
            some = some[:10_000]
            entries = pa.StructArray.from_arrays([pa.array((keys[some[0] : last] & 0xFFFFFFFF).astype(np.int32)), pa.array(n[some[0] : last])], names=["source", "n"])
            place = keys[some] >> 32
            terms = pa.array([t.decode() for t in term_index.terms_at(index, place)], pa.string())
            counts = pa.ListArray.from_arrays(pa.array(np.append(some, last) - some[0], pa.int32()), entries)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block, dtype=np.int32)), pa.array(place), terms, counts], names=["block", "place", "term", "counts"])

    for batch in batches:
        loads = np.flatnonzero(batch.column("automaton").is_valid().to_numpy(zero_copy_only=False))
        for start, stop in zip([0, *(loads + 1)], [*loads, len(batch)], strict=True):
            if start:
                yield from results()
                index, block, sums = term_index.unpack(batch.column("automaton")[int(start) - 1].as_py()), batch.column("block")[int(start) - 1].as_py(), []
            part = batch.slice(start, stop - start)
            if not len(part):
                continue
            ((_, data, offsets),) = tokens.pieces(part.column("term"), 1 << 62)
            ((_, packed, ends),) = tokens.pieces(part.column("uses"), 1 << 62)
            place = np.repeat(term_index.places(index, data, offsets), np.diff(ends) // _USE.itemsize)
            uses = np.frombuffer(packed.tobytes(), dtype=_USE)[place >= 0]
            if len(uses):
                sums.append(_summed((place[place >= 0] << 32) + uses["source"], uses["n"]))
            if len(sums) > 64:
                sums = [_summed(*map(np.concatenate, zip(*sums, strict=True)))]
    yield from results()


def recount(texts: DataFrame, words: DataFrame, sources: dict[str, list[str]]) -> DataFrame:
    """lang, place in the vocabulary, term, and ``counts``: how often each source uses the term.

    ``words`` is what ``vocabulary`` returns, ``sources`` names the sources of each language; ``counts`` gives their
    places in it. The work is dealt out by blocks, and a block is copied as often as its share of all terms asks for.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.ceil(F.col("documents") * parts / F.sum("documents").over(Window.partitionBy(F.lit(1)))).cast("int")
    index = stored(words.select("lang", "head", "block", "first", share.alias("copies")), "vocabulary-index")
    blocks: dict[str, list] = {}
    # One entry for each block: BLOCK_TERMS terms, or what is left of a language in its task.
    for row in index.orderBy("block").collect():
        head = int.from_bytes(bytes(row["head"]).ljust(8, b"\0"), "big")
        blocks.setdefault(row["lang"], []).append((head, row["block"], row["copies"]))
    kinds = (np.uint64, np.int32, np.uint64)
    languages = {
        lang: _Language(sources[lang], *[np.array(column, dtype=kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)])
        for lang, rows in blocks.items()
    }
    found = texts.select("lang", "source", "text").mapInArrow(_routed(languages), "block int, copy int, term binary, uses binary")
    every = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    loads = words.select("block", "automaton").join(index.select("block", "copies"), "block").select("block", "automaton", every.alias("copy"))
    stream = found.unionByName(loads, allowMissingColumns=True).repartition(parts, "block", "copy")
    stream = stream.sortWithinPartitions("block", "copy", F.col("automaton").isNull()).select("block", "term", "uses", "automaton")
    counted = stream.mapInArrow(_counted, "block int, place bigint, term string, counts array<struct<source: int, n: bigint>>")
    return counted.join(index, "block").select("lang", (F.col("first") + F.col("place")).alias("place"), "term", "counts")


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), exact for totals below 9 * 10**15: three decimals at a time."""
    left, out = count + 1, np.zeros_like(count)
    for _ in range(3):
        whole, left = np.divmod(left * 1000, total)
        out = out * 1000 + whole
    return out + 1


def _pair_sums(totals: dict[str, np.ndarray]):
    """Partial sums of the distances between all sources of a language, over the terms of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(total), len(total)), dtype=np.int64) for lang, total in totals.items()}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes, counts = langs.indices.to_numpy(), batch.column("counts")
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                total, mine = totals[lang], np.flatnonzero(codes == code)
                step = max(1, (1 << 20) // len(total))
                for first in range(0, len(mine), step):
                    some = counts.take(pa.array(mine[first : first + step]))
                    entries = some.flatten()
                    count = np.zeros((len(total), len(some)), dtype=np.int64)
                    column = np.repeat(np.arange(len(some)), some.value_lengths().to_numpy())
                    count[entries.field("source").to_numpy(), column] = entries.field("n").to_numpy()
                    share = _shares(count, total[:, None])
                    for i in range(len(total)):
                        sums[lang][i] += ((share[i] - share) ** 2 // share).sum(axis=1)
        for lang, table in sums.items():
            one, other = (pa.array(i.ravel().astype(np.int32)) for i in np.indices(table.shape))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * table.size, pa.string()), one, other, pa.array(table.ravel())], names=["lang", "one", "other", "value"])

    return run


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How far the word use of each source lies from the other sources of its language, and the terms it uses most above average.

    A term is a run of letters and characters outside ASCII, with A-Z in lower case; those in at least
    ``least_docs`` texts of a language count. With p the share of a term in a source, in parts of ``UNIT`` and with one
    occurrence added to every term, and q its share in what the source is compared with, a term adds
    floor((p - q)**2 / q). Rows of part ``pair`` have the sum over all terms for every other source; rows of part
    ``term`` have the ``top`` terms whose share in the source is above that in the language. ``rank`` counts
    within source and part, greatest value first, ties in byte order. A null text, lang or source is empty, and repeated
    rows count as often as they stand. Other columns are not read.

    The sources of one language are compared in memory: the result has a row for every two of them.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources: dict[str, list[str]] = {}
    for row in texts.select("lang", "source").distinct().orderBy("lang", "source").collect():
        sources.setdefault(row["lang"], []).append(row["source"])
    words = vocabulary(texts, least_docs)
    counts = stored(recount(texts, words, sources), "term-counts")
    uses = counts.select("lang", "place", "term", F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, c: n + c["n"]).alias("all"), F.inline("counts"))
    terms = {row["lang"]: row["terms"] for row in words.groupBy("lang").agg(F.sum("terms").alias("terms")).collect()}
    totals = {lang: np.full(len(names), terms.get(lang, 0)) for lang, names in sources.items()}
    for row in uses.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect():
        totals[row["lang"]][row["source"]] += row["n"]
    rows = [
        (lang, i, name, int(totals[lang][i]), int(totals[lang].sum()) - (len(names) - 1) * terms.get(lang, 0))
        for lang, names in sources.items() for i, name in enumerate(names)
    ]
    groups = docs.sparkSession.createDataFrame(rows, "lang string, place int, source string, total bigint, lang_total bigint")

    sums = counts.select("lang", "counts").mapInArrow(_pair_sums(totals), "lang string, one int, other int, value bigint")
    summed = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    named = groups.select("lang", F.col("place").alias("one"), "source")
    others = named.join(groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), "lang").filter("one != other")
    best = lambda tie: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie))
    pairs = others.join(summed, ["lang", "one", "other"], "left").fillna(0, ["value"]).withColumn("rank", best("item"))

    share = lambda count, total: F.expr(f"1 + (cast({count} + 1 as decimal(20, 0)) * {UNIT}) div cast({total} as decimal(20, 0))")
    judged = uses.withColumnRenamed("source", "one").join(groups.withColumnRenamed("place", "one"), ["lang", "one"])
    judged = judged.withColumns({"p": share("n", "total"), "q": share("all", "lang_total")}).filter("p > q")
    ranked = judged.withColumn("value", F.expr("((p - q) * (p - q)) div q")).withColumn("rank", best("place")).filter(F.col("rank") <= top)
    row = lambda part, item: ["lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", "rank"]
    return pairs.select(*row("pair", "item")).unionByName(ranked.select(*row("term", "term")))


def divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
