"""Groups of near-copies: an exact Jaccard join on word shingles, solved as a T-occurrence search.

Two sets are similar only if one of the rarest shingles of one is among the rarest of the other, so
texts are brought together by these. A parity bitmap of each set then rules out most chance meetings:
two bitmaps differ in at most as many bits as the sets differ in shingles. What is left forms
small clusters. Within a cluster each text queries the inverted lists of the others: short lists are merged and
counted, long ones are only probed for the candidates that are left (DivideSkip). Texts that are
already linked are not compared again, so a group of n copies costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arledger.llm import tokens
from arledger.llm.components import components
from arledger.llm.scratch import join_side, small_batches, stored

COUNTERS = 1 << 20
COUNTER_BLOCK = 1 << 14
CLUSTER_SHINGLES = 4_000_000


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; a text with fewer words is one shingle as a whole."""
    words, firsts = tokens.word_hashes(data, offsets, lower=True)
    runs = tokens.run_hashes(words, size)
    starts = np.arange(len(runs))
    row = np.searchsorted(firsts, starts, side="right") - 1
    inside = starts + size <= firsts[row + 1]
    count = np.diff(firsts)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = tokens.mix(tokens.span_sums(words, firsts[short], firsts[short + 1]) + count[short].astype(np.uint64))
    return np.append(row[inside], short), np.append(runs[inside], whole)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingles``, each once per text, sorted by text and hash."""
    row, shingle = shingles(data, offsets, size)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    fresh = np.append(True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1]))[: len(row)]
    return row[fresh], shingle[fresh]


def _count(size: int):
    """Shingle counts of a task in a fixed number of counters, sent in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in tokens.pieces(batch.column(0)):
                _, shingle = shingles(data, offsets, size)
                counts += np.bincount((shingle % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        for k, block in enumerate(np.minimum(counts, 65535).astype("<u2").reshape(-1, COUNTER_BLOCK)):
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([block.tobytes()])], names=["block", "counts"])

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums[k] = sums.get(k, 0) + np.frombuffer(counts, dtype="<u2").astype(np.int64)
    for k, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([total.tobytes()])], names=["block", "counts"])


def shingle_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each counter are over the whole corpus, as a byte on a log scale.

    The counters only decide which shingles of a text count as rare. Their number is fixed, so
    what reaches the driver and the tasks does not grow with the corpus; the result of the
    join does not depend on them.
    """
    schema = "block int, counts binary"
    sums = texts.select("text").mapInArrow(_count(size), schema).repartition("block").mapInArrow(_add_counts, schema)
    levels = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), dtype=np.uint8)
    with small_batches(texts.sparkSession):
        rows = sums.collect()
    for row in rows:
        levels[row["block"]] = np.minimum(4 * np.log2(np.frombuffer(row["counts"], dtype=np.int64) + 1), 255)
    return levels.ravel()


def _sets(size: int, percent: int, levels: np.ndarray):
    """Size, digest and parity bitmap of each text's shingle set, and its rarest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tokens.pieces(batch.column(2)):
                texts = len(offsets) - 1
                row, shingle = distinct_shingles(data, offsets, size)
                bounds = np.searchsorted(row, np.arange(texts + 1))
                count = np.diff(bounds)
                digest = []
                for salt in (1, 2):
                    sums = np.append(np.uint64(0), np.cumsum(tokens.mix(shingle * np.uint64(2 * salt + 1))))
                    digest.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                level = levels[(shingle % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                ranked = (level << np.uint64(55)) | (shingle >> np.uint64(9))
                ranked = ranked[np.lexsort((ranked, row))]
                need = np.where(count > 0, count - -(-percent * count // 100) + 1, 0)
                rare = ranked[np.arange(len(row)) - bounds[row] < need[row]]
                width = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64))
                begins = np.append(0, np.cumsum(width))
                odd = np.bincount(begins[row] + (shingle.astype(np.int64) & (width[row] - 1)), minlength=begins[-1]) & 1
                bits = pa.py_buffer(np.packbits(odd.astype(np.uint8), bitorder="little"))
                parity = pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer((begins // 8).astype(np.int32)), bits])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(need)).astype(np.int32), pa.array(rare.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts), batch.column(1).slice(first, texts), pa.array(count), *map(pa.array, digest), lists, parity],
                    names=["doc_id", "part", "n", "d1", "d2", "rare", "parity"],
                )

    return run


def may_link(a: tuple[int, int, int], b: tuple[int, int, int], percent: int) -> bool:
    """Whether two sets, each as (size, width of its bitmap, bitmap), can be similar enough."""
    (n, width, bits), (m, wide, others) = sorted((a, b), key=lambda s: s[1])
    if 100 * min(n, m) < percent * max(n, m):
        return False
    while wide > width:
        wide //= 2
        others = (others >> wide) ^ (others & ((1 << wide) - 1))
    return (100 + percent) * (bits ^ others).bit_count() <= (100 - percent) * (n + m)


def meetings(rare: DataFrame, percent: int) -> DataFrame:
    """meeting and doc_id: the texts of similar size that share a shingle of ``rare`` (shingle, doc_id, n), each set of texts once.

    A text stays if the next larger or smaller set with its shingle, by their sizes ``n``, is close enough to link.
    Near-copies share most of their rare shingles; as a meeting is named after its texts, these shingles make one meeting.
    """
    alike = Window.partitionBy("shingle")
    by_size = alike.orderBy("n")
    after = 100 * F.lag("n").over(by_size) >= percent * F.col("n")
    before = 100 * F.col("n") >= percent * F.lead("n").over(by_size)
    close = F.coalesce(after, F.lit(False)) | F.coalesce(before, F.lit(False))
    met = rare.repartition("shingle").withColumn("close", close).filter("close").withColumn("mark", F.xxhash64("doc_id"))
    name = F.xxhash64(F.min("doc_id").over(alike), F.bit_xor("mark").over(alike))
    return met.select(name.alias("meeting"), "doc_id").distinct()


def _likely_links(percent: int):
    """Links of the texts that share a rare shingle and may be similar, enough to connect them.

    Rows come in order of the meeting. Each text looks for partners among those not yet reached.
    """

    def linked(group: list[tuple[int, tuple[int, int, int]]]) -> Iterator[tuple[int, int]]:
        waiting = group
        while len(waiting) > 1:
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and waiting:
                doc, own = reached.pop()
                near = [may_link(own, other, percent) for _, other in waiting]
                if any(near):
                    found = [w for w, is_near in zip(waiting, near, strict=True) if is_near]
                    yield from ((other, doc) for other, _ in found)
                    reached += found
                    waiting = [w for w, is_near in zip(waiting, near, strict=True) if not is_near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last = [], None
        for batch in batches:
            links = []
            for meeting, doc, n, parity in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if meeting != last:
                    links += linked(group)
                    group, last = [], meeting
                group.append((doc, (n, 8 * len(parity), int.from_bytes(parity, "little"))))
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
        links = list(linked(group))
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _members(size: int):
    """Sorted shingle sets of clustered texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tokens.pieces(batch.column(0)):
                texts = len(offsets) - 1
                row, shingle = distinct_shingles(data, offsets, size)
                ends = (np.searchsorted(row, np.arange(texts + 1)) * 8).astype(np.int32)
                sets = pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(ends), pa.py_buffer(shingle)])
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(first, texts) for i in range(1, 5)], sets], names=["doc_id", "cluster", "low", "high", "shingles"]
                )

    return run


def occurrence_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each sorted set, by links of 100 * intersection >= percent * union.

    Sets are taken from small to large and query the lists of the smaller ones. A partner shares
    at least T shingles; with the L longest lists left out it is in T - L of the others.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, length = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    posting = owner[np.argsort(token, kind="stable")]
    start = np.append(0, np.cumsum(length))
    group = np.arange(len(sets))
    at = np.append(0, np.cumsum(sizes))
    for q in range(1, len(sets)):
        mine = token[at[q] : at[q + 1]]
        least = -(-percent * len(mine) // 100)
        if np.count_nonzero(length[mine] > 1) < least:
            continue
        by_length = mine[np.argsort(length[mine], kind="stable")]
        longest = int(length[by_length[-1]])
        skipped = min(least - 1, int(least / (0.0085 * np.log2(longest) + 1)))
        short, long = by_length[: len(mine) - skipped], by_length[len(mine) - skipped :]
        merged = np.concatenate([posting[start[t] : start[t + 1]] for t in short if length[t] > 1] or [posting[:0]])
        merged = merged[(merged < q) & (100 * sizes[merged] >= percent * sizes[q])]
        found, shared = np.unique(merged, return_counts=True)
        ready = shared >= least - skipped
        found, shared = found[ready], shared[ready]
        probe = np.sort(long)
        while len(found):
            r, both = found[0], shared[0]
            theirs = token[at[r] : at[r + 1]]
            both += np.count_nonzero(theirs[np.minimum(np.searchsorted(theirs, probe), len(theirs) - 1)] == probe)
            if 100 * both >= percent * (sizes[q] + sizes[r] - both):
                group[group == group[q]] = group[r]
            new = group[found] != group[q]
            new[0] = False
            found, shared = found[new], shared[new]
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = group
    return out


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
        group = occurrence_links(sets, percent)
        _, number = np.unique(group, return_inverse=True)
        least = np.full(number.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, number, ids)
        linked = least[number] != ids
        return pa.table({"a": ids[linked], "b": least[number][linked]})

    return run


def near_copy_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", cluster_shingles: int = CLUSTER_SHINGLES
) -> DataFrame:
    """One row per document: doc_id, part (a hash of its text), n_shingles and component_id.

    Texts link when 100 * intersection >= ``percent`` * union of their sets of ``size``-word
    shingles, A-Z lower-cased; a text with fewer words is one shingle. ``component_id`` is the
    least id reachable by links. A text without words links with nothing, and so does a row
    without an id, whose component is null. Rows that repeat an id are grouped each by its own text.
    Clusters of more than ``cluster_shingles`` shingles are compared in pairs of blocks. Other
    columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.hash(text).alias("part"), text.alias("text"))
    levels = shingle_levels(texts, size)
    schema = "doc_id bigint, part int, n bigint, d1 bigint, d2 bigint, rare array<bigint>, parity binary"
    sets = stored(texts.mapInArrow(_sets(size, percent, levels), schema), "shingle-sets")
    same = ["n", "d1", "d2"]
    first = lambda column: sets.filter("n > 0 and doc_id is not null").groupBy(*same).agg(F.min(F.struct("doc_id", "part", column)).alias("c"))
    classes = stored(first("parity").select(*same, "c.*"), "shingle-classes")
    rare = first("rare").select("n", "c.doc_id", F.explode("c.rare").alias("shingle"))
    met = stored(meetings(rare, percent), "meetings")
    told = met.join(classes.select("doc_id", "n", "parity"), "doc_id").select("meeting", "doc_id", "n", "parity")
    links = told.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_likely_links(percent), "a bigint, b bigint")
    clusters = components(links)
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = stored(classes.join(clusters, F.col("doc_id") == F.col("node")).select("doc_id", "part", "n", F.col("root").alias("cluster")), "members")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n") / F.lit(cluster_shingles)).cast("int").alias("blocks"))
    block = F.pmod(F.hash("doc_id"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "block").alias("low"), F.greatest(i, "block").alias("high")))
    placed = members.join(blocks, "cluster").withColumn("block", block).select("doc_id", "part", "cluster", others.alias("pairs"))
    found = texts.join(join_side(stored(placed, "placed"), "pairs"), ["doc_id", "part"]).dropDuplicates(["doc_id", "part"])
    found = found.select("text", "doc_id", "cluster", F.explode("pairs").alias("p")).select("text", "doc_id", "cluster", "p.*")
    schema = "doc_id bigint, cluster bigint, low int, high int, shingles binary"
    links = found.mapInArrow(_members(size), schema).groupBy("cluster", "low", "high").applyInArrow(_link(percent), "a bigint, b bigint")
    roots = components(links)
    firsts = classes.select(*same, F.col("doc_id").alias("first")).join(roots, F.col("first") == F.col("node"), "left")
    firsts = firsts.select(*same, F.coalesce("root", "first").alias("root"))
    alone = F.when(F.col("n") == 0, F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "root"))
    return sets.drop("rare", "parity").join(firsts, same, "left").select("doc_id", "part", F.col("n").alias("n_shingles"), component.alias("component_id"))


def jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Group the corpus by links of three-word shingle sets that agree in nine tenths."""
    return near_copy_groups(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90).drop("part")
