"""Mixing the sources of a corpus to target weights by systematic sampling.

Each document of a source expects the same number of copies. Their running sum, from one random
offset on, emits a copy whenever it crosses a whole number. The documents of a source are summed
by size in coarse steps, and of several offsets the one that comes nearest to the target in words is taken,
which matters for sources with few or long documents. The running sum is cut into many small groups with known starts, so a source of any size spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arledger.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """source, source_size and target: the words that each source gives to the mix.

    The mix is as large as the corpus. Sources in code-point order, null last, take ``weights`` in
    turn; a target stops at ``most`` times its source's size and the others share the excess by
    weight. That is one common level, the greatest over all sources ordered by how soon they stop.
    """
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.get(cycle, place % len(weights)))
    ceiling = F.col("source_size") * F.lit(float(most))
    stops = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    stopped = F.coalesce(F.sum(ceiling).over(stops.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(stops.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (total - stopped) / sharing)
    level = F.max("level").over(Window.partitionBy(F.lit(1)))
    return levels.select("source", "source_size", F.least(ceiling, level * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 7, groups: int = 64, offsets: int = 64
) -> DataFrame:
    """One row per document: doc_id, part (a hash of the text), source, size in words, source_size, target and copies.

    ``copies`` is how often the mix takes the document, never more than ``most`` rounded up. A null
    text has size 0, null is a source of its own, and reruns give the same copies. Rows that
    repeat an id and text may get different copies. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = stored(
        docs.select("doc_id", F.hash(text).alias("part"), "source", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size")), "sizes"
    )
    targets = source_targets(sizes, weights, most)
    group = ["source", "tier", "slot"]
    placed = sizes.withColumns(
        {"tier": F.floor(F.log2(F.col("size") + 1) / 2), "slot": F.pmod(F.xxhash64("doc_id", "part", F.lit(seed)), F.lit(groups))}
    )
    counts = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("tier", "slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"{c}_") for c in group], F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id", "part"))
    ranked = placed.withColumn("place", within)
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in group]
    ranked = ranked.join(starts, same).withColumn("place", F.col("place") + F.col("start"))
    shared = targets.select(F.col("source").alias("named"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = stored(
        ranked.join(shared, F.col("source").eqNullSafe(F.col("named"))).select(
            "doc_id", "part", "source", "size", "source_size", "target", "place", rate.alias("rate")
        ), "places",
    )
    start = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 20)) / F.lit(1 << 20)
    crossed = lambda place, offset: F.floor(F.round(F.col("rate") * place, 9) + offset)
    copies = lambda offset: crossed(F.col("place"), offset) - crossed(F.col("place") - 1, offset)
    steps = [F.pmod(start + F.lit(i / offsets), F.lit(1.0)) for i in range(offsets)]
    words = placed.groupBy("source").agg(F.max("target").alias("wanted"), *[F.sum(copies(step) * F.col("size")).alias(f"words_{i}") for i, step in enumerate(steps)])
    misses = F.array(*[F.struct(F.abs(F.col(f"words_{i}") - F.col("wanted")).alias("miss"), step.alias("offset")) for i, step in enumerate(steps)])
    best = words.select(F.col("source").alias("named"), F.array_min(misses)["offset"].alias("offset"))
    return placed.join(best, F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "part", "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies")
    )


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, numbered by ``copy`` from 1 on.

    A column of ``docs`` that is called ``copy`` already is kept instead of the number.
    """
    key = mixed.groupBy("doc_id", "part").agg(F.max("copies").alias("copies")).filter("copies > 0")
    key = key.select(F.col("doc_id").alias("mixed_id"), F.col("part").alias("mixed_part"), F.col("copies").cast("int").alias("mixed_copies"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.coalesce("row.text", F.lit(""))
    same = F.col("row.doc_id").eqNullSafe(F.col("mixed_id")) & (F.hash(text) == F.col("mixed_part"))
    taken = rows.join(key, same).select("row", F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))).alias("copy"))
    return taken.select("row.*") if "copy" in docs.columns else taken.select("row.*", "copy")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the corpus and return how many words each document gives."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
