"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept, and its result is written as Parquet
before the next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.llm.decontamination import find_leaks
from arledger.llm.language_id import identify, learn_languages
from arledger.llm.mixing import mix_sources, take_copies
from arledger.llm.near_copies import near_copy_groups
from arledger.llm.personal_data import mask_personal_data, seed_examples, train_field
from arledger.llm.scratch import BATCH_BYTES, BATCH_LIMIT, join_side, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with rows handed to Python in small batches, so that long texts take little of an executor's memory.

    The session keeps this setting, as a stage's result is computed only when it is written.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop text without letters, and text unlike any language of the labelled documents, if there are any."""
    judged = identify(docs, learn_languages(docs), keep=F.struct(*docs.columns))
    return judged.filter("accepted").select("row.*")


@in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-copies: five-word shingles, Jaccard 0.8 or more.

    Rows are told apart by a hash of their id and text, and the lowest of a group stays, so missing and
    repeated ids don't matter. Documents without words are in no group. Of rows that repeat an id and text one stays.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key"))
    groups = stored(near_copy_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), size=5, percent=80), "groups")
    later = join_side(stored(groups.filter("component_id != doc_id").select(F.col("doc_id").alias("key")).distinct(), "near-copies"))
    repeated = groups.groupBy(F.col("doc_id").alias("key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    repeated = join_side(stored(repeated, "repeated-rows"))
    kept = keyed.join(later, "key", "left_anti")
    once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return kept.join(repeated, "key", "left_anti").unionByName(once).select("row.*")


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, each judged by its own text, whether its id is missing or repeated."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_key"))
    leaks = find_leaks(keyed.select(F.col("text_key").alias("doc_id"), "row.text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    held = stored(leaks.select(F.col("doc_id").alias("text_key")).distinct(), "leaks")
    return keyed.join(join_side(held), "text_key", "left_anti").select("row.*")


@in_small_batches
def masked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the text by its kind, and count the characters anew."""
    out = mask_personal_data(docs, train_field(seed_examples(spark)))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks; ``copy`` numbers the copies."""
    return take_copies(docs, mix_sources(docs))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal data", masked),
    ("mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
