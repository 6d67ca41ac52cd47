"""Intermediate tables that several steps of one job read, kept in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ITEMS = 4_000_000
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not (context.master or "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="arledger-"))
    return context.getCheckpointDir()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hand rows to Python in batches of about BATCH_BYTES.

    An executor holds several copies of a batch for each running task, and long texts make
    batches of Spark's default size large.
    """
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then read the same rows whatever executors are lost, and never repeat the work.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_side(table: DataFrame, items: str | None = None, limit: int = BROADCAST_ITEMS) -> DataFrame:
    """``table`` marked for broadcast if it is counted to be small, else unmarked for a shuffled join.

    The size is the number of rows, or of array entries when ``items`` names an array column.
    """
    size = F.count(F.lit(1)) if items is None else F.sum(F.size(items) + F.lit(4))
    counted = table.agg(size.alias("n")).first()["n"] or 0
    return F.broadcast(table) if counted <= limit else table
