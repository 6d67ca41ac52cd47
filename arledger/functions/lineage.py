"""Writing an intermediate result once so that several uses read the same rows."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder path, never reused, under the folder that ``spark.checkpoint.dir`` names.

    All executors must share it. Only a session on one machine may do without and gets a temporary folder.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="arledger-"))
        base = context.getCheckpointDir()
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The plan behind it runs once, and a lost executor can't change the rows that later steps see.
    """
    path = fresh_folder(df.sparkSession, "frozen")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
