"""Streaming reads of ledger tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from arledger.sources import schemas as S
from arledger.sources.ledger import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream with its declared schema.

    A table stored as one file is read through its folder with a file-name filter, since the
    file source watches folders; a table stored as a folder of parts is read directly.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(S.schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
