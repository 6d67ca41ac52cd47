"""Tables that a stream keeps in a folder, one micro-batch at a time.

A micro-batch writes its rows into new folders and then one row into ``commits``. Rows without that
row belong to an attempt that failed and are ignored, and a batch that has one is not applied again, so
a restart neither loses nor repeats anything, and nothing is overwritten or deleted.

A log (``decisions``, ``payments``) keeps all rows. A state keeps the latest row of each key: the commit lists
the folders that make it up, and after ``MERGE_AFTER`` batches these are merged into one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_AFTER = 20
COMMIT = "batch bigint, run string, state array<string>, marks map<string, bigint>"


class BatchStore:
    """The tables under ``folder``. ``state`` has the columns of ``schema``, one row for each ``key``.

    ``merging`` may drop rows that are no longer needed whenever the state is merged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | T.StructType, key: str, merging: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ):
        self.spark, self.folder, self.key, self.merging = spark, folder.rstrip("/"), key, merging
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.last = self._last()

    def _last(self) -> Row:
        commits = self.commits()
        found = None if commits is None else commits.agg(F.max_by(F.struct("*"), "batch").alias("c")).first()["c"]
        return found or Row(batch=-1, run=None, state=[], marks={})

    def commits(self) -> DataFrame | None:
        """One row for each finished batch, or None before the first."""
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.folder}/commits/*")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def state(self) -> DataFrame:
        """The latest row of each key after all finished batches."""
        paths = [f"{self.folder}/{path}" for path in self.last["state"]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])).parquet(*paths)
        if len(paths) == 1:
            return rows.drop("batch")
        return rows.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.names), "batch").alias("s")).select("s.*")

    def log(self, name: str, schema: str | T.StructType) -> DataFrame:
        """All rows that finished batches added to a log."""
        commits = self.commits()
        if commits is None:
            return self.spark.createDataFrame([], schema)
        columns = self.spark.createDataFrame([], schema).schema
        rows = self.spark.read.schema(T.StructType([*columns.fields, T.StructField("run", T.StringType())])).parquet(f"{self.folder}/{name}")
        return rows.join(commits.select("run"), "run", "left_semi").drop("run")

    def begin(self) -> str:
        """A name for this attempt at a batch."""
        return uuid.uuid4().hex

    def add(self, run: str, name: str, rows: DataFrame) -> DataFrame:
        """Write rows to a log and return them as written."""
        path = f"{self.folder}/{name}/run={run}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, batch: int, run: str, changes: DataFrame, marks: dict[str, int]) -> None:
        """Write the new rows of changed keys, and end the batch. ``marks`` are numbers that the next batch needs."""
        path = f"state/{run}"
        changes.select(*self.schema.names, F.lit(batch).cast("bigint").alias("batch")).write.parquet(f"{self.folder}/{path}")
        state = [*self.last["state"], path]
        self.last = Row(batch=batch, run=run, state=state, marks=marks)
        if len(state) > MERGE_AFTER:
            merged = f"state/{run}-merged"
            self.merging(self.state()).withColumn("batch", F.lit(batch).cast("bigint")).write.parquet(f"{self.folder}/{merged}")
            self.last = Row(batch=batch, run=run, state=[merged], marks=marks)
        self.spark.createDataFrame([self.last], COMMIT).coalesce(1).write.parquet(f"{self.folder}/commits/batch-{batch}-{run}")
