"""Ranks over a total order without funnelling rows through one task.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into a single partition, and a
per-group window puts a hot group (one tenant or customer can hold a large share of the rows)
into a single task. These helpers instead sort with range partitioning, which splits even a
single hot key across tasks, and derive each row's position from its partition's offset.

Only a table with one row per output partition is broadcast; its size is bounded by
``spark.sql.shuffle.partitions``, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions.lineage import freeze

# More rows than this are not sorted by one task.
LARGE_GROUP = 1_000_000
_PID = "__pid"
_MONO = "__mono"


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    The sorted, tagged rows are frozen before their two uses (per-partition counts and the
    rows themselves), since two separate range shuffles may sample different bounds.
    """
    tagged = freeze(
        df.orderBy(*order).withColumns({_PID: F.spark_partition_id(), _MONO: F.monotonically_increasing_id()})
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the
    # position inside the partition in the lower 33 bits.
    local = F.col(_MONO) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so the unpartitioned window and broadcast are cheap.
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__start") + local + F.lit(1))
        .drop(_PID, _MONO, "__start")
    )


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank", large: int = LARGE_GROUP) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group following ``order`` (a total order).

    Groups of up to ``large`` rows are numbered by a plain window: one shuffle on the keys. Only larger ones,
    if a count of rows per group finds any, are range-sorted over many tasks.
    """
    renamed = [F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    crowded = df.groupBy(*renamed).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > large).drop("__rows")
    numbered = lambda rows: rows.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if crowded.isEmpty():
        return numbered(df)
    crowded = freeze(crowded)
    return numbered(df.join(crowded, cond, "left_anti")).unionByName(_rank_across_tasks(df.join(crowded, cond, "left_semi"), keys, order, name))


def _rank_across_tasks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Rank rows globally by (keys, order), then subtract each group's first global rank.

    The group starts are a per-group aggregate joined back on the key; a hot group is one row on
    that side, which adaptive skew handling splits cleanly.
    """
    ranked = global_rank(df, [F.col(k).asc_nulls_first() for k in keys] + list(order), "__g")
    renamed = [F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    starts = ranked.groupBy(*renamed).agg(F.min("__g").alias("__first"))
    cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    return (
        ranked.join(starts, cond)
        .withColumn(name, (F.col("__g") - F.col("__first") + F.lit(1)).cast("int"))
        .drop("__g", "__first", *[f"__k{i}" for i in range(len(keys))])
    )


def running_within(df: DataFrame, key: str, order: Sequence[Column], amount: str, number: str, total: str) -> DataFrame:
    """Number each ``key``'s rows along ``order`` and add the running sum of ``amount``.

    Rows are range-sorted, so a hot key spreads over several partitions; each piece is summed on
    its own and starts from the pieces before it. Only a partition's first key can have begun in
    an earlier partition, so the table of starts has at most one row per partition.
    """
    tagged = freeze(
        df.orderBy(F.col(key).asc_nulls_first(), *order).withColumns(
            {_PID: F.spark_partition_id(), _MONO: F.monotonically_increasing_id()}
        )
    )
    pieces = tagged.groupBy(F.col(key).alias("__key"), F.col(_PID).alias("__piece")).agg(
        F.count(F.lit(1)).alias("__rows"), F.sum(amount).alias("__sum")
    )
    before = Window.partitionBy("__key").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "__key", "__piece", F.sum("__rows").over(before).alias("__rows"), F.sum("__sum").over(before).alias("__sum")
    ).filter(F.col("__rows").isNotNull())
    so_far = Window.partitionBy(_PID, key).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({"__n": F.row_number().over(so_far), "__t": F.sum(amount).over(so_far)})
    return (
        local.join(F.broadcast(starts), (F.col(_PID) == F.col("__piece")) & F.col(key).eqNullSafe(F.col("__key")), "left")
        .withColumns(
            {
                number: F.coalesce("__rows", F.lit(0)) + F.col("__n"),
                total: F.coalesce(F.col("__sum"), F.lit(0)) + F.coalesce(F.col("__t"), F.lit(0)),
            }
        )
        .drop(_PID, _MONO, "__key", "__piece", "__rows", "__sum", "__n", "__t")
    )
