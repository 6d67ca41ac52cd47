"""Subscription state kept current from the provider event stream.

Each micro-batch applies the batch sync on top of what the batches before left, and stores the
accounts that it changed (``streaming.batches``). Ids of events are stored too, so that a redelivery in a
later batch does nothing; those of events received more than ``redelivered_within`` days before the newest
are forgotten when the stored ids are merged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arledger.operators import subscriptions as sub
from arledger.sources import schemas as S
from arledger.streaming.batches import BatchStore


def _accounts(spark: SparkSession, folder: str) -> BatchStore:
    return BatchStore(spark, f"{folder}/accounts", S.USERS, "id")


def _with_changes(users: DataFrame, changed: DataFrame) -> DataFrame:
    return users.join(changed.select("id"), "id", "left_anti").select(*users.columns).unionByName(changed)


def start_billing_state(
    spark: SparkSession, events: DataFrame, users: DataFrame, folder: str, checkpoint_dir: str, redelivered_within: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``events`` is the raw provider event stream in arrival order."""

    def recent(ids: DataFrame) -> DataFrame:
        newest = ids.agg(F.max("received_at").alias("newest"))
        # One row beside every id.
        return ids.crossJoin(newest).filter(F.date_diff("newest", "received_at") <= redelivered_within).drop("newest")

    accounts = _accounts(spark, folder)
    seen = BatchStore(spark, f"{folder}/events", "event_id string, received_at timestamp_ntz", "event_id", recent)

    def on_batch(rows: DataFrame, batch: int) -> None:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        # The ids are stored after the accounts: an attempt that ends in between is completed by the next one.
        if batch > accounts.last["batch"]:
            before = _with_changes(users, accounts.state())
            after = sub.billing_state_sync(before, rows.join(seen.state(), "event_id", "left_anti"))
            accounts.finish(batch, accounts.begin(), after.subtract(before), {})
        if batch > seen.last["batch"]:
            seen.finish(batch, seen.begin(), rows.groupBy("event_id").agg(F.min("received_at").alias("received_at")), {})
        rows.unpersist()

    w = events.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_billing_state(spark: SparkSession, users: DataFrame, folder: str) -> DataFrame:
    """The billing fields of every account after all finished batches."""
    return sub.billing_state(_with_changes(users, _accounts(spark, folder).state()))
