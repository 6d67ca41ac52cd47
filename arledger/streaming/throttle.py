"""Sliding-window attempt limits per (action, client).

An attempt is blocked when ``max_attempts`` earlier *accepted* attempts of the same pair are at
most ``window_seconds`` older; blocked attempts never count. Acceptance depends on earlier
acceptances, so each pair is folded in (ts, event_id) order, keeping at most ``max_attempts``
timestamps. The batch form cuts a pair's log at pauses longer than the window, sorts each run inside
its partition and streams through it with ``mapInPandas``; the streaming form keeps the same timestamps in per-pair state.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from arledger.streaming.receipts import utc_instant

ATTEMPT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, blocked boolean"
STATE_SCHEMA = "accepted array<long>, last_ts long, last_id long"


def _micros(ts: pd.Series) -> list:
    """Microseconds since the epoch; a missing time is None."""
    us = ts.astype("datetime64[us]").astype("int64").tolist()
    return [None if missing else t for t, missing in zip(us, ts.isna().tolist())]


def _label(accepted: deque, t: int | None, limit: int, window_us: int) -> bool:
    """Blocked or not at time ``t``; updates the accepted timestamps in place.

    An attempt without a time cannot be placed in any window: it is accepted and not counted.
    """
    if t is None:
        return False
    while accepted and t - accepted[0] > window_us:
        accepted.popleft()
    if len(accepted) >= limit:
        return True
    accepted.append(t)
    if len(accepted) > limit:
        accepted.popleft()
    return False


def _fold_sorted(limit: int, window_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, accepted, last = None, deque(), None
        for pdf in batches:
            ts = _micros(pdf["ts"])
            blocked, keep = [], []
            keys = zip(pdf["event_type"].tolist(), pdf["client"].tolist(), pdf["run"].tolist(), strict=True)
            for pair, t, i in zip(keys, ts, pdf["event_id"].tolist(), strict=True):
                if pair != key:
                    key, accepted, last = pair, deque(), None
                # Within a run, the same (ts, event_id) is the same attempt repeated: label it once.
                if (t, i) == last:
                    keep.append(False)
                    continue
                last = (t, i)
                keep.append(True)
                blocked.append(_label(accepted, t, limit, window_us))
            kept = pdf[keep]
            yield kept.assign(blocked=blocked)[["event_id", "ts", "user_id", "event_type", "blocked"]]

    return run


def attempt_runs(attempts: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``run``: attempts of one pair in different runs can't block each other.

    Time is cut into slots as long as the window. Where a pair has an empty slot, the attempts around it are
    more than a window apart and a new run begins. Only the distinct slots are grouped by pair.
    Attempts without a time don't count at all, so they are spread by their id.
    """
    slot = F.floor(F.unix_micros(utc_instant(F.col("ts"))) / F.lit(window_seconds * 1_000_000))
    placed = attempts.withColumn("slot", slot)
    slots = placed.filter(F.col("slot").isNotNull()).select("event_type", "client", "slot").distinct()
    pair = Window.partitionBy("event_type", "client").orderBy("slot")
    opens = F.coalesce(F.col("slot") - F.lag("slot").over(pair) > 1, F.lit(True))
    runs = slots.withColumn("opens", F.when(opens, F.col("slot"))).select(
        F.col("event_type").alias("__type"), F.col("client").alias("__client"), F.col("slot").alias("__slot"), F.last("opens", True).over(pair).alias("run")
    )
    same = F.col("event_type").eqNullSafe(F.col("__type")) & (F.col("client") == F.col("__client")) & (F.col("slot") == F.col("__slot"))
    joined = placed.join(runs, same, "left").drop("__type", "__client", "__slot", "slot")
    return joined.withColumn("run", F.coalesce("run", F.xxhash64("event_id")))


def throttle_attempts(events: DataFrame, max_attempts: int = 3, window_seconds: int = 86400) -> DataFrame:
    """Label every distinct attempt accepted or blocked by the sliding-window limit.

    The log is shuffled by (action, client) and runs of attempts with long pauses between them, so a busy
    client spreads over many tasks. Repeated rows are dropped inside the fold.
    """
    a = events.select("event_id", "ts", "user_id", "event_type").withColumn(
        "client", F.coalesce(F.col("user_id").cast("string"), F.lit("unknown"))
    )
    keys = ["event_type", "client", "run"]
    ordered = attempt_runs(a, window_seconds).repartition(*keys).sortWithinPartitions(*keys, "ts", "event_id")
    return ordered.mapInPandas(_fold_sorted(max_attempts, window_seconds * 1_000_000), ATTEMPT_SCHEMA)


def throttle_stream(
    events: DataFrame, max_attempts: int = 3, window_seconds: int = 86400, watermark: str = "1 day"
) -> DataFrame:
    """The streaming form: per-pair state of at most ``max_attempts`` accepted timestamps.

    Within a micro-batch attempts are taken in (ts, event_id) order; between micro-batches in
    arrival order. A pair's state expires once the event-time watermark passes its last
    accepted attempt plus the window, since no later attempt can be blocked by it then.
    Attempts behind the watermark are dropped by the stream; the batch form labels them.
    """
    window_us = window_seconds * 1_000_000

    def on_group(key, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(pdfs)).drop_duplicates(["event_id", "ts", "user_id", "event_type"])
        # Missing times sort first, as in the batch form.
        floor = -(2**63)
        pdf = pdf.assign(__us=[floor if t is None else t for t in _micros(pdf["ts"])]).sort_values(["__us", "event_id"])
        accepted, last = deque(), (floor - 1, floor)
        if state.exists:
            acc, last_ts, last_id = state.get
            accepted, last = deque(acc or []), (last_ts, last_id)
        # Attempts at or before the last one applied are redeliveries of rows already labelled.
        pdf = pdf[[(t, i) > last for t, i in zip(pdf["__us"].tolist(), pdf["event_id"].tolist())]]
        blocked = [_label(accepted, None if t == floor else t, max_attempts, window_us) for t in pdf["__us"].tolist()]
        if len(pdf):
            last = (int(pdf["__us"].iloc[-1]), int(pdf["event_id"].iloc[-1]))
        state.update((list(accepted), last[0], last[1]))
        newest = max([last[0]] + list(accepted))
        if newest > floor:
            state.setTimeoutTimestamp((newest + window_us) // 1000 + 1)
        yield pdf.assign(blocked=blocked)[["event_id", "ts", "user_id", "event_type", "blocked"]]

    a = (
        events.select("event_id", "ts", "user_id", "event_type")
        .withColumn("client", F.coalesce(F.col("user_id").cast("string"), F.lit("unknown")))
        # Watermarks need instants; the activity log holds UTC wall time.
        .withColumn("__ets", utc_instant(F.col("ts")))
        .withWatermark("__ets", watermark)
    )
    return a.groupBy("event_type", "client").applyInPandasWithState(
        on_group, ATTEMPT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
