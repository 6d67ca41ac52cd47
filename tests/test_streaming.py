"""Each stream ends equal to its batch form, over several micro-batches and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arledger.operators import posting
from arledger.operators import subscriptions as sub
from arledger.sources.ledger import open_ledger
from arledger.streaming import batches, billing_state, invoice_ledger, receipts, throttle
from arledger.streaming.sources import stream_table
from tests.conftest import sf_root


def split_table(root, name, key, parts, dest):
    """Write the table as ``parts`` files in ``key`` order (the arrival order of a stream)."""
    os.makedirs(f"{dest}/{name}.parquet", exist_ok=True)
    t = pq.read_table(f"{root}/{name}.parquet").sort_by(key)
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), f"{dest}/{name}.parquet/part-{i:03d}.parquet")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_billing_stream_restart(spark, scratch_dir, folder, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_AFTER", 2)
    root = sf_root(folder)
    ledger = open_ledger(spark, root)
    src = f"{scratch_dir}/src"
    split_table(root, "billing_events", "seq", 4, f"{scratch_dir}/all")
    os.makedirs(f"{src}/billing_events.parquet")
    files = sorted(os.listdir(f"{scratch_dir}/all/billing_events.parquet"))
    state, ck = f"{scratch_dir}/state", f"{scratch_dir}/ck"
    for upto in (2, 4):
        for f in files[:upto]:
            dst = f"{src}/billing_events.parquet/{f}"
            if not os.path.exists(dst):
                os.link(f"{scratch_dir}/all/billing_events.parquet/{f}", dst)
        q = billing_state.start_billing_state(spark, stream_table(spark, src, "billing_events", 1), ledger.users, state, ck)
        q.awaitTermination()
    changed = billing_state._accounts(spark, state).state().count()
    assert 0 < changed < ledger.users.count()
    got = billing_state.current_billing_state(spark, ledger.users, state)
    assert same(got, sub.billing_state(sub.billing_state_sync(ledger.users, ledger.billing_events)))


def test_receipts_stream_restart(spark, scratch_dir):
    root = sf_root("sf0.01")
    ledger = open_ledger(spark, root)
    split_table(root, "payments", "id", 3, f"{scratch_dir}/src")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for _ in range(2):
        q = receipts.start_daily_receipts(stream_table(spark, f"{scratch_dir}/src", "payments", 1), ledger.invoices, out, ck)
        q.awaitTermination()
    assert same(receipts.current_receipts(spark, out), receipts.daily_receipts_batch(ledger.payments, ledger.invoices))


def test_throttle_stream(spark, scratch_dir):
    root = sf_root("sf0.01")
    ledger = open_ledger(spark, root)
    src = f"{scratch_dir}/src"
    split_table(root, "events", "ts", 3, src)
    q = throttle.throttle_stream(stream_table(spark, src, "events", 1)).writeStream.format("parquet").option(
        "checkpointLocation", f"{scratch_dir}/tck").option("path", f"{scratch_dir}/tout").trigger(availableNow=True).start()
    q.awaitTermination()
    assert same(spark.read.parquet(f"{scratch_dir}/tout"), throttle.throttle_attempts(ledger.table("events")))


def test_throttle_example(spark):
    from datetime import datetime, timedelta

    # Made-up login attempts for the test.
    t0 = datetime(2026, 1, 1)
    rows = [(i, t0 + timedelta(seconds=s), 7, "login", 0.0, None) for i, s in enumerate([0, 1, 60, 61])]
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    got = sorted((r.event_id, r.blocked) for r in throttle.throttle_attempts(ev, 2, 60).collect())
    assert got == [(0, False), (1, False), (2, True), (3, False)]


@pytest.mark.parametrize("folder,limit,window", [("sf0.01", 3, 86400), ("odd", 2, 3600), ("sf0.001", 1, 600)])
def test_throttle_matches_plain_model(spark, folder, limit, window):
    import pandas as pd

    root = sf_root(folder)
    ev = pd.read_parquet(f"{root}/events.parquet")[["event_id", "ts", "user_id", "event_type"]].drop_duplicates()
    ev["client"] = ev.user_id.map(lambda u: "unknown" if pd.isna(u) else str(int(u)))
    expect = {}
    for _, g in ev.sort_values(["ts", "event_id"], na_position="first").groupby(["event_type", "client"], sort=False, dropna=False):
        accepted = []
        for r in g.itertuples():
            if pd.isna(r.ts):
                # No time, no window: accepted and not counted.
                expect[(r.event_id, r.ts, r.event_type, r.client)] = False
                continue
            recent = [t for t in accepted if (r.ts - t).total_seconds() <= window]
            blocked = len(recent) >= limit
            if not blocked:
                accepted.append(r.ts)
            expect[(r.event_id, r.ts, r.event_type, r.client)] = blocked
    got = {}
    for r in throttle.throttle_attempts(open_ledger(spark, root).table("events"), limit, window).collect():
        client = "unknown" if r.user_id is None else str(r.user_id)
        got[(r.event_id, pd.Timestamp(r.ts), r.event_type, client)] = r.blocked
    norm = {(k[0], None if pd.isna(k[1]) else k[1], None if pd.isna(k[2]) else k[2], k[3]): v for k, v in expect.items()}
    got = {(k[0], None if pd.isna(k[1]) else k[1], k[2], k[3]): v for k, v in got.items()}
    assert got == norm
    assert any(expect.values())


def test_invoice_ledger_stream_restart(spark, scratch_dir, monkeypatch):
    """Over several batches, redeliveries, a failed attempt and restarts, the stream ends like the batch posting."""
    monkeypatch.setattr(batches, "MERGE_AFTER", 2)
    ledger = open_ledger(spark, sf_root("sf0.01"))
    split_table(sf_root("sf0.01"), "invoice_requests", "seq", 5, f"{scratch_dir}/all")
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    os.makedirs(f"{src}/invoice_requests.parquet")
    run = lambda: invoice_ledger.start_invoice_ledger(
        stream_table(spark, src, "invoice_requests", 1), ledger.invoices, ledger.payments, out, ck
    ).awaitTermination()
    deliver = lambda i, copy="": os.link(
        f"{scratch_dir}/all/invoice_requests.parquet/part-{i:03d}.parquet", f"{src}/invoice_requests.parquet/part-{i:03d}{copy}.parquet"
    )
    deliver(0)
    deliver(1)
    run()
    deliver(2)
    deliver(0, "-again")
    finish = batches.BatchStore.finish
    monkeypatch.setattr(batches.BatchStore, "finish", lambda *a: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(batches.BatchStore, "finish", finish)
    run()
    deliver(3)
    deliver(4)
    run()
    want = posting.posting_run(ledger)
    decided = invoice_ledger.read_decisions(spark, out)
    assert same(decided, want["decisions"]) and decided.count() == want["decisions"].count()
    assert same(invoice_ledger.current_invoices(ledger.invoices, out), want["invoices"])
    payments = invoice_ledger.current_payments(ledger.payments, out)
    assert same(payments, want["payments"]) and payments.count() == want["payments"].count()
    assert same(invoice_ledger.new_audit_rows(spark, out), want["audit"])
    assert len(invoice_ledger.invoice_store(spark, out).last["state"]) <= 2


def test_receipts_late_rows_are_repaired_by_the_batch_form(spark, scratch_dir):
    import pyarrow.compute as pc

    root = sf_root("sf0.01")
    ledger = open_ledger(spark, root)
    t = pq.read_table(f"{root}/payments.parquet")
    import pyarrow as pa
    from datetime import datetime

    cut = pc.greater_equal(t["payment_date"], pa.scalar(datetime(2026, 6, 1), type=t["payment_date"].type))
    src = f"{scratch_dir}/src/payments.parquet"
    os.makedirs(src)
    # The newer rows arrive first (two micro-batches, so the watermark is in force), the older
    # ones afterwards: behind a one-day watermark.
    new = t.filter(pc.fill_null(cut, False))
    half = new.num_rows // 2
    pq.write_table(new.slice(0, half), f"{src}/part-000.parquet")
    pq.write_table(new.slice(half), f"{src}/part-001.parquet")
    pq.write_table(t.filter(pc.invert(pc.fill_null(cut, False))), f"{src}/part-002.parquet")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    q = receipts.start_daily_receipts(stream_table(spark, f"{scratch_dir}/src", "payments", 1), ledger.invoices, out, ck, "1 day")
    q.awaitTermination()
    current = receipts.current_receipts(spark, out)
    batch = receipts.daily_receipts_batch(ledger.payments, ledger.invoices)
    assert not same(current, batch)
    late = spark.read.parquet(f"{src}/part-002.parquet").selectExpr("to_date(payment_date) AS day").distinct()
    assert same(receipts.repair(current, batch, late), batch)
    found = receipts.late_days(current, ledger.payments)
    assert 0 < found.count() <= late.count() and same(receipts.repair(current, batch, found), batch)


def test_busy_client_spreads_over_runs(spark):
    """One made-up client has all attempts, in bursts with long pauses."""
    from datetime import datetime, timedelta

    at = lambda burst, i: datetime(2026, 1, 1) + timedelta(hours=3 * burst, seconds=30 * i)
    rows = [(100 * b + i, at(b, i), None, "login", 0.0, None) for b in range(50) for i in range(20)]
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    runs = throttle.attempt_runs(ev.selectExpr("*", "'unknown' as client"), 600).groupBy("run").count().collect()
    assert len(runs) == 50 and {r["count"] for r in runs} == {20}
    blocked = {r.event_id for r in throttle.throttle_attempts(ev, 2, 600).collect() if r.blocked}
    assert blocked == {100 * b + i for b in range(50) for i in range(2, 20)}
