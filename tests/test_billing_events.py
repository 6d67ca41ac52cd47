"""Provider events: ingestion and the ordered sync against a sequential model."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pandas as pd
import pytest

from arledger.operators import subscriptions as sub
from arledger.sources.billing_events import ingest_billing_events
from arledger.sources.ledger import open_ledger
from tests.conftest import sf_root


def nz(v):
    return None if v is None or v is pd.NaT or (isinstance(v, float) and v != v) else v


def py_status(s):
    v = (s or "").strip().lower()
    if v in ("unpaid", "incomplete", "incomplete_expired", "past_due"):
        return "past_due"
    if v in ("canceled", "cancelled"):
        return "cancelled"
    return v or "trialing"


def py_patch(payload):
    try:
        e = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(e, dict):
        return None
    t = e.get("type")
    o = ((e.get("data") or {}).get("object")) or {}
    def ts(s):
        return datetime(1970, 1, 1) + timedelta(seconds=int(s))

    if t == "checkout.session.completed":
        uid = None
        for v in (o.get("client_reference_id"), (o.get("metadata") or {}).get("user_id")):
            if v not in (None, "", "0", 0) and uid is None:
                try:
                    uid = int(str(v).strip())
                except ValueError:
                    uid = None
        return dict(target=uid, customer=o.get("customer") or None, sub=o.get("subscription") or None, status="active",
                    started=ts(e["created"]) if e.get("created") is not None else None, ends=None)
    if t in ("customer.subscription.created", "customer.subscription.updated", "customer.subscription.deleted"):
        end = o.get("current_period_end")
        return dict(target=None, customer=o.get("customer") or None, sub=o.get("id") or None,
                    status="cancelled" if t.endswith("deleted") else py_status(o.get("status")), started=None,
                    ends=ts(end) if end else None)
    if t in ("invoice.paid", "invoice.payment_failed"):
        return dict(target=None, customer=o.get("customer") or None, sub=o.get("subscription") or None,
                    status="active" if t == "invoice.paid" else "past_due", started=None, ends=None)
    return None


def model(root):
    users = pd.read_parquet(f"{root}/users.parquet")
    state = {r.id: {"billing_provider": nz(r.billing_provider), "billing_customer_id": nz(r.billing_customer_id),
                    "billing_subscription_id": nz(r.billing_subscription_id), "subscription_status": nz(r.subscription_status),
                    "subscription_started_at": nz(r.subscription_started_at), "subscription_ends_at": nz(r.subscription_ends_at)}
             for r in users.itertuples()}
    ev = pd.read_parquet(f"{root}/billing_events.parquet").sort_values("seq").drop_duplicates("event_id")
    for r in ev.itertuples():
        p = py_patch(r.payload)
        if p is None:
            continue
        if p["target"] is not None:
            targets = [p["target"]] if p["target"] in state else []
        elif p["customer"]:
            targets = [u for u, s in state.items() if s["billing_customer_id"] == p["customer"]]
        else:
            targets = []
        for u in targets:
            s = state[u]
            s["billing_provider"] = "stripe"
            for k, v in (("billing_customer_id", p["customer"]), ("billing_subscription_id", p["sub"]),
                         ("subscription_status", p["status"]), ("subscription_started_at", p["started"]),
                         ("subscription_ends_at", p["ends"])):
                if v is not None:
                    s[k] = v
    return {u: tuple(s.values()) for u, s in state.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sync_matches_sequential_model(spark, folder):
    root = sf_root(folder)
    ledger = open_ledger(spark, root)
    got = {r.user_id: tuple(r)[1:] for r in sub.billing_state(sub.billing_state_sync(ledger.users, ledger.billing_events)).collect()}
    expect = model(root)
    assert got.keys() == expect.keys()
    for k in expect:
        assert tuple(pd.Timestamp(x) if isinstance(x, datetime) else x for x in got[k]) == tuple(
            pd.Timestamp(x) if x is not None and not isinstance(x, str) else x for x in expect[k]), k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_model(spark, folder):
    root = sf_root(folder)
    ev = pd.read_parquet(f"{root}/billing_events.parquet")
    expect = {r.seq: py_patch(r.payload) for r in ev.itertuples()}
    expect = {k: v for k, v in expect.items() if v is not None}
    got = {r.seq: r for r in ingest_billing_events(open_ledger(spark, root).billing_events).collect()}
    assert got.keys() == expect.keys()
    for k, v in expect.items():
        g = got[k]
        assert (g.target_user_id, g.billing_customer_id, g.subscription_id, g.status) == (v["target"], v["customer"], v["sub"], v["status"])
        assert g.ends_at == v["ends"] and g.started_at == v["started"]
