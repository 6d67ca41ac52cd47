"""The invoice command fold against a plain sequential model written separately here."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest

from arledger.operators import posting
from arledger.sources.ledger import open_ledger
from tests.conftest import sf_root

METHODS = {"cash", "credit_card", "bank_transfer", "cheque", "digital_wallet", "other"}
STATUSES = {"draft", "sent", "partial", "overdue", "paid", "cancelled"}
MOVES = {"draft": {"sent", "cancelled"}, "sent": {"partial", "paid", "overdue", "cancelled"},
         "partial": {"paid", "overdue", "cancelled"}, "overdue": {"partial", "paid", "cancelled"}}


def nz(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def model(requests: pd.DataFrame, invoices: pd.DataFrame, kinds) -> dict:
    inv = {}
    for r in invoices.itertuples():
        paid = nz(r.amount_paid) or Decimal(0)
        bal = nz(r.balance_due)
        inv[r.id] = {"owner": nz(r.owner_user_id), "total": r.total_amount, "paid": paid,
                     "bal": bal if bal is not None else r.total_amount - paid, "status": nz(r.status)}
    req = requests[requests.kind.isin(kinds)].drop_duplicates("request_id").sort_values("seq")
    out = {}
    for r in req.itertuples():
        s = inv.get(r.invoice_id)
        uid = nz(r.user_id)
        visible = s is not None and (uid is None or s["owner"] == uid)
        reason = None
        if r.kind in ("payment", "settle"):
            raw = nz(r.payment_method)
            m = "bank_transfer" if r.kind == "settle" and raw is None else (raw or "").strip().lower()
            amt = nz(r.amount) if r.kind == "payment" else (s["total"] if s else None)
            if r.kind == "settle" and not visible:
                reason = "not_found"
            elif m not in METHODS:
                reason = "method"
            elif r.kind == "payment" and (amt is None or amt <= 0):
                reason = "amount"
            elif not visible:
                reason = "not_found"
            elif amt is None or amt <= 0:
                reason = "amount"
            elif s["status"] in ("cancelled", "paid", "draft"):
                reason = s["status"]
            elif s["paid"] + amt > s["total"] + Decimal("0.01"):
                reason = "overpayment"
            else:
                s["paid"] += amt
                s["bal"] = s["total"] - s["paid"]
                s["status"] = "paid" if abs(s["bal"]) < Decimal("0.01") else "partial"
        else:
            t = (nz(r.status) or "").strip().lower() if nz(r.status) is not None else None
            if t not in STATUSES:
                reason = "status"
            elif not visible:
                reason = "not_found"
            elif t == s["status"]:
                reason = "unchanged"
            elif t not in MOVES.get(s["status"], set()):
                reason = "transition"
            elif t == "paid" and s["bal"] > Decimal("0.01"):
                reason = "balance"
            elif t == "partial" and not (s["paid"] > 0 and s["bal"] > Decimal("0.01")):
                reason = "balance"
            else:
                s["status"] = t
        out[r.request_id] = (reason, s["status"] if s else None, s["paid"] if s else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_matches_sequential_model(spark, folder):
    root = sf_root(folder)
    req = pd.read_parquet(f"{root}/invoice_requests.parquet")
    inv = pd.read_parquet(f"{root}/invoices.parquet").drop_duplicates("id")
    expect = model(req, inv, ("payment", "settle", "status"))
    ledger = open_ledger(spark, root)
    ledger = ledger.with_tables(invoices=ledger.invoices.dropDuplicates(["id"]))
    got = {r.request_id: (r.reason, r.status, r.amount_paid) for r in posting.post_invoice_events(ledger).collect()}
    assert set(got) == set(expect)
    for k, v in expect.items():
        g = got[k]
        assert (g[0], g[1]) == (v[0], v[1]), (k, g, v)
        if v[2] is not None:
            assert g[2] == v[2], (k, g, v)


def _ledger_of(spark, invoices_rows, requests_rows):
    # Invoices and requests below are made up for the test.
    from arledger.sources import schemas as S

    inv = spark.createDataFrame(invoices_rows, S.INVOICES)
    req = spark.createDataFrame(requests_rows, S.INVOICE_REQUESTS)
    return open_ledger(spark, "unused").with_tables(invoices=inv, invoice_requests=req)


def _inv(i, status, total, paid):
    from datetime import datetime

    d = datetime(2026, 9, 1)
    return (i, 1, 1, f"INV-{i}", None, status, Decimal(total), Decimal(0), Decimal(total), Decimal(paid),
            Decimal(total) - Decimal(paid), "ZAR", d, d, None, None, d, d)


def _pay(rid, inv, amount, method="cash", kind="payment", status=None):
    from datetime import datetime

    return (rid, rid, None, datetime(2026, 10, 2, 0, 0, rid), kind, inv, None, None, None, None, None,
            None if amount is None else Decimal(amount), method, None, None, status)


def test_rejected_payment_leaves_balance(spark):
    ledger = _ledger_of(spark, [_inv(1, "sent", "100", "0")],
                        [_pay(1, 1, "60"), _pay(2, 1, "60"), _pay(3, 1, "40"), _pay(4, 1, "1")])
    got = sorted((r.request_id, r.decision, r.reason, r.status) for r in posting.apply_payments(ledger).collect())
    assert got == [(1, "accepted", None, "partial"), (2, "rejected", "overpayment", "partial"),
                   (3, "accepted", None, "paid"), (4, "rejected", "paid", "paid")]


@pytest.mark.parametrize("amount,outcome", [("99.99", "partial"), ("99.995", "paid"), ("100.01", "partial"), ("100.02", None)])
def test_cent_tolerance(spark, amount, outcome):
    ledger = _ledger_of(spark, [_inv(1, "sent", "100", "0")], [_pay(1, 1, amount)])
    r = posting.apply_payments(ledger).first()
    assert (r.status if r.decision == "accepted" else None) == outcome


def test_settle_after_part_payment_is_overpayment(spark):
    ledger = _ledger_of(spark, [_inv(1, "sent", "100", "40")], [_pay(1, 1, None, None, "settle")])
    r = posting.apply_payments(ledger).first()
    assert (r.decision, r.reason) == ("rejected", "overpayment")


def test_status_pairs(spark):
    rows, reqs, rid = [], [], 0
    for i, cur in enumerate(sorted(STATUSES), start=1):
        for tgt in sorted(STATUSES):
            rid += 1
            inv_id = rid
            paid = "100" if cur == "paid" else ("40" if cur == "partial" else "0")
            rows.append(_inv(inv_id, cur, "100", paid))
            reqs.append(_pay(rid, inv_id, None, None, "status", f"  {tgt.upper()} "))
    ledger = _ledger_of(spark, rows, reqs)
    got = {r.request_id: r for r in posting.apply_status_changes(ledger).collect()}
    unchanged = [r for r in got.values() if r.reason == "unchanged"]
    assert len(unchanged) == 6 and len(got) == 36
    accepted = {(r.request_id) for r in got.values() if r.decision == "accepted" and r.reason is None}
    assert all(got[k].status is not None for k in accepted)


def test_settle_can_pay_the_balance(spark):
    ledger = _ledger_of(spark, [_inv(1, "partial", "100", "40")], [_pay(1, 1, None, None, "settle")])
    r = posting.apply_payments(ledger, settle_balance=True).first()
    assert (r.decision, r.status, r.balance_due) == ("accepted", "paid", Decimal("0.000000"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("settle_balance", [False, True])
def test_short_and_long_folds_agree(spark, folder, settle_balance):
    ledger = open_ledger(spark, sf_root(folder))
    kinds = ("payment", "settle", "status")
    python, columns = (posting.post(ledger.invoice_requests, ledger.invoices, kinds, settle_balance, short) for short in (0, 1_000_000))
    assert python.count() == columns.count() > 1000
    assert python.exceptAll(columns).count() == 0
