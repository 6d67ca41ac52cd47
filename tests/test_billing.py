"""Invoice create, edit and delete runs."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from arledger.operators import billing
from arledger.sources.ledger import open_ledger
from tests.conftest import sf_root
from tests.oracle import assert_same
from tests.test_text_jobs import py_item_text


def nz(v):
    return None if v is None or v is pd.NaT or (isinstance(v, float) and v != v) else v


def create_model(root):
    req = pd.read_parquet(f"{root}/invoice_requests.parquet").drop_duplicates("request_id")
    req = req[req.kind == "create"].sort_values("seq")
    cust = pd.read_parquet(f"{root}/customers.parquet").drop_duplicates("id").set_index("id")
    prof = pd.read_parquet(f"{root}/business_profiles.parquet").set_index("user_id")
    inv = pd.read_parquet(f"{root}/invoices.parquet")
    top = {}
    for n in inv.invoice_number.dropna():
        m = re.fullmatch(r"INV-([0-9]{8})-([0-9]+)", n)
        if m:
            top[m.group(1)] = max(top.get(m.group(1), 0), int(m.group(2)))
    out = {}
    for r in req.itertuples():
        text = nz(r.items_text) or ""
        lines = py_item_text(text)
        kept = [ln for ln in text.splitlines() if ln.strip()]
        uid = nz(r.user_id)
        c = cust.loc[r.customer_id] if r.customer_id in cust.index else None
        due_given = nz(r.due_date) is not None and r.due_date.strip() != ""
        reason = None
        if not lines or len(lines) != len(kept):
            reason = "items"
        elif c is None or (uid is not None and nz(c.owner_user_id) != uid):
            reason = "customer"
        elif not nz(c.is_active):
            reason = "inactive"
        else:
            try:
                d = date.fromisoformat(r.due_date.strip()) if due_given and re.fullmatch(r"\d{4}-\d{2}-\d{2}", r.due_date.strip()) else None
            except ValueError:
                d = None
            dd = nz(r.due_days)
            if due_given and d is None:
                reason = "due_days"
            elif not 1 <= (max(1, (d - r.requested_at.date()).days) if due_given else 30 if dd is None else dd) <= 3650:
                reason = "due_days"
            elif any(not text.strip() or q <= 0 or p < 0 for _, text, q, p in lines):
                reason = "line"
        if reason:
            out[r.request_id] = ("rejected", reason, None, None, None)
            continue
        days = max(1, (d - r.requested_at.date()).days) if due_given else int(nz(r.due_days) or 30)
        vat = re.sub(r"[^0-9]", "", str(nz(prof.loc[uid].vat_number) or "")) if uid is not None and uid in prof.index else ""
        rate = Decimal("0.15") if uid is None or len(vat) == 10 else Decimal(0)
        sub = sum(q * p for _, _, q, p in lines)
        day = r.requested_at.strftime("%Y%m%d")
        top[day] = top.get(day, 0) + 1
        due = (r.requested_at + timedelta(days=days)).to_pydatetime()
        out[r.request_id] = ("created", None, f"INV-{day}-{top[day]:03d}", (sub * rate).quantize(Decimal("0.000001")), due)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_create_invoices_matches_model(spark, folder):
    root = sf_root(folder)
    expect = create_model(root)
    got = billing.create_invoices(open_ledger(spark, root))["decisions"].collect()
    assert len(got) == len(expect)
    for r in got:
        e = expect[r.request_id]
        assert (r.decision, r.reason) == e[:2], (r, e)
        if r.decision == "created":
            assert (r.invoice_number, r.tax_amount, r.due_date) == e[2:], (r, e)
    assert any(r.decision == "created" for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delete_drafts_matches_sql(spark, folder):
    root = sf_root(folder)
    assert_same(billing.delete_drafts(open_ledger(spark, root))["decisions"], billing.DELETE_DRAFTS_SQL, root)


def test_draft_lifecycle(spark):
    from arledger.sources import schemas as S

    # Two made-up invoices and edit requests for the test.
    t = datetime(2026, 10, 2, 9, 0, 0)
    inv = spark.createDataFrame(
        [(7, None, 1, "INV-20261002-001", "d", "draft", Decimal("100"), Decimal("15"), Decimal("115"), Decimal(0),
          Decimal("115"), "ZAR", t, t, None, None, t, t),
         (8, None, 1, "INV-20261002-002", "d", "sent", Decimal("100"), Decimal("15"), Decimal("115"), Decimal(0),
          Decimal("115"), "ZAR", t, t, None, None, t, t)],
        S.INVOICES,
    )

    def edit(rid, inv_id, text):
        return (rid, rid, None, t, "edit", inv_id, None, "new", None, None, text, None, None, None, None, None)

    req = spark.createDataFrame([edit(1, 7, "Consulting | 2 | 200"), edit(2, 8, "x | 1 | 1"), edit(3, 7, "bad line")], S.INVOICE_REQUESTS)
    ledger = open_ledger(spark, "unused").with_tables(invoices=inv, invoice_requests=req,
                                                      invoice_items=spark.createDataFrame([], S.INVOICE_ITEMS),
                                                      business_profiles=spark.createDataFrame([], S.BUSINESS_PROFILES))
    out = billing.edit_drafts(ledger)
    got = {r.request_id: r for r in out["decisions"].collect()}
    assert (got[1].decision, got[1].total_amount, got[1].line_count) == ("updated", Decimal("460.000000"), 1)
    assert (got[2].decision, got[2].reason) == ("rejected", "not_draft")
    assert (got[3].reason, got[3].total_amount) == ("items", Decimal("460.000000"))
    assert out["invoices"].filter("id = 7").first().total_amount == Decimal("460.000000")


def edit_model(root):
    req = pd.read_parquet(f"{root}/invoice_requests.parquet").drop_duplicates("request_id")
    req = req[req.kind == "edit"].sort_values("seq")
    inv = pd.read_parquet(f"{root}/invoices.parquet").set_index("id")
    prof = pd.read_parquet(f"{root}/business_profiles.parquet").set_index("user_id")
    lines = pd.read_parquet(f"{root}/invoice_items.parquet").groupby("invoice_id").size()
    state = {}
    out = {}
    for r in req.itertuples():
        text = nz(r.items_text) or ""
        parsed = py_item_text(text)
        kept = [ln for ln in text.splitlines() if ln.strip()]
        i = inv.loc[r.invoice_id] if r.invoice_id in inv.index else None
        uid = nz(r.user_id)
        given = nz(r.due_date) is not None and r.due_date.strip() != ""
        reason = None
        if not parsed or len(parsed) != len(kept) or any(d == "" or q <= 0 or p < 0 for _, d, q, p in parsed):
            reason = "items"
        elif i is None or (uid is not None and nz(i.owner_user_id) != uid):
            reason = "not_found"
        elif i.status != "draft":
            reason = "not_draft"
        elif given:
            try:
                ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}", r.due_date.strip()) and date.fromisoformat(r.due_date.strip())
            except ValueError:
                ok = False
            if not ok:
                reason = "due_date"
        if i is not None and r.invoice_id not in state:
            state[r.invoice_id] = (i.subtotal, i.tax_amount, i.total_amount, nz(i.balance_due), int(lines.get(r.invoice_id, 0)))
        if reason is None:
            owner = nz(i.owner_user_id)
            vat = re.sub(r"[^0-9]", "", str(nz(prof.loc[owner].vat_number) or "")) if owner is not None and owner in prof.index else ""
            rate = Decimal("0.15") if owner is None or len(vat) == 10 else Decimal(0)
            sub = sum(q * p for _, _, q, p in parsed)
            tax = (sub * rate).quantize(Decimal("0.000001"))
            paid = nz(i.amount_paid) or Decimal(0)
            state[r.invoice_id] = (sub, tax, sub + tax, sub + tax - paid, len(parsed))
        out[r.request_id] = ("updated" if reason is None else "rejected", reason, state.get(r.invoice_id))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edit_drafts_matches_model(spark, folder):
    root = sf_root(folder)
    expect = edit_model(root)
    got = billing.edit_drafts(open_ledger(spark, root))["decisions"].collect()
    assert len(got) == len(expect)
    for r in got:
        d, reason, st = expect[r.request_id]
        assert (r.decision, r.reason) == (d, reason), (r, expect[r.request_id])
        if st is None:
            assert r.total_amount is None
        else:
            assert (r.subtotal, r.tax_amount, r.total_amount, r.balance_due, r.line_count) == st, (r, st)
    assert any(r.decision == "updated" for r in got)


def test_numbering_continues_after_day_counter(spark):
    from pyspark.sql import functions as F

    root = sf_root("sf0.01")
    ledger = open_ledger(spark, root)
    plain = billing.create_invoices(ledger)["decisions"].filter("decision = 'created'")
    first = plain.orderBy("invoice_number").first()
    day = first.invoice_number[4:12]
    counters = spark.createDataFrame([(day, 999)], "invoice_day string, last_seq long")
    got = billing.create_invoices(ledger, counters)["decisions"].filter(F.col("invoice_number").startswith(f"INV-{day}-"))
    nums = sorted(int(r.invoice_number.split("-")[2]) for r in got.collect())
    assert nums and nums[0] == 1000 and nums == list(range(1000, 1000 + len(nums)))
