from __future__ import annotations

from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger import jobs
from arledger.sources.ledger import Ledger, open_ledger
from tests.conftest import sf_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_counts_add_up(spark, folder):
    root = sf_root(folder)
    s = jobs.reminder_run_stats(spark, root).first()
    assert s.sent + s.failed + s.skipped == s.scanned and s.scanned > 0
    ev = jobs.record_reminder_results(spark, root).collect()
    assert len({e.id for e in ev}) == len(ev) == s.scanned
    for e in ev:
        if e.status == "skipped":
            assert e.days_overdue == 0 and e.next_due_at is None and e.error_message == "no delivery channel"
        elif e.status == "failed":
            assert e.next_due_at is None
        else:
            assert e.next_due_at is not None


def test_payment_instructions(spark):
    """Bank details made up for the test, with the lines to print written out by hand."""
    from arledger.operators.documents import payment_instructions

    ledger = open_ledger(spark, sf_root("sf0.001"))
    invoice = ledger.invoices.limit(1).withColumns({"id": F.lit(5).cast("bigint"), "invoice_number": F.lit("INV-7")})
    profile = ledger.business_profiles.limit(1)
    cases = {
        1: "Bank Name: First Bank\n account number : 123 \nPay within a week\nreference: {invoice_number}",
        2: "Acc number: 9\n\nunknown label: dropped\nbranch code: 250",
        3: "  ",
    }
    expect = [
        (1, 1, "Bank", "First Bank"), (1, 2, "Account Number", "123"), (1, 3, "Reference", "INV-7"), (1, 4, "Details 1", "Pay within a week"),
        (2, 1, "Account Number", "9"), (2, 2, "Branch Code", "250"), (2, 3, "Reference", "INV-7"),
    ]
    invoices = [invoice.withColumns({"id": F.lit(i).cast("bigint"), "owner_user_id": F.lit(i).cast("bigint")}) for i in cases]
    profiles = [profile.withColumns({"user_id": F.lit(i).cast("bigint"), "banking_details": F.lit(t)}) for i, t in cases.items()]
    made = Ledger(spark, ledger.root, "parquet", {"invoices": reduce(DataFrame.unionByName, invoices), "business_profiles": reduce(DataFrame.unionByName, profiles)})
    assert sorted(tuple(r) for r in payment_instructions(made).collect()) == expect


def test_messages_escape_html(spark):
    root = sf_root("sf0.01")
    rows = jobs.invoice_messages(spark, root).collect()
    assert rows and all(r.invoice_number if hasattr(r, "invoice_number") else True for r in rows)
    for r in rows:
        assert "<script" not in r.body_html.lower()
        assert r.total_text.startswith("R ") and r.invoice_id is not None


def test_invoice_documents_are_whole(spark):
    from decimal import Decimal

    root = sf_root("sf0.01")
    docs = jobs.invoice_documents(spark, root).collect()
    inv = pd.read_parquet(f"{root}/invoices.parquet").set_index("id")
    lines = pd.read_parquet(f"{root}/invoice_items.parquet").groupby("invoice_id").size()
    assert len(docs) == len(inv)
    for d in docs:
        i = inv.loc[d.invoice_id]
        assert len(d.lines) == int(lines.get(d.invoice_id, 0))
        assert [x.line_no for x in d.lines] == sorted(x.line_no for x in d.lines)
        assert d.totals.amount_due == i.total_amount and " " not in d.invoice_number
        assert (d.vat_label is not None) == (abs(i.tax_amount) > Decimal("0.0001") and i.subtotal != 0)
        assert d.payment_instructions
        assert d.terms.startswith("Payment due within") if pd.notna(i.due_date) else d.terms == "Payment due on receipt."
