from __future__ import annotations

import pytest
from arledger.operators import customers
from arledger.sources import items
from tests.conftest import sf_root


def test_literal_search_covers_contact_fields(spark):
    from arledger.operators.customers import search_customers
    from arledger.sources.ledger import open_ledger

    import pandas as pd

    root = sf_root("sf0.001")
    ledger = open_ledger(spark, root)
    cust = pd.read_parquet(f"{root}/customers.parquet")
    cust = cust[cust.is_active.fillna(False).astype(bool)]
    for term in ("EXAMPLE", "%", "27"):
        hit = cust[["name", "surname", "company", "email", "phone"]].apply(
            lambda col: col.fillna("").str.lower().str.contains(term.lower(), regex=False)).any(axis=1)
        rows = search_customers(ledger, term, literal=True).collect()
        assert sorted(r.id for r in rows) == sorted(cust[hit].id)
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_scope_without_tenant_keeps_everything(spark):
    from arledger.operators.invoices import scope_counts, scope_to_tenant
    from arledger.sources.ledger import open_ledger

    ledger = open_ledger(spark, sf_root("odd"))
    counts = {r.table_name: r.row_count for r in scope_counts(scope_to_tenant(ledger, None)).collect()}
    assert counts == {n: ledger.table(n).count() for n in ("customers", "invoices", "invoice_items", "payments")}


def test_gate_requests_splits_the_feed(spark):
    from arledger.operators.tenants import gate_requests, gate_writes
    from arledger.sources.ledger import DEFAULT_AS_OF, open_ledger

    ledger = open_ledger(spark, sf_root("sf0.01"))
    req = ledger.invoice_requests.dropDuplicates(["request_id"])
    allowed, refused = gate_requests(req, ledger.users, DEFAULT_AS_OF)
    flags = {r.request_id: r.allowed for r in gate_writes(ledger, DEFAULT_AS_OF).filter("feed = 'invoice_requests'").collect()}
    assert {r.request_id for r in allowed.collect()} == {k for k, v in flags.items() if v}
    assert {r.request_id for r in refused.collect()} == {k for k, v in flags.items() if not v}
    assert refused.count() > 0
