from __future__ import annotations

import pytest

from arledger import jobs
from arledger.operators import invoices, payments
from tests.conftest import sf_root
from tests.oracle import assert_same

CASES = [
    (jobs.overdue_sweep, invoices.OVERDUE_SWEEP_SQL),
    (jobs.recompute_balances, invoices.RECOMPUTE_BALANCES_SQL),
    (jobs.invoice_totals, invoices.INVOICE_TOTALS_SQL),
    (jobs.discounted_totals, invoices.DISCOUNTED_TOTALS_SQL),
    (jobs.invoice_details, invoices.INVOICE_DETAILS_SQL),
    (jobs.customer_invoices, invoices.CUSTOMER_INVOICES_SQL),
    (jobs.list_invoices, invoices.LIST_INVOICES_SQL),
    (jobs.outstanding_invoices, invoices.OUTSTANDING_INVOICES_SQL),
    (jobs.dashboard_lists, invoices.DASHBOARD_LISTS_SQL),
    (jobs.backfill_owners, invoices.BACKFILL_OWNERS_SQL),
    (jobs.scope_to_tenant, invoices.SCOPE_TO_TENANT_SQL),
    (jobs.invoice_payments, payments.INVOICE_PAYMENTS_SQL),
    (jobs.payment_details, payments.PAYMENT_DETAILS_SQL),
    (jobs.payment_history, payments.PAYMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_sql(spark, folder, job, sql):
    root = sf_root(folder)
    assert_same(job(spark, root), sql, root) >= 0


def test_sweep_is_idempotent(spark):
    from arledger.sources.ledger import DEFAULT_AS_OF, open_ledger

    ledger = open_ledger(spark, sf_root("sf0.001"))
    swept = invoices.sweep_invoices(ledger.invoices, DEFAULT_AS_OF)
    again = invoices.overdue_sweep(ledger.with_tables(invoices=swept), DEFAULT_AS_OF)
    assert invoices.overdue_sweep(ledger, DEFAULT_AS_OF).count() > 0
    assert again.count() == 0
