from __future__ import annotations

import pytest

from arledger import jobs
from arledger.operators import reports
from tests.conftest import sf_root
from tests.oracle import assert_same

CASES = [
    (jobs.account_balances, reports.ACCOUNT_BALANCES_SQL),
    (jobs.reminder_overview, reports.REMINDER_OVERVIEW_SQL),
    (jobs.invoice_summary, reports.INVOICE_SUMMARY_SQL),
    (jobs.payment_summary, reports.PAYMENT_SUMMARY_SQL),
    (jobs.dashboard_kpis, reports.DASHBOARD_KPIS_SQL),
    (jobs.receivables_by_tenant, reports.RECEIVABLES_BY_TENANT_SQL),
    (jobs.payments_by_method, reports.PAYMENTS_BY_METHOD_SQL),
    (jobs.payments_by_day, reports.PAYMENTS_BY_DAY_SQL),
    (jobs.ledger_status, reports.LEDGER_STATUS_SQL),
    (jobs.payment_progress, reports.PAYMENT_PROGRESS_SQL),
    (jobs.table_census, reports.TABLE_CENSUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    root = sf_root(folder)
    assert_same(job(spark, root), sql, root) >= 0


def test_whole_ledger_summary_adds_up(spark):
    from pyspark.sql import functions as F

    from arledger.sources.ledger import open_ledger

    ledger = open_ledger(spark, sf_root("odd"))
    total = reports.invoice_summary(ledger, by_tenant=False).first()
    per = reports.invoice_summary(ledger).agg(F.sum("invoice_count").alias("n"), F.sum("revenue").alias("r")).first()
    unowned = ledger.invoices.filter("owner_user_id IS NULL").count()
    assert total.user_id is None and total.invoice_count == ledger.invoices.count()
    assert total.invoice_count == per.n + unowned + ledger.invoices.filter(
        "owner_user_id IS NOT NULL").join(ledger.users, ledger.invoices.owner_user_id == ledger.users.id, "left_anti").count()


def test_invoice_details_by_key(spark):
    from arledger.operators.invoices import invoice_details
    from arledger.sources.ledger import open_ledger

    ledger = open_ledger(spark, sf_root("sf0.001"))
    some = ledger.invoices.orderBy("id").select("id", "invoice_number").collect()[:3]
    keys = spark.createDataFrame([(some[0].id, None), (None, some[2].invoice_number)], "id long, invoice_number string")
    got = sorted(r.id for r in invoice_details(ledger, keys=keys).collect())
    assert got == sorted({some[0].id, some[2].id})
