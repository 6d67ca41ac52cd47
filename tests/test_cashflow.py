"""Month-end close, forecast, reminder response, erasure and bank lines against SQL and small made-up tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arledger import jobs
from arledger.operators import bank_lines, cashflow, erasure
from arledger.plans.commit import commit, open_version
from arledger.sources import schemas as S
from arledger.sources.ledger import Ledger, open_ledger
from tests.conftest import sf_root
from tests.oracle import assert_same

CASES = [
    (jobs.monthly_close, cashflow.MONTHLY_CLOSE_SQL),
    (jobs.payment_forecast, cashflow.PAYMENT_FORECAST_SQL),
    (jobs.reminder_response, cashflow.REMINDER_RESPONSE_SQL),
    (jobs.erase_customers, erasure.ERASED_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_root(folder)
    assert assert_same(job(spark, root), sql, root) > 0


def test_erased_customers_leave_no_personal_data(spark, scratch_dir):
    root = sf_root("sf0.01")
    before = open_ledger(spark, root)
    erased = [r.erased_id for r in erasure.customers_to_erase(before).collect()]
    commit(before, erasure.erase_customers(before), f"{scratch_dir}/v1")
    after = open_version(spark, root, f"{scratch_dir}/v1")
    for name in ("customers", "reminder_events", "audit_logs", "customer_requests"):
        assert after.table(name).count() == before.table(name).count()
    gone = after.customers.filter(F.col("id").isin(erased)).collect()
    assert len(gone) == len(erased) > 0
    assert all((r.name, r.email, r.phone, r.address, r.company, r.is_active) == ("Erased", None, None, None, None, False) for r in gone)
    assert len({r.id_number for r in gone}) == len(gone)
    assert after.reminder_events.filter(F.col("customer_id").isin(erased) & F.col("recipient_email").isNotNull()).count() == 0
    assert after.customer_requests.filter(F.col("customer_id").isin(erased) & (F.col("surname").isNotNull() | F.col("changes").isNotNull())).count() == 0
    others = lambda ledger: ledger.customers.filter(~F.col("id").isin(erased))
    assert others(before).exceptAll(others(after)).count() == 0


def table(spark, name, *rows):
    schema = S.schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_bank_lines_match_one_invoice_or_none(spark):
    # Customers, invoices and bank lines made up for the test.
    day = lambda n: datetime(2026, 1, n)
    invoice = lambda i, owner, number, total, at, customer=1, status="sent": {
        "id": i, "owner_user_id": owner, "customer_id": customer, "invoice_number": number, "total_amount": Decimal(total), "invoice_date": day(at), "status": status,
    }
    ledger = Ledger(spark, tables={
        "customers": table(spark, "customers", {"id": 1, "surname": " Nkosi "}, {"id": 2, "surname": "  "}, {"id": 3, "surname": "Kos"}),
        "invoices": table(
            spark, "invoices", invoice(1, 7, "INV-20260101-001", 10, 1), invoice(2, 7, "INV-20260101-002", 10, 5), invoice(3, 7, "INV-20260102-001", 20, 1),
            invoice(4, 7, "INV-20260102-001", 30, 1), invoice(5, None, "INV-20260103-001", 40, 1), invoice(6, 7, "INV-20260104-001", 50, 1, status="draft"),
            invoice(7, 7, "INV-20260105-001", 60, 1, customer=2), invoice(8, 7, "INV-20260106-001", 70, 1), invoice(9, 7, "INV-20260107-001", 70, 1, customer=3),
        ),
        "invoice_requests": table(spark, "invoice_requests", {"request_id": 100, "seq": 50}),
    })
    lines = [
        (1, 7, 99, 9, "pmt inv 20260101 001", (1, "number")), (2, 7, 10, 3, "NKOSI", (1, "payer")), (3, 7, 10, 9, "nkosi", (None, None)),
        (4, 7, 20, 9, "INV20260102001 nkosi", (3, "payer")), (5, None, 1, 9, "INV-20260103-001", (5, "number")), (6, 8, 1, 9, "INV-20260103-001", (None, None)),
        (7, 7, 50, 9, "INV-20260104-001 nkosi", (None, None)), (8, 7, 60, 9, "PMT ", (None, None)), (9, 7, 70, 9, "Nkosi", (None, None)), (10, 7, 70, 9, "a kos", (9, "payer")),
        (11, 7, 20, None, "nkosi", (None, None)), (12, 7, 20, 9, None, (None, None)),
    ]
    given = [(i, t, Decimal(a), d and day(d), text) for i, t, a, d, text, _ in lines]
    out = bank_lines.bank_posting(ledger, spark.createDataFrame(given, "line_id long, tenant_id long, amount decimal(20,6), paid_at timestamp_ntz, text string"))
    assert {r.line_id: (r.invoice_id, r.matched_by) for r in out["matches"].collect()} == {line[0]: line[5] for line in lines}
    requests = out["new_invoice_requests"].orderBy("seq").collect()
    assert [(r.request_id, r.seq, r.invoice_id, r.kind) for r in requests] == [(101 + k, 51 + k, i, "payment") for k, i in enumerate((1, 1, 3, 5, 9))]
    assert out["unmatched"].count() == 7
