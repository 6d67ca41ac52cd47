"""The whole invoice feed: one made-up invoice history, and the written ledger of real feeds."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arledger.operators import quality
from arledger.plans.commit import commit, open_version
from arledger.plans.invoice_feed_run import invoice_feed_run, plain_rows
from arledger.sources import schemas as S
from arledger.sources.ledger import Ledger, open_ledger
from tests.conftest import sf_root

AT = datetime(2026, 10, 5, 9)
TABLES = ("users", "customers", "invoices", "invoice_items", "payments", "business_profiles", "invoice_requests", "audit_logs")


def made_up_ledger(spark, **tables):
    def rows(name):
        schema = S.TABLES[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, ())], schema)

    return Ledger(spark, tables={n: rows(n) for n in TABLES})


def test_requests_see_what_earlier_ones_did(spark):
    # Tenants, customers and requests are made up for the test.
    big = 2**60 + 1
    users = [
        {"id": big, "email": "a@b.co", "subscription_status": "active"}, {"id": 2, "email": "c@d.co", "subscription_status": "cancelled"},
    ]
    customers = [{"id": 5, "owner_user_id": big, "name": "Ann", "surname": "Lee", "id_number": "1", "is_active": True}]
    profiles = [{"user_id": big, "vat_number": "1234567890"}]
    steps = [
        (1, "create", {"customer_id": 5, "items_text": "pen|2|10"}, None),
        (1, "create", {"customer_id": 5, "items_text": "pen|2|10"}, "exists"),
        (1, "payment", {"amount": Decimal(5), "payment_method": "cash"}, "draft"),
        (1, "edit", {"items_text": "ink|1|100", "description": "Ink"}, None),
        (1, "status", {"status": "sent"}, None),
        (1, "edit", {"items_text": "ink|1|1"}, "not_draft"),
        (1, "delete", {}, "not_draft"),
        (1, "payment", {"amount": Decimal(15), "payment_method": "cash"}, None),
        (1, "payment", {"amount": Decimal(5), "payment_method": "cash", "user_id": 2}, "locked"),
        (1, "payment", {"amount": Decimal(101), "payment_method": "cash"}, "overpayment"),
        (7, "create", {"customer_id": 5, "items_text": "cup|1|1"}, None),
        (7, "delete", {}, None),
        (7, "payment", {"amount": Decimal(1), "payment_method": "cash"}, "not_found"),
        (8, "create", {"customer_id": 5, "items_text": "cup|1|1"}, None),
    ]
    feed = [
        {"request_id": big + n, "seq": n, "invoice_id": i, "kind": k, "user_id": big, "requested_at": AT + timedelta(minutes=n)} | more
        for n, (i, k, more, _) in enumerate(steps)
    ]
    ledger = made_up_ledger(spark, users=users, customers=customers, business_profiles=profiles, invoice_requests=feed + feed[:3])
    run = invoice_feed_run(ledger)
    assert [r.reason for r in run["decisions"].orderBy("seq").collect()] == [s[3] for s in steps]
    one, eight = run["invoices"].orderBy("id").collect()
    assert (one.id, one.owner_user_id, one.description, one.status) == (1, big, "Ink", "partial")
    assert (one.total_amount, one.amount_paid, one.balance_due) == (115, 15, 100)
    # The deleted draft keeps its number.
    assert (one.invoice_number, eight.invoice_number) == ("INV-20261005-001", "INV-20261005-003")
    assert sorted((r.invoice_id, r.item_description, r.line_total) for r in run["invoice_items"].collect()) == [(1, "ink", 115), (8, "cup", Decimal("1.15"))]
    assert [(r.invoice_id, r.amount) for r in run["payments"].collect()] == [(1, 15)]
    assert run["invoice_sequences"].first().last_seq == 3


def test_item_text_is_not_parsed_again_when_lines_are_read(spark):
    lines = invoice_feed_run(open_ledger(spark, sf_root("sf0.001")))["invoice_items"]
    assert "items_text" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_values_of_a_batch_keep_their_types():
    big = 2**60 + 1
    batch = pa.RecordBatch.from_pydict({
        "invoice_id": pa.array([big, None]), "amount": pa.array([None, Decimal("0.5")], pa.decimal128(20, 6)),
        "method": pa.array(["cash", None]), "requested_at": pa.array([None, datetime(1970, 1, 1)], pa.timestamp("us")),
    })
    assert [tuple(row) for row in plain_rows(batch)] == [(big, None, "cash", None), (None, Decimal("0.5"), None, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_ledger_is_consistent(spark, scratch_dir, folder):
    root = sf_root(folder)
    base = open_ledger(spark, root)
    run = invoice_feed_run(base)
    commit(base, run, f"{scratch_dir}/v1")
    new = open_version(spark, root, f"{scratch_dir}/v1")
    decisions = run["decisions"]
    assert decisions.count() == base.invoice_requests.select("request_id").distinct().count()

    def count(kind):
        return decisions.filter((F.col("kind") == kind) & (F.col("decision") == "accepted")).count()

    assert min(count(k) for k in ("create", "edit", "delete", "payment", "settle", "status")) > 0
    assert new.invoices.count() == base.invoices.count() + count("create") - count("delete")
    assert new.payments.count() == base.payments.count() + count("payment") + count("settle")

    def violations(ledger):
        return {tuple(r) for r in quality.check_constraints(ledger).collect()}

    assert not violations(new) - violations(base)
    lines = new.invoice_items.groupBy("invoice_id").agg(F.sum("line_total").alias("lines"))
    touched = decisions.filter("decision = 'accepted' and kind in ('create', 'edit')").select("invoice_id").distinct()
    off = new.invoices.join(touched, F.col("id") == F.col("invoice_id")).drop("invoice_id").join(lines, F.col("id") == F.col("invoice_id"), "left")
    assert off.filter(F.coalesce(F.abs(F.col("lines") - F.col("total_amount")) > F.lit("0.0001").cast("decimal(9,6)"), F.lit(True))).count() == 0
