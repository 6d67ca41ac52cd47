"""Small feeds, made up for the tests, that pin down single rules of the feed jobs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from arledger.operators import billing, customer_feed, posting, reports, tenant_feeds
from arledger.sources import schemas as S
from arledger.sources.ledger import Ledger
from tests.conftest import sf_root
from tests.oracle import assert_same

AT = datetime(2026, 10, 5, 9)


def table(spark, name, *rows):
    """Rows given as dicts; columns left out are null."""
    schema = S.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ledger(spark, **tables):
    names = ("users", "customers", "invoices", "invoice_items", "payments", "business_profiles", "customer_requests", "invoice_requests")
    return Ledger(spark, None, "parquet", {n: table(spark, n, *tables.get(n, ())) for n in names})


def patch(seq, **changes):
    return {"request_id": seq, "seq": seq, "kind": "update", "customer_id": 1, "changes": changes, "requested_at": AT}


def test_empty_and_blank_contact_fields(spark):
    one = {"id": 1, "name": "Ann", "surname": "Lee", "id_number": "1", "email": "a@b.co", "phone": "+27 82 999 1111", "is_active": True}
    feed = [patch(1, email=""), patch(2, email="  "), patch(3, phone=" "), patch(4, phone="")]
    rows = customer_feed.update_customers(ledger(spark, customers=[one], customer_requests=feed))["decisions"].orderBy("request_id").collect()
    assert [(r.reason, r.email, r.phone) for r in rows] == [
        (None, "", "+27 82 999 1111"), ("invalid_email", "", "+27 82 999 1111"), ("invalid_phone", "", "+27 82 999 1111"), (None, "", None),
    ]


def draft_request(seq, kind="edit", due=None, text="pen|1|2", **more):
    return {"request_id": seq, "seq": seq, "kind": kind, "invoice_id": 1, "items_text": text, "due_date": due, "requested_at": AT} | more


def test_due_date_of_an_earlier_edit_stays(spark):
    draft = {"id": 1, "customer_id": 1, "invoice_number": "INV-20261001-001", "status": "draft", "due_date": AT, "invoice_date": AT}
    feed = [draft_request(1, due="2026-12-24"), draft_request(2)]
    row = billing.edit_drafts(ledger(spark, invoices=[draft], invoice_requests=feed))["invoices"].first()
    assert row.due_date == datetime(2026, 12, 24)


def test_create_checks_due_days_from_dates_and_blank_lines(spark):
    one = {"id": 1, "name": "Ann", "surname": "Lee", "id_number": "1", "is_active": True}
    feed = [draft_request(1, "create", "2099-01-01", customer_id=1), draft_request(2, "create", text=" |1|2", customer_id=1), draft_request(3, "create", customer_id=1)]
    rows = billing.create_invoices(ledger(spark, customers=[one], invoice_requests=feed))["decisions"].collect()
    assert {r.request_id: r.reason for r in rows} == {1: "due_days", 2: "line", 3: None}


def test_settling_an_absent_invoice_is_not_found(spark):
    feed = [draft_request(1, "settle", method="barter"), draft_request(2, "payment", method="barter")]
    rows = posting.apply_payments(ledger(spark, invoice_requests=feed)).collect()
    assert {r.request_id: r.reason for r in rows} == {1: "not_found", 2: "method"}


def test_rejected_sign_up_takes_no_email(spark):
    made = ledger(spark)
    fields = "request_id string, seq bigint, user_id bigint, email string, role string, requested_at timestamp_ntz"
    feed = [("a", 1, 1, "x@y.z", "guest", AT), ("b", 2, 2, "X@y.z", "owner", AT), ("c", 3, 2, "q@y.z", None, AT), ("d", 4, 4, "x@y.z", None, AT)]
    rows = tenant_feeds.provision_tenants(made.users, made.business_profiles, spark.createDataFrame(feed, fields))["decisions"].collect()
    assert {r.request_id: r.reason for r in rows} == {"a": "role", "b": None, "c": "id_taken", "d": "email_taken"}


def test_logo_path_of_an_earlier_request_stays(spark):
    made = ledger(spark, users=[{"id": 1, "email": "x@y.z", "role": "owner", "created_at": AT}])
    feed = table(spark, "business_profiles", {"user_id": 1, "logo_web_path": "/new.png"}, {"user_id": 1})
    feed = feed.withColumn("seq", F.when(F.col("logo_web_path").isNull(), 2).otherwise(1).cast("bigint"))
    feed = feed.withColumns({"request_id": F.col("seq").cast("string"), "requested_at": F.lit(AT).cast("timestamp_ntz")})
    assert tenant_feeds.upsert_profiles(made.business_profiles, made.users, feed)["profiles"].first().logo_web_path == "/new.png"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_receivables_aging(spark, folder):
    from arledger.sources.ledger import open_ledger

    assert_same(reports.receivables_aging(open_ledger(spark, sf_root(folder))), reports.RECEIVABLES_AGING_SQL, sf_root(folder))


def test_sign_ups_take_email_and_id_together(spark):
    """Made-up claims on few emails and ids, against a walk in order."""
    import random

    rng = random.Random(8)
    claims = [((seq, 0), f"e{rng.randint(1, 12)}", rng.choice([None, *range(12)])) for seq in range(80)]
    emails, ids, want = set(), set(), set()
    for at, email, user in claims:
        if email not in emails and (user is None or user not in ids):
            emails.add(email)
            ids.add(user)
            want.add(at)
    frame = spark.createDataFrame(claims, "at struct<seq: bigint, request_id: bigint>, email string, user_id bigint")
    assert {tuple(r["at"]) for r in tenant_feeds.first_claims(frame).collect()} == want
