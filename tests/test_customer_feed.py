"""Customer feed jobs against SQL and a plain sequential model."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from arledger.operators import customer_feed as cf
from arledger.sources.ledger import open_ledger
from tests.conftest import sf_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "fn,key,sql",
    [
        (cf.delete_customers, "decisions", cf.DELETE_CUSTOMERS_SQL),
        (cf.update_reminder_settings, "overrides", cf.UPDATE_REMINDER_SETTINGS_SQL),
    ],
    ids=["delete_customers", "update_reminder_settings"],
)
def test_matches_sql(spark, folder, fn, key, sql):
    root = sf_root(folder)
    assert_same(fn(open_ledger(spark, root))[key], sql, root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reminder_policy(spark, folder):
    root = sf_root(folder)
    assert_same(cf.reminder_policy(open_ledger(spark, root)), cf.REMINDER_POLICY_SQL, root)


def nz(v):
    return None if v is None or v is pd.NaT or (isinstance(v, float) and v != v) else v


def py_strip(s):
    return None if s is None else s.strip()


def py_email_bad(e):
    e = e.strip().lower()
    return "@" not in e or "." not in e.rsplit("@", 1)[1]


def py_phone_nine(p):
    d = re.sub(r"[^0-9]", "", p)
    return d[2:] if d.startswith("27") else d[1:] if d.startswith("0") else d


def py_reason(r):
    if not (nz(r.name) or "").strip() or not (nz(r.surname) or "").strip():
        return "name_required"
    if (nz(r.email) or "").strip() and py_email_bad(r.email):
        return "invalid_email"
    if (nz(r.phone) or "").strip() and len(py_phone_nine(r.phone)) != 9:
        return "invalid_phone"
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_register_customers_model(spark, folder):
    root = sf_root(folder)
    req = pd.read_parquet(f"{root}/customer_requests.parquet").drop_duplicates("request_id")
    req = req[req.kind == "create"].sort_values("seq")
    cust = pd.read_parquet(f"{root}/customers.parquet")
    known = [(nz(c.owner_user_id), c.id_number, c.id) for c in cust.itertuples() if nz(c.id_number) is not None]
    expect = {}
    for r in req.itertuples():
        reason = py_reason(r)
        if reason:
            expect[r.request_id] = ("rejected", reason, None)
            continue
        idn = (nz(r.id_number) or "").strip() or f"AUTO-{r.request_id}"
        uid = nz(r.user_id)
        if uid is None:
            ids = [cid for _, n, cid in known if n == idn]
        else:
            ids = [cid for o, n, cid in known if o == uid and n == idn]
        if ids:
            expect[r.request_id] = ("existing", None, min(ids))
        else:
            expect[r.request_id] = ("created", None, r.customer_id)
            known.append((uid, idn, r.customer_id))
    got = {r.request_id: (r.decision, r.reason, r.customer_id) for r in cf.register_customers(open_ledger(spark, root))["decisions"].collect()}
    assert got == expect


def test_update_patch_scenario(spark):
    from datetime import datetime

    from arledger.sources import schemas as S

    # A made-up customer and patches for the test.
    t = datetime(2026, 10, 2)
    cust = spark.createDataFrame([(5, 2, "Ann", "Lee", "800101", None, "a@b.co", "0821234567", "1 main rd", t, True, t, t)], S.CUSTOMERS)

    def patch(rid, changes, uid=None):
        return (rid, rid, uid, t, "update", 5, None, None, None, None, None, None, None, changes, None, None, None, None, None)

    req = spark.createDataFrame(
        [patch(1, {"phone": "+27 82 999 1111", "address": "12B mAIN  (REAR)"}), patch(2, {"email": "bad@host"}),
         patch(3, {"unknown": "x"}), patch(4, {"is_active": " YES "}, uid=3), patch(5, {"phone": ""})],
        S.CUSTOMER_REQUESTS,
    )
    ledger = open_ledger(spark, "unused").with_tables(customers=cust, customer_requests=req)
    got = {r.request_id: r for r in cf.update_customers(ledger)["decisions"].collect()}
    assert (got[1].decision, got[1].phone, got[1].address) == ("updated", "+27 82 999 1111", "12B Main (REAR)")
    assert got[2].reason == "invalid_email" and got[2].phone == "+27 82 999 1111"
    assert got[3].reason == "empty" and got[4].reason == "not_found"
    assert got[5].decision == "updated" and got[5].phone is None and got[5].address == "12B Main (REAR)"


def py_address(a):
    words = " ".join(a.split()).split(" ")
    return " ".join(w[:1].upper() + w[1:].lower() if w[:1].isalpha() else w for w in words)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_customers_model(spark, folder):
    root = sf_root(folder)
    req = pd.read_parquet(f"{root}/customer_requests.parquet").drop_duplicates("request_id")
    req = req[req.kind == "update"].sort_values("seq")
    cust = {c.id: c._asdict() for c in pd.read_parquet(f"{root}/customers.parquet").itertuples(index=False)}
    fields = ("name", "surname", "company", "email", "phone", "address", "is_active")
    expect = {}
    for r in req.itertuples():
        ch = dict(r.changes) if r.changes is not None else {}
        ch = {k: v for k, v in ch.items() if k in fields}
        c = cust.get(r.customer_id)
        uid = nz(r.user_id)
        email, phone = ch.get("email"), ch.get("phone")
        if not ch:
            reason = "empty"
        elif "email" in ch and email and py_email_bad(email):
            reason = "invalid_email"
        elif "phone" in ch and phone and len(py_phone_nine(phone)) != 9:
            reason = "invalid_phone"
        elif c is None or (uid is not None and nz(c["owner_user_id"]) != uid):
            reason = "not_found"
        else:
            reason = None
            for k, v in ch.items():
                if k == "email":
                    v = v.strip().lower() if v is not None else None
                elif k == "phone":
                    n = py_phone_nine(v) if (v or "").strip() else ""
                    v = f"+27 {n[:2]} {n[2:5]} {n[5:]}" if n else None
                elif k == "address":
                    v = py_address(v) if (v or "").strip() else None
                elif k == "is_active":
                    v = (v or "").strip().lower() in ("1", "true", "yes", "on")
                c[k] = v
        expect[r.request_id] = (reason, None if c is None else tuple(nz(c[f]) for f in fields))
    got = cf.update_customers(open_ledger(spark, root))["decisions"].collect()
    assert len(got) == len(expect)
    for r in got:
        reason, after = expect[r.request_id]
        assert r.reason == reason, (r, reason)
        assert (None if r.name is None and after is None else tuple(getattr(r, f) for f in fields)) == after, (r, after)


def py_phone_format(p):
    n = py_phone_nine(p) if (p or "").strip() else ""
    return f"+27 {n[:2]} {n[2:5]} {n[5:]}" if len(n) == 9 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_feed_run_model(spark, folder):
    from arledger.plans.customer_feed_run import customer_feed_run

    root = sf_root(folder)
    req = pd.read_parquet(f"{root}/customer_requests.parquet").drop_duplicates("request_id").sort_values("seq")
    cust = {c.id: dict(c._asdict(), exists=True) for c in pd.read_parquet(f"{root}/customers.parquet").itertuples(index=False)}
    billed = set(pd.read_parquet(f"{root}/invoices.parquet").customer_id)
    known = [(nz(c["owner_user_id"]), c["id_number"], c["id"]) for c in cust.values() if nz(c["id_number"]) is not None]
    expect, overrides = {}, {}
    fields = ("name", "surname", "company", "email", "phone", "address", "is_active")
    for r in req.itertuples():
        uid = nz(r.user_id)
        if r.kind == "create":
            reason = py_reason(r)
            if reason:
                expect[r.request_id] = ("rejected", reason)
                continue
            idn = (nz(r.id_number) or "").strip() or f"AUTO-{r.request_id}"
            ids = [cid for o, n, cid in known if n == idn and (uid is None or o == uid) and cust[cid]["exists"]]
            if ids:
                expect[r.request_id] = ("existing", None)
                continue
            known.append((uid, idn, r.customer_id))
            cust[r.customer_id] = {
                "id": r.customer_id, "owner_user_id": uid, "exists": True, "name": r.name.strip(), "surname": r.surname.strip(),
                "company": nz(r.company).strip() if nz(r.company) is not None else None,
                "email": r.email.strip().lower() if (nz(r.email) or "").strip() else None,
                "phone": py_phone_format(nz(r.phone)), "address": py_address(r.address) if (nz(r.address) or "").strip() else None,
                "is_active": True,
            }
            expect[r.request_id] = ("created", None)
            continue
        c = cust.get(r.customer_id)
        visible = c is not None and c["exists"] and (uid is None or nz(c["owner_user_id"]) == uid)
        if r.kind == "update":
            ch = {k: v for k, v in (dict(r.changes) if r.changes is not None else {}).items() if k in fields}
            if not ch:
                expect[r.request_id] = ("rejected", "empty")
            elif "email" in ch and ch["email"] and py_email_bad(ch["email"]):
                expect[r.request_id] = ("rejected", "invalid_email")
            elif "phone" in ch and ch["phone"] and len(py_phone_nine(ch["phone"])) != 9:
                expect[r.request_id] = ("rejected", "invalid_phone")
            elif not visible:
                expect[r.request_id] = ("rejected", "not_found")
            else:
                for k, v in ch.items():
                    if k == "email":
                        v = v.strip().lower() if v is not None else None
                    elif k == "phone":
                        v = py_phone_format(v)
                    elif k == "address":
                        v = py_address(v) if (v or "").strip() else None
                    elif k == "is_active":
                        v = (v or "").strip().lower() in ("1", "true", "yes", "on")
                    c[k] = v
                expect[r.request_id] = ("updated", None)
        elif r.kind == "delete":
            soft = True if nz(r.soft_delete) is None else bool(r.soft_delete)
            if not visible:
                expect[r.request_id] = ("rejected", "not_found")
            elif soft:
                c["is_active"] = False
                expect[r.request_id] = ("deactivated", None)
            elif r.customer_id in billed:
                expect[r.request_id] = ("rejected", "has_invoices")
            else:
                c["exists"] = False
                overrides.pop(r.customer_id, None)
                expect[r.request_id] = ("deleted", None)
        else:
            if not visible:
                expect[r.request_id] = ("ignored", "not_found")
            elif r.kind == "override_set":
                def floor(v, m):
                    return None if nz(v) is None else max(int(v), m)
                overrides[r.customer_id] = (nz(r.reminder_enabled), floor(r.interval_days, 1), floor(r.start_after_days_overdue, 0),
                                            floor(r.max_reminders, 1))
                expect[r.request_id] = ("applied", None)
            else:
                overrides.pop(r.customer_id, None)
                expect[r.request_id] = ("applied", None)
    out = customer_feed_run(open_ledger(spark, root))
    got = {r.request_id: (r.decision, r.reason) for r in out["decisions"].collect()}
    assert got == expect
    final = {r.id: tuple(getattr(r, f) for f in fields) for r in out["customers"].collect()}
    want = {i: tuple(nz(c[f]) for f in fields) for i, c in cust.items() if c["exists"]}
    assert final == want
    ov = {r.customer_id: (r.enabled, r.interval_days, r.start_after_days_overdue, r.max_reminders) for r in out["reminder_overrides"].collect()}
    assert ov == overrides


def test_deleted_customers_free_their_identity_number(spark):
    """A made-up feed: delete and create again, a rejected patch, and an id that is already in use."""
    from datetime import datetime

    from arledger.plans.customer_feed_run import customer_feed_run
    from arledger.sources import schemas as S
    from arledger.sources.ledger import Ledger

    day = lambda n: datetime(2026, 10, n)
    table = lambda schema, *rows: spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
    person = {"owner_user_id": 1, "surname": "Test", "is_active": True, "updated_at": day(1)}
    create = {"user_id": 1, "kind": "create", "name": "New", "surname": "Test"}
    feed = [
        {**create, "customer_id": 10, "id_number": "A"}, {"user_id": 1, "kind": "delete", "customer_id": 1, "soft_delete": False},
        {**create, "customer_id": 11, "id_number": "A"}, {"user_id": 1, "kind": "update", "customer_id": 11, "changes": {"name": "Newer"}},
        {**create, "customer_id": 12, "id_number": "A"}, {"user_id": 1, "kind": "update", "customer_id": 2, "changes": {"email": "bad"}},
        {**create, "customer_id": 2, "id_number": "C"}, {"user_id": None, "kind": "override_set", "customer_id": 11, "reminder_enabled": False},
        {"user_id": 1, "kind": "override_clear", "customer_id": 3},
    ]
    overrides = [{"customer_id": c, "enabled": False, "updated_at": day(1)} for c in (1, 2, 3)]
    out = customer_feed_run(Ledger(spark, None, tables={
        "customers": table(S.CUSTOMERS, *[{**person, "id": i, "name": n, "id_number": n} for i, n in ((1, "A"), (2, "B"), (3, None))]),
        "invoices": table(S.INVOICES), "reminder_overrides": table(S.REMINDER_OVERRIDES, *overrides),
        "customer_requests": table(S.CUSTOMER_REQUESTS, *[{**r, "request_id": i, "seq": i, "requested_at": day(2 + i)} for i, r in enumerate(feed)]),
    }))
    got = [tuple(r) for r in out["decisions"].orderBy("request_id").select("decision", "reason", "customer_id").collect()]
    assert got == [
        ("existing", None, 1), ("deleted", None, 1), ("created", None, 11), ("updated", None, 11), ("existing", None, 11),
        ("rejected", "invalid_email", 2), ("rejected", "id_taken", None), ("applied", None, 11), ("applied", None, 3),
    ]
    assert {r.id: (r.name, r.created_at, r.updated_at) for r in out["customers"].collect()} == {
        2: ("B", None, day(1)), 3: (None, None, day(1)), 11: ("Newer", day(4), day(5))
    }
    assert {r.customer_id for r in out["reminder_overrides"].collect()} == {2, 11} and out["rejects"].count() == 2
    assert out["audit"].filter("event_type = 'customer_created'").count() == 1
