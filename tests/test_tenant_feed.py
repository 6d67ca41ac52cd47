"""The tenant feed: decisions against a plain walk over the requests, and the written tables."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta

import pandas as pd
import pytest

from arledger import jobs
from arledger.operators import tenant_feeds
from arledger.operators.customer_feed import reminder_policy
from arledger.plans.commit import open_version
from arledger.plans.tenant_feed_run import tenant_feed_run
from arledger.sources import schemas as S
from arledger.sources.ledger import Ledger, open_ledger
from tests.conftest import sf_root
from tests.oracle import assert_same

AT = datetime(2026, 10, 5, 9)


def text(v):
    return v.strip().lower() if isinstance(v, str) else ""


def walk(users: pd.DataFrame, feed: pd.DataFrame) -> dict:
    """Outcome per request, one request after the other."""
    emails = {text(e) for e in users.email}
    tenants = {u.id: (text(u.role) == "admin", text(u.subscription_status), u.trial_ends_at) for u in users.itertuples()}
    out = {}
    for r in feed.drop_duplicates("request_id").sort_values(["seq", "request_id"]).itertuples():
        reason = None
        if r.kind == "signup":
            email = text(r.email)
            if "@" not in email:
                reason = "email"
            elif email in emails:
                reason = "taken"
            else:
                emails.add(email)
                tenants.setdefault(r.user_id, (text(r.role) == "admin", "trialing", r.requested_at + timedelta(days=90)))
        elif r.user_id not in tenants:
            reason = "unknown"
        elif r.kind != "disconnect":
            admin, status, ends = tenants[r.user_id]
            trial = status in ("", "trialing") and (pd.isna(ends) or r.requested_at <= ends)
            reason = None if admin or status == "active" or trial else "locked"
        out[r.request_id] = reason
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_decisions_follow_the_feed(spark, folder):
    root = sf_root(folder)
    expect = walk(pd.read_parquet(f"{root}/users.parquet"), pd.read_parquet(f"{root}/tenant_requests.parquet"))
    rows = tenant_feed_run(open_ledger(spark, root))["decisions"].collect()
    assert len(rows) == len(expect) and {r.request_id: r.reason for r in rows} == expect
    assert all(r.accepted == (r.reason is None) for r in rows)
    assert {"email", "taken", "unknown", None} <= set(expect.values())


def test_run_writes_tables_the_next_run_reads(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(glob.glob(f"{folder}/ledger-*"))
    report = jobs.tenant_feed_run(spark, sf_root("sf0.01"))
    out = (set(glob.glob(f"{folder}/ledger-*")) - before).pop()
    old, new = open_ledger(spark, sf_root("sf0.01")), open_version(spark, sf_root("sf0.01"), out)
    opened = report.filter("accepted and kind = 'signup'").select("user_id").distinct().count()
    assert opened and new.users.count() == old.users.count() + opened
    assert new.business_profiles.select("user_id").distinct().count() == new.business_profiles.count() > old.business_profiles.count()
    assert new.audit_logs.count() == old.audit_logs.count() + report.filter("accepted and kind <> 'profile'").count()
    assert spark.read.parquet(f"{out}/_reports/rejects.parquet").count() == report.filter("not accepted").count()
    stored = new.tables["reminder_settings"].first()
    policy = reminder_policy(new).filter("not has_override").first()
    assert (policy.interval_days, policy.max_reminders, policy.enabled) == (stored.interval_days, stored.max_reminders, stored.enabled)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reminder_settings(spark, folder):
    assert assert_same(jobs.global_reminder_settings(spark, sf_root(folder)), tenant_feeds.REMINDER_SETTINGS_SQL, sf_root(folder)) > 0


def rows_of(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_small_feed(spark):
    # Tenants, addresses and requests are made up for the test.
    users = rows_of(spark, S.USERS, {"id": 1, "email": "a@b.co", "role": "owner", "subscription_status": "cancelled"})
    later = AT + timedelta(days=1)
    feed = [
        {"kind": "profile", "user_id": 1}, {"kind": "connect", "user_id": 2, "provider": "google"},
        {"kind": "signup", "user_id": 2, "email": " New@b.co "}, {"kind": "signup", "user_id": 3, "email": "new@B.co"},
        {"kind": "connect", "user_id": 2, "provider": "google"}, {"kind": "disconnect", "user_id": 2, "provider": "google"},
        {"kind": "connect", "user_id": 2, "provider": "google", "requested_at": later},
        {"kind": "profile", "user_id": 2, "business_name": " Shop "}, {"kind": "disconnect", "user_id": 1, "provider": "google"},
    ]
    requests = rows_of(spark, S.TENANT_REQUESTS, *[{"request_id": n, "seq": n, "requested_at": AT} | r for n, r in enumerate(feed)])
    ledger = Ledger(spark, tables={
        "users": users, "tenant_requests": requests, "business_profiles": rows_of(spark, S.BUSINESS_PROFILES),
        "oauth_connections": rows_of(spark, S.OAUTH_CONNECTIONS, {"user_id": 1, "provider": "google", "created_at": AT}),
    })
    run = tenant_feed_run(ledger)
    reasons = [r.reason for r in run["decisions"].orderBy("request_id").collect()]
    assert reasons == ["locked", "unknown", None, "taken", None, None, None, None, None]
    # A connection that was removed and made again starts anew.
    assert [(r.user_id, r.created_at) for r in run["oauth_connections"].collect()] == [(2, later)]
    assert [(r.user_id, r.business_name) for r in run["business_profiles"].collect()] == [(2, "Shop")]
    assert run["reminder_settings"].count() == 0


@pytest.mark.parametrize("job", [jobs.provision_tenants, jobs.upsert_profiles, jobs.sync_mail_connections])
def test_single_feeds_run_on_odd_rows(spark, job):
    rows = job(spark, sf_root("odd"))
    key = [c for c in ("request_id", "user_id", "provider") if c in rows.columns]
    assert rows.count() == rows.select(*key).distinct().count() > 0
