"""Plan shape of the batch jobs: built-in expressions, no pair explosion, limited top-k."""

from __future__ import annotations

import inspect
from datetime import datetime
from decimal import Decimal

import pytest

from arledger import jobs
from tests.conftest import sf_root

SKIP = {"write_ledger", "delivery_log", "stream_daily_receipts", "stream_billing_state", "stream_invoice_ledger"}
FOLDS = {"apply_payments", "apply_status_changes", "post_invoice_events", "throttle_attempts", "customer_feed_run"}
BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in SKIP
)


BANK_LINE = "line_id long, tenant_id long, amount decimal(20,6), paid_at timestamp_ntz, text string"


def more_arguments(spark, name) -> list:
    """What a job needs besides the session and the folder; the bank line is made up for the test."""
    if name != "match_bank_lines":
        return []
    return [spark.createDataFrame([(1, 2, Decimal(5), datetime(2026, 10, 5), "PMT INV-20261005-001")], BANK_LINE)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_root("sf0.001"), *more_arguments(spark, name)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # Only the order-dependent folds run Python on executors (a frozen fold reads its saved rows).
    if name not in FOLDS:
        assert "MapInPandas" not in plan


@pytest.mark.parametrize("name", ["dashboard_lists", "account_activity"])
def test_per_group_top_k_is_limited_before_the_shuffle(spark, name):
    assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, sf_root("sf0.01")))


def test_filters_reach_the_scan(spark):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.search_audit(spark, sf_root("sf0.01")).explain("formatted")
    plan = out.getvalue()
    assert "EqualTo(entity_type,invoice)" in plan and "GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<id:bigint,event_type:string,entity_type:string,entity_id:bigint,details_json:string,created_at" in plan


def test_audit_details_are_parsed_after_the_limit(spark):
    for job in (jobs.recent_audit, jobs.search_audit):
        plan = job(spark, sf_root("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("GlobalLimit") :]
        assert "from_json" in plan and "from_json" not in below
