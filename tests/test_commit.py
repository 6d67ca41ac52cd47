"""Runs written as new ledger versions reload without new rule violations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arledger.operators import billing, customer_feed, documents, invoices, posting, quality
from arledger.plans.commit import commit, open_version
from arledger.plans.reminder_run import reminder_run
from arledger.sources.ledger import DEFAULT_AS_OF, open_ledger
from tests.conftest import sf_root


def violations(ledger):
    return {(r.rule, r.table_name, r.row_ref) for r in quality.check_constraints(ledger).collect()}


RUNS = {
    "posting": lambda L: posting.posting_run(L),
    "sweep": lambda L: invoices.overdue_sweep_run(L, DEFAULT_AS_OF),
    "create": lambda L: billing.create_invoices(L),
    "edit": lambda L: billing.edit_drafts(L),
    "delete": lambda L: billing.delete_drafts(L),
    "register": lambda L: customer_feed.register_customers(L),
    "reminders": lambda L: reminder_run(L, DEFAULT_AS_OF),
    "send": lambda L: documents.record_send_results(L),
}


@pytest.mark.parametrize("run", sorted(RUNS))
def test_commit_reloads_cleanly(spark, scratch_dir, run):
    root = sf_root("sf0.01")
    base = open_ledger(spark, root)
    result = RUNS[run](base)
    if run == "reminders":
        result = {"reminder_events": open_ledger(spark, root).reminder_events.unionByName(result["events"]), "audit": result["audit"]}
    if run == "send":
        assert result["delivery_log"].count() == result["results"].filter("ok").count()
        result = {"invoices": result["invoices"], "delivery_log": result["delivery_log"]}
    out = f"{scratch_dir}/v1"
    written = commit(base, result, out)
    assert written
    new = open_version(spark, root, out)
    added = violations(new) - violations(base)
    assert not added, sorted(added)[:10]
    if "audit" in result:
        assert new.audit_logs.count() == base.audit_logs.count() + result["audit"].count()
        assert new.audit_logs.select("id").distinct().count() == new.audit_logs.count()


def test_posting_keeps_paid_equal_to_payments(spark, scratch_dir):
    root = sf_root("sf0.01")
    base = open_ledger(spark, root)
    out = f"{scratch_dir}/v1"
    commit(base, posting.posting_run(base), out)
    new = open_version(spark, root, out)
    before = base.payments.groupBy("invoice_id").agg(F.sum("amount").alias("p0"))
    after = new.payments.groupBy("invoice_id").agg(F.sum("amount").alias("p1"))
    inv = new.invoices.join(base.invoices.select("id", F.col("amount_paid").alias("a0")), "id")
    j = inv.join(before, inv.id == before.invoice_id, "left").join(after.withColumnRenamed("invoice_id", "i1"), inv.id == F.col("i1"), "left")
    # New payments raise amount_paid by exactly their sum.
    bad = j.filter(
        F.coalesce(F.col("p1"), F.lit(0)) - F.coalesce(F.col("p0"), F.lit(0)) != F.coalesce(F.col("amount_paid"), F.lit(0)) - F.coalesce(F.col("a0"), F.lit(0))
    )
    assert bad.count() == 0
    assert new.invoices.filter(F.abs(F.col("total_amount") - F.col("amount_paid") - F.col("balance_due")) > 0).join(
        new.payments.select("invoice_id").distinct().join(base.payments.select("invoice_id").distinct(), "invoice_id", "left_anti"),
        F.col("id") == F.col("invoice_id"),
    ).count() == 0


def test_write_jobs_write_and_next_run_reads_back(spark):
    """A job returns its report from the version it wrote; day counters outlive the drafts they numbered."""
    import glob

    from arledger import jobs
    from arledger.operators import billing

    before = set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/ledger-*"))
    report = jobs.create_invoices(spark, sf_root("sf0.001"))
    out = (set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/ledger-*")) - before).pop()
    created = report.filter("decision = 'created'").count()
    old, new = open_ledger(spark, sf_root("sf0.001")), open_version(spark, sf_root("sf0.001"), out)
    assert created and new.invoices.count() == old.invoices.count() + created
    assert new.audit_logs.count() == old.audit_logs.count() + created
    used = {r.invoice_number for r in report.filter("decision = 'created'").collect()}
    # All new drafts are deleted; the same requests then get new numbers.
    emptied = new.with_tables(invoices=old.invoices)
    again = {r.invoice_number for r in billing.create_invoices(emptied)["decisions"].filter("decision = 'created'").collect()}
    assert len(again) == created and not used & again


def test_unfinished_version_is_ignored(spark, scratch_dir):
    old = open_ledger(spark, sf_root("sf0.001"))
    old.invoices.limit(1).write.parquet(f"{scratch_dir}/half/invoices.parquet")
    assert open_version(spark, sf_root("sf0.001"), f"{scratch_dir}/half").invoices.count() == old.invoices.count()


def test_only_changed_months_are_written(spark, scratch_dir):
    root = sf_root("sf0.01")
    base = open_ledger(spark, root)
    month = F.date_format("invoice_date", "yyyy-MM")
    one = base.invoices.filter(month == "2025-03")
    ids = one.select("id").orderBy("id").limit(3)
    marked = lambda ledger, note: {
        "invoices": ledger.invoices.withColumn("notes", F.when(F.col("id").isin([r["id"] for r in ids.collect()]), F.lit(note)).otherwise(F.col("notes"))),
        "changed_invoices": ids,
    }
    commit(base, marked(base, "first"), f"{scratch_dir}/v1")
    assert spark.read.parquet(f"{scratch_dir}/v1/invoices.parquet").count() == one.count()
    second = open_version(spark, root, f"{scratch_dir}/v1")
    commit(second, marked(second, "second"), f"{scratch_dir}/v2")
    third = open_version(spark, root, f"{scratch_dir}/v1", f"{scratch_dir}/v2")
    assert third.invoices.filter("notes = 'second'").count() == 3 and third.invoices.filter("notes = 'first'").count() == 0
    plain = lambda ledger: ledger.invoices.drop("notes")
    assert plain(third).exceptAll(plain(base)).count() == 0 and third.invoices.count() == base.invoices.count()


def test_months_as_ranges(spark):
    from datetime import datetime

    from arledger.plans.commit import in_months

    days = [None, datetime(2023, 12, 31, 23), datetime(2024, 1, 1), datetime(2024, 2, 29), datetime(2024, 3, 1), datetime(2025, 1, 5)]
    times = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "n int, at timestamp_ntz")
    held = lambda months: {r["n"] for r in times.filter(in_months("at", months)).collect()}
    assert held(["2024-01", "2024-02"]) == {2, 3} and held([None, "2023-12", "2025-01"]) == {0, 1, 5} and held([]) == set()
    assert {r["n"] for r in times.filter(~in_months("at", ["2024-01"])).collect()} == {0, 1, 3, 4, 5}
    assert {r["n"] for r in times.filter(~in_months("at", [None])).collect()} == {1, 2, 3, 4, 5}
