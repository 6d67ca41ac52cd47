"""What one run writes governs the next one."""

from __future__ import annotations

from arledger.operators import posting
from arledger.operators.statements import reconcile_ledger
from arledger.plans.commit import commit, open_version
from arledger.sources.ledger import open_ledger
from tests.conftest import sf_root


def test_posted_payments_are_found_in_the_audit_log(spark, scratch_dir):
    base = open_ledger(spark, sf_root("sf0.01"))
    commit(base, posting.posting_run(base), f"{scratch_dir}/v1")
    new = open_version(spark, sf_root("sf0.01"), f"{scratch_dir}/v1")
    assert new.payments.count() > base.payments.count()
    issues = lambda ledger: {tuple(r) for r in reconcile_ledger(ledger).filter("issue in ('unlogged', 'unmatched')").collect()}
    assert issues(new) == issues(base)
