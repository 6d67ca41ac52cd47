"""Account statements, reconciliation and customer merging against SQL and small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arledger import jobs
from arledger.functions.ordering import running_within
from arledger.operators import customers, statements
from arledger.sources.ledger import open_ledger
from tests.conftest import sf_root
from tests.oracle import assert_same

CASES = [
    (jobs.customer_statements, statements.CUSTOMER_STATEMENTS_SQL),
    (jobs.reconcile_ledger, statements.RECONCILE_LEDGER_SQL),
    (jobs.merge_customers, customers.MERGE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_root(folder)
    rows = assert_same(job(spark, root), sql, root)
    assert rows > 0 or folder == "odd"


def test_running_sum_of_a_key_that_spans_partitions(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 7).alias("k"), "id")
    got = running_within(rows, "k", [F.col("id").asc()], "id", "n", "s").collect()
    seen: dict[int, tuple[int, int]] = {}
    for r in sorted(got, key=lambda r: r.id):
        n, s = seen.get(r.k, (0, 0))
        seen[r.k] = (n + 1, s + r.id)
        assert (r.n, r.s) == seen[r.k]
    assert len(got) == 5000


def test_only_complete_details_with_a_plain_number_log_a_payment(spark):
    # Audit details made up for the test, some damaged on purpose.
    details = ['{"payment_id": 5}', '{"payment_id": "6"}', '{"payment_id": 7.0}', '{"payment_id": 8', '{"a": {"payment_id": 9}}', None, "[]", '{"payment_id": 5, "b": 1}']
    log = spark.createDataFrame([(3, d) for d in details], "entity_id long, details_json string").withColumns(
        {"event_type": F.lit("payment_recorded"), "entity_type": F.lit("invoice")}
    )
    assert [tuple(r) for r in statements.logged_payments(log).collect()] == [(3, 5)]


def test_merging_twice_removes_nobody(spark):
    ledger = open_ledger(spark, sf_root("sf0.1"))
    out = customers.merge_customers(ledger)
    again = ledger.with_tables(customers=out["customers"], invoices=out["invoices"], reminder_events=out["reminder_events"])
    assert out["decisions"].count() > 0 and customers.merge_customers(again)["decisions"].count() == 0
    assert out["invoices"].count() == ledger.invoices.count()
