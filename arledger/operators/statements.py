"""Account statements, and the check that invoices, payments and the audit log tell the same story."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions.ordering import running_within
from arledger.sources.ledger import Ledger
from arledger.sources.schemas import MONEY


def customer_statements(ledger: Ledger) -> DataFrame:
    """Per customer, issued invoices and the payments on them in date order, with the running balance.

    Drafts and cancelled invoices, and payments on them, are left out. Entries without a date come
    last; at the same instant invoices come before payments.
    """
    issued = ledger.invoices.filter(~F.coalesce(F.col("status").isin("draft", "cancelled"), F.lit(False)))
    charges = issued.select(
        "customer_id", F.lit("invoice").alias("kind"), F.col("id").alias("entry_id"), F.col("id").alias("invoice_id"),
        F.col("invoice_date").alias("entry_date"), F.col("total_amount").alias("amount"),
    )
    owner = issued.select("customer_id", F.col("id").alias("__iid"))
    receipts = ledger.payments.join(owner, F.col("invoice_id") == F.col("__iid")).select(
        "customer_id", F.lit("payment").alias("kind"), F.col("id").alias("entry_id"), "invoice_id",
        F.col("payment_date").alias("entry_date"), (-F.col("amount")).cast(MONEY).alias("amount"),
    )
    order = [F.col("entry_date").asc_nulls_last(), F.col("kind").asc(), F.col("entry_id").asc()]
    entries = running_within(charges.unionByName(receipts), "customer_id", order, "amount", "entry_no", "balance")
    return entries.select(
        "customer_id", F.col("entry_no").cast("bigint").alias("entry_no"), "kind", "entry_id", "invoice_id", "entry_date",
        "amount", F.col("balance").cast(MONEY).alias("balance"),
    )


CUSTOMER_STATEMENTS_SQL = """
WITH i AS (SELECT * FROM invoices WHERE status IS NULL OR status NOT IN ('draft', 'cancelled')),
e AS (SELECT customer_id, 'invoice' AS kind, id AS entry_id, id AS invoice_id, invoice_date AS entry_date, total_amount AS amount FROM i
      UNION ALL
      SELECT i.customer_id, 'payment', p.id, p.invoice_id, p.payment_date, -p.amount FROM payments p JOIN i ON i.id = p.invoice_id)
SELECT customer_id, row_number() OVER w AS entry_no, kind, entry_id, invoice_id, entry_date, amount, sum(amount) OVER w AS balance
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY entry_date NULLS LAST, kind, entry_id ROWS UNBOUNDED PRECEDING)
"""


def logged_payments(audit_logs: DataFrame) -> DataFrame:
    """Distinct (invoice, payment) pairs that the audit log records; cut-off or other details log nothing."""
    details = F.try_parse_json("details_json")
    number = F.try_variant_get(details, "$.payment_id", "bigint")
    # Text, fractions and exponents also convert to a number, so the stored type decides.
    stored = F.schema_of_variant(F.try_variant_get(details, "$.payment_id", "variant"))
    return (
        audit_logs.filter(
            (F.col("event_type") == "payment_recorded") & (F.col("entity_type") == "invoice") & F.col("entity_id").isNotNull()
        )
        .select(F.col("entity_id").alias("log_invoice"), F.when(stored == "BIGINT", number).alias("log_payment"))
        .filter(F.col("log_payment") >= 0)
        .distinct()
    )


def reconcile_ledger(ledger: Ledger) -> DataFrame:
    """Every invoice or payment on which invoices, payments and the audit log disagree.

    ``paid``: amount_paid is not the sum of the payments. ``balance``: balance_due is not the total
    less amount_paid. ``unlogged``: a payment without log entry. ``unmatched``: a log entry without payment.
    """
    sums = ledger.payments.groupBy(F.col("invoice_id").alias("__iid")).agg(F.sum("amount").alias("__sum"))
    zero = F.lit(0).cast(MONEY)
    paid = F.coalesce(F.col("amount_paid"), zero)
    received = F.coalesce(F.col("__sum").cast(MONEY), zero)
    owed = (F.col("total_amount") - paid).cast(MONEY)

    def finding(issue: str, wrong: F.Column, expected: F.Column, found: F.Column) -> F.Column:
        return F.when(wrong, F.struct(F.lit(issue).alias("issue"), expected.alias("expected"), found.alias("found")))

    amounts = (
        ledger.invoices.join(sums, F.col("id") == F.col("__iid"), "left")
        .select(
            F.col("id").alias("invoice_id"),
            F.explode(
                F.array_compact(
                    F.array(
                        finding("paid", paid != received, received, paid),
                        finding("balance", ~F.col("balance_due").eqNullSafe(owed), owed, F.col("balance_due")),
                    )
                )
            ).alias("f"),
        )
        .select("f.issue", "invoice_id", F.lit(None).cast("bigint").alias("payment_id"), "f.expected", "f.found")
    )
    pay = ledger.payments.select("invoice_id", "id")
    log = logged_payments(ledger.audit_logs)
    both = pay.join(log, (F.col("invoice_id") == F.col("log_invoice")) & (F.col("id") == F.col("log_payment")), "full_outer")
    entries = both.filter(F.col("id").isNull() | F.col("log_payment").isNull()).select(
        F.when(F.col("id").isNull(), F.lit("unmatched")).otherwise(F.lit("unlogged")).alias("issue"),
        F.coalesce("invoice_id", "log_invoice").alias("invoice_id"), F.coalesce("id", "log_payment").alias("payment_id"),
        F.lit(None).cast(MONEY).alias("expected"), F.lit(None).cast(MONEY).alias("found"),
    )
    return amounts.unionByName(entries)


RECONCILE_LEDGER_SQL = """
WITH p AS (SELECT invoice_id, sum(amount) AS s FROM payments GROUP BY 1),
i AS (SELECT id, coalesce(amount_paid, 0) AS paid, coalesce(p.s, 0) AS received, total_amount - coalesce(amount_paid, 0) AS owed, balance_due
      FROM invoices LEFT JOIN p ON p.invoice_id = id),
l AS (SELECT DISTINCT entity_id AS inv, TRY_CAST(json_extract_string(details_json, '$.payment_id') AS BIGINT) AS pay
      FROM (SELECT entity_id, CASE WHEN json_valid(details_json) THEN details_json END AS details_json FROM audit_logs
            WHERE event_type = 'payment_recorded' AND entity_type = 'invoice' AND entity_id IS NOT NULL)
      WHERE json_type(details_json, '$.payment_id') = 'UBIGINT')
SELECT 'paid' AS issue, id AS invoice_id, NULL::BIGINT AS payment_id, received AS expected, paid AS found FROM i WHERE paid <> received
UNION ALL SELECT 'balance', id, NULL, owed, balance_due FROM i WHERE balance_due IS DISTINCT FROM owed
UNION ALL SELECT 'unlogged', invoice_id, id, NULL, NULL FROM payments WHERE NOT EXISTS (SELECT 1 FROM l WHERE inv = invoice_id AND pay = id)
UNION ALL SELECT 'unmatched', inv, pay, NULL, NULL FROM l WHERE NOT EXISTS (SELECT 1 FROM payments WHERE inv = invoice_id AND pay = id)
"""
