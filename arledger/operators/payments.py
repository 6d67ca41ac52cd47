"""Payment views: payments per invoice, with invoice and customer context, and per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions.ordering import rank_within
from arledger.sources.ledger import Ledger
from arledger.sources.schemas import MONEY


def invoice_payments(ledger: Ledger, keys: DataFrame | None = None) -> DataFrame:
    """Payments of the key invoices, newest first per invoice, with each invoice's total paid.

    ``keys`` holds ``invoice_id``; by default the invoices named in payment requests.
    """
    if keys is None:
        keys = ledger.invoice_requests.filter(F.col("kind") == "payment").select("invoice_id")
    keys = keys.select(F.col("invoice_id").alias("__k")).distinct()
    pay = ledger.payments.join(keys, F.col("invoice_id") == F.col("__k"), "left_semi").select(
        "id", "invoice_id", "amount", "payment_date", "payment_method", "reference_number"
    )
    # An invoice has few payments; a per-invoice window is a small group.
    w = Window.partitionBy("invoice_id").orderBy(F.col("payment_date").desc_nulls_last(), F.col("id").desc())
    return pay.withColumns(
        {
            "rank": F.row_number().over(w).cast("int"),
            "invoice_total_paid": F.sum("amount").over(Window.partitionBy("invoice_id")).cast(MONEY),
        }
    )


INVOICE_PAYMENTS_SQL = """
SELECT id, invoice_id, amount, payment_date, payment_method, reference_number,
       CAST(row_number() OVER (PARTITION BY invoice_id ORDER BY payment_date DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       CAST(sum(amount) OVER (PARTITION BY invoice_id) AS DECIMAL(20,6)) AS invoice_total_paid
FROM payments WHERE invoice_id IN (SELECT invoice_id FROM invoice_requests WHERE kind = 'payment')
"""


def _with_context(ledger: Ledger) -> DataFrame:
    inv = ledger.invoices.select(F.col("id").alias("__iid"), "invoice_number", "customer_id")
    cust = ledger.customers.select(F.col("id").alias("__cid"), "name", "surname")
    return (
        ledger.payments.join(inv, F.col("invoice_id") == F.col("__iid"))
        .join(cust, F.col("customer_id") == F.col("__cid"))
        .drop("__iid", "__cid")
    )


def payment_details(ledger: Ledger) -> DataFrame:
    """Each payment with its invoice number and the paying customer's id, name and surname."""
    return _with_context(ledger).select(
        "id", "invoice_id", "amount", "payment_date", "payment_method", "invoice_number", "customer_id", "name", "surname"
    )


PAYMENT_DETAILS_SQL = """
SELECT p.id, p.invoice_id, p.amount, p.payment_date, p.payment_method, i.invoice_number, i.customer_id, c.name, c.surname
FROM payments p JOIN invoices i ON i.id = p.invoice_id JOIN customers c ON c.id = i.customer_id
"""


def payment_history(ledger: Ledger) -> DataFrame:
    """Per customer, every payment on its invoices, newest first (a hot customer is split by range)."""
    rows = _with_context(ledger).select(
        F.col("id").alias("payment_id"), "customer_id", "invoice_id", "invoice_number", "payment_date", "amount",
        "payment_method", "reference_number",
    )
    return rank_within(rows, ["customer_id"], [F.col("payment_date").desc_nulls_last(), F.col("payment_id").desc()])


PAYMENT_HISTORY_SQL = """
SELECT p.id AS payment_id, i.customer_id, p.invoice_id, i.invoice_number, p.payment_date, p.amount, p.payment_method,
       p.reference_number,
       CAST(row_number() OVER (PARTITION BY i.customer_id ORDER BY p.payment_date DESC NULLS LAST, p.id DESC) AS INTEGER) AS rank
FROM payments p JOIN invoices i ON i.id = p.invoice_id JOIN customers c ON c.id = i.customer_id
"""
