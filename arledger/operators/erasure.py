"""Erasing the personal data of customers whose invoices must stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions.lineage import freeze
from arledger.sources.ledger import Ledger

CONTACT_FIELDS = ("company", "email", "phone", "address")
REQUEST_FIELDS = ("name", "surname", "id_number", *CONTACT_FIELDS, "changes")


def customers_to_erase(ledger: Ledger) -> DataFrame:
    """Ids of customers with invoices whose hard delete was asked for by their tenant or without a tenant."""
    asked = ledger.customer_requests.filter((F.col("kind") == "delete") & ~F.col("soft_delete")).select("customer_id", "user_id").distinct()
    named = F.col("id") == F.col("customer_id")
    allowed = F.col("user_id").isNull() | (F.col("user_id") == F.col("owner_user_id"))
    found = ledger.customers.select("id", "owner_user_id").join(asked, named & allowed, "left_semi").distinct()
    return found.join(ledger.invoices.select("customer_id"), named, "left_semi").select(F.col("id").alias("erased_id")).distinct()


def erase_customers(ledger: Ledger) -> dict[str, DataFrame]:
    """Customers, reminders, audit log and change feed without the personal data of erased customers, and ``erased_rows``.

    Ids, amounts, dates and the number of rows stay. An erased customer is inactive, and its identity number becomes
    ``ERASED-`` and its id, so that it stays unique. Audit rows about the customer, and those about reminders for its
    invoices, lose their details. Earlier ledger versions still hold the data until their folders are deleted.
    """
    erased = freeze(customers_to_erase(ledger))
    invoices = ledger.invoices.join(erased, F.col("customer_id") == F.col("erased_id"))
    subjects = erased.select(F.lit("customer").alias("__type"), F.col("erased_id").alias("__id"), "erased_id").unionByName(
        invoices.select(F.lit("invoice").alias("__type"), F.col("id").alias("__id"), "erased_id").distinct()
    )
    logged = (
        (F.col("entity_type") == F.col("__type")) & (F.col("entity_id") == F.col("__id"))
        & ((F.col("__type") == "customer") | (F.col("event_type") == "reminder_sent"))
    )
    of_customer = F.col("customer_id") == F.col("erased_id")
    found = {
        "customers": ledger.customers.join(erased, F.col("id") == F.col("erased_id"), "left"),
        "reminder_events": ledger.reminder_events.join(erased, of_customer, "left"),
        "audit_logs": ledger.audit_logs.join(subjects, logged, "left"),
        "customer_requests": ledger.customer_requests.join(erased, of_customer, "left"),
    }
    nothing = F.lit(None)
    replaced = {
        "customers": {
            "name": F.lit("Erased"), "surname": F.lit("Customer"), "id_number": F.concat(F.lit("ERASED-"), F.col("id").cast("string")),
            "is_active": F.lit(False), **dict.fromkeys(CONTACT_FIELDS, nothing),
        },
        "reminder_events": {"recipient_email": nothing},
        "audit_logs": {"details_json": nothing},
        "customer_requests": dict.fromkeys(REQUEST_FIELDS, nothing),
    }
    hit = F.col("erased_id").isNotNull()
    out = {
        name: rows.withColumns({c: F.when(hit, value).otherwise(F.col(c)) for c, value in replaced[name].items()}).select(ledger.table(name).columns)
        for name, rows in found.items()
    }
    listed = [
        rows.filter(hit).select(F.lit(name).alias("table_name"), F.col("request_id" if name == "customer_requests" else "id").alias("row_id"), F.col("erased_id").alias("customer_id"))
        for name, rows in found.items()
    ]
    # Only rows of erased customers are here; a request delivered twice is listed once.
    out["erased_rows"] = reduce(DataFrame.unionByName, listed).distinct()
    out["changed_customers"] = erased.select(F.col("erased_id").alias("id"))
    return out


ERASED_ROWS_SQL = """
WITH e AS (SELECT DISTINCT c.id FROM customers c JOIN customer_requests r ON r.customer_id = c.id
           WHERE r.kind = 'delete' AND NOT r.soft_delete AND (r.user_id IS NULL OR r.user_id = c.owner_user_id)
             AND c.id IN (SELECT customer_id FROM invoices)),
i AS (SELECT DISTINCT id, customer_id FROM invoices WHERE customer_id IN (SELECT id FROM e))
SELECT 'customers' AS table_name, id AS row_id, id AS customer_id FROM e
UNION SELECT 'reminder_events', id, customer_id FROM reminder_events WHERE customer_id IN (SELECT id FROM e)
UNION SELECT 'customer_requests', request_id, customer_id FROM customer_requests WHERE customer_id IN (SELECT id FROM e)
UNION SELECT 'audit_logs', id, entity_id FROM audit_logs WHERE entity_type = 'customer' AND entity_id IN (SELECT id FROM e)
UNION SELECT 'audit_logs', a.id, i.customer_id FROM audit_logs a JOIN i ON i.id = a.entity_id
      WHERE event_type = 'reminder_sent' AND entity_type = 'invoice'
"""
