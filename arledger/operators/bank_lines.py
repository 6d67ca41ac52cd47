"""Matching bank statement lines to the invoices that they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.functions.ordering import global_rank
from arledger.sources.ledger import Ledger

# An invoice number as people type it: any case, with a hyphen, spaces or nothing between its parts.
NUMBER = r"(?i)INV(?:-| *)([0-9]{8})(?:-| *)([0-9]{3,})"


def match_bank_lines(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Each bank line (line_id, tenant_id, amount, paid_at, text) with the invoice that it pays, if exactly one fits.

    ``matched_by`` is ``number`` if the text names an invoice of the tenant. Otherwise it is ``payer`` if an invoice over
    the same amount, not younger than the payment, belongs to a customer whose surname stands in the text. Drafts and
    cancelled invoices never match. Lines without tenant match invoices without owner.
    """
    issued = ledger.invoices.filter(~F.coalesce(F.col("status").isin("draft", "cancelled"), F.lit(False))).select(
        "id", "customer_id", "invoice_number", "total_amount", "invoice_date", F.col("owner_user_id").alias("owner")
    )
    same_tenant = F.col("tenant_id").eqNullSafe(F.col("owner"))

    numbers = issued.groupBy("owner", "invoice_number").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("by_number")).filter("n = 1")
    part = lambda i: F.regexp_extract("text", NUMBER, i)
    named = lines.withColumn("number", F.when(part(1) != "", F.concat_ws("-", F.lit("INV"), part(1), part(2))))
    named = freeze(named.join(numbers.drop("n"), same_tenant & (F.col("number") == F.col("invoice_number")), "left").select(*lines.columns, "by_number"))

    # Of the invoices of one surname over one amount, the two oldest tell whether exactly one is old enough.
    surnames = ledger.customers.select(F.col("id").alias("customer_id"), F.lower(tx.ustrip("surname")).alias("surname")).filter("surname != ''")
    group = ["owner", "total_amount", "surname"]
    oldest = F.row_number().over(Window.partitionBy(*group).orderBy("invoice_date", "id"))
    payers = issued.join(surnames, "customer_id").withColumn("k", oldest).filter("k <= 2").groupBy(*group).agg(
        F.min(F.when(F.col("k") == 1, F.col("id"))).alias("oldest"),
        *[F.min(F.when(F.col("k") == k, F.col("invoice_date"))).alias(f"date{k}") for k in (1, 2)],
    )
    fits = same_tenant & (F.col("amount") == F.col("total_amount")) & (F.col("date1") <= F.col("paid_at")) & F.contains(F.lower("text"), F.col("surname"))
    one = F.sum(F.when(F.col("date2") <= F.col("paid_at"), 2).otherwise(1)) == 1
    paid_by = named.filter("by_number IS NULL").join(payers, fits).groupBy("line_id").agg(one.alias("one"), F.min("oldest").alias("by_payer"))
    return named.join(paid_by.filter("one").drop("one"), "line_id", "left").select(
        *lines.columns, F.coalesce("by_number", "by_payer").alias("invoice_id"),
        F.when(F.col("by_number").isNotNull(), "number").when(F.col("by_payer").isNotNull(), "payer").alias("matched_by"),
    )


def bank_posting(ledger: Ledger, lines: DataFrame) -> dict[str, DataFrame]:
    """Bank lines as new payment requests for the posting jobs, the lines left for review, and all ``matches``."""
    matches = freeze(match_bank_lines(ledger, lines))
    last = ledger.invoice_requests.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(f"last_{c}") for c in ("request_id", "seq")])
    # The last ids are one row.
    ranked = global_rank(matches.filter("invoice_id IS NOT NULL"), [F.col("line_id").asc()], "n").crossJoin(F.broadcast(last))
    known = {
        "request_id": F.col("last_request_id") + F.col("n"), "seq": F.col("last_seq") + F.col("n"), "user_id": F.col("tenant_id"),
        "requested_at": F.col("paid_at"), "kind": F.lit("payment"), "invoice_id": F.col("invoice_id"), "amount": F.col("amount"),
        "payment_method": F.lit("bank_transfer"), "reference_number": F.col("text"),
    }
    fields = ledger.invoice_requests.schema.fields
    requests = ranked.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    return {"matches": matches, "new_invoice_requests": requests, "unmatched": matches.filter("invoice_id IS NULL")}
