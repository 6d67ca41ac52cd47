"""Invoices and payments kept current from the invoice command stream.

Each micro-batch is posted like the whole feed is in a batch run (``operators.posting``), on the invoices
as the batches before left them. Its decisions, payments and audit rows are added to logs, and the
new figures of the invoices it changed to a state of one row per invoice (``streaming.batches``). Within a
micro-batch an invoice's requests are taken in seq order, between micro-batches in arrival order.

The only thing the stream itself remembers are the ids of requests that arrived in the last
``redelivered_within``. Copies that arrive in that time are dropped; the ids are forgotten afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arledger.operators import posting
from arledger.sources import schemas as S
from arledger.streaming.batches import BatchStore

KINDS = ("payment", "settle", "status")
FIGURES = "invoice_id bigint, amount_paid decimal(20,6), balance_due decimal(20,6), status string, paid_date timestamp_ntz, requested_at timestamp_ntz"
AUDIT = StructType([f for f in S.AUDIT_LOGS if f.name != "id"])


def invoice_store(spark: SparkSession, folder: str) -> BatchStore:
    """The tables that the stream keeps under ``folder``."""
    return BatchStore(spark, folder, FIGURES, "invoice_id")


def start_invoice_ledger(
    commands: DataFrame, invoices: DataFrame, payments: DataFrame, folder: str, checkpoint_dir: str,
    redelivered_within: str = "7 days", available_now: bool = True,
) -> StreamingQuery:
    """Post the stream of invoice requests on the given invoices and payments; results are kept under ``folder``."""
    store = invoice_store(commands.sparkSession, folder)
    marks = store.last["marks"] or {"payment_id": posting.last_payment_id(payments)}

    def on_batch(rows: DataFrame, batch: int) -> None:
        nonlocal marks
        if batch <= store.last["batch"]:
            return
        run = store.begin()
        # Read back, the requests are an ordinary table that all later steps share.
        rows = store.add(run, "requests", rows)
        if rows.isEmpty():
            return
        now = posting.with_figures(invoices, store.state())
        decisions = store.add(run, "decisions", posting.post(rows, now, KINDS))
        posted = posting.posted_payments(marks["payment_id"], decisions, rows)
        added = store.add(run, "payments", posting.payment_rows(posted))
        store.add(run, "audit", posting.posting_audit(decisions, posted))
        marks = {"payment_id": added.agg(F.coalesce(F.max("id"), F.lit(marks["payment_id"]))).first()[0]}
        store.finish(batch, run, posting.last_figures(decisions), marks)

    known = commands.filter(F.col("kind").isin(*KINDS)).withColumn("arrived_at", F.current_timestamp())
    once = known.withWatermark("arrived_at", redelivered_within).dropDuplicatesWithinWatermark(["request_id"]).drop("arrived_at")
    writer = once.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request, with its invoice's figures after it."""
    return invoice_store(spark, folder).log("decisions", posting.DECISION_SCHEMA)


def current_invoices(invoices: DataFrame, folder: str) -> DataFrame:
    """The invoices that the stream started from, with the figures of its latest accepted requests."""
    return posting.with_figures(invoices, invoice_store(invoices.sparkSession, folder).state())


def current_payments(payments: DataFrame, folder: str) -> DataFrame:
    """The payments that the stream started from and those it accepted."""
    return payments.unionByName(invoice_store(payments.sparkSession, folder).log("payments", S.PAYMENTS))


def new_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the stream's payments and status changes, not yet numbered."""
    return invoice_store(spark, folder).log("audit", AUDIT)


def invoices_with_receipts(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each invoice with the number, sum and latest time of its payments."""
    paid = payments.groupBy(F.col("invoice_id").alias("__iid")).agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(S.MONEY).alias("received"), F.max("payment_date").alias("last_payment_at")
    )
    joined = invoices.join(paid, F.col("id") == F.col("__iid"), "left").drop("__iid")
    return joined.fillna(0, ["payment_count"]).withColumn("received", F.coalesce("received", F.lit(0).cast(S.MONEY)))
