"""Posting the invoice command feed: payments, settle-in-full requests and status changes.

The rules are order-dependent per invoice (a rejected payment leaves the balance alone, so
acceptance is not a running sum), so the feed is folded per invoice in ``seq`` order:

1. Stateless checks (method, amount, unknown status, unknown or foreign invoice) run as
   Spark expressions after one join to the invoice snapshot.
2. Rows are hash-partitioned by invoice. Invoices with few requests, which are nearly all, are
   folded by Spark expressions (``short_posting``). The others are sorted by (invoice, seq) inside
   each partition, and one ``mapInPandas`` pass walks them in order, carrying one invoice's state at a
   time. Memory stays at one Arrow batch however many requests an invoice has.
3. Decisions become new payments, updated invoices and audit rows with ordinary joins.

The same step function drives the streaming job, so both give the same decisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.functions.ordering import global_rank
from arledger.functions.status import ALLOWED_TRANSITIONS, INVOICE_STATUSES, PAYMENT_METHODS
from arledger.operators.short_posting import fold_short
from arledger.sources.ledger import Ledger
from arledger.sources.schemas import MONEY

# Invoices with at most so many requests are folded by Spark expressions.
SHORT = 50
CENT = Decimal("0.01")
SIX = Decimal("0.000001")

FOLD_INPUT = [
    "request_id", "seq", "invoice_id", "kind", "requested_at", "amount", "method", "target", "pre_reason",
    "found", "total_amount", "amount_paid", "balance_due", "status", "paid_date",
]

DECISION_SCHEMA = (
    "request_id long, seq long, invoice_id long, kind string, decision string, reason string, "
    "amount decimal(20,6), method string, amount_paid decimal(20,6), balance_due decimal(20,6), "
    "status string, paid_date timestamp_ntz, previous_status string, requested_at timestamp_ntz"
)


@dataclass
class InvoiceState:
    """The state of one invoice while its requests are folded."""

    found: bool
    total: Decimal | None
    paid: Decimal | None
    balance: Decimal | None
    status: str | None
    paid_date: object


def _dec(v) -> Decimal | None:
    if v is None or (isinstance(v, float) and v != v):
        return None
    return v if isinstance(v, Decimal) else Decimal(str(v))


def none_if_missing(v):
    if v is None or isinstance(v, (str, int, Decimal)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def initial_state(row) -> InvoiceState:
    """Snapshot state: null amount_paid is 0; null balance_due is total minus paid."""
    if not bool(row.found):
        return InvoiceState(False, None, None, None, None, None)
    total = _dec(none_if_missing(row.total_amount))
    paid = _dec(none_if_missing(row.amount_paid)) or Decimal(0)
    bal = _dec(none_if_missing(row.balance_due))
    if bal is None and total is not None:
        bal = total - paid
    return InvoiceState(True, total, paid, bal, none_if_missing(row.status), none_if_missing(row.paid_date))


def step(state: InvoiceState, row, settle_balance: bool = False) -> tuple[str, str | None, Decimal | None]:
    """Apply one request to ``state`` in place; return (decision, reason, payment amount).

    A settle request pays the invoice total (so it fails after a part payment), or the current
    balance with ``settle_balance``.
    """
    pre = none_if_missing(row.pre_reason)
    if pre is not None:
        return "rejected", pre, None
    if row.kind in ("payment", "settle"):
        if row.kind == "settle":
            amount = state.balance if settle_balance else state.total
        else:
            amount = _dec(none_if_missing(row.amount))
        if row.kind == "settle" and (amount is None or amount <= 0):
            return "rejected", "amount", None
        if state.status in ("cancelled", "paid", "draft"):
            return "rejected", state.status, None
        new_paid = state.paid + amount
        if new_paid > state.total + CENT:
            return "rejected", "overpayment", None
        state.paid = new_paid
        state.balance = state.total - new_paid
        if abs(state.balance) < CENT:
            state.status, state.paid_date = "paid", none_if_missing(row.requested_at)
        else:
            state.status, state.paid_date = "partial", None
        return "accepted", None, amount
    target = row.target
    if target == state.status:
        return "accepted", "unchanged", None
    if target not in ALLOWED_TRANSITIONS.get(state.status, ()):
        return "rejected", "transition", None
    bal = state.balance if state.balance is not None else Decimal(0)
    if target == "paid" and bal > CENT:
        return "rejected", "balance", None
    if target == "partial" and not (state.paid > 0 and bal > CENT):
        return "rejected", "balance", None
    state.status = target
    state.paid_date = none_if_missing(row.requested_at) if target == "paid" else None
    return "accepted", None, None


def six_places(v: Decimal | None) -> Decimal | None:
    return None if v is None else v.quantize(SIX)


def decide(state: InvoiceState, row, settle_balance: bool = False) -> dict:
    """One decision row: the request, its outcome and the invoice's state after it."""
    before = state.status
    decision, reason, amount = step(state, row, settle_balance)
    return {
        "request_id": row.request_id, "seq": row.seq, "invoice_id": row.invoice_id, "kind": row.kind,
        "decision": decision, "reason": reason, "amount": six_places(amount),
        "method": none_if_missing(row.method) if amount is not None else None,
        "amount_paid": six_places(state.paid) if state.found else None,
        "balance_due": six_places(state.balance) if state.found else None,
        "status": state.status if state.found else None,
        "paid_date": state.paid_date if state.found else None,
        "previous_status": before if state.found else None,
        "requested_at": none_if_missing(row.requested_at),
    }


_OUT_COLUMNS = [f.split()[0] for f in DECISION_SCHEMA.split(", ")]


def fold_sorted(batches: Iterator[pd.DataFrame], settle_balance: bool = False) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by (invoice_id, seq, request_id); a group may span batches.

    Redelivered copies of a request are identical, so they sit next to each other in this
    order and all but the first are skipped.
    """
    current, state, last_request = None, None, None
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.invoice_id != current:
                current, state, last_request = row.invoice_id, initial_state(row), None
            if row.request_id == last_request:
                continue
            last_request = row.request_id
            out.append(decide(state, row, settle_balance))
        yield pd.DataFrame(out, columns=_OUT_COLUMNS)


def invoice_commands(requests: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """The feed's requests of ``kinds``, hash-partitioned by invoice.

    Redelivered copies are kept here and dropped by the fold, so the feed is shuffled once: the
    join to the invoice snapshot and the fold both use this partitioning.
    """
    return requests.filter(F.col("kind").isin(*kinds)).repartition("invoice_id")


def pre_checks(commands: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join each command to its invoice's snapshot and run the order-independent checks."""
    inv = invoices.select(
        F.col("id").alias("__iid"), F.col("owner_user_id").alias("__owner"), "total_amount", "amount_paid",
        "balance_due", "status", "paid_date", F.lit(True).alias("found"),
    )
    j = commands.select(
        "request_id", "seq", "user_id", "invoice_id", "kind", "requested_at", "amount",
        F.col("payment_method").alias("__method"), F.col("status").alias("__target"),
    ).join(inv, F.col("invoice_id") == F.col("__iid"), "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    foreign = F.col("user_id").isNotNull() & ~F.coalesce(F.col("__owner") == F.col("user_id"), F.lit(False))
    not_found = ~found | foreign
    method = F.lower(tx.ustrip(F.col("__method")))
    method = F.when(F.col("kind") == "settle", F.coalesce(method, F.lit("bank_transfer"))).otherwise(method)
    target = F.lower(tx.ustrip(F.col("__target")))
    is_pay = F.col("kind").isin("payment", "settle")
    pre = (
        F.when((F.col("kind") == "settle") & not_found, F.lit("not_found"))
        .when(is_pay & ~F.coalesce(method.isin(*PAYMENT_METHODS), F.lit(False)), F.lit("method"))
        .when((F.col("kind") == "payment") & ~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("amount"))
        .when((F.col("kind") == "status") & ~F.coalesce(target.isin(*INVOICE_STATUSES), F.lit(False)), F.lit("status"))
        .when(not_found, F.lit("not_found"))
    )
    return j.select(
        "request_id", "seq", "invoice_id", "kind", "requested_at", "amount", method.alias("method"),
        target.alias("target"), pre.alias("pre_reason"), found.alias("found"), "total_amount", "amount_paid",
        "balance_due", "status", "paid_date",
    )


def post(requests: DataFrame, invoices: DataFrame, kinds: tuple[str, ...], settle_balance: bool = False, short: int = SHORT) -> DataFrame:
    """Check the requests of ``kinds`` against the invoices and fold them per invoice; one decision row per request.

    Python only sees invoices with more than ``short`` requests. Where there are none, adaptive execution
    leaves that branch out.
    """
    count = requests.filter(F.col("kind").isin(*kinds)).groupBy(F.col("invoice_id").alias("__long")).agg(F.count(F.lit(1)).alias("n"))
    long = count.filter(F.col("n") > short).select("__long")
    checked = pre_checks(invoice_commands(requests, kinds), invoices).select(*FOLD_INPUT)
    same = F.col("invoice_id").eqNullSafe(F.col("__long"))
    ordered = checked.join(long, same, "left_semi").sortWithinPartitions("invoice_id", "seq", "request_id")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return fold_sorted(batches, settle_balance)

    many = ordered.mapInPandas(fold, DECISION_SCHEMA)
    return fold_short(checked.join(long, same, "left_anti"), settle_balance).select(*many.columns).unionByName(many)


def post_commands(ledger: Ledger, kinds: tuple[str, ...], settle_balance: bool = False) -> DataFrame:
    return post(ledger.invoice_requests, ledger.invoices, kinds, settle_balance)


def apply_payments(ledger: Ledger, settle_balance: bool = False) -> DataFrame:
    """Payment and settle requests posted per invoice in seq order, accepted or rejected."""
    d = post_commands(ledger, ("payment", "settle"), settle_balance)
    return d.select("request_id", "invoice_id", "decision", "reason", "amount_paid", "balance_due", "status")


def apply_status_changes(ledger: Ledger) -> DataFrame:
    """Manual status changes per invoice in seq order, by the state machine and balance guards."""
    d = post_commands(ledger, ("status",))
    return d.select("request_id", "invoice_id", "decision", "reason", "status", "paid_date")


def post_invoice_events(ledger: Ledger) -> DataFrame:
    """The whole command feed (payments, settles, status changes) interleaved per invoice."""
    return post_commands(ledger, ("payment", "settle", "status"))


FIGURES = ("amount_paid", "balance_due", "status", "paid_date")


def last_figures(decisions: DataFrame) -> DataFrame:
    """Each changed invoice's figures after its last accepted request, and that request's time."""
    changes = decisions.filter((F.col("decision") == "accepted") & F.col("reason").isNull())
    last = changes.groupBy("invoice_id").agg(F.max_by(F.struct(*FIGURES, "requested_at"), "seq").alias("__s"))
    return last.select("invoice_id", "__s.*")


def with_figures(invoices: DataFrame, figures: DataFrame) -> DataFrame:
    """The invoice table with the given figures of changed invoices."""
    last = figures.select(F.col("invoice_id").alias("__iid"), F.struct(*FIGURES, F.col("requested_at").alias("updated_at")).alias("__s"))
    pick = lambda c: F.when(F.col("__s").isNotNull(), F.col(f"__s.{c}")).otherwise(F.col(c)).alias(c)
    joined = invoices.join(last, F.col("id") == F.col("__iid"), "left")
    return joined.select(*[pick(c) if c in (*FIGURES, "updated_at") else F.col(c) for c in invoices.columns])


def posted_payments(last_id: int, decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """The decisions that made a payment, with the payment's id, reference and notes.

    Ids follow ``last_id`` in feed order, and payments and audit rows name the same payment.
    """
    acc = decisions.filter((F.col("decision") == "accepted") & F.col("amount").isNotNull())
    req = requests.select(F.col("request_id").alias("__rid"), "reference_number", "notes").dropDuplicates(["__rid"])
    rows = acc.join(req, F.col("request_id") == F.col("__rid"), "left").drop("__rid")
    ranked = global_rank(rows, [F.col("seq").asc(), F.col("request_id").asc()], "__n")
    return ranked.withColumn("payment_id", F.lit(last_id) + F.col("__n")).drop("__n")


def last_payment_id(payments: DataFrame) -> int:
    return payments.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def payment_rows(posted: DataFrame) -> DataFrame:
    """Rows of the payments table."""
    return posted.select(
        F.col("payment_id").alias("id"), "invoice_id", F.col("amount").cast(MONEY).alias("amount"),
        F.col("requested_at").alias("payment_date"), F.col("method").alias("payment_method"), "reference_number",
        "notes", F.col("requested_at").alias("created_at"),
    )


def posting_audit(decisions: DataFrame, posted: DataFrame) -> DataFrame:
    """payment_recorded rows for new payments and invoice_status_updated rows for changes."""
    row = lambda event, details: [
        F.lit(event).alias("event_type"), F.lit("invoice").alias("entity_type"), F.col("invoice_id").alias("entity_id"),
        F.lit("system").alias("actor"), F.lit("system").alias("source"),
        F.to_json(details, {"ignoreNullFields": "false"}).alias("details_json"), F.col("requested_at").alias("created_at"),
    ]
    paid = F.struct("payment_id", "amount", "method", F.col("status").alias("status_after"), "balance_due", "request_id")
    changed = decisions.filter((F.col("kind") == "status") & (F.col("decision") == "accepted") & F.col("reason").isNull())
    moved = F.struct(F.col("previous_status").alias("from_status"), F.col("status").alias("to_status"))
    return posted.select(*row("payment_recorded", paid)).unionByName(changed.select(*row("invoice_status_updated", moved)))


def posting_run(ledger: Ledger, kinds: tuple[str, ...] = ("payment", "settle", "status")) -> dict[str, DataFrame]:
    """Post the feed and return the decisions, the updated invoices, the payments with the new
    ones appended, the audit rows and the rejects."""
    decisions = freeze(post_commands(ledger, kinds))
    posted = posted_payments(last_payment_id(ledger.payments), decisions, ledger.invoice_requests)
    added = payment_rows(posted)
    figures = last_figures(decisions)
    return {
        "decisions": decisions,
        "invoices": with_figures(ledger.invoices, figures),
        "changed_invoices": figures.select(F.col("invoice_id").alias("id")),
        "new_payments": added,
        "payments": ledger.payments.unionByName(added),
        "audit": posting_audit(decisions, posted),
        "rejects": decisions.filter(F.col("decision") == "rejected"),
    }
