"""The whole invoice feed as one run, in order per invoice.

A request's outcome depends on what became of the requests before it: a payment on a deleted draft
or an edit of a sent invoice is refused. Checks that need no history are columns; what is left is
one ordered pass per invoice that holds one invoice's state at a time. The pass only records which
request an invoice's lines and header come from, so item text never reaches Python.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.functions.status import INVOICE_STATUSES, PAYMENT_METHODS
from arledger.operators import billing, posting
from arledger.operators.tenants import may_write
from arledger.sources.items import parse_item_text
from arledger.sources.ledger import Ledger
from arledger.sources.schemas import RATE

OUTCOME_SCHEMA = (
    "request_id long, seq long, invoice_id long, kind string, requested_at timestamp_ntz, decision string, reason string, "
    "amount decimal(20,6), method string, previous_status string, status string, subtotal decimal(20,6), tax_amount decimal(20,6), "
    "total_amount decimal(20,6), amount_paid decimal(20,6), balance_due decimal(20,6), due_date timestamp_ntz, "
    "paid_date timestamp_ntz, owner string, rate decimal(5,4), lines_from string, created_by string"
)
ARROW_TYPES = {
    "long": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"), "decimal(20,6)": pa.decimal128(20, 6), "decimal(5,4)": pa.decimal128(5, 4),
}
OUTCOMES = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (f.split() for f in OUTCOME_SCHEMA.split(", "))])


@dataclass
class DraftState(posting.InvoiceState):
    """An invoice's posting state with what edits change and where its lines come from."""

    owner: str | None = None
    owner_rate: Decimal | None = None
    subtotal: Decimal | None = None
    tax: Decimal | None = None
    due_date: object = None
    rate: Decimal | None = None
    lines_from: str | None = None
    created_by: str | None = None


def first_state(row) -> DraftState:
    s = posting.initial_state(row)
    return DraftState(
        s.found, s.total, s.paid, s.balance, s.status, s.paid_date, row.owner, row.owner_rate, row.subtotal, row.tax_amount, row.due_date
    )


def price(state: DraftState, row, rate: Decimal) -> None:
    """Put the request's lines on the invoice at ``rate``."""
    state.rate, state.lines_from = rate, str(row.request_id)
    state.subtotal = row.lines_subtotal
    state.tax = (state.subtotal * rate).quantize(posting.SIX, ROUND_HALF_UP)
    state.total = state.subtotal + state.tax
    state.balance = state.total - state.paid


def step(state: DraftState, row) -> tuple[DraftState, str | None, Decimal | None]:
    """The invoice after one request, with the reason of a refusal (or 'unchanged') and the amount paid."""
    if row.pre_reason is not None:
        return state, row.pre_reason, None
    if row.kind == "create":
        if state.found:
            return state, "exists", None
        new = DraftState(True, None, Decimal(0), None, "draft", None, row.new_owner, row.new_owner_rate)
        new.due_date, new.created_by = row.new_due, str(row.request_id)
        price(new, row, row.new_rate)
        return new, None, None
    if not state.found or (row.user_id is not None and row.user_id != state.owner):
        return state, "not_found", None
    if row.kind in ("edit", "delete") and state.status != "draft":
        return state, "not_draft", None
    if row.late_reason is not None:
        return state, row.late_reason, None
    if row.kind == "delete":
        return DraftState(False, None, None, None, None, None), None, None
    if row.kind == "edit":
        price(state, row, state.owner_rate)
        state.due_date = state.due_date if row.new_due is None else row.new_due
        return state, None, None
    _, reason, amount = posting.step(state, row)
    return state, reason, amount


def plain_values(column: pa.Array) -> list:
    """The values with None for nulls; by way of numpy, as ``to_pylist`` makes a scalar object of each value first."""
    if pa.types.is_integer(column.type) and column.null_count:
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_numpy(zero_copy_only=False).tolist()


def plain_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows as named tuples of plain values; times, which are only passed on, stay whole microseconds."""
    columns = [c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in batch.columns]
    return map(namedtuple("Row", batch.schema.names)._make, zip(*map(plain_values, columns), strict=True))


def outcome_batch(rows: list[tuple]) -> pa.RecordBatch:
    arrays = [
        pa.array(values, pa.int64()).cast(field.type) if pa.types.is_timestamp(field.type) else pa.array(values, field.type)
        for values, field in zip(zip(*rows, strict=True), OUTCOMES, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=OUTCOMES)


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk requests sorted by (invoice_id, seq, request_id); copies of a request are neighbours and count once.

    Requests without an invoice id have nothing to do with each other.
    """
    invoice, state, last = None, None, None
    for batch in batches:
        out = []
        for row in plain_rows(batch):
            if row.invoice_id is None or row.invoice_id != invoice:
                invoice, state, last = row.invoice_id, first_state(row), None
            if row.request_id == last:
                continue
            last, before = row.request_id, state.status
            state, reason, amount = step(state, row)
            decision = "accepted" if reason in (None, "unchanged") else "rejected"
            out.append((
                row.request_id, row.seq, row.invoice_id, row.kind, row.requested_at, decision, reason, amount,
                row.method if amount is not None else None, before, state.status, state.subtotal, state.tax, state.total, state.paid,
                state.balance, state.due_date, state.paid_date, state.owner, state.rate, state.lines_from, state.created_by,
            ))
        if out:
            yield outcome_batch(out)


def _vat(user: Column, rate: Column) -> Column:
    return F.when(user.isNull(), F.lit("0.15")).otherwise(F.coalesce(rate, F.lit(0))).cast(RATE)


def prepare(ledger: Ledger) -> DataFrame:
    """Each request with its history-free checks, the price of its lines and its invoice's snapshot."""
    user = ledger.users.select(
        F.col("id").alias("__uid"),
        F.struct("role", "subscription_status", "trial_ends_at").alias("__tenant"),
    )
    cust = ledger.customers.select(
        F.col("id").alias("__cid"), F.col("owner_user_id").alias("__cowner"), F.col("is_active").alias("__cactive")
    )
    kind = F.col("kind")
    create = kind == "create"
    req = (
        ledger.invoice_requests.withColumn("__lines", F.when(kind.isin("create", "edit"), parse_item_text(F.col("items_text"))))
        .join(user, F.col("user_id") == F.col("__uid"), "left")
        # Only creates name a customer, so the others spread evenly instead of meeting on null.
        .join(cust, F.when(create, F.col("customer_id")) == F.col("__cid"), "left")
    )
    lines, due = F.col("__lines"), billing.parse_iso_date(F.col("due_date"))
    due_days, create_reason = billing.create_checks()
    bad_edit = (F.size(lines) == 0) | F.exists(lines, lambda x: ~x["ok"] | (x["item_description"] == "") | (x["quantity"] <= 0) | (x["unit_price"] < 0))
    allowed = may_write(F.col("__tenant.role"), F.col("__tenant.subscription_status"), F.col("__tenant.trial_ends_at"), F.col("requested_at"))
    method, target = F.lower(tx.ustrip("payment_method")), F.lower(tx.ustrip("status"))
    method = F.when(kind == "settle", F.coalesce(method, F.lit("bank_transfer"))).otherwise(method)
    bad_method = ~F.coalesce(method.isin(*PAYMENT_METHODS), F.lit(False))
    early = (
        F.when(F.col("__uid").isNotNull() & ~allowed, F.lit("locked"))
        .when(create, create_reason)
        .when((kind == "edit") & F.coalesce(bad_edit, F.lit(True)), F.lit("items"))
        .when((kind == "payment") & bad_method, F.lit("method"))
        .when((kind == "payment") & ~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("amount"))
        .when((kind == "status") & ~F.coalesce(target.isin(*INVOICE_STATUSES), F.lit(False)), F.lit("status"))
    )
    late = F.when((kind == "edit") & ~tx.is_blank("due_date") & due.isNull(), F.lit("due_date")).when((kind == "settle") & bad_method, F.lit("method"))
    checked = req.select(
        "request_id", "seq", "invoice_id", "kind", "requested_at", "user_id", "amount", method.alias("method"), target.alias("target"),
        early.alias("pre_reason"), late.alias("late_reason"), billing.line_money(lines, F.lit(0).cast(RATE))[0].alias("lines_subtotal"),
        F.when(create, F.timestamp_add("DAY", due_days, F.col("requested_at"))).otherwise(due.cast("timestamp_ntz")).alias("new_due"),
        F.when(create, F.coalesce("user_id", "__cowner")).alias("new_owner"),
    )
    rates = billing.profile_rates(ledger)
    new_rates = rates.select(F.col("__ruid").alias("__nuid"), F.col("__rate").alias("__nrate"))
    inv = ledger.invoices.join(rates, F.col("owner_user_id") == F.col("__ruid"), "left").select(
        F.col("id").alias("__iid"), F.lit(True).alias("found"), F.col("owner_user_id").cast("string").alias("owner"),
        _vat(F.col("owner_user_id"), F.col("__rate")).alias("owner_rate"), "subtotal", "tax_amount", "total_amount", "amount_paid",
        "balance_due", "status", "due_date", "paid_date",
    )
    return (
        checked.join(new_rates, F.col("new_owner") == F.col("__nuid"), "left")
        .withColumns({
            "new_owner_rate": _vat(F.col("new_owner"), F.col("__nrate")), "new_rate": _vat(F.col("user_id"), F.col("__nrate")),
            "new_owner": F.col("new_owner").cast("string"), "user_id": F.col("user_id").cast("string"),
        })
        .repartition("invoice_id")
        .join(inv, F.col("invoice_id") == F.col("__iid"), "left")
        .withColumn("found", F.coalesce("found", F.lit(False)))
        .drop("__nuid", "__nrate", "__iid")
    )


def _lifecycle_audit(changes: DataFrame) -> DataFrame:
    """Audit rows of created, edited and deleted drafts; new ones with their number and customer."""
    event = F.when(F.col("kind") == "create", F.lit("invoice_created")).when(F.col("kind") == "edit", F.lit("invoice_updated"))
    return changes.filter(F.col("kind").isin("create", "edit", "delete")).select(
        event.otherwise(F.lit("invoice_deleted")).alias("event_type"), F.lit("invoice").alias("entity_type"),
        F.col("invoice_id").alias("entity_id"), F.lit("system").alias("actor"), F.lit("system").alias("source"),
        F.to_json(F.struct(F.lit("draft").alias("status"), "total_amount")).alias("details_json"), F.col("requested_at").alias("created_at"),
    )


def invoice_feed_run(ledger: Ledger) -> dict[str, DataFrame]:
    """Apply creates, edits, deletes, payments, settlements and status changes in (seq, request_id) order per invoice.

    Requests of tenants that may not write at that time are refused as 'locked'. Returns the
    decisions, all changed tables, the day counters, audit rows and rejects.
    """
    outcomes = freeze(prepare(ledger).sortWithinPartitions("invoice_id", "seq", "request_id").mapInArrow(fold, OUTCOME_SCHEMA))
    changes = outcomes.filter((F.col("decision") == "accepted") & F.col("reason").isNull())
    counters = ledger.tables.get("invoice_sequences")
    numbered = freeze(billing.number_invoices(changes.filter(F.col("kind") == "create"), ledger.invoices, counters))
    state = ("status", "subtotal", "tax_amount", "total_amount", "amount_paid", "balance_due", "due_date", "paid_date")
    final = freeze(
        changes.groupBy(F.col("invoice_id").alias("__iid")).agg(
            F.max_by(F.struct(*state, "requested_at", "owner", "rate", "lines_from", "created_by"), F.struct("seq", "request_id")).alias("s")
        )
    )
    # An invoice's header comes from the request that made it, its text and lines from the last edit.
    header = ledger.invoice_requests.select("request_id", "customer_id", F.col("requested_at").alias("made_at")).dropDuplicates(["request_id"])
    text = ledger.invoice_requests.filter(F.col("kind").isin("create", "edit")).dropDuplicates(["request_id"]).select(
        F.col("request_id").alias("__text"), F.substring("description", 1, 200).alias("__desc"), "items_text", F.col("requested_at").alias("__text_at")
    )
    live = final.filter(F.col("s.status").isNotNull())
    texts = live.join(text, F.col("s.lines_from").cast("bigint") == F.col("__text"))
    blank_to_null = F.when(F.col("__desc") != "", F.col("__desc"))
    made = (
        texts.filter(F.col("s.created_by").isNotNull())
        .join(header, F.col("s.created_by").cast("bigint") == F.col("request_id"))
        .join(numbered.select(F.col("request_id").alias("__nid"), "invoice_number"), F.col("request_id") == F.col("__nid"))
    )
    values = {
        "id": F.col("__iid"), "owner_user_id": F.col("s.owner"), "customer_id": F.col("customer_id"), "invoice_number": F.col("invoice_number"),
        "description": blank_to_null, "currency": F.lit("ZAR"), "invoice_date": F.col("made_at"), "created_at": F.col("made_at"),
        "updated_at": F.col("s.requested_at"),
    } | {c: F.col(f"s.{c}") for c in state}
    fields = ledger.invoices.schema.fields
    new_invoices = made.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    edited = texts.select(F.col("__iid").alias("__eid"), blank_to_null.alias("__new_desc"))
    old = ledger.invoices.join(final, F.col("id") == F.col("__iid"), "left").join(edited, F.col("id") == F.col("__eid"), "left")
    touched = F.col("__iid").isNotNull()
    updates = {c: F.col(f"s.{c}") for c in state} | {"updated_at": F.col("s.requested_at")}
    kept = old.filter(~touched | (F.col("s.status").isNotNull() & F.col("s.created_by").isNull())).select(*[
        F.when(F.col("__eid").isNotNull(), F.col("__new_desc")).otherwise(F.col(c)).alias(c) if c == "description"
        else F.when(touched, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
        for c in ledger.invoices.columns
    ])
    # Read to find the months to write and again to write them, but parsed once.
    lines = freeze(billing.item_rows(texts.select(
        F.col("__iid").alias("invoice_id"), F.col("s.rate").alias("rate"), F.col("__text_at").alias("requested_at"),
        parse_item_text(F.col("items_text")).alias("__lines"),
    )))
    replaced = final.filter(F.col("s.status").isNull() | F.col("s.lines_from").isNotNull()).select("__iid")
    posted = posting.posted_payments(posting.last_payment_id(ledger.payments), outcomes, ledger.invoice_requests)
    added = posting.payment_rows(posted)
    return {
        "decisions": outcomes.drop("owner", "rate", "lines_from", "created_by"),
        "invoices": kept.unionByName(new_invoices),
        "invoice_items": ledger.invoice_items.join(replaced, F.col("invoice_id") == F.col("__iid"), "left_anti").unionByName(lines),
        "changed_invoices": final.select(F.col("__iid").alias("id")),
        "new_payments": added,
        "payments": ledger.payments.unionByName(added),
        "invoice_sequences": billing.latest_counters(billing.day_counters(numbered), counters),
        "audit": posting.posting_audit(outcomes, posted).unionByName(_lifecycle_audit(changes)),
        "rejects": outcomes.filter(F.col("decision") == "rejected").select("request_id", "invoice_id", "kind", "reason"),
    }
