"""Billing runs over the invoice command feed: create, edit and delete draft invoices.

Validation is a chain of Column conditions (first failure wins); item text is parsed inside
each request row; totals are exact decimals, never rounded to cents. Numbering runs per day
in seq order with a range-partitioned rank, so a busy day is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.functions.ordering import rank_within
from arledger.operators.tenants import tax_rate_for
from arledger.sources.items import parse_item_text
from arledger.sources.ledger import Ledger
from arledger.sources.schemas import MONEY, RATE

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NUMBER_PREFIX = "INV-"


def parse_iso_date(s: Column) -> Column:
    """A 'yyyy-MM-dd' calendar date, else null."""
    t = tx.ustrip(s)
    return F.when(t.rlike(ISO_DATE), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))))


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def line_money(lines: Column, rate: Column) -> tuple[Column, Column, Column]:
    """(subtotal, tax, total) of an array of parsed lines at ``rate``; exact, unrounded."""
    sub = F.aggregate(
        lines, F.lit(0).cast("decimal(38,6)"),
        lambda acc, x: (acc + x["quantity"].cast("decimal(10,0)") * x["unit_price"]).cast("decimal(38,6)"),
    )
    subtotal = _money(sub)
    tax = _money(subtotal * rate)
    return subtotal, tax, _money(subtotal + tax)


def profile_rates(ledger: Ledger) -> DataFrame:
    return ledger.business_profiles.select(F.col("user_id").alias("__ruid"), tax_rate_for(F.col("vat_number")).alias("__rate"))


def _existing_suffixes(invoices: DataFrame) -> DataFrame:
    """Highest numeric suffix already issued per day ('yyyyMMdd')."""
    num = F.col("invoice_number")
    day = F.regexp_extract(num, r"^INV-([0-9]{8})-", 1)
    suffix = F.regexp_extract(num, r"^INV-[0-9]{8}-([0-9]+)$", 1).try_cast("long")
    return (
        invoices.select(day.alias("__day"), suffix.alias("__suf"))
        .filter((F.col("__day") != "") & F.col("__suf").isNotNull())
        .groupBy("__day").agg(F.max("__suf").alias("__max"))
    )


def number_invoices(accepted: DataFrame, invoices: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """'INV-yyyyMMdd-NNN' per accepted request, in seq order after the day's highest number.

    The day's base is the larger of its highest existing suffix and its counter in
    ``counters`` (invoice_day, last_seq), when given; numbers of deleted drafts stay used.
    """
    day = F.date_format("requested_at", "yyyyMMdd")
    with_day = accepted.withColumn("__day", day)
    ranked = rank_within(with_day, ["__day"], [F.col("seq").asc(), F.col("request_id").asc()], "__n")
    base = _existing_suffixes(invoices)
    if counters is not None:
        base = (
            base.unionByName(counters.select(F.col("invoice_day").alias("__day"), F.col("last_seq").alias("__max")))
            .groupBy("__day").agg(F.max("__max").alias("__max"))
        )
    j = ranked.join(base, "__day", "left")
    n = F.coalesce(F.col("__max"), F.lit(0)) + F.col("__n")
    return j.withColumn("invoice_number", F.concat(F.lit(NUMBER_PREFIX), F.col("__day"), F.lit("-"), F.format_string("%03d", n))).drop(
        "__max", "__n"
    )


def day_counters(numbered: DataFrame) -> DataFrame:
    """The per-day counters after a billing run: the highest number issued per day."""
    suffix = F.regexp_extract("invoice_number", r"-([0-9]+)$", 1).cast("long")
    return numbered.groupBy(F.col("__day").alias("invoice_day")).agg(F.max(suffix).alias("last_seq"))


def latest_counters(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """The counters of all days, those without new invoices included."""
    if old is None:
        return new
    return new.unionByName(old.select("invoice_day", "last_seq")).groupBy("invoice_day").agg(F.max("last_seq").alias("last_seq"))


def create_checks() -> tuple[Column, Column]:
    """(days until due, first failed check) of a create request with its ``__lines`` and customer (``__c...``)."""
    lines = F.col("__lines")
    given = ~tx.is_blank(F.col("due_date"))
    due_iso = parse_iso_date(F.col("due_date"))
    days_from_date = F.greatest(F.lit(1), F.datediff(due_iso, F.to_date("requested_at")))
    due_days = F.when(given, days_from_date).otherwise(F.coalesce(F.col("due_days"), F.lit(30)))
    reason = (
        F.when((F.size(lines) == 0) | F.exists(lines, lambda x: ~x["ok"]), F.lit("items"))
        .when(
            F.col("__cid").isNull()
            | (F.col("user_id").isNotNull() & ~F.coalesce(F.col("__cowner") == F.col("user_id"), F.lit(False))),
            F.lit("customer"),
        )
        .when(~F.coalesce(F.col("__cactive"), F.lit(False)), F.lit("inactive"))
        .when((given & due_iso.isNull()) | ~due_days.between(1, 3650), F.lit("due_days"))
        .when(F.exists(lines, lambda x: tx.is_blank(x["item_description"]) | (x["quantity"] <= 0) | (x["unit_price"] < 0)), F.lit("line"))
    )
    return due_days, reason


def item_rows(priced: DataFrame) -> DataFrame:
    """Invoice lines from rows holding invoice_id, rate, requested_at and the parsed ``__lines``."""
    return priced.select("invoice_id", "rate", "requested_at", F.inline("__lines")).select(
        "invoice_id", "line_no", F.substring("item_description", 1, 255).alias("item_description"), "quantity",
        "unit_price", F.col("rate").alias("tax_rate"),
        _money(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * (F.lit(1) + F.col("rate"))).alias("line_total"),
        F.col("requested_at").alias("created_at"),
    )


def create_invoices(ledger: Ledger, counters: DataFrame | None = None) -> dict[str, DataFrame]:
    """Validate create requests, price their lines with tenant VAT, number and draft them.

    ``counters`` are the highest numbers issued per day so far; by default those of the ledger's last run.

    Returns ``decisions`` (one row per request), ``invoices`` and ``items`` (the new drafts),
    ``counters`` and ``audit`` rows.
    """
    counters = ledger.tables.get("invoice_sequences") if counters is None else counters
    req = ledger.invoice_requests.filter(F.col("kind") == "create").dropDuplicates(["request_id"])
    cust = ledger.customers.select(
        F.col("id").alias("__cid"), F.col("owner_user_id").alias("__cowner"), F.col("is_active").alias("__cactive")
    )
    j = (
        req.withColumn("__lines", parse_item_text(F.col("items_text")))
        .join(cust, F.col("customer_id") == F.col("__cid"), "left")
        .join(profile_rates(ledger), F.col("user_id") == F.col("__ruid"), "left")
    )
    lines = F.col("__lines")
    due_days, reason = create_checks()
    rate = F.when(F.col("user_id").isNull(), F.lit("0.15").cast(RATE)).otherwise(F.coalesce(F.col("__rate"), F.lit(0).cast(RATE)))
    subtotal, tax, total = line_money(lines, rate)
    checked = j.select(
        "request_id", "seq", "user_id", "requested_at", "invoice_id", "customer_id", "description", "__lines", "__cowner",
        reason.alias("reason"), rate.alias("rate"), subtotal.alias("subtotal"), tax.alias("tax_amount"),
        total.alias("total_amount"),
        F.timestamp_add("DAY", due_days, F.col("requested_at")).alias("due_date"),
    )
    checked = freeze(checked)
    accepted = number_invoices(checked.filter(F.col("reason").isNull()), ledger.invoices, counters)
    created = accepted.select(
        "request_id", F.lit("created").alias("decision"), F.lit(None).cast("string").alias("reason"), "invoice_id",
        "invoice_number", "subtotal", "tax_amount", "total_amount", "due_date",
    )
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "request_id", F.lit("rejected").alias("decision"), "reason", F.lit(None).cast("bigint").alias("invoice_id"),
        F.lit(None).cast("string").alias("invoice_number"), F.lit(None).cast(MONEY).alias("subtotal"),
        F.lit(None).cast(MONEY).alias("tax_amount"), F.lit(None).cast(MONEY).alias("total_amount"),
        F.lit(None).cast("timestamp_ntz").alias("due_date"),
    )
    desc = F.substring(F.col("description"), 1, 200)
    new_invoices = accepted.select(
        F.col("invoice_id").alias("id"), F.coalesce(F.col("user_id"), F.col("__cowner")).alias("owner_user_id"),
        "customer_id", "invoice_number", F.when(desc != "", desc).alias("description"), F.lit("draft").alias("status"),
        "subtotal", "tax_amount", "total_amount", F.lit(0).cast(MONEY).alias("amount_paid"),
        F.col("total_amount").alias("balance_due"), F.lit("ZAR").alias("currency"), "due_date",
        F.col("requested_at").alias("invoice_date"), F.lit(None).cast("timestamp_ntz").alias("paid_date"),
        F.lit(None).cast("string").alias("notes"), F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )
    new_items = item_rows(accepted)
    audit = accepted.select(
        F.lit("invoice_created").alias("event_type"), F.lit("invoice").alias("entity_type"),
        F.col("invoice_id").alias("entity_id"), F.lit("system").alias("actor"), F.lit("system").alias("source"),
        F.to_json(
            F.struct("invoice_number", "customer_id", F.lit("draft").alias("status"), "total_amount"),
            {"ignoreNullFields": "false"},
        ).alias("details_json"),
        F.col("requested_at").alias("created_at"),
    )
    return {
        "decisions": created.unionByName(rejected),
        "new_invoices": new_invoices,
        "invoices": ledger.invoices.unionByName(new_invoices),
        "new_invoice_items": new_items,
        "invoice_items": ledger.invoice_items.unionByName(new_items),
        "invoice_sequences": latest_counters(day_counters(accepted), counters),
        "audit": audit,
        "rejects": rejected,
    }


def edit_drafts(ledger: Ledger) -> dict[str, DataFrame]:
    """Apply draft edit requests: replace lines and description, reprice at the owner's rate.

    Each request's row shows the invoice after it: its own values when accepted, else those of
    the latest accepted edit before it, else the snapshot.
    """
    req = ledger.invoice_requests.filter(F.col("kind") == "edit").dropDuplicates(["request_id"])
    inv = ledger.invoices.select(
        F.col("id").alias("__iid"), F.col("owner_user_id").alias("__owner"), F.col("status").alias("__status"),
        F.col("subtotal").alias("__sub"), F.col("tax_amount").alias("__tax"), F.col("total_amount").alias("__tot"),
        F.col("balance_due").alias("__bal"), F.col("amount_paid").alias("__paid"), F.lit(True).alias("__found"),
    )
    counts = ledger.invoice_items.groupBy(F.col("invoice_id").alias("__lid")).agg(F.count(F.lit(1)).alias("__nlines"))
    j = (
        req.withColumn("__lines", parse_item_text(F.col("items_text")))
        .join(inv, F.col("invoice_id") == F.col("__iid"), "left")
        .join(profile_rates(ledger), F.col("__owner") == F.col("__ruid"), "left")
        .join(counts, F.col("invoice_id") == F.col("__lid"), "left")
    )
    lines = F.col("__lines")
    bad_line = F.exists(lines, lambda x: ~x["ok"] | (x["item_description"] == "") | (x["quantity"] <= 0) | (x["unit_price"] < 0))
    visible = F.coalesce(F.col("__found"), F.lit(False)) & (
        F.col("user_id").isNull() | F.coalesce(F.col("__owner") == F.col("user_id"), F.lit(False))
    )
    given = ~tx.is_blank(F.col("due_date"))
    reason = (
        F.when((F.size(lines) == 0) | bad_line, F.lit("items"))
        .when(~visible, F.lit("not_found"))
        .when(~F.coalesce(F.col("__status") == "draft", F.lit(False)), F.lit("not_draft"))
        .when(given & parse_iso_date(F.col("due_date")).isNull(), F.lit("due_date"))
    )
    rate = F.when(F.col("__owner").isNull(), F.lit("0.15").cast(RATE)).otherwise(F.coalesce(F.col("__rate"), F.lit(0).cast(RATE)))
    subtotal, tax, total = line_money(lines, rate)
    paid = F.coalesce(F.col("__paid"), F.lit(0).cast(MONEY))
    ok = reason.isNull()
    checked = j.select(
        "request_id", "seq", "invoice_id", "requested_at", "description", "due_date", "__lines", "__found",
        reason.alias("reason"), rate.alias("rate"),
        F.when(ok, subtotal).alias("__e_sub"), F.when(ok, tax).alias("__e_tax"), F.when(ok, total).alias("__e_tot"),
        F.when(ok, _money(total - paid)).alias("__e_bal"), F.when(ok, F.size(lines)).alias("__e_n"),
        "__sub", "__tax", "__tot", "__bal", F.coalesce(F.col("__nlines"), F.lit(0)).cast("int").alias("__n0"),
    )
    checked = freeze(checked)
    # Edits of one invoice are few; carrying the last accepted values forward is a small window.
    w = Window.partitionBy("invoice_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)

    def carry(edit: str, snap: str) -> Column:
        return F.coalesce(F.last(F.col(edit), ignorenulls=True).over(w), F.col(snap))

    decisions = checked.select(
        "request_id", "invoice_id", F.when(F.col("reason").isNull(), F.lit("updated")).otherwise(F.lit("rejected")).alias("decision"),
        "reason",
        *[
            F.when(F.col("__found"), carry(e, s)).cast(t).alias(n)
            for e, s, n, t in (
                ("__e_sub", "__sub", "subtotal", MONEY), ("__e_tax", "__tax", "tax_amount", MONEY),
                ("__e_tot", "__tot", "total_amount", MONEY), ("__e_bal", "__bal", "balance_due", MONEY),
                ("__e_n", "__n0", "line_count", "int"),
            )
        ],
    )
    accepted = checked.filter(F.col("reason").isNull())
    # The last edit wins, but a due date stays until a later edit gives another.
    given = F.when(~tx.is_blank(F.col("due_date")), F.struct("seq", parse_iso_date(F.col("due_date")).cast("timestamp_ntz").alias("due")))
    latest = accepted.groupBy(F.col("invoice_id").alias("__k")).agg(F.max("seq").alias("__seq"), F.max(given)["due"].alias("__due"))
    winners = accepted.join(latest, (F.col("invoice_id") == F.col("__k")) & (F.col("seq") == F.col("__seq")))
    desc = F.substring(F.col("description"), 1, 200)
    changes = winners.select(
        F.col("invoice_id").alias("__wid"), F.when(desc != "", desc).alias("__desc"), F.col("__e_sub"), F.col("__e_tax"),
        F.col("__e_tot"), F.col("__e_bal"), "__due",
        F.col("requested_at").alias("__at"),
    )
    base = ledger.invoices.join(changes, F.col("id") == F.col("__wid"), "left")
    has = F.col("__wid").isNotNull()
    updated = base.select(
        *[
            (
                F.when(has, F.col(src)).otherwise(F.col(c)).alias(c) if src else
                F.when(has, F.coalesce(F.col("__due"), F.col("due_date"))).otherwise(F.col("due_date")).alias(c)
            ) if c in ("description", "subtotal", "tax_amount", "total_amount", "balance_due", "updated_at", "due_date")
            else F.col(c)
            for c, src in (
                (c, {"description": "__desc", "subtotal": "__e_sub", "tax_amount": "__e_tax", "total_amount": "__e_tot",
                     "balance_due": "__e_bal", "updated_at": "__at", "due_date": None}.get(c))
                for c in ledger.invoices.columns
            )
        ]
    )
    new_lines = item_rows(winners)
    kept_lines = ledger.invoice_items.join(changes, F.col("invoice_id") == F.col("__wid"), "left_anti")
    audit = accepted.select(
        F.lit("invoice_updated").alias("event_type"), F.lit("invoice").alias("entity_type"), F.col("invoice_id").alias("entity_id"),
        F.lit("system").alias("actor"), F.lit("system").alias("source"),
        F.to_json(F.struct(F.lit("draft").alias("status"))).alias("details_json"), F.col("requested_at").alias("created_at"),
    )
    return {
        "decisions": decisions, "invoices": updated, "invoice_items": kept_lines.unionByName(new_lines),
        "changed_invoices": changes.select(F.col("__wid").alias("id")), "audit": audit,
    }


def delete_drafts(ledger: Ledger) -> dict[str, DataFrame]:
    """Remove draft invoices and their lines; the first passing request per invoice deletes it."""
    req = ledger.invoice_requests.filter(F.col("kind") == "delete").dropDuplicates(["request_id"])
    inv = ledger.invoices.select(
        F.col("id").alias("__iid"), F.col("owner_user_id").alias("__owner"), F.col("status").alias("__status")
    )
    j = req.select("request_id", "seq", "user_id", "invoice_id", "requested_at").join(inv, F.col("invoice_id") == F.col("__iid"), "left")
    visible = F.col("__iid").isNotNull() & (F.col("user_id").isNull() | F.coalesce(F.col("__owner") == F.col("user_id"), F.lit(False)))
    own = F.when(~visible, F.lit("not_found")).when(~F.coalesce(F.col("__status") == "draft", F.lit(False)), F.lit("not_draft"))
    checked = j.withColumn("__own", own)
    first = checked.filter(F.col("__own").isNull()).groupBy(F.col("invoice_id").alias("__k")).agg(F.min("seq").alias("__first"))
    lines = ledger.invoice_items.groupBy(F.col("invoice_id").alias("__lk")).agg(F.count(F.lit(1)).alias("__nl"))
    d = checked.join(first, F.col("invoice_id") == F.col("__k"), "left").join(lines, F.col("invoice_id") == F.col("__lk"), "left")
    reason = F.when(F.col("seq") > F.col("__first"), F.lit("not_found")).otherwise(F.col("__own"))
    deleted = reason.isNull()
    decisions = d.select(
        "request_id", "invoice_id", F.when(deleted, F.lit("deleted")).otherwise(F.lit("rejected")).alias("decision"),
        reason.alias("reason"), F.when(deleted, F.coalesce(F.col("__nl"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("lines_removed"),
        "requested_at",
    )
    decisions = freeze(decisions)
    gone = decisions.filter(F.col("decision") == "deleted").select(F.col("invoice_id").alias("__g"), "requested_at")
    audit = gone.select(
        F.lit("invoice_deleted").alias("event_type"), F.lit("invoice").alias("entity_type"), F.col("__g").alias("entity_id"),
        F.lit("system").alias("actor"), F.lit("system").alias("source"),
        F.to_json(F.struct(F.lit("draft").alias("status"))).alias("details_json"), F.col("requested_at").alias("created_at"),
    )
    return {
        "decisions": decisions.drop("requested_at"),
        "invoices": ledger.invoices.join(gone, F.col("id") == F.col("__g"), "left_anti"),
        "invoice_items": ledger.invoice_items.join(gone, F.col("invoice_id") == F.col("__g"), "left_anti"),
        "changed_invoices": gone.select(F.col("__g").alias("id")),
        "audit": audit,
    }


DELETE_DRAFTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, seq, user_id, invoice_id FROM invoice_requests WHERE kind = 'delete'),
i AS (SELECT DISTINCT ON (id) id, owner_user_id, status FROM invoices),
c AS (SELECT r.*, CASE WHEN i.id IS NULL OR (r.user_id IS NOT NULL AND i.owner_user_id IS DISTINCT FROM r.user_id) THEN 'not_found'
                       WHEN i.status IS DISTINCT FROM 'draft' THEN 'not_draft' END AS own
      FROM r LEFT JOIN i ON i.id = r.invoice_id),
f AS (SELECT invoice_id, min(seq) AS first FROM c WHERE own IS NULL GROUP BY 1),
l AS (SELECT invoice_id, count(*) AS n FROM invoice_items GROUP BY 1),
d AS (SELECT c.request_id, c.invoice_id, CASE WHEN c.seq > f.first THEN 'not_found' ELSE c.own END AS reason, l.n
      FROM c LEFT JOIN f USING (invoice_id) LEFT JOIN l USING (invoice_id))
SELECT request_id, invoice_id, CASE WHEN reason IS NULL THEN 'deleted' ELSE 'rejected' END AS decision, reason,
       CAST(CASE WHEN reason IS NULL THEN coalesce(n, 0) ELSE 0 END AS BIGINT) AS lines_removed
FROM d
"""
