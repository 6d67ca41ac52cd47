"""Runnable entry points: each reads a ledger folder and returns one result DataFrame.

Every function takes ``(spark, root)`` plus keyword parameters with the documented defaults.
The returned DataFrame is lazy; write it or collect it as needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.functions.lineage import fresh_folder
from arledger.operators import (
    audit, bank_lines, billing, cashflow, customer_feed, customers, documents, erasure, invoices, payments, posting, quality, reminders,
    reports, statements, subscriptions, tenant_feeds, tenants,
)
from arledger.plans import customer_feed_run as customer_feed_run_plan
from arledger.plans import invoice_feed_run as invoice_feed_run_plan
from arledger.plans import reminder_run as reminder_run_plan
from arledger.plans import tenant_feed_run as tenant_feed_run_plan
from arledger.plans.commit import commit
from arledger.sources import billing_events, items, writer
from arledger.sources.ledger import DEFAULT_AS_OF, Ledger, conform_invoices, load_report, open_ledger
from arledger.streaming import billing_state, invoice_ledger, receipts, throttle
from arledger.streaming.sources import stream_table


def _ledger(spark: SparkSession, root: str) -> Ledger:
    return open_ledger(spark, root)


def _written(ledger: Ledger, result: dict[str, DataFrame], report: str = "decisions") -> DataFrame:
    """Write all tables of a run as a new ledger version and return its report as written.

    The version is a new folder under the session's shared folder; ``plans.commit.open_version`` reads it.
    """
    out = fresh_folder(ledger.spark, "ledger")
    schema = result[report].schema
    commit(ledger, result, out)
    return ledger.spark.read.schema(schema).parquet(f"{out}/_reports/{report}.parquet")


def account_balances(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, active_only: bool = True) -> DataFrame:
    """Per customer: invoices issued, total billed, total paid, open balance and reminder dates."""
    return reports.account_balances(_ledger(spark, root), as_of, active_only)


def receivables_aging(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: the open balance by how many days it is past due."""
    return reports.receivables_aging(_ledger(spark, root), as_of)


def reminder_overview(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: last 'sent' reminder, earliest upcoming next-due date, and sent count."""
    return reports.reminder_overview(_ledger(spark, root), as_of)


def invoice_summary(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant after the sweep: count, revenue of paid, unpaid total, overdue count."""
    return reports.invoice_summary(_ledger(spark, root), as_of)


def payment_summary(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per tenant: receipts of the period, balances above 0.01 in any status, and the past-due part."""
    return reports.payment_summary(_ledger(spark, root), as_of, days)


def payments_by_method(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per tenant and method: count and total in the period; rank by total descending."""
    return reports.payments_by_method(_ledger(spark, root), as_of, days)


def payments_by_day(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per tenant and calendar day: count and total in the period; empty days are absent."""
    return reports.payments_by_day(_ledger(spark, root), as_of, days)


def dashboard_kpis(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant: active customers, open balance, receipts of the last 30 days."""
    return reports.dashboard_kpis(_ledger(spark, root), as_of)


def receivables_by_tenant(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Invoice summary, payment summary and dashboard figures side by side, one scan of invoices."""
    return reports.receivables_by_tenant(_ledger(spark, root), as_of)


def monthly_close(spark: SparkSession, root: str, first_month: str = "2024-01", last_month: str = "2026-09") -> DataFrame:
    """Month-end close: each tenant's opening balance, invoices, VAT, receipts and closing balance for every month."""
    return cashflow.monthly_close(_ledger(spark, root), first_month, last_month)


def payment_forecast(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The date on which each open invoice is likely to be paid, by how long its customer took before."""
    return cashflow.payment_forecast(_ledger(spark, root), as_of)


def reminder_response(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, how many first, second and later reminders brought a payment, how much and how soon."""
    return cashflow.reminder_response(_ledger(spark, root))


def ledger_status(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row for the whole ledger: customer counts, balances in any status, 30-day receipts."""
    return reports.ledger_status(_ledger(spark, root), as_of)


def payment_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: outstanding = max(balance, 0); percent paid capped at 100, guarded division."""
    return reports.payment_progress(_ledger(spark, root))


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """One row of table counts plus the ten lowest user ids."""
    return reports.table_census(_ledger(spark, root))


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per table; the invoices, with the gaps of legacy rows filled, are written as a new version."""
    ledger = _ledger(spark, root)
    return _written(ledger, {"loaded": load_report(ledger), "invoices": conform_invoices(ledger.invoices)}, "loaded")


def customer_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: issued invoices and their payments in date order, with the balance after each."""
    return statements.customer_statements(_ledger(spark, root))


def reconcile_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and payments on which invoices, payments and the audit log disagree."""
    return statements.reconcile_ledger(_ledger(spark, root))


# Invoice views and upkeep ---------------------------------------------------------------


def overdue_sweep(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Invoices the sweep turns overdue at ``as_of``: id, previous and new status, new updated_at."""
    ledger = _ledger(spark, root)
    return _written(ledger, invoices.overdue_sweep_run(ledger, as_of))


def recompute_balances(spark: SparkSession, root: str) -> DataFrame:
    """balance_due = total_amount - amount_paid (null paid is 0), exact; the stored balance is ignored."""
    return invoices.recompute_balances(_ledger(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Recompute subtotal, tax (at the first line's rate) and total from the lines; flag mismatches."""
    return invoices.invoice_totals(_ledger(spark, root))


def discounted_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals with a per-line discount that lands in the tax figure, plus discount and net tax."""
    return invoices.discounted_totals(_ledger(spark, root).invoice_items)


def invoice_details(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every invoice of an existing customer, swept, with customer contact fields and ordered lines."""
    return invoices.invoice_details(_ledger(spark, root), as_of)


def customer_invoices(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's swept invoices, ranked newest first (invoice_date desc, nulls last, id desc)."""
    return invoices.customer_invoices(_ledger(spark, root), as_of)


def list_invoices(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, limit: int = 100, offset: int = 0,
    user_id: int | None = None,
) -> DataFrame:
    """One page of swept invoices of existing customers, newest first, with customer names."""
    return invoices.list_invoices(_ledger(spark, root), as_of, limit, offset, user_id)


def outstanding_invoices(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, customer_id: int | None = None) -> DataFrame:
    """Open invoices after the sweep, with customer names, ranked by earliest due date for collection."""
    return invoices.outstanding_invoices(_ledger(spark, root), as_of, customer_id)


def dashboard_lists(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant: the newest invoices and the open invoices due soonest."""
    return invoices.dashboard_lists(_ledger(spark, root), as_of)


def backfill_owners(spark: SparkSession, root: str) -> DataFrame:
    """Give ownerless customers the lowest user id, then ownerless invoices their customer's owner."""
    ledger = _ledger(spark, root)
    changes, filled_customers, filled_invoices = invoices.backfill_owners(ledger)
    return _written(ledger, {"decisions": changes, "customers": filled_customers, "invoices": filled_invoices})


def scope_to_tenant(spark: SparkSession, root: str, user_id: int | None = 1) -> DataFrame:
    """One tenant's customers, invoices, and the lines and payments of those invoices."""
    return invoices.scope_counts(invoices.scope_to_tenant(_ledger(spark, root), user_id))


# Payment views ---------------------------------------------------------------------------


def invoice_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments of the key invoices, newest first per invoice, with each invoice's total paid."""
    return payments.invoice_payments(_ledger(spark, root))


def payment_details(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with its invoice number and the paying customer's id, name and surname."""
    return payments.payment_details(_ledger(spark, root))


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, every payment on its invoices, newest first (a hot customer is split by range)."""
    return payments.payment_history(_ledger(spark, root))


# Customers -------------------------------------------------------------------------------


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Validate and standardise every customer row, with the first failed check as ``reason``."""
    return customers.clean_customers(_ledger(spark, root).customers)


def list_customers(spark: SparkSession, root: str, active_only: bool = True, user_id: int | None = None) -> DataFrame:
    """Customers by surname, then name (code point order, nulls first), then id."""
    return customers.list_customers(_ledger(spark, root), active_only, user_id)


def search_customers(spark: SparkSession, root: str, term: str = "ba", user_id: int | None = None) -> DataFrame:
    """Active customers whose name, surname or company is LIKE '%term%' (ASCII case folding)."""
    return customers.search_customers(_ledger(spark, root), term, user_id)


def lookup_customers(spark: SparkSession, root: str) -> DataFrame:
    """For each create request with an identity number, the lowest active matching customer."""
    return customers.lookup_customers(_ledger(spark, root))


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge customers that repeat a tenant's identity number; one row per removed customer."""
    ledger = _ledger(spark, root)
    return _written(ledger, customers.merge_customers(ledger))


# Tenants ---------------------------------------------------------------------------------


def effective_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's stored profile, or the default profile when none is stored."""
    return tenants.effective_profiles(_ledger(spark, root))


def clean_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Stripped text, lower-cased emails, a ten-digit VAT number or '', and a usable port."""
    return tenants.clean_profiles(_ledger(spark, root).business_profiles)


def extract_bank_fields(spark: SparkSession, root: str) -> DataFrame:
    """Bank, account holder, account number and branch code from free-text bank details."""
    return tenants.extract_bank_fields(_ledger(spark, root).business_profiles)


def sender_identities(spark: SparkSession, root: str, default_name: str = "", default_from: str = "") -> DataFrame:
    """Per tenant: sender name, from address, reply-to and footer email for outgoing mail."""
    return tenants.sender_identities(_ledger(spark, root), default_name, default_from)


def subscription_status(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each tenant's effective subscription state, days left, write permission and banner."""
    return tenants.subscription_status(_ledger(spark, root).users, as_of)


def gate_writes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per request of both feeds: allowed unless its tenant is locked; no tenant means allowed."""
    return tenants.gate_writes(_ledger(spark, root), as_of)


def billing_records(spark: SparkSession, root: str) -> DataFrame:
    """Email, role and billing fields per requested tenant id; empty text for unknown tenants."""
    return tenants.billing_records(_ledger(spark, root))


def resolve_users(spark: SparkSession, root: str, admin_email: str | None = None) -> DataFrame:
    """Resolve each mail connection's account email to the lowest active tenant with that email."""
    return tenants.resolve_users(_ledger(spark, root), admin_email)


def onboarding_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: onboarding steps done (of five) and business setup items done (of four)."""
    return tenants.onboarding_progress(_ledger(spark, root))


def send_readiness(spark: SparkSession, root: str) -> DataFrame:
    """For draft and sent invoices: the blocking reason, the setup issues, and whether it can be sent."""
    return tenants.send_readiness(_ledger(spark, root))


# Tenant feed -----------------------------------------------------------------------------


def provision_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Open accounts, each with a starter profile, for the feed's sign-ups with a new email."""
    ledger = _ledger(spark, root)
    signups = ledger.tenant_requests.filter(F.col("kind") == "signup")
    run = tenant_feeds.provision_tenants(ledger.users, ledger.business_profiles, signups)
    return _written(ledger, {"decisions": run["decisions"], "users": run["users"], "business_profiles": run["profiles"]})


def upsert_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Replace stored tenants' business profiles by their latest one in the feed; returns all profiles."""
    ledger = _ledger(spark, root)
    changes = ledger.tenant_requests.filter(F.col("kind") == "profile")
    run = tenant_feeds.upsert_profiles(ledger.business_profiles, ledger.users, changes)
    tables = {"decisions": run["decisions"], "business_profiles": run["profiles"], "profiles": run["profiles"]}
    return _written(ledger, tables, "profiles")


def sync_mail_connections(spark: SparkSession, root: str) -> DataFrame:
    """Connect and disconnect stored tenants' mail accounts as the feed says; returns all connections."""
    ledger = _ledger(spark, root)
    changes = ledger.tenant_requests.filter(F.col("kind").isin("connect", "disconnect")).withColumn("action", F.col("kind"))
    run = tenant_feeds.sync_mail_connections(ledger.oauth_connections, ledger.users, changes)
    tables = {"decisions": run["decisions"], "oauth_connections": run["connections"], "connections": run["connections"]}
    return _written(ledger, tables, "connections")


def global_reminder_settings(spark: SparkSession, root: str) -> DataFrame:
    """Apply changes of the reminder settings shared by all tenants; the last one is stored for later runs."""
    ledger = _ledger(spark, root)
    return _written(ledger, tenant_feeds.reminder_settings(ledger.tenant_requests))


def tenant_feed_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole tenant feed in order; one row per request with its outcome."""
    ledger = _ledger(spark, root)
    return _written(ledger, tenant_feed_run_plan.tenant_feed_run(ledger))


# Audit and integrity ---------------------------------------------------------------------


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    """payment_recorded audit rows for accepted payments, with the invoice owner as actor."""
    ledger = _ledger(spark, root)
    rows = audit.audit_events(ledger)
    return _written(ledger, {"events": rows, "audit": rows.drop("payment_id")}, "events")


def recent_audit(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The newest audit rows with their details parsed into a map."""
    return audit.recent_audit(_ledger(spark, root), limit)


def search_audit(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Audit rows filtered by exact entity type, event text (LIKE), and inclusive date bounds."""
    return audit.search_audit(_ledger(spark, root), **filters)


def account_activity(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Per customer, the k newest audit rows about the customer or any of its invoices."""
    return audit.account_activity(_ledger(spark, root), k)


def tenant_audit_trail(spark: SparkSession, root: str, user_id: int = 1, limit: int = 300) -> DataFrame:
    """One tenant's audit rows (its customers, invoices, login and profile) plus shared batch and settings rows, newest first."""
    return audit.tenant_audit_trail(_ledger(spark, root), user_id, limit)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """One row per (rule, offending row) for the ledger's not-null, check, unique and reference rules."""
    return quality.check_constraints(_ledger(spark, root))


def purge_tenants(spark: SparkSession, root: str, user_ids: tuple[int, ...] = (1,)) -> DataFrame:
    """Split the eight tenant-owned tables into (kept, removed) rows for the given tenants."""
    ledger = _ledger(spark, root)
    parts = quality.purge_tenants(ledger, user_ids)
    kept = {name: rows for name, (rows, _) in parts.items()}
    return _written(ledger, kept | {"counts": quality.purge_counts(parts)}, "counts")


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write a version without the personal data of customers to erase; returns the rows that belonged to them."""
    ledger = _ledger(spark, root)
    return _written(ledger, erasure.erase_customers(ledger), "erased_rows")


def match_bank_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Match bank lines to invoices and write payment requests for them; returns each line's invoice and how it was found."""
    ledger = _ledger(spark, root)
    matches = _written(ledger, bank_lines.bank_posting(ledger, lines), "matches")
    return matches.select("line_id", "tenant_id", "amount", "invoice_id", "matched_by")


# Item text, delivery log and the written ledger ------------------------------------------


def ingest_item_text(spark: SparkSession, root: str) -> DataFrame:
    """Item rows of create and edit requests, and rejects (request_id, first bad line)."""
    ledger = _ledger(spark, root)
    lines, rejects = items.ingest_item_text(ledger.invoice_requests)
    return _written(ledger, {"lines": lines, "rejects": rejects}, "lines")


def ingest_item_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Item rows from command-line style tokens, one token per line of the create requests' text with '|' written as ':'."""
    return items.ingest_item_tokens(_ledger(spark, root).invoice_requests)[0]


def export_item_text(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's lines as editable text: 'description | quantity | price' per line, in line order."""
    return items.export_item_text(_ledger(spark, root).invoice_items)


def delivery_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Delivery log rows for sent reminder deliveries; also written as monthly CSV files."""
    ledger = _ledger(spark, root)
    sent = ledger.reminder_events.filter(F.col("status") == "sent")
    rows = writer.delivery_rows(sent, ledger.invoices)
    writer.write_delivery_log(rows, out_root or fresh_folder(spark, "delivery-log"))
    return rows


def write_ledger(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the fact tables partitioned by month into a new folder and report rows per month."""
    return writer.write_ledger(_ledger(spark, root), out_root or fresh_folder(spark, "ledger"))


# Posting the invoice command feed --------------------------------------------------------


def apply_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment and settle requests posted per invoice in seq order, accepted or rejected."""
    ledger = _ledger(spark, root)
    decisions = _written(ledger, posting.posting_run(ledger, ("payment", "settle")))
    return decisions.select("request_id", "invoice_id", "decision", "reason", "amount_paid", "balance_due", "status")


def apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Manual status changes per invoice in seq order, by the state machine and balance guards."""
    ledger = _ledger(spark, root)
    decisions = _written(ledger, posting.posting_run(ledger, ("status",)))
    return decisions.select("request_id", "invoice_id", "decision", "reason", "status", "paid_date")


def post_invoice_events(spark: SparkSession, root: str) -> DataFrame:
    """The whole command feed (payments, settles, status changes) interleaved per invoice."""
    ledger = _ledger(spark, root)
    return _written(ledger, posting.posting_run(ledger))


# Billing runs over the invoice feed ------------------------------------------------------


def create_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Validate create requests, price their lines with tenant VAT, number and draft them."""
    ledger = _ledger(spark, root)
    return _written(ledger, billing.create_invoices(ledger))


def edit_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Apply draft edit requests: replace lines and description, reprice at the owner's rate."""
    ledger = _ledger(spark, root)
    return _written(ledger, billing.edit_drafts(ledger))


def delete_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Remove draft invoices and their lines; the first passing request per invoice deletes it."""
    ledger = _ledger(spark, root)
    return _written(ledger, billing.delete_drafts(ledger))


def invoice_feed_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole invoice feed in order per invoice; each request's row shows its invoice after it."""
    ledger = _ledger(spark, root)
    return _written(ledger, invoice_feed_run_plan.invoice_feed_run(ledger))


# Customer feed ---------------------------------------------------------------------------


def register_customers(spark: SparkSession, root: str) -> DataFrame:
    """Clean create requests and register new customers; repeats resolve to the existing id."""
    ledger = _ledger(spark, root)
    return _written(ledger, customer_feed.register_customers(ledger))


def update_customers(spark: SparkSession, root: str) -> DataFrame:
    """Apply contact-field patches in seq order; each request's row shows the customer after it."""
    ledger = _ledger(spark, root)
    return _written(ledger, customer_feed.update_customers(ledger))


def delete_customers(spark: SparkSession, root: str) -> DataFrame:
    """Soft deletes deactivate; hard deletes remove customers without invoices (first one wins)."""
    ledger = _ledger(spark, root)
    return _written(ledger, customer_feed.delete_customers(ledger))


def update_reminder_settings(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's reminder override after its last applicable set or clear request."""
    ledger = _ledger(spark, root)
    return _written(ledger, customer_feed.update_reminder_settings(ledger), "overrides")


def reminder_policy(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's effective policy: per field, its override when set, else the global value."""
    return customer_feed.reminder_policy(_ledger(spark, root))


def customer_feed_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole customer feed; returns decisions, customers, reminder overrides and audit rows."""
    ledger = _ledger(spark, root)
    return _written(ledger, customer_feed_run_plan.customer_feed_run(ledger))


# Reminders -------------------------------------------------------------------------------


def due_reminders(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open invoices due a payment reminder at ``as_of``, ranked by due date then invoice id."""
    return reminders.due_reminders(_ledger(spark, root), as_of)


def plan_reminders(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per due invoice: 'planned' when its tenant has a mail channel, else 'skipped'."""
    ledger = _ledger(spark, root)
    return reminders.plan_reminders(ledger, reminders.due_reminders(ledger, as_of), as_of)


def _planned(spark: SparkSession, root: str, as_of: datetime) -> tuple[Ledger, DataFrame, DataFrame]:
    ledger = _ledger(spark, root)
    due = reminders.due_reminders(ledger, as_of)
    return ledger, due, reminders.plan_reminders(ledger, due, as_of)


def record_reminder_results(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One new reminder event per planned row, with audit rows for sent and failed ones."""
    ledger, _, plan = _planned(spark, root, as_of)
    return _written(ledger, reminders.record_reminder_results(ledger, plan, reminders.stand_in_delivery(plan), as_of), "events")


def reminder_run_stats(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole run: due, plan, messages, delivery results, new events, audit rows and stats."""
    return reminder_run_plan.reminder_run(_ledger(spark, root), as_of)["stats"]


def reminder_messages(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Outbox rows for planned reminders: recipient, greeting name, invoice facts and balance."""
    ledger, _, plan = _planned(spark, root, as_of)
    return reminders.reminder_messages(ledger, plan)


def reminder_run(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The run's new reminder events joined with each invoice's plan outcome."""
    ledger = _ledger(spark, root)
    run = reminder_run_plan.reminder_run(ledger, as_of)
    plan = run["plan"].select(F.col("invoice_id").alias("__p"), "outcome", "owner_user_id")
    outcomes = run["events"].join(plan, F.col("invoice_id") == F.col("__p")).drop("__p")
    return _written(ledger, run | {"outcomes": outcomes}, "outcomes")


# Documents -------------------------------------------------------------------------------


def payment_instructions(spark: SparkSession, root: str) -> DataFrame:
    """One row per printed instruction line: invoice, position, label and value."""
    return documents.payment_instructions(_ledger(spark, root))


def invoice_documents(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One nested printable record per invoice: seller, bill-to, dates, lines, totals, VAT line,
    payment instructions and notes. Amount due is the total; the balance is shown beside it."""
    return documents.invoice_documents(_ledger(spark, root), as_of)


def invoice_messages(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows for invoices ready to send: addresses, greeting, subject, amounts and bodies."""
    return documents.invoice_messages(_ledger(spark, root))


def record_send_results(spark: SparkSession, root: str) -> DataFrame:
    """A successful delivery moves a draft invoice to 'sent'; anything else changes nothing."""
    ledger = _ledger(spark, root)
    return _written(ledger, documents.record_send_results(ledger), "results")


# Provider billing events -----------------------------------------------------------------


def ingest_billing_events(spark: SparkSession, root: str) -> DataFrame:
    """One typed patch per event row (redeliveries included) whose payload parses and whose type is recognised."""
    return billing_events.ingest_billing_events(_ledger(spark, root).billing_events)


def billing_state_sync(spark: SparkSession, root: str) -> DataFrame:
    """The users table after applying every recognised, parseable event once, in seq order."""
    ledger = _ledger(spark, root)
    synced = subscriptions.billing_state_sync(ledger.users, ledger.billing_events)
    return _written(ledger, {"users": synced, "state": subscriptions.billing_state(synced)}, "state")


# Streams ---------------------------------------------------------------------------------
# Each job runs its stream over everything available in the folder (availableNow), with its
# checkpoint and output in new folders, and returns the stream's result.


def stream_daily_receipts(spark: SparkSession, root: str, watermark: str = "3650 days") -> DataFrame:
    """Daily receipts per tenant from the payment stream; days with rows behind the watermark are counted again."""
    ledger = _ledger(spark, root)
    out, ck = fresh_folder(spark, "receipts"), fresh_folder(spark, "receipts-checkpoint")
    q = receipts.start_daily_receipts(stream_table(spark, root, "payments"), ledger.invoices, out, ck, watermark)
    q.awaitTermination()
    current = receipts.current_receipts(spark, out)
    late = receipts.late_days(current, ledger.payments)
    return receipts.repair(current, receipts.daily_receipts_batch(ledger.payments, ledger.invoices), late)


def stream_billing_state(spark: SparkSession, root: str) -> DataFrame:
    """Start the stream; ``events`` is the raw provider event stream in arrival order."""
    ledger = _ledger(spark, root)
    state, ck = fresh_folder(spark, "billing-state"), fresh_folder(spark, "billing-checkpoint")
    q = billing_state.start_billing_state(spark, stream_table(spark, root, "billing_events"), ledger.users, state, ck)
    q.awaitTermination()
    return billing_state.current_billing_state(spark, ledger.users, state)


def stream_invoice_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Post the invoice feed as a stream; returns the invoices as it leaves them, with their payments counted and summed."""
    ledger = _ledger(spark, root)
    out, ck = fresh_folder(spark, "invoice-ledger"), fresh_folder(spark, "invoice-ledger-checkpoint")
    q = invoice_ledger.start_invoice_ledger(stream_table(spark, root, "invoice_requests"), ledger.invoices, ledger.payments, out, ck)
    q.awaitTermination()
    return invoice_ledger.invoices_with_receipts(
        invoice_ledger.current_invoices(ledger.invoices, out), invoice_ledger.current_payments(ledger.payments, out)
    )


def throttle_attempts(spark: SparkSession, root: str, max_attempts: int = 3, window_seconds: int = 86400) -> DataFrame:
    """Label every distinct attempt accepted or blocked by the sliding-window limit."""
    return throttle.throttle_attempts(_ledger(spark, root).table("events"), max_attempts, window_seconds)
