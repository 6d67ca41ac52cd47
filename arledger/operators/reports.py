"""Receivables reports: per-customer balances and per-tenant summaries.

Each fact table is aggregated on its own key first and only then joined, so a payment, line
or reminder is never counted twice, and the shuffles carry partial aggregates instead of rows.
Tenant (users) tables are a fixed population and small; fact tables grow with the data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions.status import OPEN_STATUSES, UNPAID_STATUSES, date_lit, is_open, sweep_condition, ts_lit
from arledger.sources.ledger import DEFAULT_AS_OF, Ledger
from arledger.sources.schemas import MONEY


def zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), zero()).cast(MONEY)


def _reminder_dates(events: DataFrame, today) -> DataFrame:
    """Per customer over 'sent' reminders: last sent time, next due date today or later, count."""
    return (
        events.filter(F.col("status") == "sent")
        .groupBy("customer_id")
        .agg(
            F.max("sent_at").alias("last_sent_at"),
            F.min(F.when(F.col("next_due_at") >= date_lit(today), F.col("next_due_at"))).alias("next_due_at"),
            F.count(F.lit(1)).alias("sent_count"),
        )
    )


def account_balances(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, active_only: bool = True) -> DataFrame:
    """Per customer: invoices issued, total billed, total paid, open balance and reminder dates.

    Drafts and cancelled invoices count in ``invoice_count`` and ``total_billed``; the open
    balance covers sent, partial and overdue invoices with a balance above 0.01, as stored.
    """
    today = as_of.date()
    customers = ledger.customers
    if active_only:
        customers = customers.filter(F.col("is_active"))
    paid_per_invoice = ledger.payments.groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    inv = ledger.invoices.select("id", "customer_id", "status", "total_amount", "balance_due")
    per_customer = (
        inv.join(paid_per_invoice, inv["id"] == paid_per_invoice["invoice_id"], "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            _money_sum("total_amount").alias("total_billed"),
            _money_sum("paid").alias("total_paid"),
            _money_sum(F.when(is_open(F.col("status"), F.col("balance_due")), F.col("balance_due"))).alias(
                "open_balance"
            ),
        )
    )
    reminders = _reminder_dates(ledger.reminder_events, today)
    c = customers.select(F.col("id").alias("customer_id"), "owner_user_id")
    return (
        c.join(per_customer, "customer_id", "left")
        .join(reminders, "customer_id", "left")
        .select(
            "customer_id",
            "owner_user_id",
            F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
            F.coalesce("total_billed", zero()).alias("total_billed"),
            F.coalesce("total_paid", zero()).alias("total_paid"),
            F.coalesce("open_balance", zero()).alias("open_balance"),
            F.col("last_sent_at").alias("last_reminder_at"),
            F.col("next_due_at").alias("next_reminder_at"),
        )
    )


ACCOUNT_BALANCES_SQL = """
WITH c AS (SELECT id AS customer_id, owner_user_id FROM customers WHERE is_active),
pay AS (SELECT invoice_id, sum(amount) AS paid FROM payments GROUP BY invoice_id),
inv AS (
  SELECT i.customer_id, count(*) AS invoice_count, sum(i.total_amount) AS total_billed,
         sum(p.paid) AS total_paid,
         sum(CASE WHEN i.status IN ('sent','partial','overdue') AND i.balance_due > 0.01
                  THEN i.balance_due END) AS open_balance
  FROM invoices i LEFT JOIN pay p ON p.invoice_id = i.id GROUP BY i.customer_id),
rem AS (
  SELECT customer_id, max(sent_at) AS last_reminder_at,
         min(CASE WHEN next_due_at >= DATE '2026-10-01' THEN next_due_at END) AS next_reminder_at
  FROM reminder_events WHERE status = 'sent' GROUP BY customer_id)
SELECT c.customer_id, c.owner_user_id,
       CAST(coalesce(inv.invoice_count, 0) AS BIGINT) AS invoice_count,
       CAST(coalesce(inv.total_billed, 0) AS DECIMAL(20,6)) AS total_billed,
       CAST(coalesce(inv.total_paid, 0) AS DECIMAL(20,6)) AS total_paid,
       CAST(coalesce(inv.open_balance, 0) AS DECIMAL(20,6)) AS open_balance,
       rem.last_reminder_at, rem.next_reminder_at
FROM c LEFT JOIN inv USING (customer_id) LEFT JOIN rem USING (customer_id)
"""


def reminder_overview(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: last 'sent' reminder, earliest upcoming next-due date, and sent count."""
    r = _reminder_dates(ledger.reminder_events, as_of.date())
    c = ledger.customers.select(F.col("id").alias("customer_id"))
    return c.join(r, "customer_id", "left").select(
        "customer_id", "last_sent_at", "next_due_at", F.coalesce("sent_count", F.lit(0)).cast("bigint").alias("sent_count")
    )


REMINDER_OVERVIEW_SQL = """
SELECT c.id AS customer_id, r.last_sent_at, r.next_due_at, CAST(coalesce(r.sent_count, 0) AS BIGINT) AS sent_count
FROM customers c LEFT JOIN (
  SELECT customer_id, max(sent_at) AS last_sent_at,
         min(CASE WHEN next_due_at >= DATE '2026-10-01' THEN next_due_at END) AS next_due_at,
         count(*) AS sent_count
  FROM reminder_events WHERE status = 'sent' GROUP BY customer_id) r ON r.customer_id = c.id
"""


def _tenant_invoice_figures(ledger: Ledger, as_of: datetime, by_tenant: bool = True) -> DataFrame:
    """One pass over invoices: every per-tenant invoice figure, after the overdue sweep.

    With ``by_tenant=False`` the figures cover the whole ledger in one row (user_id null).
    """
    today = as_of.date()
    inv = ledger.invoices.filter(F.col("owner_user_id").isNotNull()) if by_tenant else ledger.invoices
    swept = F.when(sweep_condition(today), F.lit("overdue")).otherwise(F.col("status"))
    past_due = F.to_date("due_date") < date_lit(today)
    above_cent = F.col("balance_due") > F.lit("0.01").cast("decimal(3,2)")
    key = F.col("owner_user_id") if by_tenant else F.lit(None).cast("bigint")
    return inv.groupBy(key.alias("user_id")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        _money_sum(F.when(swept == "paid", F.col("total_amount"))).alias("revenue"),
        _money_sum(F.when(swept.isin(*UNPAID_STATUSES), F.col("total_amount"))).alias("unpaid_invoice_total"),
        F.count_if((swept == "overdue") | (swept.isin("draft", "sent", "partial") & past_due)).alias("overdue_count"),
        _money_sum(F.when(swept.isin(*OPEN_STATUSES) & above_cent, F.col("balance_due"))).alias("open_balance"),
        _money_sum(F.when(above_cent, F.col("balance_due"))).alias("balance_all_statuses"),
        _money_sum(F.when(above_cent & past_due, F.col("balance_due"))).alias("overdue_amount"),
    )


def _recent_payments(ledger: Ledger, as_of: datetime, days: int) -> DataFrame:
    """Payments dated on or after today minus ``days`` (no upper bound), as a range on the raw
    timestamp so the bound reaches the Parquet scan."""
    start = datetime.combine(as_of.date() - timedelta(days=days), datetime.min.time())
    return ledger.payments.filter(F.col("payment_date") >= ts_lit(start))


def _tenant_receipts(ledger: Ledger, as_of: datetime, days: int, name: str) -> DataFrame:
    pay = _recent_payments(ledger, as_of, days).groupBy("invoice_id").agg(F.sum("amount").alias("amt"))
    inv = ledger.invoices.filter(F.col("owner_user_id").isNotNull()).select("id", "owner_user_id")
    return (
        pay.join(inv, pay["invoice_id"] == inv["id"])
        .groupBy(F.col("owner_user_id").alias("user_id"))
        .agg(_money_sum("amt").alias(name))
    )


def _active_customers(ledger: Ledger) -> DataFrame:
    return (
        ledger.customers.filter(F.col("is_active") & F.col("owner_user_id").isNotNull())
        .groupBy(F.col("owner_user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def _per_user(ledger: Ledger, *parts: DataFrame) -> DataFrame:
    out = ledger.users.select(F.col("id").alias("user_id"))
    for p in parts:
        out = out.join(p, "user_id", "left")
    return out


def invoice_summary(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, by_tenant: bool = True) -> DataFrame:
    """Per tenant after the sweep: count, revenue of paid, unpaid total, overdue count.

    With ``by_tenant=False``, one row for the whole ledger (user_id null).
    """
    f = _tenant_invoice_figures(ledger, as_of, by_tenant)
    rows = _per_user(ledger, f) if by_tenant else f
    return rows.select(
        "user_id",
        F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
        F.coalesce("revenue", zero()).alias("revenue"),
        F.coalesce("unpaid_invoice_total", zero()).alias("unpaid_invoice_total"),
        F.coalesce("overdue_count", F.lit(0)).cast("bigint").alias("overdue_count"),
    )


_SWEPT_SQL = """CASE WHEN status IN ('sent','partial') AND coalesce(balance_due, 0) > 0.01
                  AND CAST(due_date AS DATE) < DATE '2026-10-01' THEN 'overdue' ELSE status END"""

INVOICE_SUMMARY_SQL = f"""
WITH s AS (SELECT owner_user_id, total_amount, due_date, {_SWEPT_SQL} AS st FROM invoices
           WHERE owner_user_id IS NOT NULL),
f AS (SELECT owner_user_id AS user_id, count(*) AS invoice_count,
        sum(CASE WHEN st = 'paid' THEN total_amount END) AS revenue,
        sum(CASE WHEN st IN ('draft','sent','partial','overdue') THEN total_amount END) AS unpaid,
        count(*) FILTER (WHERE st = 'overdue' OR (st IN ('draft','sent','partial')
                         AND CAST(due_date AS DATE) < DATE '2026-10-01')) AS overdue_count
      FROM s GROUP BY owner_user_id)
SELECT u.id AS user_id, CAST(coalesce(f.invoice_count, 0) AS BIGINT) AS invoice_count,
       CAST(coalesce(f.revenue, 0) AS DECIMAL(20,6)) AS revenue,
       CAST(coalesce(f.unpaid, 0) AS DECIMAL(20,6)) AS unpaid_invoice_total,
       CAST(coalesce(f.overdue_count, 0) AS BIGINT) AS overdue_count
FROM users u LEFT JOIN f ON f.user_id = u.id
"""


def payment_summary(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per tenant: receipts of the period, balances above 0.01 in any status, and the past-due part."""
    f = _tenant_invoice_figures(ledger, as_of)
    r = _tenant_receipts(ledger, as_of, days, "received")
    return _per_user(ledger, f, r).select(
        "user_id",
        F.coalesce("received", zero()).alias("received"),
        F.coalesce("balance_all_statuses", zero()).alias("balance_all_statuses"),
        F.coalesce("overdue_amount", zero()).alias("overdue_amount"),
    )


PAYMENT_SUMMARY_SQL = """
WITH r AS (SELECT i.owner_user_id AS user_id, sum(p.amount) AS received
           FROM payments p JOIN invoices i ON i.id = p.invoice_id
           WHERE i.owner_user_id IS NOT NULL AND CAST(p.payment_date AS DATE) >= DATE '2026-09-01'
           GROUP BY 1),
b AS (SELECT owner_user_id AS user_id, sum(balance_due) AS bal,
        sum(CASE WHEN CAST(due_date AS DATE) < DATE '2026-10-01' THEN balance_due END) AS od
      FROM invoices WHERE balance_due > 0.01 AND owner_user_id IS NOT NULL GROUP BY 1)
SELECT u.id AS user_id, CAST(coalesce(r.received, 0) AS DECIMAL(20,6)) AS received,
       CAST(coalesce(b.bal, 0) AS DECIMAL(20,6)) AS balance_all_statuses,
       CAST(coalesce(b.od, 0) AS DECIMAL(20,6)) AS overdue_amount
FROM users u LEFT JOIN r ON r.user_id = u.id LEFT JOIN b ON b.user_id = u.id
"""


def dashboard_kpis(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant: active customers, open balance, receipts of the last 30 days."""
    today = as_of.date()
    inv = ledger.invoices.filter(F.col("owner_user_id").isNotNull())
    open_bal = inv.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        _money_sum(F.when(is_open(F.col("status"), F.col("balance_due")), F.col("balance_due"))).alias("open_balance")
    )
    r = _tenant_receipts(ledger, as_of, 30, "received_30d")
    return _per_user(ledger, _active_customers(ledger), open_bal, r).select(
        "user_id",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("open_balance", zero()).alias("open_balance"),
        F.coalesce("received_30d", zero()).alias("received_30d"),
    )


DASHBOARD_KPIS_SQL = """
WITH a AS (SELECT owner_user_id AS user_id, count(*) AS n FROM customers WHERE is_active GROUP BY 1),
o AS (SELECT owner_user_id AS user_id, sum(balance_due) AS ob FROM invoices
      WHERE status IN ('sent','partial','overdue') AND balance_due > 0.01 GROUP BY 1),
r AS (SELECT i.owner_user_id AS user_id, sum(p.amount) AS rc
      FROM payments p JOIN invoices i ON i.id = p.invoice_id
      WHERE CAST(p.payment_date AS DATE) >= DATE '2026-09-01' GROUP BY 1)
SELECT u.id AS user_id, CAST(coalesce(a.n, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(o.ob, 0) AS DECIMAL(20,6)) AS open_balance,
       CAST(coalesce(r.rc, 0) AS DECIMAL(20,6)) AS received_30d
FROM users u LEFT JOIN a ON a.user_id = u.id LEFT JOIN o ON o.user_id = u.id LEFT JOIN r ON r.user_id = u.id
"""


def receivables_by_tenant(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Invoice summary, payment summary and dashboard figures side by side, one scan of invoices."""
    f = _tenant_invoice_figures(ledger, as_of)
    r = _tenant_receipts(ledger, as_of, 30, "received_30d")
    def z(c: str) -> F.Column:
        return F.coalesce(c, zero()).alias(c)

    return _per_user(ledger, f, r, _active_customers(ledger)).select(
        "user_id",
        F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
        z("revenue"), z("unpaid_invoice_total"), z("open_balance"), z("balance_all_statuses"),
        z("overdue_amount"), z("received_30d"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
    )


RECEIVABLES_BY_TENANT_SQL = f"""
WITH s AS (SELECT owner_user_id, total_amount, balance_due, due_date, {_SWEPT_SQL} AS st FROM invoices
           WHERE owner_user_id IS NOT NULL),
f AS (SELECT owner_user_id AS user_id, count(*) AS invoice_count,
        sum(CASE WHEN st = 'paid' THEN total_amount END) AS revenue,
        sum(CASE WHEN st IN ('draft','sent','partial','overdue') THEN total_amount END) AS unpaid,
        sum(CASE WHEN st IN ('sent','partial','overdue') AND balance_due > 0.01 THEN balance_due END) AS ob,
        sum(CASE WHEN balance_due > 0.01 THEN balance_due END) AS bal,
        sum(CASE WHEN balance_due > 0.01 AND CAST(due_date AS DATE) < DATE '2026-10-01' THEN balance_due END) AS od
      FROM s GROUP BY 1),
a AS (SELECT owner_user_id AS user_id, count(*) AS n FROM customers WHERE is_active GROUP BY 1),
r AS (SELECT i.owner_user_id AS user_id, sum(p.amount) AS rc
      FROM payments p JOIN invoices i ON i.id = p.invoice_id
      WHERE CAST(p.payment_date AS DATE) >= DATE '2026-09-01' GROUP BY 1)
SELECT u.id AS user_id, CAST(coalesce(f.invoice_count, 0) AS BIGINT) AS invoice_count,
  CAST(coalesce(f.revenue, 0) AS DECIMAL(20,6)) AS revenue,
  CAST(coalesce(f.unpaid, 0) AS DECIMAL(20,6)) AS unpaid_invoice_total,
  CAST(coalesce(f.ob, 0) AS DECIMAL(20,6)) AS open_balance,
  CAST(coalesce(f.bal, 0) AS DECIMAL(20,6)) AS balance_all_statuses,
  CAST(coalesce(f.od, 0) AS DECIMAL(20,6)) AS overdue_amount,
  CAST(coalesce(r.rc, 0) AS DECIMAL(20,6)) AS received_30d,
  CAST(coalesce(a.n, 0) AS BIGINT) AS active_customers
FROM users u LEFT JOIN f ON f.user_id = u.id LEFT JOIN r ON r.user_id = u.id LEFT JOIN a ON a.user_id = u.id
"""


def _tenant_payments_in_period(ledger: Ledger, as_of: datetime, days: int) -> DataFrame:
    pay = _recent_payments(ledger, as_of, days)
    inv = ledger.invoices.filter(F.col("owner_user_id").isNotNull()).select(
        F.col("id").alias("inv_id"), F.col("owner_user_id").alias("user_id")
    )
    return pay.join(inv, pay["invoice_id"] == inv["inv_id"])


def payments_by_method(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per tenant and method: count and total in the period; rank by total descending."""
    from pyspark.sql import Window

    agg = (
        _tenant_payments_in_period(ledger, as_of, days)
        .groupBy("user_id", "payment_method")
        .agg(F.count(F.lit(1)).alias("payment_count"), _money_sum("amount").alias("total"))
    )
    # After aggregation a tenant has one row per method (a handful), so this window is small.
    w = Window.partitionBy("user_id").orderBy(F.col("total").desc(), F.col("payment_method").asc_nulls_first())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


PAYMENTS_BY_METHOD_SQL = """
SELECT user_id, payment_method, payment_count, total,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, payment_method ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT i.owner_user_id AS user_id, p.payment_method, CAST(count(*) AS BIGINT) AS payment_count,
             CAST(sum(p.amount) AS DECIMAL(20,6)) AS total
      FROM payments p JOIN invoices i ON i.id = p.invoice_id
      WHERE i.owner_user_id IS NOT NULL AND CAST(p.payment_date AS DATE) >= DATE '2026-09-01'
      GROUP BY 1, 2)
"""


def payments_by_day(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per tenant and calendar day: count and total in the period; empty days are absent."""
    return (
        _tenant_payments_in_period(ledger, as_of, days)
        .groupBy("user_id", F.to_date("payment_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("payment_count"), _money_sum("amount").alias("total"))
    )


PAYMENTS_BY_DAY_SQL = """
SELECT i.owner_user_id AS user_id, CAST(p.payment_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(p.amount) AS DECIMAL(20,6)) AS total
FROM payments p JOIN invoices i ON i.id = p.invoice_id
WHERE i.owner_user_id IS NOT NULL AND CAST(p.payment_date AS DATE) >= DATE '2026-09-01'
GROUP BY 1, 2
"""


def ledger_status(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row for the whole ledger: customer counts, balances in any status, 30-day receipts."""
    c = ledger.customers.agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("is_active")).alias("active_customers")
    )
    b = ledger.invoices.agg(
        _money_sum(F.when(F.col("balance_due") > F.lit("0.01").cast("decimal(3,2)"), F.col("balance_due"))).alias(
            "balance_all_statuses"
        )
    )
    r = _recent_payments(ledger, as_of, 30).agg(_money_sum("amount").alias("received_30d"))
    # Three one-row aggregates side by side.
    return c.crossJoin(b).crossJoin(r).select(
        F.col("total_customers").cast("bigint"), F.col("active_customers").cast("bigint"),
        "balance_all_statuses", "received_30d",
    )


LEDGER_STATUS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM customers) AS total_customers,
       (SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) FROM customers) AS active_customers,
       (SELECT CAST(coalesce(sum(balance_due), 0) AS DECIMAL(20,6)) FROM invoices WHERE balance_due > 0.01) AS balance_all_statuses,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,6)) FROM payments
         WHERE CAST(payment_date AS DATE) >= DATE '2026-09-01') AS received_30d
"""


def payment_progress(ledger: Ledger) -> DataFrame:
    """Per invoice: outstanding = max(balance, 0); percent paid capped at 100, guarded division."""
    inv = ledger.invoices
    paid = F.coalesce(F.col("amount_paid"), zero()).cast("double")
    total = F.col("total_amount")
    pct = F.when(total.isNull() | (total <= 0), F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), F.lit(100.0) * paid / total.cast("double"))
    )
    return inv.select(
        "id",
        F.greatest(F.coalesce("balance_due", zero()), zero()).cast(MONEY).alias("outstanding"),
        pct.alias("percent_paid"),
    )


PAYMENT_PROGRESS_SQL = """
SELECT id, CAST(greatest(coalesce(balance_due, 0), 0) AS DECIMAL(20,6)) AS outstanding,
       CASE WHEN total_amount IS NULL OR total_amount <= 0 THEN 0.0
            ELSE least(100.0, 100.0 * CAST(coalesce(amount_paid, 0) AS DOUBLE) / CAST(total_amount AS DOUBLE)) END AS percent_paid
FROM invoices
"""


def table_census(ledger: Ledger) -> DataFrame:
    """One row of table counts plus the ten lowest user ids."""
    u = ledger.users.agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("is_active")).alias("active_users"))
    # Ten lowest ids: a top-k (each task keeps ten), then one ten-element list.
    first = (
        ledger.users.select("id").orderBy("id").limit(10)
        .agg(F.array_sort(F.collect_list("id")).alias("first_user_ids"))
    )
    p = ledger.business_profiles.agg(F.count(F.lit(1)).alias("profiles"))
    c = ledger.customers.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_active")).alias("active_customers"))
    i = ledger.invoices.agg(F.count(F.lit(1)).alias("invoices"))
    if ledger.has("oauth_connections"):
        o = ledger.oauth_connections.agg(F.count(F.lit(1)).alias("connections"))
    else:
        o = ledger.spark.range(1).select(F.lit(0).cast("bigint").alias("connections"))
    # Every side is a single aggregate row, so these cross joins pair one row with one row.
    out = u.crossJoin(p).crossJoin(c).crossJoin(i).crossJoin(o).crossJoin(first)
    return out.select(
        *[F.col(n).cast("bigint") for n in ("users", "active_users", "profiles", "customers", "active_customers", "invoices", "connections")],
        F.col("first_user_ids").cast("array<bigint>"),
    )


TABLE_CENSUS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM users) AS users,
       (SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) FROM users) AS active_users,
       (SELECT CAST(count(*) AS BIGINT) FROM business_profiles) AS profiles,
       (SELECT CAST(count(*) AS BIGINT) FROM customers) AS customers,
       (SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) FROM customers) AS active_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM invoices) AS invoices,
       (SELECT CAST(count(*) AS BIGINT) FROM oauth_connections) AS connections,
       (SELECT list(id ORDER BY id) FROM (SELECT id FROM users ORDER BY id LIMIT 10)) AS first_user_ids
"""


AGE_RANGES = {"not_due": (None, 0), "days_1_30": (1, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, None)}


def receivables_aging(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's open balance, split by how many days it is past due at ``as_of``.

    Open invoices are sent, partial or overdue as stored, with more than a cent owed. One without
    a due date is not due.
    """
    due = F.col("due_date").cast("date")
    open_invoices = ledger.invoices.filter(F.col("status").isin("sent", "partial", "overdue") & (F.col("balance_due") > F.lit("0.01").cast(MONEY)))
    aged = open_invoices.select("customer_id", "balance_due", due.alias("due"), F.coalesce(F.datediff(F.lit(as_of.date()), due), F.lit(0)).alias("days"))

    def within(low: int | None, high: int | None) -> Column:
        days = F.col("days")
        inside = (days <= high) if low is None else (days >= low) if high is None else days.between(low, high)
        return F.sum(F.when(inside, F.col("balance_due")).otherwise(F.lit(0).cast(MONEY))).cast(MONEY)

    return aged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_invoices"), *[within(*r).alias(name) for name, r in AGE_RANGES.items()],
        F.sum("balance_due").cast(MONEY).alias("open_balance"), F.min("due").alias("oldest_due_date"),
    )


RECEIVABLES_AGING_SQL = """
WITH o AS (SELECT customer_id, balance_due AS b, CAST(due_date AS DATE) AS due,
                  coalesce(date_diff('day', CAST(due_date AS DATE), DATE '2026-10-01'), 0) AS d
           FROM invoices WHERE status IN ('sent', 'partial', 'overdue') AND balance_due > 0.01)
SELECT customer_id, count(*) AS open_invoices, coalesce(sum(b) FILTER (d <= 0), 0) AS not_due,
       coalesce(sum(b) FILTER (d BETWEEN 1 AND 30), 0) AS days_1_30, coalesce(sum(b) FILTER (d BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(b) FILTER (d BETWEEN 61 AND 90), 0) AS days_61_90, coalesce(sum(b) FILTER (d > 90), 0) AS days_over_90,
       sum(b) AS open_balance, min(due) AS oldest_due_date
FROM o GROUP BY customer_id
"""
