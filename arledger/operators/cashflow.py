"""Receivables over time: the month-end close, the dates on which open invoices will be paid, and what reminders bring in."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.sources.ledger import DEFAULT_AS_OF, Ledger
from arledger.sources.schemas import MONEY


def monthly_close(ledger: Ledger, first_month: str = "2024-01", last_month: str = "2026-09") -> DataFrame:
    """Per tenant and month: opening balance, invoices, VAT, receipts and closing balance; quiet months have a row too.

    Drafts and cancelled invoices, and payments on them or on unknown invoices, are left out. A payment without
    date counts when it was entered, else at its invoice's date. Invoices without owner form a tenant of their own.
    """
    first, last = (F.to_date(F.lit(f"{month}-01")) for month in (first_month, last_month))
    amounts = ("invoiced", "vat", "received")
    zero = F.lit(0).cast(MONEY)

    def entry(when: Column, *values: Column) -> list[Column]:
        return [F.col("owner_user_id").alias("tenant_id"), F.trunc(when, "month").alias("month"), *[v.alias(a) for v, a in zip(values, amounts)]]

    issued = ledger.invoices.filter(~F.coalesce(F.col("status").isin("draft", "cancelled"), F.lit(False)))
    charges = issued.select(entry(F.col("invoice_date"), F.col("total_amount"), F.col("tax_amount"), zero))
    paid = ledger.payments.join(issued.select(F.col("id").alias("invoice_id"), "owner_user_id", "invoice_date"), "invoice_id")
    receipts = paid.select(entry(F.coalesce("payment_date", "created_at", "invoice_date"), zero, zero, F.col("amount")))
    # Everything before the range is one month, which only feeds the first opening balance.
    month = F.greatest("month", F.add_months(first, -1)).alias("month")
    sums = [F.sum(a).cast(MONEY).alias(a) for a in amounts]
    months = charges.unionByName(receipts).filter(F.col("month") <= last).groupBy("tenant_id", month).agg(*sums)

    # A tenant has one row per month here, so its list is short.
    quiet = F.transform(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")), lambda m: F.struct(m.alias("month"), *[zero.alias(a) for a in amounts]))
    listed = months.groupBy("tenant_id").agg(F.collect_list(F.struct("month", *amounts)).alias("m"))
    every = listed.select("tenant_id", F.inline(F.concat("m", quiet))).groupBy("tenant_id", "month").agg(*sums)
    closing = F.sum(F.col("invoiced") - F.col("received")).over(Window.partitionBy("tenant_id").orderBy("month"))
    return every.withColumn("closing", closing).filter(F.col("month") >= first).select(
        "tenant_id", F.date_format("month", "yyyy-MM").alias("month"),
        (F.col("closing") - F.col("invoiced") + F.col("received")).cast(MONEY).alias("opening_balance"),
        *amounts, F.col("closing").cast(MONEY).alias("closing_balance"),
    )


MONTHLY_CLOSE_SQL = """
WITH i AS (SELECT * FROM invoices WHERE status IS NULL OR status NOT IN ('draft', 'cancelled')),
e AS (SELECT owner_user_id AS t, date_trunc('month', invoice_date) AS m, total_amount AS inv, tax_amount AS vat, 0 AS rec FROM i
      UNION ALL
      SELECT owner_user_id, date_trunc('month', coalesce(p.payment_date, p.created_at, i.invoice_date)), 0, 0, p.amount
      FROM payments p JOIN i ON i.id = p.invoice_id),
g AS (SELECT t, m FROM (SELECT DISTINCT t FROM e WHERE m < DATE '2026-10-01'),
      (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS m))
SELECT g.t AS tenant_id, strftime(g.m, '%Y-%m') AS month,
       coalesce(sum(inv - rec) FILTER (e.m < g.m), 0) AS opening_balance, coalesce(sum(inv) FILTER (e.m = g.m), 0) AS invoiced,
       coalesce(sum(vat) FILTER (e.m = g.m), 0) AS vat, coalesce(sum(rec) FILTER (e.m = g.m), 0) AS received,
       coalesce(sum(inv - rec), 0) AS closing_balance
FROM g LEFT JOIN e ON e.t IS NOT DISTINCT FROM g.t AND e.m <= g.m GROUP BY 1, 2
"""


def _delay_counts(paid: DataFrame, *keys: str) -> DataFrame:
    """Per key, the sorted delays, each with its count ``n`` and the count ``upto`` it: one entry per number of days."""
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("delay"))
    counted = paid.groupBy(*keys, "delay").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", upto)
    return counted.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("delay", "n", "upto"))).alias("delays"))


def _with_median(invoices: DataFrame, delays: str, name: str) -> DataFrame:
    """Add the median, the lower of two middle values, of those delays that are at least the invoice's age."""
    ahead, total = F.filter(delays, lambda d: d["delay"] >= F.col("age")), F.get(delays, F.size(delays) - 1)["upto"]
    earlier = F.get("__ahead", F.lit(0))["upto"] - F.get("__ahead", F.lit(0))["n"]
    middle = F.filter("__ahead", lambda d: d["upto"] >= F.col("__middle"))
    return (
        invoices.withColumns({"__ahead": ahead, "__total": total})
        .withColumn("__middle", earlier + F.ceil((F.col("__total") - earlier) / 2))
        .withColumn(name, F.get(middle, F.lit(0))["delay"])
        .drop("__ahead", "__total", "__middle")
    )


def payment_forecast(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per open invoice, the date on which it is likely to be paid.

    The customer's paid invoices that took at least as long as this one is old show how long it may still take: their
    median delay counts. Without any, those of all customers do (basis ``all``); if nobody ever paid so late, there is no date.
    """
    paid = ledger.invoices.filter((F.col("status") == "paid") & F.col("paid_date").isNotNull()).select(
        "customer_id", F.datediff("paid_date", "invoice_date").alias("delay")
    )
    due = F.col("status").isin("sent", "partial", "overdue") & (F.col("balance_due") > F.lit("0.01").cast(MONEY))
    invoices = ledger.invoices.filter(due).select(
        F.col("id").alias("invoice_id"), "customer_id", "balance_due", F.to_date("invoice_date").alias("day"),
        F.datediff(F.to_date(F.lit(f"{as_of:%Y-%m-%d}")), "invoice_date").alias("age"),
    )
    known = _with_median(invoices.join(_delay_counts(paid, "customer_id"), "customer_id", "left"), "delays", "own").drop("delays")
    # One row: the delays of all customers, one entry per number of days.
    judged = _with_median(known.crossJoin(F.broadcast(_delay_counts(paid))), "delays", "common")
    return judged.select(
        "invoice_id", "customer_id", "balance_due", F.date_add("day", F.coalesce("own", "common")).alias("expected_date"),
        F.when(F.col("own").isNotNull(), "customer").when(F.col("common").isNotNull(), "all").alias("basis"),
    )


PAYMENT_FORECAST_SQL = """
WITH past AS (SELECT customer_id, date_diff('day', CAST(invoice_date AS DATE), CAST(paid_date AS DATE)) AS delay
              FROM invoices WHERE status = 'paid' AND paid_date IS NOT NULL),
o AS (SELECT id, customer_id, balance_due, CAST(invoice_date AS DATE) AS day,
             date_diff('day', CAST(invoice_date AS DATE), DATE '2026-10-01') AS age
      FROM invoices WHERE status IN ('sent', 'partial', 'overdue') AND balance_due > 0.01),
own AS (SELECT o.id, quantile_disc(delay, 0.5) AS d FROM o JOIN past p ON p.customer_id = o.customer_id AND delay >= age GROUP BY 1),
common AS (SELECT age, quantile_disc(delay, 0.5) AS d FROM (SELECT DISTINCT age FROM o) JOIN past ON delay >= age GROUP BY 1)
SELECT o.id AS invoice_id, customer_id, balance_due, day + CAST(coalesce(own.d, common.d) AS INTEGER) AS expected_date,
       CASE WHEN own.d IS NOT NULL THEN 'customer' WHEN common.d IS NOT NULL THEN 'all' END AS basis
FROM o LEFT JOIN own ON own.id = o.id LEFT JOIN common ON common.age = o.age
"""


def reminder_response(ledger: Ledger) -> DataFrame:
    """Per tenant and number of the reminder (first, second, ...): how many brought payments, how much, and how soon.

    A payment belongs to the latest reminder sent before it or at the same instant. Attempts at one instant are one reminder.
    """
    sent = ledger.reminder_events.filter((F.col("status") == "sent") & F.col("sent_at").isNotNull())
    reminders = sent.select("invoice_id", F.col("sent_at").alias("at")).distinct().withColumn("amount", F.lit(None).cast(MONEY))
    receipts = ledger.payments.filter(F.col("payment_date").isNotNull()).select("invoice_id", F.col("payment_date").alias("at"), "amount", F.lit(0).alias("is_reminder"))
    # Counting reminders along an invoice's events gives each payment the number of the latest one.
    order = Window.partitionBy("invoice_id").orderBy("at", F.col("is_reminder").desc()).rowsBetween(Window.unboundedPreceding, 0)
    events = reminders.withColumn("is_reminder", F.lit(1)).unionByName(receipts).withColumn("reminder_no", F.sum("is_reminder").over(order))
    reminded = F.col("is_reminder") == 1
    each = events.filter("reminder_no > 0").groupBy("invoice_id", "reminder_no").agg(
        F.min(F.when(reminded, F.col("at"))).alias("sent_at"), F.min(F.when(~reminded, F.col("at"))).alias("paid_at"),
        F.count(F.when(~reminded, 1)).alias("payments"), F.sum("amount").alias("received"),
    )
    owners = ledger.invoices.select(F.col("id").alias("invoice_id"), F.col("owner_user_id").alias("tenant_id"))
    # Whole microseconds are added up, so the mean does not depend on the order of rows.
    wait = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("paid_at")).cast("decimal(28,0)")
    answered = F.count(F.when(F.col("payments") > 0, 1))
    return each.join(owners, "invoice_id", "left").groupBy("tenant_id", "reminder_no").agg(
        F.count(F.lit(1)).alias("reminders"), answered.alias("answered"),
        F.coalesce(F.sum("received"), F.lit(0)).cast(MONEY).alias("received"),
        F.when(answered > 0, F.sum(wait).cast("double") / answered / F.lit(86_400e6)).alias("mean_days"),
    )


REMINDER_RESPONSE_SQL = """
WITH r AS (SELECT invoice_id, sent_at, row_number() OVER (PARTITION BY invoice_id ORDER BY sent_at) AS n,
                  lead(sent_at) OVER (PARTITION BY invoice_id ORDER BY sent_at) AS later
           FROM (SELECT DISTINCT invoice_id, sent_at FROM reminder_events WHERE status = 'sent' AND sent_at IS NOT NULL)),
a AS (SELECT r.invoice_id, n, r.sent_at, count(p.id) AS payments, sum(p.amount) AS received, min(p.payment_date) AS paid_at
      FROM r LEFT JOIN payments p ON p.invoice_id = r.invoice_id AND p.payment_date >= r.sent_at AND (later IS NULL OR p.payment_date < later)
      GROUP BY 1, 2, 3)
SELECT i.owner_user_id AS tenant_id, n AS reminder_no, count(*) AS reminders, count(*) FILTER (payments > 0) AS answered,
       coalesce(sum(received), 0) AS received, avg(epoch_us(paid_at) - epoch_us(sent_at)) / 86400e6 AS mean_days
FROM a LEFT JOIN invoices i ON i.id = a.invoice_id GROUP BY 1, 2
"""
