"""Invoice views and upkeep jobs: the overdue sweep, balances, totals and listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions.ordering import global_rank, rank_within
from arledger.functions.status import is_open, sweep_condition, swept_status, ts_lit
from arledger.sources.ledger import DEFAULT_AS_OF, Ledger
from arledger.sources.schemas import MONEY, RATE

SWEPT_SQL = """CASE WHEN status IN ('sent','partial') AND coalesce(balance_due, 0) > 0.01
     AND CAST(due_date AS DATE) < DATE '2026-10-01' THEN 'overdue' ELSE status END"""


def sweep_invoices(invoices: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole invoices table after the overdue sweep (a projection, no shuffle)."""
    hit = sweep_condition(as_of.date())
    return invoices.withColumns(
        {
            "status": F.when(hit, F.lit("overdue")).otherwise(F.col("status")),
            "updated_at": F.when(hit, ts_lit(as_of)).otherwise(F.col("updated_at")),
        }
    )


def overdue_sweep(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Invoices the sweep turns overdue at ``as_of``: id, previous and new status, new updated_at."""
    return ledger.invoices.filter(sweep_condition(as_of.date())).select(
        "id", F.col("status").alias("previous_status"), F.lit("overdue").alias("status"),
        ts_lit(as_of).alias("updated_at"),
    )


OVERDUE_SWEEP_SQL = """
SELECT id, status AS previous_status, 'overdue' AS status, TIMESTAMP '2026-10-01 00:00:00' AS updated_at
FROM invoices
WHERE status IN ('sent','partial') AND coalesce(balance_due, 0) > 0.01 AND CAST(due_date AS DATE) < DATE '2026-10-01'
"""


def sweep_audit_row(changed: DataFrame, as_of: datetime) -> DataFrame:
    """One overdue_auto_updated audit row holding the count, only when the count is above 0."""
    return (
        changed.agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 0)
        .select(
            F.lit("overdue_auto_updated").alias("event_type"), F.lit("invoice_batch").alias("entity_type"),
            F.lit(None).cast("bigint").alias("entity_id"), F.lit("system").alias("actor"),
            F.lit("system").alias("source"), F.to_json(F.struct(F.col("n").alias("count"))).alias("details_json"),
            ts_lit(as_of).alias("created_at"),
        )
    )


def overdue_sweep_run(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The sweep as a run: changed rows, the swept invoices table, and the batch audit row."""
    changed = overdue_sweep(ledger, as_of)
    return {
        "decisions": changed, "invoices": sweep_invoices(ledger.invoices, as_of), "changed_invoices": changed.select("id"),
        "audit": sweep_audit_row(changed, as_of),
    }


def recompute_balances(ledger: Ledger) -> DataFrame:
    """balance_due = total_amount - amount_paid (null paid is 0), exact; the stored balance is ignored."""
    paid = F.coalesce(F.col("amount_paid"), F.lit(0).cast(MONEY))
    return ledger.invoices.select("id", paid.alias("amount_paid"), (F.col("total_amount") - paid).cast(MONEY).alias("balance_due"))


RECOMPUTE_BALANCES_SQL = """
SELECT id, CAST(coalesce(amount_paid, 0) AS DECIMAL(20,6)) AS amount_paid,
       CAST(total_amount - coalesce(amount_paid, 0) AS DECIMAL(20,6)) AS balance_due
FROM invoices
"""


def invoice_totals(ledger: Ledger) -> DataFrame:
    """Recompute subtotal, tax (at the first line's rate) and total from the lines; flag mismatches."""
    items = ledger.invoice_items
    per = items.groupBy("invoice_id").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(MONEY).alias("sub"),
        F.min_by(F.coalesce(F.col("tax_rate"), F.lit(0).cast(RATE)), F.col("line_no")).alias("rate"),
    )
    inv = ledger.invoices.select(
        "id", F.col("subtotal").alias("s0"), F.col("tax_amount").alias("t0"), F.col("total_amount").alias("g0")
    )
    j = inv.join(per, inv["id"] == per["invoice_id"], "left")
    sub = F.coalesce(F.col("sub"), F.lit(0).cast(MONEY))
    tax = (sub * F.coalesce(F.col("rate"), F.lit(0).cast(RATE))).cast(MONEY)
    total = (sub + tax).cast(MONEY)
    same = (F.col("s0") == sub) & (F.col("t0") == tax) & (F.col("g0") == total)
    return j.select(
        "id", sub.alias("subtotal"), tax.alias("tax_amount"), total.alias("total_amount"),
        F.coalesce(same, F.lit(False)).alias("matches_stored"),
    )


INVOICE_TOTALS_SQL = """
WITH per AS (
  SELECT invoice_id, CAST(sum(quantity * unit_price) AS DECIMAL(20,6)) AS sub,
         arg_min(coalesce(tax_rate, 0), line_no) AS rate
  FROM invoice_items GROUP BY invoice_id),
t AS (
  SELECT i.id, i.subtotal AS s0, i.tax_amount AS t0, i.total_amount AS g0,
         coalesce(p.sub, 0) AS subtotal,
         CAST(coalesce(p.sub, 0) * coalesce(p.rate, 0) AS DECIMAL(20,6)) AS tax_amount
  FROM invoices i LEFT JOIN per p ON p.invoice_id = i.id)
SELECT id, CAST(subtotal AS DECIMAL(20,6)) AS subtotal, tax_amount,
       CAST(subtotal + tax_amount AS DECIMAL(20,6)) AS total_amount,
       coalesce(s0 = subtotal AND t0 = tax_amount AND g0 = subtotal + tax_amount, false) AS matches_stored
FROM t
"""


def _round6(c: F.Column) -> F.Column:
    return F.round(c, 6).cast(MONEY)


def discounted_totals(items: DataFrame, discount: F.Column | None = None) -> DataFrame:
    """Totals with a per-line discount that lands in the tax figure, plus discount and net tax.

    ``discount`` is a Column over the line; the default is 0.05 x (line_no mod 5), a stand-in
    because the stored lines carry no discount rate.
    """
    d = discount if discount is not None else (F.lit("0.05").cast("decimal(3,2)") * (F.col("line_no") % 5)).cast("decimal(4,2)")
    rate = F.coalesce(F.col("tax_rate"), F.lit(0).cast(RATE))
    gross = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(24,6)")
    keep = (F.lit(1) - d).cast("decimal(4,2)")
    line = gross * keep * (F.lit(1) + rate).cast("decimal(6,4)")
    agg = items.groupBy("invoice_id").agg(
        F.sum(gross).alias("sub"), F.sum(line).alias("tot"), F.sum(gross * d).alias("disc"),
        F.sum(gross * keep * rate).alias("net"),
    )
    return agg.select(
        "invoice_id", _round6(F.col("sub")).alias("subtotal"), _round6(F.col("tot") - F.col("sub")).alias("tax_amount"),
        _round6(F.col("tot")).alias("total_amount"), _round6(F.col("disc")).alias("discount_amount"), _round6(F.col("net")).alias("net_tax"),
    )


DISCOUNTED_TOTALS_SQL = """
WITH l AS (
  SELECT invoice_id, CAST(quantity * unit_price AS DECIMAL(24,6)) AS gross,
         CAST(0.05 * (line_no % 5) AS DECIMAL(4,2)) AS d, coalesce(tax_rate, 0) AS rate
  FROM invoice_items)
SELECT invoice_id,
  CAST(round(sum(gross), 6) AS DECIMAL(20,6)) AS subtotal,
  CAST(round(sum(gross * (1 - d) * (1 + rate)) - sum(gross), 6) AS DECIMAL(20,6)) AS tax_amount,
  CAST(round(sum(gross * (1 - d) * (1 + rate)), 6) AS DECIMAL(20,6)) AS total_amount,
  CAST(round(sum(gross * d), 6) AS DECIMAL(20,6)) AS discount_amount,
  CAST(round(sum(gross * (1 - d) * rate), 6) AS DECIMAL(20,6)) AS net_tax
FROM l GROUP BY invoice_id
"""


ITEM_STRUCT = "array<struct<line_no:int,item_description:string,quantity:int,unit_price:decimal(20,6),tax_rate:decimal(5,4),line_total:decimal(20,6)>>"


def nested_lines(items: DataFrame) -> DataFrame:
    """Per invoice, its lines as an array ordered by line_no (one invoice's lines per row)."""
    return items.groupBy(F.col("invoice_id").alias("__iid")).agg(
        F.array_sort(
            F.collect_list(F.struct("line_no", "item_description", "quantity", "unit_price", "tax_rate", "line_total"))
        ).alias("items")
    )


def invoice_details(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, keys: DataFrame | None = None) -> DataFrame:
    """Every invoice of an existing customer, swept, with customer contact fields and ordered lines.

    ``keys`` narrows the result to invoices named by ``id`` or by ``invoice_number`` (either
    column may be present).
    """
    invoices = ledger.invoices
    if keys is not None:
        conds = []
        if "id" in keys.columns:
            conds.append(invoices.join(keys.select(F.col("id").alias("__kid")), F.col("id") == F.col("__kid"), "left_semi"))
        if "invoice_number" in keys.columns:
            conds.append(invoices.join(keys.select(F.col("invoice_number").alias("__kn")), F.col("invoice_number") == F.col("__kn"), "left_semi"))
        invoices = conds[0] if len(conds) == 1 else conds[0].unionByName(conds[1]).dropDuplicates(["id"])
    inv = invoices.select(
        "id", "invoice_number", swept_status(as_of.date()).alias("status"), "total_amount", "balance_due", "customer_id"
    )
    cust = ledger.customers.select(
        F.col("id").alias("__cid"), F.col("name").alias("customer_name"), F.col("surname").alias("customer_surname"),
        F.col("company").alias("customer_company"), F.col("id_number").alias("customer_id_number"),
        F.col("email").alias("customer_email"), F.col("phone").alias("customer_phone"),
        F.col("address").alias("customer_address"),
    )
    lines = nested_lines(ledger.invoice_items)
    return (
        inv.join(cust, inv["customer_id"] == cust["__cid"])
        .join(lines, F.col("id") == F.col("__iid"), "left")
        .select(
            "id", "invoice_number", "status", "total_amount", "balance_due", "customer_name", "customer_surname",
            "customer_company", "customer_id_number", "customer_email", "customer_phone", "customer_address",
            F.coalesce(F.col("items"), F.array().cast(ITEM_STRUCT)).alias("items"),
        )
    )


INVOICE_DETAILS_SQL = f"""
WITH li AS (
  SELECT invoice_id, list(struct_pack(line_no := line_no, item_description := item_description, quantity := quantity,
         unit_price := unit_price, tax_rate := tax_rate, line_total := line_total) ORDER BY line_no, item_description,
         quantity, unit_price, tax_rate, line_total) AS items
  FROM invoice_items GROUP BY invoice_id)
SELECT i.id, i.invoice_number, {SWEPT_SQL} AS status, i.total_amount, i.balance_due,
       c.name AS customer_name, c.surname AS customer_surname, c.company AS customer_company,
       c.id_number AS customer_id_number, c.email AS customer_email, c.phone AS customer_phone,
       c.address AS customer_address, coalesce(li.items, []) AS items
FROM invoices i JOIN customers c ON c.id = i.customer_id LEFT JOIN li ON li.invoice_id = i.id
"""


def customer_invoices(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's swept invoices, ranked newest first (invoice_date desc, nulls last, id desc)."""
    cust = ledger.customers.select(F.col("id").alias("__cid"))
    inv = ledger.invoices.join(cust, F.col("customer_id") == F.col("__cid"), "left_semi").select(
        "id", "customer_id", "invoice_number", swept_status(as_of.date()).alias("status"), "invoice_date",
        "total_amount", "balance_due",
    )
    return rank_within(inv, ["customer_id"], [F.col("invoice_date").desc_nulls_last(), F.col("id").desc()])


CUSTOMER_INVOICES_SQL = f"""
SELECT id, customer_id, invoice_number, {SWEPT_SQL} AS status, invoice_date, total_amount, balance_due,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC NULLS LAST, id DESC) AS INTEGER) AS rank
FROM invoices WHERE customer_id IN (SELECT id FROM customers)
"""


def list_invoices(
    ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, limit: int = 100, offset: int = 0, user_id: int | None = None
) -> DataFrame:
    """One page of swept invoices of existing customers, newest first, with customer names."""
    inv = ledger.invoices
    if user_id is not None:
        inv = inv.filter(F.col("owner_user_id") == F.lit(user_id))
    cust = ledger.customers.select(F.col("id").alias("__cid"), "name", "surname", "company")
    j = inv.join(cust, inv["customer_id"] == cust["__cid"]).select(
        "id", "invoice_number", swept_status(as_of.date()).alias("status"), "total_amount", "balance_due",
        "invoice_date", "name", "surname", "company",
    )
    order = [F.col("invoice_date").desc_nulls_last(), F.col("id").desc()]
    # Top-k: each task keeps offset + limit rows, so the single-partition window sees a bounded set.
    top = j.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("bigint")).filter(F.col("position") > offset)


LIST_INVOICES_SQL = f"""
SELECT * FROM (
  SELECT i.id, i.invoice_number, {SWEPT_SQL} AS status, i.total_amount, i.balance_due, i.invoice_date,
         c.name, c.surname, c.company,
         CAST(row_number() OVER (ORDER BY i.invoice_date DESC NULLS LAST, i.id DESC) AS BIGINT) AS position
  FROM invoices i JOIN customers c ON c.id = i.customer_id) WHERE position <= 100
"""


def outstanding_invoices(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, customer_id: int | None = None) -> DataFrame:
    """Open invoices after the sweep, with customer names, ranked by earliest due date for collection."""
    inv = ledger.invoices
    if customer_id is not None:
        inv = inv.filter(F.col("customer_id") == F.lit(customer_id))
    st = swept_status(as_of.date())
    inv = inv.select("id", "invoice_number", "customer_id", st.alias("status"), "due_date", "balance_due").filter(
        is_open(F.col("status"), F.col("balance_due"))
    )
    cust = ledger.customers.select(F.col("id").alias("__cid"), "name", "surname", "company")
    j = inv.join(cust, inv["customer_id"] == cust["__cid"]).drop("__cid")
    return global_rank(j, [F.col("due_date").asc_nulls_first(), F.col("id").asc()])


OUTSTANDING_INVOICES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY due_date ASC NULLS FIRST, id ASC) AS rank FROM (
  SELECT i.id, i.invoice_number, i.customer_id, {SWEPT_SQL} AS status, i.due_date, i.balance_due,
         c.name, c.surname, c.company
  FROM invoices i JOIN customers c ON c.id = i.customer_id)
WHERE status IN ('sent','partial','overdue') AND balance_due > 0.01
"""


def dashboard_lists(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, recent: int = 10, outstanding: int = 5) -> DataFrame:
    """Per tenant: the newest invoices and the open invoices due soonest.

    Both are per-tenant top-k windows; Spark limits each group inside every task before the
    shuffle, so a hot tenant sends at most k rows per task.
    """
    cust = ledger.customers.select(F.col("id").alias("__cid"))
    inv = (
        ledger.invoices.filter(F.col("owner_user_id").isNotNull())
        .join(cust, F.col("customer_id") == F.col("__cid"), "left_semi")
        .select(F.col("owner_user_id").alias("user_id"), F.col("id").alias("invoice_id"),
                swept_status(as_of.date()).alias("status"), "invoice_date", "due_date", "balance_due")
    )
    w1 = Window.partitionBy("user_id").orderBy(F.col("invoice_date").desc_nulls_last(), F.col("invoice_id").desc())
    r = inv.withColumn("rank", F.row_number().over(w1)).filter(F.col("rank") <= recent).select(
        "user_id", F.lit("recent").alias("list"), F.col("rank").cast("int"), "invoice_id", "status"
    )
    op = inv.filter(is_open(F.col("status"), F.col("balance_due")))
    w2 = Window.partitionBy("user_id").orderBy(F.col("due_date").asc_nulls_first(), F.col("invoice_id").asc())
    o = op.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= outstanding).select(
        "user_id", F.lit("outstanding").alias("list"), F.col("rank").cast("int"), "invoice_id", "status"
    )
    return r.unionByName(o)


DASHBOARD_LISTS_SQL = f"""
WITH s AS (SELECT owner_user_id AS user_id, id AS invoice_id, {SWEPT_SQL} AS status, invoice_date, due_date, balance_due
           FROM invoices WHERE owner_user_id IS NOT NULL AND customer_id IN (SELECT id FROM customers))
SELECT * FROM (SELECT user_id, 'recent' AS list,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY invoice_date DESC NULLS LAST, invoice_id DESC) AS INTEGER) AS rank,
  invoice_id, status FROM s) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT user_id, 'outstanding' AS list,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY due_date ASC NULLS FIRST, invoice_id ASC) AS INTEGER) AS rank,
  invoice_id, status FROM s WHERE status IN ('sent','partial','overdue') AND balance_due > 0.01) WHERE rank <= 5
"""


def backfill_owners(ledger: Ledger) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Give ownerless customers the lowest user id, then ownerless invoices their customer's owner.

    Returns (changes, customers, invoices): the changed rows report and both filled tables.
    """
    lowest = ledger.users.agg(F.min("id").alias("__low"))
    # One aggregate row joined to every customer.
    customers = ledger.customers.crossJoin(lowest).withColumn(
        "owner_user_id", F.coalesce(F.col("owner_user_id"), F.col("__low"))
    ).drop("__low")
    owners = customers.select(F.col("id").alias("__cid"), F.col("owner_user_id").alias("__owner"))
    # Only the ownerless invoices need the join; the rest pass through untouched.
    inv = ledger.invoices
    missing = inv.filter(F.col("owner_user_id").isNull())
    filled = (
        missing.join(owners, missing["customer_id"] == owners["__cid"], "left")
        .withColumn("owner_user_id", F.col("__owner"))
        .drop("__cid", "__owner")
    )
    invoices = inv.filter(F.col("owner_user_id").isNotNull()).unionByName(filled)
    changes = (
        ledger.customers.filter(F.col("owner_user_id").isNull()).crossJoin(lowest)
        .select(F.lit("customers").alias("table_name"), "id", F.col("__low").alias("owner_user_id"))
        .unionByName(filled.select(F.lit("invoices").alias("table_name"), "id", "owner_user_id"))
    )
    return changes, customers, invoices


BACKFILL_OWNERS_SQL = """
WITH low AS (SELECT min(id) AS m FROM users),
c AS (SELECT id, coalesce(owner_user_id, (SELECT m FROM low)) AS owner FROM customers)
SELECT 'customers' AS table_name, id, (SELECT m FROM low) AS owner_user_id FROM customers WHERE owner_user_id IS NULL
UNION ALL
SELECT 'invoices', i.id, c.owner FROM invoices i LEFT JOIN c ON c.id = i.customer_id WHERE i.owner_user_id IS NULL
"""


def scope_to_tenant(ledger: Ledger, user_id: int | None = 1) -> dict[str, DataFrame]:
    """One tenant's customers, invoices, and the lines and payments of those invoices."""
    if user_id is None:
        return {
            "customers": ledger.customers, "invoices": ledger.invoices,
            "invoice_items": ledger.invoice_items, "payments": ledger.payments,
        }
    mine = F.col("owner_user_id") == F.lit(user_id)
    inv = ledger.invoices.filter(mine)
    ids = inv.select(F.col("id").alias("__iid"))
    return {
        "customers": ledger.customers.filter(mine),
        "invoices": inv,
        "invoice_items": ledger.invoice_items.join(ids, F.col("invoice_id") == F.col("__iid"), "left_semi"),
        "payments": ledger.payments.join(ids, F.col("invoice_id") == F.col("__iid"), "left_semi"),
    }


def scope_counts(scoped: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in scoped.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCOPE_TO_TENANT_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers WHERE owner_user_id = 1
UNION ALL SELECT 'invoices', count(*) FROM invoices WHERE owner_user_id = 1
UNION ALL SELECT 'invoice_items', count(*) FROM invoice_items WHERE invoice_id IN (SELECT id FROM invoices WHERE owner_user_id = 1)
UNION ALL SELECT 'payments', count(*) FROM payments WHERE invoice_id IN (SELECT id FROM invoices WHERE owner_user_id = 1)
"""
