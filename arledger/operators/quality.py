"""Ledger integrity: declared-rule violations, and removing whole tenants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions.status import INVOICE_STATUSES, PAYMENT_METHODS, REMINDER_STATUSES
from arledger.sources.ledger import Ledger


def _broken(df: DataFrame, table: str, ref: Column, rules: dict[str, Column], parents: dict[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """One row per rule that a row of ``df`` breaks, found in one pass over the table.

    ``rules`` holds the condition of a fault. ``parents`` names, for each reference, the column and the
    table whose ids it must hold; a null refers to nothing and is right.
    """
    faults = dict(rules)
    for rule, (fk, parent) in (parents or {}).items():
        keys = parent.select(F.col("id").alias(f"__{rule}"))
        df = df.join(keys, F.col(fk) == F.col(f"__{rule}"), "left")
        faults[rule] = F.col(fk).isNotNull() & F.col(f"__{rule}").isNull()
    broken = F.array_compact(F.array(*[F.when(fault, F.lit(rule)) for rule, fault in faults.items()]))
    return df.select(F.explode(broken).alias("rule"), F.lit(table).alias("table_name"), ref.cast("string").alias("row_ref"))


def _shared(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``keys`` values another row also has.

    Counts are aggregated per key (partial aggregation absorbs hot keys), and only the keys
    seen more than once are joined back.
    """
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    dup = nonnull.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    cond = [F.col(k) == F.col(f"__{k}") for k in keys]
    return nonnull.join(dup, cond, "left_semi")


def check_constraints(ledger: Ledger) -> DataFrame:
    """One row per (rule, offending row) for the ledger's not-null, check, unique and reference rules."""
    u, p, o = ledger.users, ledger.business_profiles, ledger.oauth_connections
    c, i, it = ledger.customers, ledger.invoices, ledger.invoice_items
    pay, rem = ledger.payments, ledger.reminder_events
    line_ref = F.concat_ws(":", F.col("invoice_id").cast("string"), F.col("line_no").cast("string"))
    row_id, user_id = F.col("id"), F.col("user_id")
    parts = [
        _broken(
            i, "invoices", row_id, {"invoice_status": F.col("status").isNull() | ~F.col("status").isin(*INVOICE_STATUSES)},
            {"invoice_customer": ("customer_id", c), "invoice_owner": ("owner_user_id", u)},
        ),
        _broken(
            pay, "payments", row_id, {"payment_amount": F.col("amount") <= 0, "payment_method": ~F.col("payment_method").isin(*PAYMENT_METHODS)},
            {"payment_invoice": ("invoice_id", i)},
        ),
        _broken(
            rem, "reminder_events", row_id, {"reminder_status": ~F.col("status").isin(*REMINDER_STATUSES)},
            {"reminder_invoice": ("invoice_id", i), "reminder_customer": ("customer_id", c)},
        ),
        _broken(it, "invoice_items", line_ref, {}, {"item_invoice": ("invoice_id", i)}),
        _broken(c, "customers", row_id, {}, {"customer_owner": ("owner_user_id", u)}),
        _broken(u, "users", row_id, {"user_role": ~F.col("role").isin("owner", "admin")}),
        _broken(p, "business_profiles", user_id, {}, {"profile_user": ("user_id", u)}),
        _broken(o, "oauth_connections", user_id, {}, {"connection_user": ("user_id", u)}),
        _broken(_shared(c, ["owner_user_id", "id_number"]), "customers", row_id, {"customer_identity": F.lit(True)}),
        _broken(_shared(i, ["invoice_number"]), "invoices", row_id, {"invoice_number": F.lit(True)}),
        _broken(_shared(u, ["email"]), "users", row_id, {"user_email": F.lit(True)}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'invoice_status' AS rule, 'invoices' AS table_name, CAST(id AS VARCHAR) AS row_ref FROM invoices
    WHERE status IS NULL OR status NOT IN ('draft','sent','partial','overdue','paid','cancelled')
  UNION ALL SELECT 'payment_amount', 'payments', CAST(id AS VARCHAR) FROM payments WHERE amount <= 0
  UNION ALL SELECT 'payment_method', 'payments', CAST(id AS VARCHAR) FROM payments
    WHERE payment_method NOT IN ('cash','credit_card','bank_transfer','cheque','digital_wallet','other')
  UNION ALL SELECT 'reminder_status', 'reminder_events', CAST(id AS VARCHAR) FROM reminder_events
    WHERE status NOT IN ('sent','failed','skipped')
  UNION ALL SELECT 'user_role', 'users', CAST(id AS VARCHAR) FROM users WHERE role NOT IN ('owner','admin')
  UNION ALL SELECT 'customer_identity', 'customers', CAST(id AS VARCHAR) FROM customers c
    WHERE owner_user_id IS NOT NULL AND id_number IS NOT NULL AND (owner_user_id, id_number) IN (
      SELECT (owner_user_id, id_number) FROM customers WHERE owner_user_id IS NOT NULL AND id_number IS NOT NULL
      GROUP BY owner_user_id, id_number HAVING count(*) > 1)
  UNION ALL SELECT 'invoice_number', 'invoices', CAST(id AS VARCHAR) FROM invoices WHERE invoice_number IN (
      SELECT invoice_number FROM invoices WHERE invoice_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'user_email', 'users', CAST(id AS VARCHAR) FROM users WHERE email IN (
      SELECT email FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'invoice_customer', 'invoices', CAST(id AS VARCHAR) FROM invoices
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'item_invoice', 'invoice_items', CAST(invoice_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) FROM invoice_items
    WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
  UNION ALL SELECT 'payment_invoice', 'payments', CAST(id AS VARCHAR) FROM payments
    WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
  UNION ALL SELECT 'reminder_invoice', 'reminder_events', CAST(id AS VARCHAR) FROM reminder_events
    WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
  UNION ALL SELECT 'reminder_customer', 'reminder_events', CAST(id AS VARCHAR) FROM reminder_events
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'customer_owner', 'customers', CAST(id AS VARCHAR) FROM customers
    WHERE owner_user_id IS NOT NULL AND owner_user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'invoice_owner', 'invoices', CAST(id AS VARCHAR) FROM invoices
    WHERE owner_user_id IS NOT NULL AND owner_user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'profile_user', 'business_profiles', CAST(user_id AS VARCHAR) FROM business_profiles
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'connection_user', 'oauth_connections', CAST(user_id AS VARCHAR) FROM oauth_connections
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
"""


PURGED_TABLES = (
    "users", "business_profiles", "oauth_connections", "customers", "invoices", "invoice_items", "payments",
    "reminder_events",
)


def purge_tenants(ledger: Ledger, user_ids: Sequence[int] = (1,)) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Split the eight tenant-owned tables into (kept, removed) rows for the given tenants.

    Invoices go with their owner; lines, payments and reminder events go with their invoice.
    The audit log is untouched.
    """
    ids = list(user_ids)

    def split(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
        c = F.coalesce(cond, F.lit(False))
        return df.filter(~c), df.filter(c)

    out = {
        "users": split(ledger.users, F.col("id").isin(ids)),
        "business_profiles": split(ledger.business_profiles, F.col("user_id").isin(ids)),
        "oauth_connections": split(ledger.oauth_connections, F.col("user_id").isin(ids)),
        "customers": split(ledger.customers, F.col("owner_user_id").isin(ids)),
        "invoices": split(ledger.invoices, F.col("owner_user_id").isin(ids)),
    }
    gone = out["invoices"][1].select(F.col("id").alias("__gone")).distinct()
    for name in ("invoice_items", "payments", "reminder_events"):
        df = ledger.table(name)
        cond = F.col("invoice_id") == F.col("__gone")
        out[name] = (df.join(gone, cond, "left_anti"), df.join(gone, cond, "left_semi"))
    return out


def purge_counts(parts: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    rows = []
    for name, (kept, removed) in parts.items():
        k = kept.agg(F.count(F.lit(1)).alias("rows_kept"))
        r = removed.agg(F.count(F.lit(1)).alias("rows_removed"))
        # One count row beside one count row.
        rows.append(r.crossJoin(k).select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


PURGE_TENANTS_SQL = """
WITH gone AS (SELECT id FROM invoices WHERE owner_user_id = 1)
SELECT 'users' AS table_name, CAST(count(*) FILTER (WHERE id = 1) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE id IS DISTINCT FROM 1) AS BIGINT) AS rows_kept FROM users
UNION ALL SELECT 'business_profiles', count(*) FILTER (WHERE user_id = 1), count(*) FILTER (WHERE user_id IS DISTINCT FROM 1) FROM business_profiles
UNION ALL SELECT 'oauth_connections', count(*) FILTER (WHERE user_id = 1), count(*) FILTER (WHERE user_id IS DISTINCT FROM 1) FROM oauth_connections
UNION ALL SELECT 'customers', count(*) FILTER (WHERE owner_user_id = 1), count(*) FILTER (WHERE owner_user_id IS DISTINCT FROM 1) FROM customers
UNION ALL SELECT 'invoices', count(*) FILTER (WHERE owner_user_id = 1), count(*) FILTER (WHERE owner_user_id IS DISTINCT FROM 1) FROM invoices
UNION ALL SELECT 'invoice_items', count(*) FILTER (WHERE invoice_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE invoice_id IS NULL OR invoice_id NOT IN (SELECT id FROM gone)) FROM invoice_items
UNION ALL SELECT 'payments', count(*) FILTER (WHERE invoice_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE invoice_id IS NULL OR invoice_id NOT IN (SELECT id FROM gone)) FROM payments
UNION ALL SELECT 'reminder_events', count(*) FILTER (WHERE invoice_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE invoice_id IS NULL OR invoice_id NOT IN (SELECT id FROM gone)) FROM reminder_events
"""
