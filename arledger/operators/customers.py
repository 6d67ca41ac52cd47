"""Customer cleansing, listing, search and lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.functions.ordering import global_rank
from arledger.sources.ledger import Ledger


def customer_checks(name: Column, surname: Column, email: Column, phone: Column) -> Column:
    """First failed check of a customer record: name_required, invalid_email, invalid_phone or null."""
    em = tx.norm_email(email)
    return (
        F.when(tx.is_blank(name) | tx.is_blank(surname), F.lit("name_required"))
        .when(~tx.is_blank(email) & ~tx.email_ok(em), F.lit("invalid_email"))
        .when(~tx.is_blank(phone) & ~tx.phone_ok(phone), F.lit("invalid_phone"))
    )


def clean_email(email: Column) -> Column:
    return F.when(~tx.is_blank(email), tx.norm_email(email))


def clean_phone(phone: Column) -> Column:
    nine = tx.phone_nine_digits(phone)
    return F.when(~tx.is_blank(phone) & (F.length(nine) == 9), tx.format_phone(nine))


def clean_address(address: Column) -> Column:
    return F.when(~tx.is_blank(address), tx.title_address(address))


def clean_id_number(id_number: Column, key: Column) -> Column:
    """Stripped identity number; blank becomes 'AUTO-' plus 12 hex digits from a stable key."""
    return F.when(tx.is_blank(id_number), tx.auto_reference(key)).otherwise(tx.ustrip(id_number))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Validate and standardise every customer row, with the first failed check as ``reason``."""
    return customers.select(
        "id",
        tx.ustrip("name").alias("name"),
        tx.ustrip("surname").alias("surname"),
        tx.ustrip("company").alias("company"),
        clean_email(F.col("email")).alias("email"),
        clean_phone(F.col("phone")).alias("phone"),
        clean_address(F.col("address")).alias("address"),
        clean_id_number(F.col("id_number"), F.col("id")).alias("id_number"),
        customer_checks(F.col("name"), F.col("surname"), F.col("email"), F.col("phone")).alias("reason"),
    )


# DuckDB forms of the text rules, for the SQL check of clean_customers.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_blank(c: str) -> str:
    return f"coalesce({_sql_strip(c)} = '', true)"


def _sql_nine(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN starts_with({d}, '27') THEN {d}[3:] WHEN starts_with({d}, '0') THEN {d}[2:] ELSE {d} END)"


def _sql_email_bad(c: str) -> str:
    e = f"lower({_sql_strip(c)})"
    return f"(NOT contains({e}, '@') OR NOT contains(split_part({e}, '@', -1), '.'))"


CLEAN_CUSTOMERS_SQL = f"""
SELECT id, {_sql_strip('name')} AS name, {_sql_strip('surname')} AS surname, {_sql_strip('company')} AS company,
  CASE WHEN NOT {_sql_blank('email')} THEN lower({_sql_strip('email')}) END AS email,
  CASE WHEN NOT {_sql_blank('phone')} AND length({_sql_nine('phone')}) = 9
       THEN '+27 ' || {_sql_nine('phone')}[1:2] || ' ' || {_sql_nine('phone')}[3:5] || ' ' || {_sql_nine('phone')}[6:9] END AS phone,
  CASE WHEN NOT {_sql_blank('address')} THEN array_to_string(list_transform(
      string_split({_sql_strip(f"regexp_replace(address, '{_WS}+', ' ', 'g')")}, ' '),
      lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), ' ') END AS address,
  CASE WHEN {_sql_blank('id_number')} THEN 'AUTO-' || upper(sha256(CAST(id AS VARCHAR))[1:12])
       ELSE {_sql_strip('id_number')} END AS id_number,
  CASE WHEN {_sql_blank('name')} OR {_sql_blank('surname')} THEN 'name_required'
       WHEN NOT {_sql_blank('email')} AND {_sql_email_bad('email')} THEN 'invalid_email'
       WHEN NOT {_sql_blank('phone')} AND length({_sql_nine('phone')}) <> 9 THEN 'invalid_phone' END AS reason
FROM customers
"""


def list_customers(ledger: Ledger, active_only: bool = True, user_id: int | None = None) -> DataFrame:
    """Customers by surname, then name (code point order, nulls first), then id."""
    c = ledger.customers
    if active_only:
        c = c.filter(F.col("is_active"))
    if user_id is not None:
        c = c.filter(F.col("owner_user_id") == F.lit(user_id))
    c = c.select("id", "name", "surname", "company", "email", "is_active")
    return global_rank(c, [F.col("surname").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("id").asc()])


LIST_CUSTOMERS_SQL = """
SELECT id, name, surname, company, email, is_active,
       row_number() OVER (ORDER BY surname ASC NULLS FIRST, name ASC NULLS FIRST, id) AS rank
FROM customers WHERE is_active
"""


def search_customers(ledger: Ledger, term: str = "ba", user_id: int | None = None, literal: bool = False) -> DataFrame:
    """Active customers whose name, surname or company is LIKE '%term%' (ASCII case folding).

    With ``literal`` the term is plain text (no wildcards), matched case-insensitively against
    name, surname, company, email and phone, like a list page's quick filter.
    """
    c = ledger.customers.filter(F.col("is_active"))
    if user_id is not None:
        c = c.filter(F.col("owner_user_id") == F.lit(user_id))
    if literal:
        needle = F.lit(term.lower())
        fields = ("name", "surname", "company", "email", "phone")
        hit = F.lit(False)
        for f in fields:
            hit = hit | F.coalesce(F.lower(F.col(f)).contains(needle), F.lit(False))
    else:
        hit = F.coalesce(tx.like_contains(F.col("name"), term), F.lit(False))
        for f in ("surname", "company"):
            hit = hit | F.coalesce(tx.like_contains(F.col(f), term), F.lit(False))
    found = c.filter(hit).select("id", "name", "surname", "company")
    out = global_rank(found, [F.col("surname").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("id").asc()])
    return out.withColumn("rank", F.col("rank").cast("int"))


_FOLD = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

SEARCH_CUSTOMERS_SQL = f"""
SELECT id, name, surname, company,
       CAST(row_number() OVER (ORDER BY surname ASC NULLS FIRST, name ASC NULLS FIRST, id) AS INTEGER) AS rank
FROM customers
WHERE is_active AND (coalesce(translate(name, {_FOLD}) LIKE '%ba%', false)
   OR coalesce(translate(surname, {_FOLD}) LIKE '%ba%', false)
   OR coalesce(translate(company, {_FOLD}) LIKE '%ba%', false))
"""


def lookup_customers(ledger: Ledger, requests: DataFrame | None = None) -> DataFrame:
    """For each create request with an identity number, the lowest active matching customer.

    Customers are first reduced to one row per (id_number, owner); a request with a tenant
    joins on both, a request without one on the identity number alone.
    """
    if requests is None:
        requests = ledger.customer_requests.filter((F.col("kind") == "create") & F.col("id_number").isNotNull())
    req = requests.select("request_id", "user_id", "id_number").dropDuplicates(["request_id"])
    per_owner = (
        ledger.customers.filter(F.col("is_active"))
        .groupBy("id_number", "owner_user_id")
        .agg(F.min("id").alias("cid"), F.count(F.lit(1)).alias("n"))
    )
    per_number = per_owner.groupBy(F.col("id_number").alias("num")).agg(F.min("cid").alias("cid_any"), F.sum("n").alias("n_any"))
    scoped = req.filter(F.col("user_id").isNotNull()).join(
        per_owner,
        (req["id_number"] == per_owner["id_number"]) & (req["user_id"] == per_owner["owner_user_id"]),
        "left",
    ).select("request_id", F.col("cid").alias("customer_id"), F.coalesce("n", F.lit(0)).alias("match_count"))
    unscoped = req.filter(F.col("user_id").isNull()).join(
        per_number, F.col("id_number") == F.col("num"), "left"
    ).select("request_id", F.col("cid_any").alias("customer_id"), F.coalesce("n_any", F.lit(0)).alias("match_count"))
    return scoped.unionByName(unscoped).withColumn("match_count", F.col("match_count").cast("bigint"))


LOOKUP_CUSTOMERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, user_id, id_number FROM customer_requests
           WHERE kind = 'create' AND id_number IS NOT NULL)
SELECT r.request_id, min(c.id) AS customer_id, CAST(count(c.id) AS BIGINT) AS match_count
FROM r LEFT JOIN customers c ON c.id_number = r.id_number AND c.is_active
   AND (r.user_id IS NULL OR c.owner_user_id = r.user_id)
GROUP BY r.request_id
"""


def merge_customers(ledger: Ledger) -> dict[str, DataFrame]:
    """Merge customers that repeat a tenant's identity number into the one with the lowest id.

    The kept customer is unchanged; invoices and reminder events of the removed ones move to it.
    ``decisions`` has one row per removed customer with the number of rows moved.
    """
    same = (
        ledger.customers.filter(F.col("owner_user_id").isNotNull() & F.col("id_number").isNotNull())
        .groupBy(F.col("owner_user_id").alias("__o"), F.col("id_number").alias("__n"))
        .agg(F.min("id").alias("kept_id"), F.max("id").alias("__top"))
        .filter(F.col("__top") > F.col("kept_id"))
    )
    cond = (F.col("owner_user_id") == F.col("__o")) & (F.col("id_number") == F.col("__n")) & (F.col("id") > F.col("kept_id"))
    merged = freeze(ledger.customers.join(same, cond).select(F.col("id").alias("removed_id"), "kept_id").distinct())

    def moved(df: DataFrame) -> DataFrame:
        j = df.join(merged, F.col("customer_id") == F.col("removed_id"), "left")
        return j.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*df.columns)

    def count(df: DataFrame, name: str) -> DataFrame:
        hit = df.join(merged, F.col("customer_id") == F.col("removed_id"), "left_semi")
        return hit.groupBy(F.col("customer_id").alias(f"__{name}")).agg(F.count(F.lit(1)).alias(name))

    invoices, reminders = count(ledger.invoices, "invoices_moved"), count(ledger.reminder_events, "reminders_moved")
    decisions = (
        merged.join(invoices, F.col("removed_id") == F.col("__invoices_moved"), "left")
        .join(reminders, F.col("removed_id") == F.col("__reminders_moved"), "left")
        .select(
            F.col("removed_id").alias("customer_id"), "kept_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("invoices_moved", "reminders_moved")],
        )
    )
    return {
        "decisions": decisions,
        "customers": ledger.customers.join(merged, F.col("id") == F.col("removed_id"), "left_anti"),
        "invoices": moved(ledger.invoices),
        "reminder_events": moved(ledger.reminder_events),
    }


MERGE_CUSTOMERS_SQL = """
WITH m AS (SELECT id, min(id) OVER (PARTITION BY owner_user_id, id_number) AS kept FROM customers
           WHERE owner_user_id IS NOT NULL AND id_number IS NOT NULL)
SELECT id AS customer_id, kept AS kept_id, (SELECT count(*) FROM invoices i WHERE i.customer_id = m.id) AS invoices_moved,
       (SELECT count(*) FROM reminder_events r WHERE r.customer_id = m.id) AS reminders_moved
FROM m WHERE id > kept
"""
