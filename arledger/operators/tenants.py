"""Tenant-level jobs: business profiles, mail identities, subscription state and write gating.

Tenants, their profiles and mail connections are a fixed population (thousands of rows),
so joins against them are left to Spark's size-checked broadcast selection.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.status import date_lit, ts_lit
from arledger.sources.ledger import DEFAULT_AS_OF, Ledger

# Defaults of a tenant without a stored business profile.
DEFAULT_BUSINESS_NAME = "Your Business Name"
DEFAULT_SMTP_PORT = 587

# Line breaks as Python's str.splitlines() sees them.
LINE_BREAK = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"


def vat_digits(vat: Column) -> Column:
    """The VAT number's ASCII digits when there are exactly ten of them, else ''."""
    d = tx.ascii_digits(vat)
    return F.when(F.length(d) == 10, d).otherwise(F.lit(""))


def tax_rate_for(vat: Column) -> Column:
    """0.15 for a tenant whose VAT number has exactly ten digits, else 0."""
    return F.when(F.length(tx.ascii_digits(vat)) == 10, F.lit("0.15")).otherwise(F.lit("0")).cast("decimal(5,4)")


def effective_profiles(ledger: Ledger) -> DataFrame:
    """Each tenant's stored profile, or the default profile when none is stored."""
    p = ledger.business_profiles.withColumn("__has", F.lit(True))
    u = ledger.users.select(F.col("id").alias("user_id"))
    j = u.join(p, "user_id", "left")
    has = F.coalesce(F.col("__has"), F.lit(False))

    def pick(c: str, default) -> Column:
        return F.when(has, F.col(c)).otherwise(F.lit(default)).alias(c)

    return j.select(
        "user_id", has.alias("has_profile"), pick("business_name", DEFAULT_BUSINESS_NAME), pick("business_email", ""),
        pick("vat_number", ""), pick("banking_details", ""), pick("smtp_server", ""),
        pick("smtp_port", DEFAULT_SMTP_PORT).cast("int"), pick("smtp_use_tls", True), pick("smtp_use_ssl", False),
    )


EFFECTIVE_PROFILES_SQL = """
SELECT u.id AS user_id, p.user_id IS NOT NULL AS has_profile,
  CASE WHEN p.user_id IS NULL THEN 'Your Business Name' ELSE p.business_name END AS business_name,
  CASE WHEN p.user_id IS NULL THEN '' ELSE p.business_email END AS business_email,
  CASE WHEN p.user_id IS NULL THEN '' ELSE p.vat_number END AS vat_number,
  CASE WHEN p.user_id IS NULL THEN '' ELSE p.banking_details END AS banking_details,
  CASE WHEN p.user_id IS NULL THEN '' ELSE p.smtp_server END AS smtp_server,
  CASE WHEN p.user_id IS NULL THEN 587 ELSE p.smtp_port END AS smtp_port,
  CASE WHEN p.user_id IS NULL THEN true ELSE p.smtp_use_tls END AS smtp_use_tls,
  CASE WHEN p.user_id IS NULL THEN false ELSE p.smtp_use_ssl END AS smtp_use_ssl
FROM users u LEFT JOIN business_profiles p ON p.user_id = u.id
"""


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Stripped text, lower-cased emails, a ten-digit VAT number or '', and a usable port."""
    port = F.col("smtp_port")
    return profiles.select(
        "user_id",
        tx.ustrip("business_name").alias("business_name"),
        F.lower(tx.ustrip("business_email")).alias("business_email"),
        F.lower(tx.ustrip("smtp_from_email")).alias("smtp_from_email"),
        vat_digits(F.col("vat_number")).alias("vat_number"),
        F.when(port > 0, port).otherwise(F.lit(DEFAULT_SMTP_PORT)).cast("int").alias("smtp_port"),
    )


def bank_pairs(details: Column) -> Column:
    """Array of (k, v) for each line with a colon: lower-cased stripped key, stripped value."""
    lines = F.split(F.coalesce(details, F.lit("")), LINE_BREAK)
    return F.transform(
        F.filter(lines, lambda line: F.instr(line, ":") > 0),
        lambda line: F.struct(
            F.lower(tx.ustrip(F.substring_index(line, ":", 1))).alias("k"),
            tx.ustrip(F.regexp_extract(line, r"(?s)^[^:]*:(.*)$", 1)).alias("v"),
        ),
    )


def last_value(pairs: Column, keys: tuple[str, ...]) -> Column:
    """Value of the last pair whose key is one of ``keys``, or null."""
    return F.try_element_at(F.filter(pairs, lambda p: p["k"].isin(*keys)), F.lit(-1))["v"]


def extract_bank_fields(profiles: DataFrame) -> DataFrame:
    """Bank, account holder, account number and branch code from free-text bank details.

    Parsed inside each row with array functions, so no shuffle is needed.
    """
    pairs = bank_pairs(F.col("banking_details"))

    def field(keys: tuple[str, ...], name: str) -> Column:
        return F.coalesce(last_value(pairs, keys), F.lit("")).alias(name)

    return profiles.select(
        "user_id", field(("bank",), "bank"), field(("account holder", "account name"), "account_holder"),
        field(("account number",), "account_number"), field(("branch code",), "branch_code"),
    )


def google_accounts(ledger: Ledger) -> DataFrame:
    """One row per tenant with a google mail connection: user_id and the account email."""
    return (
        ledger.oauth_connections.filter(F.col("provider") == "google")
        .groupBy("user_id")
        .agg(F.min("provider_account_email").alias("google_email"))
    )


def _first_present(*cols: Column) -> Column:
    return F.coalesce(*[tx.blank_to_null(c) for c in cols])


def sender_identities(ledger: Ledger, default_name: str = "", default_from: str = "") -> DataFrame:
    """Per tenant: sender name, from address, reply-to and footer email for outgoing mail."""
    u = ledger.users.select(F.col("id").alias("user_id"))
    p = ledger.business_profiles.select("user_id", "business_name", "business_email", "smtp_from_email", "smtp_username")
    j = u.join(p, "user_id", "left").join(google_accounts(ledger), "user_id", "left")
    from_email = F.coalesce(
        _first_present(F.col("google_email"), F.col("smtp_from_email"), F.col("smtp_username")), F.lit(default_from)
    )
    reply_to = F.coalesce(F.lower(tx.blank_to_null(F.col("business_email"))), from_email)
    return j.select(
        "user_id",
        F.coalesce(tx.blank_to_null(F.col("business_name")), F.lit(default_name)).alias("sender_name"),
        from_email.alias("from_email"),
        reply_to.alias("reply_to"),
        F.coalesce(tx.blank_to_null(F.col("google_email")), reply_to).alias("footer_email"),
    )


def subscription_status(users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each tenant's effective subscription state, days left, write permission and banner."""
    role = F.lower(tx.ustrip("role"))
    raw = F.lower(tx.ustrip("subscription_status"))
    base = F.when(raw.isNull() | (raw == ""), F.lit("trialing")).otherwise(raw)
    admin = F.coalesce(role == "admin", F.lit(False))
    ends = F.col("trial_ends_at")
    days = F.when(~admin & ends.isNotNull(), F.greatest(F.datediff(F.to_date(ends), date_lit(as_of.date())), F.lit(0)))
    status = (
        F.when(admin, F.lit("active"))
        .when((base == "trialing") & ends.isNotNull() & (ts_lit(as_of) > ends), F.lit("expired"))
        .otherwise(base)
    )
    s = users.select(
        F.col("id").alias("user_id"), admin.alias("__admin"), status.alias("status"), days.cast("int").alias("days_left")
    )
    st, d, adm = F.col("status"), F.col("days_left"), F.col("__admin")
    trial = (st == "trialing") & d.isNotNull()
    case = (
        F.when(adm, F.array(F.lit("Admin"), F.lit("success"), F.lit("")))
        .when(trial & d.between(0, 3), F.array(F.lit("Trial"), F.lit("warning"), F.lit("final")))
        .when(trial & d.between(4, 7), F.array(F.lit("Trial"), F.lit("warning"), F.lit("urgent")))
        .when(trial & d.between(8, 14), F.array(F.lit("Trial"), F.lit("info"), F.lit("warning")))
        .when(st.isin("expired", "cancelled", "past_due"), F.array(F.lit("Expired"), F.lit("danger"), F.lit("expired")))
        .when(st == "active", F.array(F.lit("Active"), F.lit("success"), F.lit("")))
        .otherwise(F.array(F.lit("Trial"), F.lit("info"), F.lit("")))
    )
    return s.select(
        "user_id", "status", "days_left", (adm | st.isin("trialing", "active")).alias("write_allowed"),
        case[0].alias("label"), case[1].alias("tone"), case[2].alias("warning_stage"),
    )


_SQL_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


SUBSCRIPTION_STATUS_SQL = f"""
WITH b AS (
  SELECT id AS user_id, coalesce(lower({_sql_strip('role')}) = 'admin', false) AS adm,
         CASE WHEN coalesce(lower({_sql_strip('subscription_status')}), '') = '' THEN 'trialing'
              ELSE lower({_sql_strip('subscription_status')}) END AS base, trial_ends_at AS e
  FROM users),
s AS (
  SELECT user_id, adm,
    CASE WHEN adm THEN 'active' WHEN base = 'trialing' AND e IS NOT NULL AND TIMESTAMP '2026-10-01 00:00:00' > e
         THEN 'expired' ELSE base END AS status,
    CASE WHEN NOT adm AND e IS NOT NULL THEN CAST(greatest(date_diff('day', DATE '2026-10-01', CAST(e AS DATE)), 0) AS INTEGER) END AS days_left
  FROM b)
SELECT user_id, status, days_left, adm OR status IN ('trialing', 'active') AS write_allowed,
  CASE WHEN adm THEN 'Admin' WHEN status = 'trialing' AND days_left BETWEEN 0 AND 14 THEN 'Trial'
       WHEN status IN ('expired','cancelled','past_due') THEN 'Expired' WHEN status = 'active' THEN 'Active' ELSE 'Trial' END AS label,
  CASE WHEN adm THEN 'success' WHEN status = 'trialing' AND days_left BETWEEN 0 AND 7 THEN 'warning'
       WHEN status = 'trialing' AND days_left BETWEEN 8 AND 14 THEN 'info'
       WHEN status IN ('expired','cancelled','past_due') THEN 'danger' WHEN status = 'active' THEN 'success' ELSE 'info' END AS tone,
  CASE WHEN adm THEN '' WHEN status = 'trialing' AND days_left BETWEEN 0 AND 3 THEN 'final'
       WHEN status = 'trialing' AND days_left BETWEEN 4 AND 7 THEN 'urgent'
       WHEN status = 'trialing' AND days_left BETWEEN 8 AND 14 THEN 'warning'
       WHEN status IN ('expired','cancelled','past_due') THEN 'expired' ELSE '' END AS warning_stage
FROM s
"""


def may_write(role: Column, status: Column, trial_ends_at: Column, at: Column) -> Column:
    """Whether a tenant may change data at ``at``: admins, active subscriptions and running trials may."""
    state = F.coalesce(tx.blank_to_null(F.lower(status)), F.lit("trialing"))
    running = F.coalesce(at <= trial_ends_at, F.lit(True))
    return F.coalesce(F.lower(tx.ustrip(role)) == "admin", F.lit(False)) | (state == "active") | ((state == "trialing") & running)


def locked_tenants(users: DataFrame, as_of: datetime) -> DataFrame:
    """Tenants whose subscription state forbids writes at ``as_of``."""
    return subscription_status(users, as_of).filter(~F.col("write_allowed")).select(F.col("user_id").alias("__locked"))


def gate_writes(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per request of both feeds: allowed unless its tenant is locked; no tenant means allowed."""
    locked = locked_tenants(ledger.users, as_of).withColumn("__hit", F.lit(True))
    parts = []
    for feed, df in (("invoice_requests", ledger.invoice_requests), ("customer_requests", ledger.customer_requests)):
        r = df.select("request_id", "user_id").dropDuplicates(["request_id"])
        parts.append(
            r.join(locked, F.col("user_id") == F.col("__locked"), "left").select(
                F.lit(feed).alias("feed"), "request_id", "user_id", F.col("__hit").isNull().alias("allowed")
            )
        )
    return parts[0].unionByName(parts[1])


def gate_requests(requests: DataFrame, users: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Split a feed into (allowed, refused) requests by the tenants' write permission."""
    locked = locked_tenants(users, as_of)
    cond = F.col("user_id") == F.col("__locked")
    return requests.join(locked, cond, "left_anti"), requests.join(locked, cond, "left_semi")


def billing_records(ledger: Ledger, keys: DataFrame | None = None) -> DataFrame:
    """Email, role and billing fields per requested tenant id; empty text for unknown tenants."""
    if keys is None:
        keys = ledger.invoice_requests.select("user_id").unionByName(ledger.customer_requests.select("user_id"))
    k = keys.filter(F.col("user_id").isNotNull()).distinct()
    u = ledger.users.withColumn("__found", F.lit(True))
    j = k.join(u, k["user_id"] == u["id"], "left")

    def txt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    return j.select(
        k["user_id"], F.coalesce(F.col("__found"), F.lit(False)).alias("found"), txt("email"), txt("role"),
        txt("billing_provider"), txt("billing_customer_id"), txt("billing_subscription_id"), txt("subscription_status"),
        "subscription_started_at", "subscription_ends_at",
    )


BILLING_RECORDS_SQL = """
WITH k AS (SELECT user_id FROM invoice_requests WHERE user_id IS NOT NULL
           UNION SELECT user_id FROM customer_requests WHERE user_id IS NOT NULL)
SELECT k.user_id, u.id IS NOT NULL AS found, coalesce(u.email, '') AS email, coalesce(u.role, '') AS role,
  coalesce(u.billing_provider, '') AS billing_provider, coalesce(u.billing_customer_id, '') AS billing_customer_id,
  coalesce(u.billing_subscription_id, '') AS billing_subscription_id,
  coalesce(u.subscription_status, '') AS subscription_status, u.subscription_started_at, u.subscription_ends_at
FROM k LEFT JOIN users u ON u.id = k.user_id
"""


def resolve_users(ledger: Ledger, admin_email: str | None = None) -> DataFrame:
    """Resolve each mail connection's account email to the lowest active tenant with that email."""
    key = tx.norm_email(F.col("provider_account_email"))
    conns = ledger.oauth_connections.select("user_id", "provider", key.alias("__key"))
    active = ledger.users.filter(F.col("is_active")).groupBy(tx.norm_email(F.col("email")).alias("__email")).agg(
        F.min("id").alias("resolved_user_id"), F.min_by("role", "id").alias("__role")
    )
    j = conns.join(active, (F.col("__key") == F.col("__email")) & (F.col("__key") != ""), "left")
    admin = tx.norm_email(F.lit(admin_email)) if admin_email is not None else F.lit(None).cast("string")
    role = F.when(F.col("resolved_user_id").isNull(), F.lit(None).cast("string")).when(
        F.col("__key") == admin, F.lit("admin")
    ).otherwise(F.col("__role"))
    return j.select("user_id", "provider", "resolved_user_id", role.alias("role"))


RESOLVE_USERS_SQL = f"""
WITH a AS (SELECT lower({_sql_strip('email')}) AS e, min(id) AS rid, arg_min(role, id) AS role
           FROM users WHERE is_active GROUP BY 1),
c AS (SELECT user_id, provider, lower({_sql_strip('provider_account_email')}) AS k FROM oauth_connections)
SELECT c.user_id, c.provider, a.rid AS resolved_user_id, a.role
FROM c LEFT JOIN a ON a.e = c.k AND c.k <> ''
"""


def mail_channel(ledger: Ledger) -> DataFrame:
    """Tenants with a working mail channel: a google connection or a complete SMTP setup."""
    smtp = ledger.business_profiles.filter(
        ~tx.is_blank(F.col("smtp_server")) & ~tx.is_blank(F.col("smtp_username"))
        & F.coalesce(F.col("smtp_port") > 0, F.lit(False)) & F.coalesce(F.col("has_smtp_secret"), F.lit(False))
    ).select("user_id")
    google = google_accounts(ledger).select("user_id")
    return smtp.unionByName(google).distinct()


def onboarding_progress(ledger: Ledger) -> DataFrame:
    """Per tenant: onboarding steps done (of five) and business setup items done (of four)."""
    prof = effective_profiles(ledger).select("user_id", "business_name", "business_email", "banking_details")
    chan = mail_channel(ledger).withColumn("__mail", F.lit(True))
    cust = ledger.customers.filter(F.col("is_active")).select(F.col("owner_user_id").alias("user_id")).distinct().withColumn("__cust", F.lit(True))
    inv = ledger.invoices.select(F.col("owner_user_id").alias("user_id")).distinct().withColumn("__inv", F.lit(True))
    j = prof.join(chan, "user_id", "left").join(cust, "user_id", "left").join(inv, "user_id", "left")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("int")

    name = ~tx.is_blank(F.col("business_name"))
    email = ~tx.is_blank(F.col("business_email"))
    bank = ~tx.is_blank(F.col("banking_details"))
    mail = F.col("__mail").isNotNull()
    return j.select(
        "user_id",
        (flag(name & email) + flag(bank) + flag(mail) + flag(F.col("__cust")) + flag(F.col("__inv"))).cast("int").alias("checklist_done"),
        (flag(name) + flag(email) + flag(bank) + flag(mail)).cast("int").alias("setup_done"),
    )


ONBOARDING_PROGRESS_SQL = f"""
WITH p AS (SELECT u.id AS user_id,
     CASE WHEN b.user_id IS NULL THEN 'Your Business Name' ELSE b.business_name END AS nm,
     CASE WHEN b.user_id IS NULL THEN '' ELSE b.business_email END AS em,
     CASE WHEN b.user_id IS NULL THEN '' ELSE b.banking_details END AS bk,
     (EXISTS (SELECT 1 FROM oauth_connections o WHERE o.user_id = u.id AND o.provider = 'google'))
     OR coalesce(coalesce({_sql_strip('b.smtp_server')}, '') <> '' AND coalesce({_sql_strip('b.smtp_username')}, '') <> ''
        AND b.smtp_port > 0 AND b.has_smtp_secret, false) AS mail,
     EXISTS (SELECT 1 FROM customers c WHERE c.owner_user_id = u.id AND c.is_active) AS cu,
     EXISTS (SELECT 1 FROM invoices i WHERE i.owner_user_id = u.id) AS iv
   FROM users u LEFT JOIN business_profiles b ON b.user_id = u.id),
f AS (SELECT user_id, coalesce({_sql_strip('nm')}, '') <> '' AS n, coalesce({_sql_strip('em')}, '') <> '' AS e,
        coalesce({_sql_strip('bk')}, '') <> '' AS b, mail, cu, iv FROM p)
SELECT user_id, CAST((n AND e)::INT + b::INT + mail::INT + cu::INT + iv::INT AS INTEGER) AS checklist_done,
       CAST(n::INT + e::INT + b::INT + mail::INT AS INTEGER) AS setup_done
FROM f
"""


def send_readiness(ledger: Ledger) -> DataFrame:
    """For draft and sent invoices: the blocking reason, the setup issues, and whether it can be sent."""
    inv = ledger.invoices.filter(F.col("status").isin("draft", "sent")).select("id", "customer_id", "owner_user_id")
    cust = ledger.customers.select(F.col("id").alias("__cid"), F.col("email").alias("__email"), F.lit(True).alias("__c"))
    prof = ledger.business_profiles.select(
        F.col("user_id").alias("__pid"), "business_name", "business_email", "banking_details", F.lit(True).alias("__p")
    )
    google = google_accounts(ledger).select(F.col("user_id").alias("__gid"), F.lit(True).alias("__g"))
    j = (
        inv.join(cust, F.col("customer_id") == F.col("__cid"), "left")
        .join(prof, F.col("owner_user_id") == F.col("__pid"), "left")
        .join(google, F.col("owner_user_id") == F.col("__gid"), "left")
    )
    has_p = F.col("__p").isNotNull()
    name = F.when(has_p, F.col("business_name")).otherwise(F.lit(DEFAULT_BUSINESS_NAME))
    block = F.when(F.col("__c").isNull(), F.lit("not_found")).when(tx.is_blank(F.col("__email")), F.lit("no_customer_email"))
    issues = F.array_compact(
        F.array(
            F.when(tx.is_blank(name), F.lit("business_name")),
            F.when(~has_p | tx.is_blank(F.col("business_email")), F.lit("business_email")),
            F.when(~has_p | tx.is_blank(F.col("banking_details")), F.lit("banking_details")),
            F.when(F.col("__g").isNull(), F.lit("google_connection")),
        )
    )
    out = j.select("id", block.alias("block"), F.when(block.isNull(), issues).otherwise(F.array().cast("array<string>")).alias("issues"))
    return out.withColumn("ready", F.col("block").isNull() & (F.size("issues") == 0))


SEND_READINESS_SQL = f"""
WITH j AS (
  SELECT i.id, c.id IS NOT NULL AS has_c, c.email AS cemail, p.user_id IS NOT NULL AS has_p,
         CASE WHEN p.user_id IS NULL THEN 'Your Business Name' ELSE p.business_name END AS nm,
         p.business_email, p.banking_details,
         EXISTS (SELECT 1 FROM oauth_connections o WHERE o.user_id = i.owner_user_id AND o.provider = 'google') AS g
  FROM invoices i LEFT JOIN customers c ON c.id = i.customer_id
  LEFT JOIN business_profiles p ON p.user_id = i.owner_user_id
  WHERE i.status IN ('draft', 'sent')),
b AS (SELECT *, CASE WHEN NOT has_c THEN 'not_found' WHEN coalesce({_sql_strip('cemail')}, '') = '' THEN 'no_customer_email' END AS block
      FROM j)
SELECT id, block,
  CASE WHEN block IS NULL THEN list_filter([
    CASE WHEN coalesce({_sql_strip('nm')}, '') = '' THEN 'business_name' END,
    CASE WHEN coalesce({_sql_strip('business_email')}, '') = '' THEN 'business_email' END,
    CASE WHEN coalesce({_sql_strip('banking_details')}, '') = '' THEN 'banking_details' END,
    CASE WHEN NOT g THEN 'google_connection' END], lambda x: x IS NOT NULL) ELSE [] END AS issues,
  block IS NULL AND (coalesce({_sql_strip('nm')}, '') <> '' AND coalesce({_sql_strip('business_email')}, '') <> ''
    AND coalesce({_sql_strip('banking_details')}, '') <> '' AND g) AS ready
FROM b
"""


CLEAN_PROFILES_SQL = f"""
SELECT user_id, {_sql_strip('business_name')} AS business_name, lower({_sql_strip('business_email')}) AS business_email,
  lower({_sql_strip('smtp_from_email')}) AS smtp_from_email,
  CASE WHEN length(regexp_replace(coalesce(vat_number, ''), '[^0-9]', '', 'g')) = 10
       THEN regexp_replace(vat_number, '[^0-9]', '', 'g') ELSE '' END AS vat_number,
  CAST(CASE WHEN smtp_port > 0 THEN smtp_port ELSE 587 END AS INTEGER) AS smtp_port
FROM business_profiles
"""


def _nb(c: str) -> str:
    return f"nullif({_sql_strip(c)}, '')"


SENDER_IDENTITIES_SQL = f"""
WITH g AS (SELECT user_id, min(provider_account_email) AS ge FROM oauth_connections WHERE provider = 'google' GROUP BY 1),
j AS (SELECT u.id AS user_id, p.business_name, p.business_email, p.smtp_from_email, p.smtp_username, g.ge
      FROM users u LEFT JOIN business_profiles p ON p.user_id = u.id LEFT JOIN g ON g.user_id = u.id),
k AS (SELECT *, coalesce({_nb('ge')}, {_nb('smtp_from_email')}, {_nb('smtp_username')}, '') AS from_email FROM j),
m AS (SELECT *, coalesce(lower({_nb('business_email')}), from_email) AS reply_to FROM k)
SELECT user_id, coalesce({_nb('business_name')}, '') AS sender_name, from_email, reply_to,
       coalesce({_nb('ge')}, reply_to) AS footer_email
FROM m
"""


GATE_WRITES_SQL = f"""
WITH s AS ({SUBSCRIPTION_STATUS_SQL}),
l AS (SELECT user_id FROM s WHERE NOT write_allowed),
r AS (SELECT 'invoice_requests' AS feed, request_id, user_id FROM (SELECT DISTINCT ON (request_id) request_id, user_id FROM invoice_requests)
      UNION ALL
      SELECT 'customer_requests', request_id, user_id FROM (SELECT DISTINCT ON (request_id) request_id, user_id FROM customer_requests))
SELECT feed, request_id, user_id, user_id IS NULL OR user_id NOT IN (SELECT user_id FROM l) AS allowed FROM r
"""
