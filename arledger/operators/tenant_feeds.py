"""Tenant-level change feeds: sign-ups, business profile changes and mail connections.

Each feed is applied in seq order per key; the last request per key wins, which is an
aggregate (max_by over seq) followed by a full outer join with the stored table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.operators.tenants import DEFAULT_SMTP_PORT, vat_digits

TRIAL_DAYS = 90

PROFILE_TEXT = (
    "business_name", "business_address", "business_phone", "business_email", "vat_number", "banking_details",
    "smtp_server", "smtp_username", "smtp_from_email",
)

def _clean_profile_request(feed: DataFrame) -> DataFrame:
    port = F.col("smtp_port")
    cols = {c: tx.ustrip(c) for c in PROFILE_TEXT}
    cols["business_email"] = F.lower(tx.ustrip("business_email"))
    cols["smtp_from_email"] = F.lower(tx.ustrip("smtp_from_email"))
    cols["vat_number"] = vat_digits(F.col("vat_number"))
    cols["smtp_port"] = F.when(port > 0, port).otherwise(F.lit(DEFAULT_SMTP_PORT)).cast("int")
    return feed.withColumns(cols)


LOGO_PATHS = ("logo_file_path", "logo_web_path")


def upsert_profiles(profiles: DataFrame, users: DataFrame, feed: DataFrame) -> dict[str, DataFrame]:
    """Clean profile change requests and replace each tenant's profile with its latest one.

    A profile keeps its created_at, and its logo paths unless the request gives new ones.
    Requests for unknown tenants are rejected.
    """
    known = users.select(F.col("id").alias("__uid"))
    req = feed.dropDuplicates(["request_id"]).join(known, F.col("user_id") == F.col("__uid"), "left")
    decisions = req.select(
        "request_id", "user_id",
        F.when(F.col("__uid").isNull(), F.lit("rejected")).otherwise(F.lit("applied")).alias("decision"),
        F.when(F.col("__uid").isNull(), F.lit("not_found")).alias("reason"),
    )
    ok = _clean_profile_request(req.filter(F.col("__uid").isNotNull()))
    fields = [c for c in profiles.columns if c not in ("user_id", "created_at", "updated_at")]
    latest = ok.groupBy(F.col("user_id").alias("__k")).agg(
        F.max_by(F.struct(*fields, "requested_at"), "seq").alias("__n"),
        *[F.max(F.when(~tx.is_blank(F.col(c)), F.struct("seq", F.col(c).alias("path"))))["path"].alias(f"__{c}") for c in LOGO_PATHS],
    )
    j = profiles.join(latest, F.col("user_id") == F.col("__k"), "full_outer")
    new = F.col("__n").isNotNull()

    def pick(c: str) -> Column:
        if c == "user_id":
            return F.coalesce(F.col("user_id"), F.col("__k")).alias(c)
        if c == "created_at":
            return F.coalesce(F.col("created_at"), F.col("__n.requested_at")).alias(c)
        if c == "updated_at":
            return F.when(new, F.col("__n.requested_at")).otherwise(F.col(c)).alias(c)
        if c in LOGO_PATHS:
            return F.when(new, F.coalesce(f"__{c}", c)).otherwise(F.col(c)).alias(c)
        return F.when(new, F.col(f"__n.{c}")).otherwise(F.col(c)).alias(c)

    return {"decisions": decisions, "profiles": j.select(*[pick(c) for c in profiles.columns])}


def first_claims(claims: DataFrame) -> DataFrame:
    """The claims that succeed when each, in order of ``at``, takes its email and user_id if both are still free.

    A claim that comes first for both succeeds and rules out the others for either. What is left is
    judged again, so there are as many rounds as the longest chain of claims that wait for each other:
    one or two for real sign-ups. A null user_id is always free.
    """
    left = freeze(claims.withColumn("__id", F.coalesce(F.col("user_id").cast("string"), F.to_json("at"))))
    won = left.limit(0)
    while not left.isEmpty():
        earliest = lambda key: F.min("at").over(Window.partitionBy(key))
        ranked = left.withColumns({"__by_email": earliest("email"), "__by_id": earliest("__id")})
        now = freeze(ranked.filter("at = __by_email and at = __by_id").select(*left.columns))
        won = won.unionByName(now)
        left = freeze(left.join(now.select("email"), "email", "left_anti").join(now.select("__id"), "__id", "left_anti"))
    return won.drop("__id")


def provision_tenants(users: DataFrame, profiles: DataFrame, signups: DataFrame, as_of: datetime | None = None) -> dict[str, DataFrame]:
    """Create tenant accounts from sign-ups: normalised unique emails, a 90-day trial (admins
    start active), and a starter business profile holding the email."""
    req = signups.dropDuplicates(["request_id"]).withColumns(
        {"__email": tx.norm_email(F.col("email")), "__role": F.lower(tx.ustrip(F.coalesce(F.col("role"), F.lit("owner"))))}
    )
    existing = users.select(tx.norm_email(F.col("email")).alias("__e")).distinct()
    taken_ids = users.select(F.col("id").alias("__tid"))
    j = req.join(existing, F.col("__email") == F.col("__e"), "left").join(taken_ids, F.col("user_id") == F.col("__tid"), "left")
    valid = j.filter((F.instr("__email", "@") > 0) & F.col("__e").isNull() & F.col("__tid").isNull() & F.col("__role").isin("owner", "admin"))
    won = first_claims(valid.select(F.struct("seq", "request_id").alias("at"), F.col("__email").alias("email"), "user_id"))
    emails = won.select(F.col("email").alias("__fe"), F.col("at").alias("__fs"))
    ids = won.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("__fid"), F.col("at").alias("__is"))
    j = j.join(emails, F.col("__email") == F.col("__fe"), "left").join(ids, F.col("user_id") == F.col("__fid"), "left")
    at = F.struct("seq", "request_id")
    reason = (
        F.when(F.coalesce(F.col("__email"), F.lit("")) == "", F.lit("email_required"))
        .when(F.instr("__email", "@") == 0, F.lit("invalid_email"))
        .when(F.col("__e").isNotNull() | (at > F.col("__fs")), F.lit("email_taken"))
        .when(~F.col("__role").isin("owner", "admin"), F.lit("role"))
        .when(F.col("__tid").isNotNull() | (at > F.col("__is")), F.lit("id_taken"))
    )
    d = j.withColumn("reason", reason)
    decisions = d.select(
        "request_id", "user_id", F.col("__email").alias("email"),
        F.when(F.col("reason").isNull(), F.lit("created")).otherwise(F.lit("rejected")).alias("decision"), "reason",
    )
    opened = trial_accounts(d.filter(F.col("reason").isNull()).withColumn("__at", F.struct("seq", "request_id")), users)
    return {
        "decisions": decisions,
        "users": users.unionByName(opened.select(*users.columns)),
        "profiles": profiles.unionByName(starter_profiles(opened, profiles)),
    }


def trial_accounts(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Tenant accounts of accepted sign-ups: admins start active, others on a trial.

    An id already in ``users`` opens nothing; of several sign-ups with one id the earliest (``__at``) counts.
    """
    taken = users.select(F.col("id").alias("__held"))
    first = signups.filter(F.col("user_id").isNotNull()).join(taken, F.col("user_id") == F.col("__held"), "left_anti").groupBy(
        F.col("user_id").alias("id")
    ).agg(F.min_by(F.struct(tx.norm_email("email").alias("email"), "role", "requested_at", "__at"), "__at").alias("s"))
    admin = F.coalesce(F.lower(tx.ustrip("s.role")) == "admin", F.lit(False))
    at = F.col("s.requested_at")
    values = {
        "id": F.col("id"), "email": F.col("s.email"), "role": F.when(admin, F.lit("admin")).otherwise(F.lit("owner")),
        "is_active": F.lit(True), "trial_starts_at": at, "trial_ends_at": F.timestamp_add("DAY", F.lit(TRIAL_DAYS), at),
        "subscription_status": F.when(admin, F.lit("active")).otherwise(F.lit("trialing")),
        "subscription_started_at": F.when(admin, at), "created_at": at, "updated_at": at,
    }
    return first.select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in users.schema.fields], F.col("s.__at").alias("__at")
    )


def starter_profiles(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """A first business profile per new account, holding its email and the mail defaults."""
    values = {
        "user_id": F.col("id"), "business_email": F.col("email"), "smtp_port": F.lit(DEFAULT_SMTP_PORT), "smtp_use_tls": F.lit(True),
        "smtp_use_ssl": F.lit(False), "has_smtp_secret": F.lit(False), "created_at": F.col("created_at"), "updated_at": F.col("created_at"),
    }
    return accounts.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in profiles.schema.fields])


def reminder_settings(requests: DataFrame) -> dict[str, DataFrame]:
    """Apply change requests for the reminder settings shared by all tenants, each replacing all four.

    ``decisions`` has the settings every request leaves; ``reminder_settings`` is the last request's,
    one row that later reminder runs read.
    """
    req = requests.filter(F.col("kind") == "reminder_settings").dropDuplicates(["request_id"])

    def at_least(column: str, low: int, missing: int) -> Column:
        return F.greatest(F.coalesce(column, F.lit(missing)), F.lit(low)).cast("int").alias(column)

    last = req.agg(F.max(F.struct("seq", "request_id")).alias("__last"))
    # The last request is one aggregate row.
    decisions = req.crossJoin(last).select(
        "request_id", F.coalesce("reminder_enabled", F.lit(False)).alias("enabled"), at_least("interval_days", 1, 7),
        at_least("start_after_days_overdue", 0, 0), at_least("max_reminders", 1, 12), F.col("requested_at").alias("updated_at"),
        (F.col("request_id") == F.col("__last.request_id")).alias("in_force"),
    )
    audit = decisions.select(
        F.lit("reminder_settings_updated").alias("event_type"), F.lit("system").alias("entity_type"),
        F.lit(None).cast("bigint").alias("entity_id"), F.lit("system").alias("actor"), F.lit("web").alias("source"),
        F.to_json(F.struct("enabled", "interval_days", "start_after_days_overdue", "max_reminders")).alias("details_json"),
        F.col("updated_at").alias("created_at"),
    )
    return {"decisions": decisions, "reminder_settings": decisions.filter("in_force").drop("request_id", "in_force"), "audit": audit}


REMINDER_SETTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM tenant_requests WHERE kind = 'reminder_settings')
SELECT request_id, coalesce(reminder_enabled, false) AS enabled, greatest(coalesce(interval_days, 7), 1) AS interval_days,
       greatest(coalesce(start_after_days_overdue, 0), 0) AS start_after_days_overdue,
       greatest(coalesce(max_reminders, 12), 1) AS max_reminders, requested_at AS updated_at,
       row_number() OVER (ORDER BY seq DESC, request_id DESC) = 1 AS in_force
FROM r
"""


def sync_mail_connections(connections: DataFrame, users: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Upsert or delete mail connection metadata by (tenant, provider).

    A connection keeps its created_at, unless it was removed and made again.
    """
    known = users.select(F.col("id").alias("__uid"))
    req = changes.dropDuplicates(["request_id"]).withColumn("provider", F.lower(tx.ustrip("provider"))).join(
        known, F.col("user_id") == F.col("__uid"), "left"
    )
    decisions = req.select(
        "request_id", "user_id", "provider",
        F.when(F.col("__uid").isNull(), F.lit("rejected")).otherwise(F.col("action")).alias("decision"),
        F.when(F.col("__uid").isNull(), F.lit("not_found")).alias("reason"),
    )
    # A tenant changes one connection few times; the start after its last removal is a small window.
    per_connection = Window.partitionBy("user_id", "provider")
    removed = F.max(F.when(F.col("action") == "disconnect", F.col("seq"))).over(per_connection)
    latest = req.filter(F.col("__uid").isNotNull()).withColumn("__removed", removed).groupBy(
        F.col("user_id").alias("__k"), F.col("provider").alias("__p")
    ).agg(
        F.max("__removed").alias("__removed"),
        F.min_by("requested_at", F.when(F.coalesce(F.col("seq") > F.col("__removed"), F.lit(True)), F.col("seq"))).alias("__start"),
        F.max_by(F.struct("action", F.lower(tx.ustrip("provider_account_email")).alias("provider_account_email"), "scopes", "requested_at"), "seq").alias("__n")
    )
    j = connections.join(latest, (F.col("user_id") == F.col("__k")) & (F.col("provider") == F.col("__p")), "full_outer")
    new = F.col("__n").isNotNull()
    kept = j.filter(~new | (F.col("__n.action") != "disconnect"))
    out = kept.select(
        F.coalesce(F.col("user_id"), F.col("__k")).alias("user_id"), F.coalesce(F.col("provider"), F.col("__p")).alias("provider"),
        F.when(new, F.col("__n.provider_account_email")).otherwise(F.col("provider_account_email")).alias("provider_account_email"),
        F.when(new, F.col("__n.scopes")).otherwise(F.col("scopes")).alias("scopes"),
        F.when(F.col("__removed").isNull(), F.coalesce("created_at", "__start")).otherwise(F.col("__start")).alias("created_at"),
        F.when(new, F.col("__n.requested_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return {"decisions": decisions, "connections": out}
