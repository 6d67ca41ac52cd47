"""The whole tenant feed as one run: sign-ups, profiles, mail connections and reminder settings.

A sign-up's outcome depends only on the first valid request for its email, and every other
request only on its tenant's state at that time, so the run is joins and aggregates; requests
of one tenant are never walked one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.operators.tenant_feeds import reminder_settings, starter_profiles, sync_mail_connections, trial_accounts, upsert_profiles
from arledger.operators.tenants import may_write
from arledger.sources.ledger import Ledger


def _position() -> Column:
    return F.struct("seq", "request_id")


def decide_requests(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request once, with ``reason``: null when accepted.

    Sign-ups need an email with '@' that no tenant and no earlier accepted sign-up has. Other requests
    need a tenant known by then (a stored one counts before a new one) that may write at that time;
    disconnecting a mail account is always allowed.
    """
    req = requests.dropDuplicates(["request_id"]).withColumns({"__email": tx.norm_email("email"), "__at": _position()})
    known = users.select(tx.norm_email("email").alias("__known")).filter(F.col("__known").isNotNull()).distinct()
    signups = req.filter(F.col("kind") == "signup").join(known, F.col("__email") == F.col("__known"), "left")
    usable = F.coalesce(F.instr("__email", "@") > 0, F.lit(False))
    first = signups.filter(usable & F.col("__known").isNull()).groupBy(F.col("__email").alias("__fe")).agg(F.min("__at").alias("__first"))
    signups = signups.join(first, F.col("__email") == F.col("__fe"), "left").withColumn(
        "reason",
        F.when(~usable, F.lit("email")).when(F.col("__known").isNotNull() | (F.col("__at") != F.col("__first")), F.lit("taken")),
    ).select(*requests.columns, "__at", "reason")
    signups = freeze(signups)
    opened = trial_accounts(signups.filter(F.col("reason").isNull()), users)
    tenants = users.select(F.col("id").alias("__tid"), "role", "subscription_status", "trial_ends_at").withColumn(
        "__since", F.lit(None).cast(signups.schema["__at"].dataType)
    ).unionByName(
        opened.select(F.col("id").alias("__tid"), "role", "subscription_status", "trial_ends_at", F.col("__at").alias("__since"))
    ).select("__tid", "__since", F.struct("role", "subscription_status", "trial_ends_at").alias("__tenant"))
    others = req.filter(F.col("kind") != "signup").join(tenants, F.col("user_id") == F.col("__tid"), "left")
    exists = F.col("__tid").isNotNull() & (F.col("__since").isNull() | (F.col("__since") < F.col("__at")))
    allowed = may_write(
        F.col("__tenant.role"), F.col("__tenant.subscription_status"), F.col("__tenant.trial_ends_at"), F.col("requested_at")
    )
    reason = F.when(~exists, F.lit("unknown")).when((F.col("kind") != "disconnect") & ~allowed, F.lit("locked"))
    return signups.unionByName(others.withColumn("reason", reason).select(*requests.columns, "__at", "reason"))


def _audit(accepted: DataFrame) -> DataFrame:
    """One row per accepted sign-up, mail connection change and settings change."""
    kind = F.col("kind")
    return accepted.filter(kind != "profile").select(
        F.when(kind == "signup", F.lit("user_created")).when(kind == "connect", F.lit("oauth_connected"))
        .when(kind == "disconnect", F.lit("oauth_disconnected")).otherwise(F.lit("reminder_settings_updated")).alias("event_type"),
        F.when(kind == "reminder_settings", F.lit("system")).otherwise(F.lit("user")).alias("entity_type"),
        F.when(kind != "reminder_settings", F.col("user_id")).alias("entity_id"), F.lit("system").alias("actor"),
        F.lit("web").alias("source"), F.to_json(F.struct("request_id", "user_id")).alias("details_json"),
        F.col("requested_at").alias("created_at"),
    )


def tenant_feed_run(ledger: Ledger) -> dict[str, DataFrame]:
    """Apply the tenant feed in (seq, request_id) order and return the changed tables.

    ``decisions`` has one row per request. New tenants can act from their sign-up on.
    """
    decided = freeze(decide_requests(ledger.users, ledger.tenant_requests))
    accepted = decided.filter(F.col("reason").isNull())
    opened = trial_accounts(accepted.filter(F.col("kind") == "signup"), ledger.users)
    new_users = opened.select(*ledger.users.columns)
    users = ledger.users.unionByName(new_users)
    profiles = ledger.business_profiles.unionByName(starter_profiles(opened, ledger.business_profiles))
    changes = accepted.filter(F.col("kind").isin("connect", "disconnect")).withColumn("action", F.col("kind"))
    decisions = decided.select("request_id", "kind", "user_id", F.col("reason").isNull().alias("accepted"), "reason")
    settings = reminder_settings(accepted)
    result = {
        "decisions": decisions,
        "new_users": new_users,
        "users": users,
        "business_profiles": upsert_profiles(profiles, users, accepted.filter(F.col("kind") == "profile"))["profiles"],
        "oauth_connections": sync_mail_connections(ledger.oauth_connections, users, changes)["connections"],
        "audit": _audit(accepted),
        "rejects": decisions.filter(~F.col("accepted")),
    }
    stored = ledger.tables.get("reminder_settings")
    in_force = settings["reminder_settings"]
    if stored is not None:
        # Two tables of at most one row: the settings of earlier runs hold until this feed changes them.
        in_force = in_force.unionByName(stored.join(in_force.select(F.lit(True).alias("__new")), F.lit(True), "left_anti"))
    return result | {"reminder_settings": in_force}
