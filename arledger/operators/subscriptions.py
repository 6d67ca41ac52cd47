"""Keeping tenants' subscription fields current from provider events, in arrival order.

A checkout names its tenant and binds a provider customer id to it; later events name only
the customer id and reach every tenant bound to it at that point. Each tenant's bindings form
seq ranges (a short per-tenant window), events join them on the customer id within the range,
and per field the last non-null value wins (an aggregate, not a fold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.sources.billing_events import CHECKOUT, ingest_billing_events

BILLING_FIELDS = (
    ("billing_provider", "provider"),
    ("billing_customer_id", "billing_customer_id"),
    ("billing_subscription_id", "subscription_id"),
    ("subscription_status", "status"),
    ("subscription_started_at", "started_at"),
    ("subscription_ends_at", "ends_at"),
)
STATE_COLUMNS = ("user_id",) + tuple(f for f, _ in BILLING_FIELDS)


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One event per event_id: the first delivery by seq."""
    first = raw.groupBy(F.col("event_id").alias("__e")).agg(F.min("seq").alias("__s"))
    return raw.join(first, (F.col("event_id") == F.col("__e")) & (F.col("seq") == F.col("__s")), "left_semi")


def resolve_targets(users: DataFrame, patches: DataFrame) -> DataFrame:
    """Each patch with the tenant(s) it applies to, by explicit id or by customer binding."""
    known = users.select(F.col("id").alias("__uid"))
    explicit = patches.filter(F.col("target_user_id").isNotNull()).join(
        known, F.col("target_user_id") == F.col("__uid")
    ).withColumn("user_id", F.col("target_user_id")).drop("__uid")
    stored = users.filter(F.col("billing_customer_id").isNotNull()).select(
        F.col("id").alias("b_user"), F.col("billing_customer_id").alias("b_cust"), F.lit(-1).cast("long").alias("b_seq")
    )
    bound = explicit.filter((F.col("event_type") == CHECKOUT) & F.col("billing_customer_id").isNotNull()).select(
        F.col("user_id").alias("b_user"), F.col("billing_customer_id").alias("b_cust"), F.col("seq").alias("b_seq")
    )
    # A tenant has few bindings; each holds until the tenant's next binding.
    w = Window.partitionBy("b_user").orderBy("b_seq")
    ranges = stored.unionByName(bound).withColumn("b_until", F.lead("b_seq").over(w))
    by_customer = patches.filter(F.col("target_user_id").isNull() & F.col("billing_customer_id").isNotNull())
    matched = by_customer.join(
        ranges,
        (F.col("billing_customer_id") == F.col("b_cust")) & (F.col("b_seq") < F.col("seq"))
        & (F.col("b_until").isNull() | (F.col("seq") < F.col("b_until"))),
    ).withColumn("user_id", F.col("b_user")).drop("b_user", "b_cust", "b_seq", "b_until")
    return explicit.unionByName(matched)


def apply_patches(users: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per tenant and field, the last non-null patched value wins; untouched fields keep theirs."""
    agg = resolved.groupBy(F.col("user_id").alias("__u")).agg(
        *[F.max_by(F.col(src), F.when(F.col(src).isNotNull(), F.col("seq"))).alias(f"__{dst}") for dst, src in BILLING_FIELDS]
    )
    j = users.join(agg, F.col("id") == F.col("__u"), "left")
    cols = [F.coalesce(F.col(f"__{c}"), F.col(c)).alias(c) if c in dict(BILLING_FIELDS) else F.col(c) for c in users.columns]
    return j.select(*cols)


def billing_state_sync(users: DataFrame, raw_events: DataFrame) -> DataFrame:
    """The users table after applying every recognised, parseable event once, in seq order."""
    patches = ingest_billing_events(first_deliveries(raw_events))
    return apply_patches(users, resolve_targets(users, patches))


def billing_state(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), *[c for c in STATE_COLUMNS if c != "user_id"])
