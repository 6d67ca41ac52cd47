"""Payment-provider events: raw JSON payloads to typed subscription patches.

Parsing is one ``from_json`` per row with a declared schema; unparseable payloads and
unrecognised event types give no patch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.status import ts_lit

PAYLOAD_SCHEMA = (
    "id string, type string, created long, data struct<object: struct<id string, customer string, subscription string,"
    " status string, current_period_end long, client_reference_id string, metadata map<string,string>>>"
)

# Event types that change subscription state.
CHECKOUT = "checkout.session.completed"
SUB_CREATED = "customer.subscription.created"
SUB_UPDATED = "customer.subscription.updated"
SUB_DELETED = "customer.subscription.deleted"
INVOICE_PAID = "invoice.paid"
INVOICE_FAILED = "invoice.payment_failed"
RECOGNISED = (CHECKOUT, SUB_CREATED, SUB_UPDATED, SUB_DELETED, INVOICE_PAID, INVOICE_FAILED)

EPOCH = datetime(1970, 1, 1)


def epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds as UTC wall time, independent of the session time zone."""
    return F.timestamp_add("SECOND", seconds, ts_lit(EPOCH))


def map_provider_status(s: Column) -> Column:
    """Provider status to ours: unpaid and incomplete states are past_due, canceled is
    cancelled, empty is trialing, anything else is kept."""
    v = F.lower(tx.ustrip(F.coalesce(s, F.lit(""))))
    return (
        F.when(v.isin("unpaid", "incomplete", "incomplete_expired", "past_due"), F.lit("past_due"))
        .when(v.isin("canceled", "cancelled"), F.lit("cancelled"))
        .when(v == "", F.lit("trialing"))
        .otherwise(v)
    )


def _empty_null(c: Column) -> Column:
    return F.when(c != "", c)


def _as_user_id(c: Column) -> Column:
    t = tx.ustrip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def ingest_billing_events(raw: DataFrame) -> DataFrame:
    """One typed patch per event row (redeliveries included) whose payload parses and whose type
    is recognised."""
    p = raw.select("seq", "event_id", "received_at", F.from_json("payload", PAYLOAD_SCHEMA).alias("__p"))
    o = F.col("__p.data.object")
    t = F.col("__p.type")
    meta_uid = _as_user_id(o["metadata"]["user_id"])
    target = F.when(
        t == CHECKOUT,
        F.coalesce(_as_user_id(_empty_null(o["client_reference_id"])), F.when(meta_uid != 0, meta_uid)),
    )
    is_sub = t.isin(SUB_CREATED, SUB_UPDATED, SUB_DELETED)
    status = (
        F.when(t == CHECKOUT, F.lit("active"))
        .when(t == SUB_DELETED, F.lit("cancelled"))
        .when(is_sub, map_provider_status(o["status"]))
        .when(t == INVOICE_PAID, F.lit("active"))
        .when(t == INVOICE_FAILED, F.lit("past_due"))
    )
    sub_id = F.when(is_sub, o["id"]).otherwise(o["subscription"])
    end = o["current_period_end"]
    return p.filter(t.isin(*RECOGNISED)).select(
        "seq", "event_id", t.alias("event_type"), target.alias("target_user_id"),
        _empty_null(o["customer"]).alias("billing_customer_id"), _empty_null(sub_id).alias("subscription_id"),
        status.alias("status"),
        F.when(t == CHECKOUT, epoch_to_ts(F.col("__p.created"))).alias("started_at"),
        F.when(is_sub & F.coalesce(end != 0, F.lit(False)), epoch_to_ts(end)).alias("ends_at"),
        F.lit("stripe").alias("provider"),
    )
