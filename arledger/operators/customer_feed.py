"""Jobs over the customer change feed: registrations, patches, deletes and reminder overrides.

Requests are de-duplicated by request_id and applied in seq order. Order-dependent rules are
written as per-key aggregates (first accepted request per key, last applicable request per
customer) or short per-customer windows, since one customer has few requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.functions.lineage import freeze
from arledger.operators.customers import clean_address, clean_email, clean_id_number, clean_phone, customer_checks
from arledger.sources.ledger import Ledger
from arledger.sources.schemas import REMINDER_OVERRIDES

PATCH_FIELDS = ("name", "surname", "company", "email", "phone", "address", "is_active")
TRUE_WORDS = ("1", "true", "yes", "on")


def feed_requests(ledger: Ledger, *kinds: str) -> DataFrame:
    return ledger.customer_requests.filter(F.col("kind").isin(*kinds)).dropDuplicates(["request_id"])


def _visible(owner: Column, user_id: Column, exists: Column) -> Column:
    """The customer exists and, when the request names a tenant, belongs to it."""
    return exists & (user_id.isNull() | F.coalesce(owner == user_id, F.lit(False)))


def cleaned_creates(requests: DataFrame) -> DataFrame:
    """Create requests with cleaned values, their identity number ``idn`` and the first check they fail."""
    return requests.select(
        "request_id", "seq", "user_id", "requested_at", "customer_id", clean_id_number(F.col("id_number"), F.col("request_id")).alias("idn"),
        tx.ustrip("name").alias("name"), tx.ustrip("surname").alias("surname"), tx.ustrip("company").alias("company"),
        clean_email(F.col("email")).alias("email"), clean_phone(F.col("phone")).alias("phone"),
        clean_address(F.col("address")).alias("address"),
        customer_checks(F.col("name"), F.col("surname"), F.col("email"), F.col("phone")).alias("reason"),
    )


def register_customers(ledger: Ledger) -> dict[str, DataFrame]:
    """Clean create requests and register new customers; repeats resolve to the existing id.

    A request with a tenant matches on (tenant, identity number); the first accepted request of
    a key creates the customer and later ones resolve to it. A request without a tenant matches
    the identity number in any tenant and takes the lowest id.
    """
    c = cleaned_creates(feed_requests(ledger, "create"))
    ok = c.filter(F.col("reason").isNull())
    existing = ledger.customers.filter(F.col("id_number").isNotNull())
    by_owner = existing.groupBy(F.col("owner_user_id").alias("__o"), F.col("id_number").alias("__n")).agg(F.min("id").alias("__ex"))
    by_number = existing.groupBy(F.col("id_number").alias("__n2")).agg(F.min("id").alias("__ex2"))

    scoped = ok.filter(F.col("user_id").isNotNull())
    first = scoped.groupBy(F.col("user_id").alias("__fu"), F.col("idn").alias("__fn")).agg(
        F.min_by("customer_id", "seq").alias("__first_cid"), F.min("seq").alias("__first_seq")
    )
    s = (
        scoped.join(by_owner, (F.col("user_id") == F.col("__o")) & (F.col("idn") == F.col("__n")), "left")
        .join(first, (F.col("user_id") == F.col("__fu")) & (F.col("idn") == F.col("__fn")), "left")
    )
    s_created = F.col("__ex").isNull() & (F.col("seq") == F.col("__first_seq"))
    scoped_out = s.select(
        "request_id", "seq", "user_id", "idn", "customer_id",
        F.when(s_created, F.lit("created")).otherwise(F.lit("existing")).alias("decision"),
        F.coalesce(F.col("__ex"), F.col("__first_cid")).alias("resolved"),
    )
    # Requests without a tenant: candidates are stored customers with the number and customers
    # created by earlier requests with it. Groups are per identity number (small).
    loose = ok.filter(F.col("user_id").isNull()).select("request_id", "seq", "user_id", "idn", "customer_id")
    pool = scoped_out.filter(F.col("decision") == "created").select("seq", "idn", F.col("resolved").alias("__made"), F.lit(False).alias("__loose"), F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("long").alias("customer_id")).unionByName(
        loose.select("seq", "idn", F.lit(None).cast("long").alias("__made"), F.lit(True).alias("__loose"), "request_id", "customer_id")
    ).join(by_number, F.col("idn") == F.col("__n2"), "left")
    w = Window.partitionBy("idn").orderBy("seq")
    first_row = F.row_number().over(w) == 1
    made = F.when(~F.col("__loose"), F.col("__made")).when(F.col("__ex2").isNull() & first_row, F.col("customer_id"))
    p = pool.withColumn("__contrib", made)
    earlier = F.min("__contrib").over(w.rowsBetween(Window.unboundedPreceding, -1))
    p = p.withColumn("__cand", F.least(F.col("__ex2"), earlier))
    loose_out = p.filter(F.col("__loose")).select(
        "request_id",
        F.when(F.col("__cand").isNull(), F.lit("created")).otherwise(F.lit("existing")).alias("decision"),
        F.coalesce(F.col("__cand"), F.col("customer_id")).alias("resolved"),
    )
    resolved = scoped_out.select("request_id", "decision", "resolved").unionByName(loose_out)
    out = freeze(c.join(resolved, "request_id", "left"))
    decisions = out.select(
        "request_id", F.coalesce(F.col("decision"), F.lit("rejected")).alias("decision"), "reason",
        F.col("resolved").alias("customer_id"), "email", "phone",
    )
    created = out.filter(F.col("decision") == "created")
    new_rows = created.select(
        F.col("resolved").alias("id"), F.col("user_id").alias("owner_user_id"), "name", "surname", F.col("idn").alias("id_number"),
        "company", "email", "phone", "address", F.col("requested_at").alias("date_registered"), F.lit(True).alias("is_active"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
    )
    audit = created.select(
        F.lit("customer_created").alias("event_type"), F.lit("customer").alias("entity_type"), F.col("resolved").alias("entity_id"),
        F.lit("system").alias("actor"), F.lit("system").alias("source"),
        F.to_json(F.struct("name", "surname", "company", "email"), {"ignoreNullFields": "false"}).alias("details_json"),
        F.col("requested_at").alias("created_at"),
    )
    return {
        "decisions": decisions,
        "new_customers": new_rows,
        "customers": ledger.customers.unionByName(new_rows),
        "audit": audit,
        "rejects": decisions.filter(F.col("decision") == "rejected"),
    }


def patch_value(field: str) -> Column:
    """The cleaned value an update request gives ``field``."""
    v = F.col("changes")[field]
    if field == "email":
        return tx.norm_email(v)
    if field == "phone":
        return F.when(~tx.is_blank(v), clean_phone(v))
    if field == "address":
        return clean_address(v)
    if field == "is_active":
        return F.coalesce(F.lower(tx.ustrip(v)).isin(*TRUE_WORDS), F.lit(False))
    return v


def patch_parts() -> tuple[dict[str, Column], Column]:
    """For an update request: which patch fields it gives, and its first content check failure
    ('empty', 'invalid_email', 'invalid_phone'), before the customer is looked up."""
    ch = F.col("changes")
    has = {f: F.coalesce(F.map_contains_key(ch, F.lit(f)), F.lit(False)) for f in PATCH_FIELDS}
    any_key = F.lit(False)
    for f in PATCH_FIELDS:
        any_key = any_key | has[f]
    email, phone = ch["email"], ch["phone"]
    reason = (
        F.when(~any_key, F.lit("empty"))
        .when(has["email"] & (email != "") & ~tx.email_ok(tx.norm_email(email)), F.lit("invalid_email"))
        .when(has["phone"] & (phone != "") & ~F.coalesce(tx.phone_ok(phone), F.lit(False)), F.lit("invalid_phone"))
    )
    return has, reason


def update_customers(ledger: Ledger) -> dict[str, DataFrame]:
    """Apply contact-field patches in seq order; each request's row shows the customer after it."""
    req = feed_requests(ledger, "update")
    cust = ledger.customers
    cc = cust.select(F.col("id").alias("__cid"), F.col("owner_user_id").alias("__owner"), *[F.col(f).alias(f"__s_{f}") for f in PATCH_FIELDS], F.lit(True).alias("__found"))
    j = req.join(cc, F.col("customer_id") == F.col("__cid"), "left")
    has, content = patch_parts()
    reason = F.coalesce(
        content,
        F.when(~_visible(F.col("__owner"), F.col("user_id"), F.coalesce(F.col("__found"), F.lit(False))), F.lit("not_found")),
    )
    ok = reason.isNull()
    patched = freeze(j.select(
        "request_id", "seq", "customer_id", "requested_at", "__found", reason.alias("reason"),
        *[F.when(ok & has[f], F.struct(patch_value(f).alias("v"))).alias(f"__p_{f}") for f in PATCH_FIELDS],
        *[F.col(f"__s_{f}") for f in PATCH_FIELDS],
    ))
    # A customer's patches are few; the window carries the latest given value of each field.
    w = Window.partitionBy("customer_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    after = {}
    for f in PATCH_FIELDS:
        last = F.last(F.col(f"__p_{f}"), ignorenulls=True).over(w)
        after[f] = F.when(F.col("__found"), F.when(last.isNotNull(), last["v"]).otherwise(F.col(f"__s_{f}")))
    decisions = patched.select(
        "request_id", "customer_id", F.when(F.col("reason").isNull(), F.lit("updated")).otherwise(F.lit("rejected")).alias("decision"),
        "reason", *[after[f].alias(f) for f in PATCH_FIELDS],
    )
    final = patched.filter(F.col("reason").isNull()).groupBy(F.col("customer_id").alias("__k")).agg(
        *[F.max_by(F.col(f"__p_{f}"), F.when(F.col(f"__p_{f}").isNotNull(), F.col("seq"))).alias(f"__f_{f}") for f in PATCH_FIELDS],
        F.max("requested_at").alias("__at"),
    )
    u = cust.join(final, F.col("id") == F.col("__k"), "left")
    cols = []
    for c in cust.columns:
        if c in PATCH_FIELDS:
            cols.append(F.when(F.col(f"__f_{c}").isNotNull(), F.col(f"__f_{c}")["v"]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("__at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    audit = patched.filter(F.col("reason").isNull()).select(
        F.lit("customer_updated").alias("event_type"), F.lit("customer").alias("entity_type"), F.col("customer_id").alias("entity_id"),
        F.lit("system").alias("actor"), F.lit("system").alias("source"),
        F.to_json(F.struct(*[F.col(f"__p_{f}")["v"].alias(f) for f in PATCH_FIELDS])).alias("details_json"),
        F.col("requested_at").alias("created_at"),
    )
    return {"decisions": decisions, "customers": u.select(*cols), "changed_customers": final.select(F.col("__k").alias("id")), "audit": audit}


def stored_overrides(ledger: Ledger) -> DataFrame:
    """The reminder overrides that earlier runs left, none at first."""
    stored = ledger.tables.get("reminder_overrides")
    return ledger.spark.createDataFrame([], REMINDER_OVERRIDES) if stored is None else stored


def delete_customers(ledger: Ledger) -> dict[str, DataFrame]:
    """Soft deletes deactivate; hard deletes remove customers without invoices (first one wins).

    A removed customer's reminder override goes with it.
    """
    req = feed_requests(ledger, "delete")
    cust = ledger.customers.select(F.col("id").alias("__cid"), F.col("owner_user_id").alias("__owner"))
    billed = ledger.invoices.select(F.col("customer_id").alias("__bc")).distinct().withColumn("__billed", F.lit(True))
    j = req.join(cust, F.col("customer_id") == F.col("__cid"), "left").join(billed, F.col("customer_id") == F.col("__bc"), "left")
    soft = F.coalesce(F.col("soft_delete"), F.lit(True))
    visible = _visible(F.col("__owner"), F.col("user_id"), F.col("__cid").isNotNull())
    own = (
        F.when(~visible, F.lit("not_found"))
        .when(soft, F.lit(None).cast("string"))
        .when(F.coalesce(F.col("__billed"), F.lit(False)), F.lit("has_invoices"))
    )
    checked = j.select("request_id", "seq", "customer_id", "requested_at", soft.alias("__soft"), own.alias("__own"))
    hard_ok = checked.filter(F.col("__own").isNull() & ~F.col("__soft"))
    gone_at = hard_ok.groupBy(F.col("customer_id").alias("__k")).agg(F.min("seq").alias("__gone"))
    d = checked.join(gone_at, F.col("customer_id") == F.col("__k"), "left")
    reason = F.when(F.col("seq") > F.col("__gone"), F.lit("not_found")).otherwise(F.col("__own"))
    decision = F.when(reason.isNotNull(), F.lit("rejected")).when(F.col("__soft"), F.lit("deactivated")).otherwise(F.lit("deleted"))
    decisions = freeze(d.select("request_id", "customer_id", decision.alias("decision"), reason.alias("reason"), "requested_at"))
    removed = decisions.filter(F.col("decision") == "deleted").select(F.col("customer_id").alias("__r"))
    deactivated = decisions.filter(F.col("decision") == "deactivated").groupBy(F.col("customer_id").alias("__d")).agg(
        F.max("requested_at").alias("__dat")
    )
    kept = ledger.customers.join(removed, F.col("id") == F.col("__r"), "left_anti").join(deactivated, F.col("id") == F.col("__d"), "left")
    customers = kept.select(
        *[
            (F.when(F.col("__d").isNotNull(), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
             else F.coalesce(F.col("__dat"), F.col(c)).alias(c) if c == "updated_at" else F.col(c))
            for c in ledger.customers.columns
        ]
    )
    audit = decisions.filter(F.col("decision") != "rejected").select(
        F.when(F.col("decision") == "deleted", F.lit("customer_deleted")).otherwise(F.lit("customer_deactivated")).alias("event_type"),
        F.lit("customer").alias("entity_type"), F.col("customer_id").alias("entity_id"), F.lit("system").alias("actor"),
        F.lit("system").alias("source"),
        F.to_json(F.struct((F.col("decision") == "deactivated").alias("soft_delete"))).alias("details_json"),
        F.col("requested_at").alias("created_at"),
    )
    return {
        "decisions": decisions.drop("requested_at"), "customers": customers, "removed": removed, "audit": audit,
        "changed_customers": decisions.filter(F.col("decision") != "rejected").select(F.col("customer_id").alias("id")),
        "reminder_overrides": stored_overrides(ledger).join(removed, F.col("customer_id") == F.col("__r"), "left_anti"),
    }


DELETE_CUSTOMERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, seq, user_id, customer_id, coalesce(soft_delete, true) AS soft
           FROM customer_requests WHERE kind = 'delete'),
c AS (SELECT DISTINCT ON (id) id, owner_user_id FROM customers),
b AS (SELECT DISTINCT customer_id FROM invoices),
k AS (SELECT r.*, CASE WHEN c.id IS NULL OR (r.user_id IS NOT NULL AND c.owner_user_id IS DISTINCT FROM r.user_id) THEN 'not_found'
                      WHEN r.soft THEN NULL WHEN b.customer_id IS NOT NULL THEN 'has_invoices' END AS own
      FROM r LEFT JOIN c ON c.id = r.customer_id LEFT JOIN b ON b.customer_id = r.customer_id),
g AS (SELECT customer_id, min(seq) AS gone FROM k WHERE own IS NULL AND NOT soft GROUP BY 1),
d AS (SELECT k.*, CASE WHEN k.seq > g.gone THEN 'not_found' ELSE k.own END AS reason FROM k LEFT JOIN g USING (customer_id))
SELECT request_id, customer_id, CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN soft THEN 'deactivated' ELSE 'deleted' END AS decision,
       reason
FROM d
"""


OVERRIDE_FIELDS = ("enabled", "interval_days", "start_after_days_overdue", "max_reminders")


def applicable_overrides(ledger: Ledger) -> DataFrame:
    req = feed_requests(ledger, "override_set", "override_clear")
    cust = ledger.customers.select(F.col("id").alias("__cid"), F.col("owner_user_id").alias("__owner"))
    return req.join(cust, F.col("customer_id") == F.col("__cid")).filter(
        _visible(F.col("__owner"), F.col("user_id"), F.lit(True))
    )


def _at_least(c: Column, floor: int) -> Column:
    """Raise to ``floor``; null stays null (it means inherit the global value)."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(floor)))


def update_reminder_settings(ledger: Ledger) -> dict[str, DataFrame]:
    """Each customer's reminder override after its last applicable set or clear request.

    Customers that the feed doesn't name keep the override of earlier runs.
    """
    ap = applicable_overrides(ledger)
    last = ap.groupBy("customer_id").agg(
        F.max_by(
            F.struct(
                "kind", F.col("reminder_enabled").alias("enabled"), _at_least(F.col("interval_days"), 1).alias("interval_days"),
                _at_least(F.col("start_after_days_overdue"), 0).alias("start_after_days_overdue"),
                _at_least(F.col("max_reminders"), 1).alias("max_reminders"), "requested_at",
            ),
            "seq",
        ).alias("__s")
    )
    given = last.filter(F.col("__s.kind") == "override_set").select(
        "customer_id", *[F.col(f"__s.{f}").alias(f) for f in OVERRIDE_FIELDS], F.col("__s.requested_at").alias("updated_at")
    )
    overrides = stored_overrides(ledger).join(last, "customer_id", "left_anti").unionByName(given)
    audit = ap.select(
        F.when(F.col("kind") == "override_set", F.lit("customer_reminder_override_updated"))
        .otherwise(F.lit("customer_reminder_override_cleared")).alias("event_type"),
        F.lit("customer").alias("entity_type"), F.col("customer_id").alias("entity_id"), F.lit("system").alias("actor"),
        F.lit("web").alias("source"), F.lit("{}").alias("details_json"), F.col("requested_at").alias("created_at"),
    )
    return {"overrides": overrides, "reminder_overrides": overrides, "audit": audit}


UPDATE_REMINDER_SETTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM customer_requests WHERE kind IN ('override_set', 'override_clear')),
c AS (SELECT DISTINCT ON (id) id, owner_user_id FROM customers),
a AS (SELECT r.* FROM r JOIN c ON c.id = r.customer_id WHERE r.user_id IS NULL OR c.owner_user_id = r.user_id),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM a) WHERE rn = 1)
SELECT customer_id, reminder_enabled AS enabled,
  CAST(CASE WHEN interval_days IS NOT NULL THEN greatest(interval_days, 1) END AS INTEGER) AS interval_days,
  CAST(CASE WHEN start_after_days_overdue IS NOT NULL THEN greatest(start_after_days_overdue, 0) END AS INTEGER) AS start_after_days_overdue,
  CAST(CASE WHEN max_reminders IS NOT NULL THEN greatest(max_reminders, 1) END AS INTEGER) AS max_reminders,
  requested_at AS updated_at
FROM l WHERE kind = 'override_set'
"""


def reminder_policy(
    ledger: Ledger, overrides: DataFrame | None = None, enabled: bool = True, interval_days: int = 7,
    start_after_days_overdue: int = 0, max_reminders: int = 12,
) -> DataFrame:
    """Each customer's effective policy: per field, its override when set, else the global value.

    The global values are the settings an earlier run stored, or else the given ones.
    """
    if overrides is None:
        overrides = update_reminder_settings(ledger)["overrides"]
    o = overrides.select(F.col("customer_id").alias("__oc"), *[F.col(f).alias(f"__o_{f}") for f in OVERRIDE_FIELDS], F.lit(True).alias("__has"))
    c = ledger.customers.select(F.col("id").alias("customer_id")).join(o, F.col("customer_id") == F.col("__oc"), "left")
    glob = {"enabled": enabled, "interval_days": interval_days, "start_after_days_overdue": start_after_days_overdue,
            "max_reminders": max_reminders}
    stored = ledger.tables.get("reminder_settings")
    if stored is not None:
        # One row, also when nothing is stored yet.
        c = c.crossJoin(stored.agg(*[F.max(f).alias(f"__g_{f}") for f in glob]))
        glob = {f: F.coalesce(F.col(f"__g_{f}"), F.lit(v)) for f, v in glob.items()}
    return c.select(
        "customer_id", F.coalesce(F.col("__has"), F.lit(False)).alias("has_override"),
        *[F.coalesce(F.col(f"__o_{f}"), v if isinstance(v, Column) else F.lit(v)).cast("boolean" if f == "enabled" else "int").alias(f) for f, v in glob.items()],
    )


REMINDER_POLICY_SQL = f"""
WITH o AS ({UPDATE_REMINDER_SETTINGS_SQL})
SELECT c.id AS customer_id, o.customer_id IS NOT NULL AS has_override, coalesce(o.enabled, true) AS enabled,
       CAST(coalesce(o.interval_days, 7) AS INTEGER) AS interval_days,
       CAST(coalesce(o.start_after_days_overdue, 0) AS INTEGER) AS start_after_days_overdue,
       CAST(coalesce(o.max_reminders, 12) AS INTEGER) AS max_reminders
FROM customers c LEFT JOIN o ON o.customer_id = c.id
"""
