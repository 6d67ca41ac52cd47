"""The whole customer feed as one plan, in sequence order.

Whether a create makes a new customer depends on the customers that hold its identity number at that
moment, and a delete frees the number. So requests are grouped by identity number: that of the
stored customer they name, or of the create that proposed their customer id. A group's stored
customers come first, then its requests in seq order, and one ``mapInPandas`` pass walks them. It
gives each request's decision and, at the end of a group, the state of each customer that was touched.

Content checks run as Spark expressions before, and groups are small: an identity number is shared by
few customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions.lineage import freeze
from arledger.operators.customer_feed import (
    OVERRIDE_FIELDS, PATCH_FIELDS, cleaned_creates, feed_requests, patch_parts, patch_value, stored_overrides,
)
from arledger.sources.ledger import Ledger
from arledger.sources.schemas import CUSTOMERS, REMINDER_OVERRIDES

AT_LEAST = {"interval_days": 1, "start_after_days_overdue": 0, "max_reminders": 1}
EVENTS = {
    ("create", "created"): "customer_created", ("update", "updated"): "customer_updated", ("delete", "deactivated"): "customer_deactivated",
    ("delete", "deleted"): "customer_deleted", ("override_set", "applied"): "customer_reminder_override_updated",
    ("override_clear", "applied"): "customer_reminder_override_cleared",
}
OUTCOME = (
    "request_id long, kind string, customer_id long, decision string, reason string, exists boolean, changed boolean, "
    "owner_user_id long, id_number string, name string, surname string, company string, email string, phone string, "
    "address string, is_active boolean, made_at timestamp_ntz, at timestamp_ntz, enabled boolean, interval_days int, "
    "start_after_days_overdue int, max_reminders int, override_at timestamp_ntz, reset boolean"
)
_OUT = [f.split()[0] for f in OUTCOME.split(", ")]


def _nn(v):
    return None if v is None or pd.isna(v) else v


def _commands(ledger: Ledger) -> DataFrame:
    """Every request with its cleaned values, first failed check and identity group."""
    has, content = patch_parts()
    other = feed_requests(ledger, "update", "delete", "override_set", "override_clear")
    is_update = F.col("kind") == "update"
    other = other.select(
        "request_id", "seq", "user_id", "customer_id", "kind", "requested_at", F.when(is_update, content).alias("pre_reason"),
        F.coalesce(F.col("soft_delete"), F.lit(True)).alias("soft"), F.lit(None).cast("string").alias("id_number"),
        *[F.coalesce(is_update & has[f], F.lit(False)).alias(f"has_{f}") for f in PATCH_FIELDS],
        *[F.when(is_update, patch_value(f)).alias(f) for f in PATCH_FIELDS],
        F.col("reminder_enabled").alias("enabled"),
        *[F.when(F.col(f).isNotNull(), F.greatest(F.col(f), F.lit(m))).alias(f) for f, m in AT_LEAST.items()],
    )
    creates = cleaned_creates(feed_requests(ledger, "create"))
    # Of several creates that propose one customer id, the first has it.
    proposed = creates.groupBy(F.col("customer_id").alias("__pid")).agg(F.min_by(F.struct("request_id", "idn"), F.struct("seq", "request_id")).alias("__p"))
    homes = ledger.customers.select(F.col("id").alias("__home"), F.coalesce("id_number", F.concat(F.lit("#"), "id")).alias("__number"), F.lit(True).alias("__kept"))
    new = proposed.select(F.col("__pid").alias("__home"), F.col("__p.idn").alias("__number"), F.lit(False).alias("__kept"))
    numbers = homes.unionByName(new).groupBy("__home").agg(F.max_by("__number", "__kept").alias("__number"), F.max("__kept").alias("__kept"))
    made = (
        creates.join(proposed, F.col("customer_id") == F.col("__pid"), "left")
        .join(numbers.drop("__number"), F.col("customer_id") == F.col("__home"), "left")
        .select(
            "request_id", "seq", "user_id", "customer_id", F.lit("create").alias("kind"), "requested_at",
            F.col("reason").alias("pre_reason"),
            # Null when the id is free for this request.
            F.when(F.coalesce("__kept", F.lit(False)) | (F.col("__p.request_id") != F.col("request_id")), F.lit(True)).alias("soft"),
            F.col("idn").alias("id_number"), *[F.lit(True).alias(f"has_{f}") for f in PATCH_FIELDS],
            *[F.lit(True).alias(f) if f == "is_active" else F.col(f) for f in PATCH_FIELDS],
            *[F.lit(None).cast(REMINDER_OVERRIDES[f].dataType).alias(f) for f in OVERRIDE_FIELDS], F.col("idn").alias("__group"),
        )
    )
    named = other.join(numbers, F.col("customer_id") == F.col("__home"), "left").withColumn(
        "__group", F.coalesce("__number", F.concat(F.lit("#"), "customer_id"), F.lit("#"))
    )
    return made.unionByName(named.select(*made.columns))


def _stored(ledger: Ledger, groups: DataFrame) -> DataFrame:
    """The stored customers of the given groups, as rows that come before all requests."""
    billed = ledger.invoices.select(F.col("customer_id").alias("__bid")).distinct()
    overrides = stored_overrides(ledger).withColumnsRenamed({"customer_id": "__oid", "updated_at": "override_at"})
    rows = ledger.customers.withColumn("__group", F.coalesce("id_number", F.concat(F.lit("#"), "id"))).join(groups, "__group", "left_semi")
    return rows.join(billed, F.col("id") == F.col("__bid"), "left").join(overrides, F.col("id") == F.col("__oid"), "left").select(
        "__group", F.lit("stored").alias("kind"), F.col("id").alias("customer_id"), F.col("owner_user_id").alias("user_id"), "id_number",
        *PATCH_FIELDS, F.col("__bid").isNotNull().alias("billed"), F.col("__oid").isNotNull().alias("has_override"), *OVERRIDE_FIELDS, "override_at",
    )


def _customer(row, **state) -> dict:
    fields = {f: _nn(getattr(row, f)) for f in PATCH_FIELDS}
    return {"id": row.customer_id, "owner": _nn(row.user_id), "number": _nn(row.id_number), "fields": fields, "exists": True, "override": None,
            "changed": False, "reset": False, "made_at": None, "at": None, "billed": False} | state


def _step(customers: dict[int, dict], row) -> tuple[str, str | None, int | None]:
    """Apply one request to the customers of its group; return (decision, reason, customer id)."""
    kind, tenant, reason = row.kind, _nn(row.user_id), _nn(row.pre_reason)
    number = _nn(row.customer_id)
    if kind == "create":
        if reason:
            return "rejected", reason, None
        held = [c["id"] for c in customers.values() if c["exists"] and c["number"] == row.id_number and (tenant is None or c["owner"] == tenant)]
        if held:
            return "existing", None, min(held)
        if _nn(row.soft):
            return "rejected", "id_taken", None
        customers[number] = _customer(row, changed=True, reset=True, made_at=row.requested_at, at=row.requested_at)
        return "created", None, number
    if reason:
        return "rejected", reason, number
    customer = customers.get(number)
    if customer is None or not customer["exists"] or (tenant is not None and customer["owner"] != tenant):
        return "ignored" if kind.startswith("override") else "rejected", "not_found", number
    if kind == "delete" and not row.soft and customer["billed"]:
        return "rejected", "has_invoices", number
    if kind in ("override_set", "override_clear"):
        given = (*[_nn(getattr(row, f)) for f in OVERRIDE_FIELDS], row.requested_at)
        customer.update(reset=True, override=given if kind == "override_set" else None)
        return "applied", None, number
    customer.update(changed=True, at=row.requested_at)
    if kind == "update":
        customer["fields"].update({f: _nn(getattr(row, f)) for f in PATCH_FIELDS if getattr(row, f"has_{f}")})
        return "updated", None, number
    if row.soft:
        customer["fields"]["is_active"] = False
        return "deactivated", None, number
    customer.update(exists=False, override=None, reset=True)
    return "deleted", None, number


def _state(c: dict) -> tuple:
    override = c["override"] or (None,) * 5
    return (c["exists"], c["changed"], c["owner"], c["number"], *c["fields"].values(), c["made_at"], c["at"], *override, c["reset"])


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by group, stored customers before requests in seq order."""
    group, customers = None, {}
    touched = lambda: [(None, "customer", i, None, None, *_state(c)) for i, c in customers.items() if c["changed"] or c["reset"]]
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.home != group:
                out += touched()
                group, customers = row.home, {}
            if row.kind == "stored":
                override = (*[_nn(getattr(row, f)) for f in OVERRIDE_FIELDS], _nn(row.override_at)) if row.has_override else None
                customers[row.customer_id] = _customer(row, billed=row.billed, override=override)
                continue
            decision, reason, number = _step(customers, row)
            state = _state(customers[number]) if number in customers else (None,) * (len(_OUT) - 5)
            out.append((row.request_id, row.kind, number, decision, reason, *state[:11], row.requested_at, *state[12:]))
        yield pd.DataFrame.from_records(out, columns=_OUT)
    yield pd.DataFrame.from_records(touched(), columns=_OUT)


def _audit(decided: DataFrame) -> DataFrame:
    pair = lambda kind, decision: (F.col("kind") == kind) & (F.col("decision") == decision)
    event = F.coalesce(*[F.when(pair(*key), F.lit(name)) for key, name in EVENTS.items()])
    details = F.when(F.col("kind") == "create", F.to_json(F.struct("name", "surname", "company", "email"), {"ignoreNullFields": "false"}))
    return decided.withColumn("event_type", event).filter(F.col("event_type").isNotNull()).select(
        "event_type", F.lit("customer").alias("entity_type"), F.col("customer_id").alias("entity_id"), F.lit("system").alias("actor"),
        F.lit("system").alias("source"), F.coalesce(details, F.lit("{}")).alias("details_json"), F.col("at").alias("created_at"),
    )


def customer_feed_run(ledger: Ledger) -> dict[str, DataFrame]:
    """Run the whole customer feed; returns decisions, customers, reminder overrides, audit rows and rejects.

    Requests act in seq order on what earlier ones left: a create after the deletion of the customer with
    its identity number makes a new customer. Overrides of earlier runs are taken over. A create
    whose proposed id is in use is rejected as 'id_taken'. Only accepted requests change ``updated_at``.
    """
    commands = freeze(_commands(ledger))
    stored = _stored(ledger, commands.select("__group").distinct())
    rows = commands.unionByName(stored, allowMissingColumns=True).withColumnRenamed("__group", "home").repartition("home")
    ordered = rows.sortWithinPartitions("home", F.col("kind") != "stored", "seq", "request_id")
    outcomes = freeze(ordered.mapInPandas(_fold, OUTCOME))
    decided = outcomes.filter(F.col("kind") != "customer")
    decisions = decided.select("request_id", "kind", "customer_id", "decision", "reason")
    final = outcomes.filter(F.col("kind") == "customer")

    changed = final.filter("changed").select(F.col("customer_id").alias("__cid"), F.struct("exists", "owner_user_id", "id_number", *PATCH_FIELDS, "made_at", "at").alias("__s"))
    both = ledger.customers.join(changed, F.col("id") == F.col("__cid"), "full_outer").filter(F.coalesce(F.col("__s.exists"), F.lit(True)))
    new, touched = F.col("__s.made_at").isNotNull(), F.col("__cid").isNotNull()
    made = {"id": "__cid", "owner_user_id": "__s.owner_user_id", "id_number": "__s.id_number", "date_registered": "__s.made_at", "created_at": "__s.made_at"}
    after = {**{f: f"__s.{f}" for f in PATCH_FIELDS}, "updated_at": "__s.at"}
    pick = lambda c: F.when(new if c in made else touched, F.col((made | after)[c])).otherwise(F.col(c)).alias(c)

    reset = final.filter("reset").select("customer_id", "exists", *OVERRIDE_FIELDS, F.col("override_at").alias("updated_at"))
    overrides = stored_overrides(ledger).join(reset, "customer_id", "left_anti").unionByName(reset.filter(F.col("updated_at").isNotNull()).drop("exists"))
    return {
        "decisions": decisions,
        "customers": both.select(*[pick(c) for c in CUSTOMERS.fieldNames()]),
        "changed_customers": changed.select(F.col("__cid").alias("id")),
        "reminder_overrides": overrides,
        "audit": _audit(decided),
        "rejects": decisions.filter(F.col("decision").isin("rejected", "ignored")),
    }
