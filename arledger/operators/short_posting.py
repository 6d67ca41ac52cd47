"""The posting rules as Spark expressions, for invoices with few requests.

Each invoice's requests become a sorted array, and an aggregate over it carries the invoice's figures
from one request to the next. The rules are those of ``posting.step``, which takes the invoices with so many
requests that an array would not do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions.status import ALLOWED_TRANSITIONS, CENT

MONEY = "decimal(20,6)"
FIGURES = f"amount_paid: {MONEY}, balance_due: {MONEY}, status: string, paid_date: timestamp_ntz"
DECISION = (
    "request_id: bigint, seq: bigint, kind: string, decision: string, reason: string, amount: decimal(20,6), method: string, "
    f"{FIGURES}, previous_status: string, requested_at: timestamp_ntz"
)
MOVES = [f"{old}>{new}" for old, allowed in ALLOWED_TRANSITIONS.items() for new in allowed]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _reason(now: Column, r: Column, amount: Column, paid: Column) -> Column:
    """Why a request changes nothing, or null."""
    cent, status, balance = F.lit(CENT).cast(MONEY), now["status"], F.coalesce(now["balance_due"], F.lit(0))
    payment = (
        F.when(F.coalesce(amount <= 0, F.lit(True)), F.lit("amount")).when(status.isin("cancelled", "paid", "draft"), status)
        .when(paid > r["total_amount"] + cent, F.lit("overpayment"))
    )
    change = (
        F.when(r["target"] == status, F.lit("unchanged"))
        .when(~F.coalesce(F.concat(status, F.lit(">"), r["target"]).isin(MOVES), F.lit(False)), F.lit("transition"))
        .when((r["target"] == "paid") & (balance > cent), F.lit("balance"))
        .when((r["target"] == "partial") & ~((now["amount_paid"] > 0) & (balance > cent)), F.lit("balance"))
    )
    return F.coalesce(r["pre_reason"], F.when(r["kind"].isin("payment", "settle"), payment).otherwise(change))


def _decide(now: Column, r: Column, settle_balance: bool) -> Column:
    """The decision on request ``r`` for an invoice with the figures ``now``."""
    pays = r["kind"].isin("payment", "settle")
    due = now["balance_due"] if settle_balance else r["total_amount"]
    amount = F.when(r["kind"] == "settle", due).otherwise(r["amount"]).cast(MONEY)
    paid = (now["amount_paid"] + amount).cast(MONEY)

    def row(v: Column) -> Column:
        changes = v["reason"].isNull()
        posted = changes & pays
        balance = (r["total_amount"] - v["paid"]).cast(MONEY)
        status = F.when(~pays, r["target"]).when(F.abs(balance) < F.lit(CENT).cast(MONEY), F.lit("paid")).otherwise(F.lit("partial"))
        accepted = changes | ((v["reason"] == "unchanged") & r["pre_reason"].isNull())
        # Named and typed as in DECISION, so that no step has to convert the decisions before it.
        return F.struct(
            r["request_id"].alias("request_id"), r["seq"].alias("seq"), r["kind"].alias("kind"),
            F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("decision"), v["reason"].alias("reason"),
            F.when(posted, v["amount"]).alias("amount"), F.when(posted, r["method"]).alias("method"),
            F.when(posted, v["paid"]).otherwise(now["amount_paid"]).alias("amount_paid"),
            F.when(posted, balance).otherwise(now["balance_due"]).alias("balance_due"),
            F.when(changes, status).otherwise(now["status"]).alias("status"),
            F.when(~changes, now["paid_date"]).when(status == "paid", r["requested_at"]).alias("paid_date"),
            now["status"].alias("previous_status"), r["requested_at"].alias("requested_at"),
        )

    return _let(F.struct(_reason(now, r, amount, paid).alias("reason"), amount.alias("amount"), paid.alias("paid")), row)


def fold_short(commands: DataFrame, settle_balance: bool = False) -> DataFrame:
    """One decision per request; ``commands`` are checked requests with their invoice's snapshot, and copies are skipped."""
    fields = ["seq", "request_id", *[c for c in commands.columns if c not in ("seq", "request_id", "invoice_id")]]
    lists = commands.groupBy("invoice_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("rows"))
    first = F.col("rows")[0]
    paid = F.coalesce(first["amount_paid"], F.lit(0).cast(MONEY))
    figures = F.struct(paid, F.coalesce(first["balance_due"], first["total_amount"] - paid), first["status"], first["paid_date"])
    none = F.lit(None).cast(f"struct<{FIGURES}>")
    folded = f"struct<now: struct<{FIGURES}>, done: array<struct<{DECISION}>>>"
    start = F.struct(F.when(first["found"], figures.cast(f"struct<{FIGURES}>")).otherwise(none), F.array().cast(f"array<struct<{DECISION}>>")).cast(folded)

    def step(state: Column, r: Column) -> Column:
        figures = lambda d: F.struct(*[d[c].alias(c) for c in ("amount_paid", "balance_due", "status", "paid_date")])
        after = lambda d: F.struct(figures(d).alias("now"), F.concat(state["done"], F.array(d)).alias("done"))
        copy = F.get(state["done"], F.size(state["done"]) - 1)["request_id"] == r["request_id"]
        return F.when(copy, state).otherwise(_let(_decide(state["now"], r, settle_balance), after))

    return lists.select("invoice_id", F.inline(F.aggregate("rows", start, step, lambda state: state["done"])))
