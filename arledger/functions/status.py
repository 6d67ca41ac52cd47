"""Invoice status rules shared by reports and jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice statuses, payment methods and reminder outcomes the ledger recognises.
INVOICE_STATUSES = ("draft", "sent", "partial", "overdue", "paid", "cancelled")
PAYMENT_METHODS = ("cash", "credit_card", "bank_transfer", "cheque", "digital_wallet", "other")
REMINDER_STATUSES = ("sent", "failed", "skipped")
OPEN_STATUSES = ("sent", "partial", "overdue")
UNPAID_STATUSES = ("draft", "sent", "partial", "overdue")

# Manual status transitions allowed by the invoice state machine.
ALLOWED_TRANSITIONS = {
    "draft": ("sent", "cancelled"),
    "sent": ("partial", "paid", "overdue", "cancelled"),
    "partial": ("paid", "overdue", "cancelled"),
    "overdue": ("partial", "paid", "cancelled"),
    "paid": (),
    "cancelled": (),
}

# Money tolerance of the balance rules.
CENT = "0.01"


def today_of(as_of: datetime) -> date:
    return as_of.date()


def ts_lit(as_of: datetime) -> Column:
    """A wall-clock timestamp literal; built from text so no time zone touches it."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(d: date) -> Column:
    return F.lit(d).cast("date")


def sweep_condition(today: date, status: str = "status", balance: str = "balance_due", due: str = "due_date") -> Column:
    """True where the overdue sweep turns a row to 'overdue' at ``today``."""
    return (
        F.col(status).isin("sent", "partial")
        & (F.coalesce(F.col(balance), F.lit(0)) > F.lit(CENT).cast("decimal(3,2)"))
        & (F.to_date(F.col(due)) < date_lit(today))
    )


def swept_status(today: date, status: str = "status") -> Column:
    """The status after the overdue sweep, as a projection (no table update)."""
    return F.when(sweep_condition(today, status), F.lit("overdue")).otherwise(F.col(status))


def is_open(status: Column, balance: Column) -> Column:
    """Open: status sent, partial or overdue and balance above 0.01."""
    return status.isin(*OPEN_STATUSES) & (balance > F.lit(CENT).cast("decimal(3,2)"))
