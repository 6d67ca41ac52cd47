"""The scheduled reminder run as one plan: select, plan, write messages, record outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from arledger.operators.reminders import (
    due_reminders,
    plan_reminders,
    record_reminder_results,
    reminder_messages,
    reminder_run_stats,
    stand_in_delivery,
)
from arledger.sources.ledger import DEFAULT_AS_OF, Ledger


def reminder_run(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF, results: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole run: due, plan, messages, delivery results, new events, audit rows and stats.

    ``results`` are the delivery outcomes (invoice_id, ok, error_message); by default every
    planned message to a valid address counts as delivered.
    """
    due = due_reminders(ledger, as_of)
    plan = plan_reminders(ledger, due, as_of)
    if results is None:
        results = stand_in_delivery(plan)
    rec = record_reminder_results(ledger, plan, results, as_of)
    return {
        "due": due, "plan": plan, "messages": reminder_messages(ledger, plan), "events": rec["events"],
        "new_reminder_events": rec["events"], "reminder_events": rec["reminder_events"], "audit": rec["audit"], "stats": reminder_run_stats(due, rec["events"]),
    }
