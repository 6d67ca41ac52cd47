"""Declared schemas of the ledger tables and raw feeds.

Tables are always read with these types, never inferred. Money is ``decimal(20,6)``, rates
``decimal(5,4)``, times ``timestamp_ntz`` holding UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 6)
RATE = T.DecimalType(5, 4)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("id", LONG), ("email", STR), ("role", STR), ("is_active", BOOL),
    ("trial_starts_at", TS), ("trial_ends_at", TS), ("subscription_status", STR),
    ("subscription_started_at", TS), ("subscription_ends_at", TS),
    ("billing_provider", STR), ("billing_customer_id", STR), ("billing_subscription_id", STR),
    ("created_at", TS), ("updated_at", TS),
)

BUSINESS_PROFILES = _struct(
    ("user_id", LONG), ("business_name", STR), ("business_address", STR), ("business_phone", STR),
    ("business_email", STR), ("vat_number", STR), ("banking_details", STR), ("smtp_server", STR),
    ("smtp_port", INT), ("smtp_username", STR), ("has_smtp_secret", BOOL), ("smtp_from_email", STR),
    ("smtp_use_tls", BOOL), ("smtp_use_ssl", BOOL), ("logo_file_path", STR), ("logo_web_path", STR),
    ("created_at", TS), ("updated_at", TS),
)

OAUTH_CONNECTIONS = _struct(
    ("user_id", LONG), ("provider", STR), ("provider_account_email", STR), ("scopes", STR),
    ("created_at", TS), ("updated_at", TS),
)

CUSTOMERS = _struct(
    ("id", LONG), ("owner_user_id", LONG), ("name", STR), ("surname", STR), ("id_number", STR),
    ("company", STR), ("email", STR), ("phone", STR), ("address", STR), ("date_registered", TS),
    ("is_active", BOOL), ("created_at", TS), ("updated_at", TS),
)

INVOICES = _struct(
    ("id", LONG), ("owner_user_id", LONG), ("customer_id", LONG), ("invoice_number", STR),
    ("description", STR), ("status", STR), ("subtotal", MONEY), ("tax_amount", MONEY),
    ("total_amount", MONEY), ("amount_paid", MONEY), ("balance_due", MONEY), ("currency", STR),
    ("due_date", TS), ("invoice_date", TS), ("paid_date", TS), ("notes", STR),
    ("created_at", TS), ("updated_at", TS),
)

INVOICE_ITEMS = _struct(
    ("invoice_id", LONG), ("line_no", INT), ("item_description", STR), ("quantity", INT),
    ("unit_price", MONEY), ("tax_rate", RATE), ("line_total", MONEY), ("created_at", TS),
)

PAYMENTS = _struct(
    ("id", LONG), ("invoice_id", LONG), ("amount", MONEY), ("payment_date", TS),
    ("payment_method", STR), ("reference_number", STR), ("notes", STR), ("created_at", TS),
)

REMINDER_EVENTS = _struct(
    ("id", LONG), ("invoice_id", LONG), ("customer_id", LONG), ("recipient_email", STR),
    ("sent_at", TS), ("status", STR), ("error_message", STR), ("days_overdue", INT),
    ("next_due_at", DATE),
)

AUDIT_LOGS = _struct(
    ("id", LONG), ("event_type", STR), ("entity_type", STR), ("entity_id", LONG), ("actor", STR),
    ("source", STR), ("details_json", STR), ("created_at", TS),
)

CUSTOMER_REQUESTS = _struct(
    ("request_id", LONG), ("seq", LONG), ("user_id", LONG), ("requested_at", TS), ("kind", STR),
    ("customer_id", LONG), ("name", STR), ("surname", STR), ("id_number", STR), ("company", STR),
    ("email", STR), ("phone", STR), ("address", STR), ("changes", T.MapType(STR, STR, True)),
    ("soft_delete", BOOL), ("reminder_enabled", BOOL), ("interval_days", INT),
    ("start_after_days_overdue", INT), ("max_reminders", INT),
)

INVOICE_REQUESTS = _struct(
    ("request_id", LONG), ("seq", LONG), ("user_id", LONG), ("requested_at", TS), ("kind", STR),
    ("invoice_id", LONG), ("customer_id", LONG), ("description", STR), ("due_days", INT),
    ("due_date", STR), ("items_text", STR), ("amount", MONEY), ("payment_method", STR),
    ("reference_number", STR), ("notes", STR), ("status", STR),
)

BILLING_EVENTS = _struct(("event_id", STR), ("seq", LONG), ("received_at", TS), ("payload", STR))

EVENTS = _struct(
    ("event_id", LONG), ("ts", TS), ("user_id", LONG), ("event_type", STR), ("value", T.DoubleType()),
    ("props", STR),
)

TENANT_REQUESTS = _struct(
    ("request_id", LONG), ("seq", LONG), ("user_id", LONG), ("requested_at", TS), ("kind", STR), ("email", STR),
    ("role", STR), ("business_name", STR), ("business_address", STR), ("business_phone", STR), ("business_email", STR),
    ("vat_number", STR), ("banking_details", STR), ("smtp_server", STR), ("smtp_port", INT), ("smtp_username", STR),
    ("has_smtp_secret", BOOL), ("smtp_from_email", STR), ("smtp_use_tls", BOOL), ("smtp_use_ssl", BOOL),
    ("logo_file_path", STR), ("logo_web_path", STR), ("provider", STR), ("provider_account_email", STR), ("scopes", STR),
    ("reminder_enabled", BOOL), ("interval_days", INT), ("start_after_days_overdue", INT), ("max_reminders", INT),
)

# Customer reminder overrides: a derived table (written by the override job), nullable settings.
REMINDER_OVERRIDES = _struct(
    ("customer_id", LONG), ("enabled", BOOL), ("interval_days", INT),
    ("start_after_days_overdue", INT), ("max_reminders", INT), ("updated_at", TS),
)

# The reminder settings shared by all tenants: a derived table of one row.
REMINDER_SETTINGS = _struct(
    ("enabled", BOOL), ("interval_days", INT), ("start_after_days_overdue", INT), ("max_reminders", INT), ("updated_at", TS),
)

# Per-day invoice number counters.
INVOICE_SEQUENCES = _struct(("invoice_day", STR), ("last_seq", LONG))

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "business_profiles": BUSINESS_PROFILES,
    "oauth_connections": OAUTH_CONNECTIONS,
    "customers": CUSTOMERS,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
    "payments": PAYMENTS,
    "reminder_events": REMINDER_EVENTS,
    "audit_logs": AUDIT_LOGS,
    "customer_requests": CUSTOMER_REQUESTS,
    "invoice_requests": INVOICE_REQUESTS,
    "billing_events": BILLING_EVENTS,
}

REQUIRED_TABLES = ("users", "business_profiles", "customers", "invoices")

# Other tables the jobs read: the application activity log and the tenants' account change feed.
ACTIVITY_TABLES: dict[str, T.StructType] = {"events": EVENTS, "tenant_requests": TENANT_REQUESTS}


def schema_of(name: str) -> T.StructType:
    return TABLES.get(name) or ACTIVITY_TABLES[name]
