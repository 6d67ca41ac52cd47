"""Billing documents: payment instructions, printable invoice records and mail outboxes.

Per-tenant text (bank details) is parsed once per tenant and joined to invoices; per-invoice
lines are nested with an ordered collect per invoice (bounded by the lines of one invoice).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.operators.invoices import nested_lines, swept_status
from arledger.operators.tenants import DEFAULT_BUSINESS_NAME, LINE_BREAK, effective_profiles, google_accounts, send_readiness
from arledger.functions.status import ts_lit
from arledger.sources.ledger import DEFAULT_AS_OF, Ledger
from arledger.sources.writer import delivery_rows

PLACEHOLDER = "{invoice_number}"

# Printed labels of the payment instruction lines, by the lower-cased key that fills them.
BANK_LABELS = {
    "bank": "Bank",
    "bank name": "Bank",
    "account holder": "Account Holder",
    "account name": "Account Holder",
    "account number": "Account Number",
    "acc number": "Account Number",
    "branch code": "Branch Code",
    "reference": "Reference",
    "payment reference": "Reference",
}
LABEL_ORDER = ("Bank", "Account Holder", "Account Number", "Branch Code")


def _tenant_instructions(profiles: DataFrame) -> DataFrame:
    """Per tenant: the four bank values (last line wins) and the colon-free extra lines."""
    text = tx.ustrip(F.col("banking_details"))
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), LINE_BREAK), lambda s: tx.ustrip(s)), lambda s: s != "")
    keyed = F.transform(
        F.filter(lines, lambda s: F.instr(s, ":") > 0),
        lambda s: F.struct(
            F.lower(tx.ustrip(F.substring_index(s, ":", 1))).alias("k"),
            tx.ustrip(F.regexp_extract(s, r"(?s)^[^:]*:(.*)$", 1)).alias("v"),
        ),
    )
    mapping = F.create_map(*[x for k, lab in BANK_LABELS.items() for x in (F.lit(k), F.lit(lab))])
    labelled = F.transform(keyed, lambda p: F.struct(F.element_at(mapping, p["k"]).alias("label"), p["v"].alias("value")))

    def last(label: str) -> Column:
        return F.try_element_at(F.filter(labelled, lambda p: p["label"] == label), F.lit(-1))["value"]

    fields = F.array(*[F.struct(F.lit(lab).alias("label"), last(lab).alias("value")) for lab in LABEL_ORDER])
    return profiles.select(
        F.col("user_id").alias("__uid"),
        (F.coalesce(text, F.lit("")) != "").alias("__has_text"),
        F.filter(fields, lambda p: F.coalesce(p["value"], F.lit("")) != "").alias("__fields"),
        F.filter(lines, lambda s: F.instr(s, ":") == 0).alias("__extras"),
    )


def instruction_lines(ledger: Ledger) -> DataFrame:
    """Per invoice of a tenant with a profile: the ordered (label, value) array of instructions."""
    t = _tenant_instructions(ledger.business_profiles).filter(F.col("__has_text"))
    inv = ledger.invoices.select(F.col("id").alias("invoice_id"), "invoice_number", "owner_user_id")
    j = inv.join(t, F.col("owner_user_id") == F.col("__uid"))
    num = F.col("invoice_number")

    def fill(c: Column) -> Column:
        return F.replace(c, F.lit(PLACEHOLDER), F.coalesce(num, F.lit("")))

    fields = F.transform(F.col("__fields"), lambda p: F.struct(p["label"].alias("label"), fill(p["value"]).alias("value")))
    extras = F.transform(
        F.col("__extras"),
        lambda s, i: F.struct(F.concat(F.lit("Details "), (i + 1).cast("string")).alias("label"), fill(s).alias("value")),
    )
    ref = F.array(F.struct(F.lit("Reference").alias("label"), num.alias("value")))
    return j.select("invoice_id", F.concat(fields, ref, extras).alias("lines"))


def payment_instructions(ledger: Ledger) -> DataFrame:
    """One row per printed instruction line: invoice, position, label and value."""
    return instruction_lines(ledger).select("invoice_id", F.posexplode("lines").alias("pos", "l")).select(
        "invoice_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("l.label").alias("label"),
        F.col("l.value").alias("value"),
    )


def _money2(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)").cast("string")


def invoice_documents(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One nested printable record per invoice: seller, bill-to, dates, lines, totals, VAT line,
    payment instructions and notes. Amount due is the total; the balance is shown beside it."""
    inv = ledger.invoices.select(
        "id", "owner_user_id", "customer_id", "invoice_number", "description", swept_status(as_of.date()).alias("status"),
        "subtotal", "tax_amount", "total_amount", "amount_paid", "balance_due", "currency", "invoice_date", "due_date", "notes",
    )
    seller = effective_profiles(ledger).select(
        F.col("user_id").alias("__sid"),
        F.struct("business_name", "business_email", "vat_number", "banking_details").alias("seller"),
    )
    addr = ledger.business_profiles.select(F.col("user_id").alias("__aid"), "business_address", "business_phone")
    cust = ledger.customers.select(
        F.col("id").alias("__cid"),
        F.struct(
            F.concat_ws(" ", tx.ustrip("name"), tx.ustrip("surname")).alias("name"), "company", "email", "phone", "address"
        ).alias("bill_to"),
    )
    lines = nested_lines(ledger.invoice_items)
    instr = instruction_lines(ledger).select(F.col("invoice_id").alias("__pid"), F.col("lines").alias("payment_instructions"))
    j = (
        inv.join(seller, F.col("owner_user_id") == F.col("__sid"), "left")
        .join(addr, F.col("owner_user_id") == F.col("__aid"), "left")
        .join(cust, F.col("customer_id") == F.col("__cid"), "left")
        .join(lines, F.col("id") == F.col("__iid"), "left")
        .join(instr, F.col("id") == F.col("__pid"), "left")
    )
    show_vat = F.abs(F.col("tax_amount")) > F.lit("0.0001").cast("decimal(5,4)")
    pct = F.round(F.col("tax_amount") / F.col("subtotal") * 100, 0).cast("int")
    seller_col = F.when(
        F.col("seller").isNull(),
        F.struct(F.lit(DEFAULT_BUSINESS_NAME).alias("business_name"), F.lit("").alias("business_email"),
                 F.lit("").alias("vat_number"), F.lit("").alias("banking_details")),
    ).otherwise(F.col("seller"))
    term_days = F.datediff(F.to_date("due_date"), F.to_date("invoice_date"))
    return j.select(
        F.col("id").alias("invoice_id"),
        F.regexp_replace(F.col("invoice_number"), r"\s", "").alias("invoice_number"),
        "status", F.struct(tx.ustrip(seller_col["business_name"]).alias("name"), "business_address", "business_phone",
                           seller_col["business_email"].alias("email"), seller_col["vat_number"].alias("vat_number")).alias("seller"),
        "bill_to",
        F.date_format("invoice_date", "yyyy-MM-dd").alias("invoice_date"), F.date_format("due_date", "yyyy-MM-dd").alias("due_date"),
        F.coalesce(F.col("items"), F.array()).alias("lines"),
        F.struct(
            F.col("subtotal").alias("subtotal"), F.col("tax_amount").alias("tax_amount"), F.col("total_amount").alias("amount_due"),
            F.col("amount_paid").alias("amount_paid"), F.col("balance_due").alias("balance_due"), "currency",
        ).alias("totals"),
        F.when(show_vat & (F.col("subtotal") != 0), F.concat(F.lit("VAT ("), pct.cast("string"), F.lit("%)"))).alias("vat_label"),
        F.coalesce(
            F.col("payment_instructions"),
            F.array(F.struct(F.lit("Details").alias("label"), F.lit("Banking details not provided").alias("value"))),
        ).alias("payment_instructions"),
        F.coalesce(
            F.concat(F.lit("Payment due within "), term_days.cast("string"), F.lit(" days of the invoice date.")),
            F.lit("Payment due on receipt."),
        ).alias("terms"),
        "description", "notes",
    )


def invoice_messages(ledger: Ledger, ready: DataFrame | None = None) -> DataFrame:
    """Outbox rows for invoices ready to send: addresses, greeting, subject, amounts and bodies."""
    if ready is None:
        ready = send_readiness(ledger).filter(F.col("ready")).select(F.col("id").alias("__rid"))
    inv = ledger.invoices.join(ready, F.col("id") == F.col("__rid"), "left_semi").select(
        "id", "owner_user_id", "customer_id", "invoice_number", "subtotal", "tax_amount", "total_amount", "due_date"
    )
    cust = ledger.customers.select(F.col("id").alias("__cid"), F.col("name").alias("__name"), F.col("email").alias("__email"))
    google = google_accounts(ledger).select(F.col("user_id").alias("__gid"), "google_email")
    prof = ledger.business_profiles.select(F.col("user_id").alias("__pid"), "business_email", "business_name")
    lines = nested_lines(ledger.invoice_items)
    j = (
        inv.join(cust, F.col("customer_id") == F.col("__cid"), "left")
        .join(google, F.col("owner_user_id") == F.col("__gid"), "left")
        .join(prof, F.col("owner_user_id") == F.col("__pid"), "left")
        .join(lines, F.col("id") == F.col("__iid"), "left")
    )
    from_email = F.lower(tx.ustrip(F.col("google_email")))
    reply_to = F.coalesce(F.lower(tx.blank_to_null(F.col("business_email"))), from_email)
    greeting = F.coalesce(F.regexp_extract(tx.ustrip(F.col("__name")), r"^(\S+)", 1), F.lit(""))
    greeting = F.when(greeting == "", F.lit("there")).otherwise(greeting)

    def rands(c: str) -> Column:
        return F.concat(F.lit("R "), _money2(F.col(c)))

    vat = F.when(F.col("tax_amount") > 0, rands("tax_amount"))
    items = F.coalesce(F.col("items"), F.array())
    text_lines = F.array_join(
        F.transform(items, lambda x: F.concat(x["item_description"], F.lit(" x "), x["quantity"].cast("string"), F.lit(" @ R "),
                                             _money2(x["unit_price"]), F.lit(" = R "), _money2(x["line_total"]))),
        "\n",
    )
    html_lines = F.array_join(
        F.transform(items, lambda x: F.concat(F.lit("<tr><td>"), tx.html_escape(x["item_description"]), F.lit("</td><td>"),
                                             x["quantity"].cast("string"), F.lit("</td><td>R "), _money2(x["line_total"]),
                                             F.lit("</td></tr>"))),
        "",
    )
    sender = F.coalesce(tx.blank_to_null(F.col("business_name")), F.lit(DEFAULT_BUSINESS_NAME))
    body = F.concat(
        F.lit("Hi "), greeting, F.lit(",\n\nPlease find invoice "), F.col("invoice_number"), F.lit(" below.\n\n"), text_lines,
        F.lit("\n\nSubtotal: "), rands("subtotal"), F.when(vat.isNotNull(), F.concat(F.lit("\nVAT: "), vat)).otherwise(F.lit("")),
        F.lit("\nTotal: "), rands("total_amount"), F.lit("\n\nKind regards,\n"), sender, F.lit("\n"),
    )
    html = F.concat(
        F.lit("<p>Hi "), tx.html_escape(greeting), F.lit(",</p><p>Please find invoice <strong>"), tx.html_escape(F.col("invoice_number")),
        F.lit("</strong> below.</p><table>"), html_lines, F.lit("</table><p>Subtotal: "), rands("subtotal"),
        F.when(vat.isNotNull(), F.concat(F.lit("<br>VAT: "), vat)).otherwise(F.lit("")), F.lit("<br>Total: <strong>"),
        rands("total_amount"), F.lit("</strong></p><p>Kind regards,<br>"), tx.html_escape(sender), F.lit("</p>"),
    )
    return j.select(
        F.col("id").alias("invoice_id"), from_email.alias("from_email"), reply_to.alias("reply_to"),
        tx.ustrip(F.col("__email")).alias("to_email"), greeting.alias("greeting"),
        F.concat(F.lit("Invoice "), F.col("invoice_number"), F.lit(" from "), sender).alias("subject"),
        rands("subtotal").alias("subtotal_text"), vat.alias("vat_text"), rands("total_amount").alias("total_text"),
        body.alias("body_text"), html.alias("body_html"),
    )


def record_send_results(
    ledger: Ledger, results: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """A successful delivery moves a draft invoice to 'sent'; anything else changes nothing.

    ``results`` holds (invoice_id, ok); by default, one per ready invoice, delivered when the
    customer email is valid. Successful deliveries also give delivery log rows, sent at
    ``as_of`` to the customer's address.
    """
    if results is None:
        ready = send_readiness(ledger).filter(F.col("ready")).select(F.col("id").alias("invoice_id"))
        cust = ledger.customers.select(F.col("id").alias("__cid"), F.col("email").alias("__email"))
        inv_c = ledger.invoices.select(F.col("id").alias("__iid"), F.col("customer_id").alias("__icid"))
        results = (
            ready.join(inv_c, F.col("invoice_id") == F.col("__iid"))
            .join(cust, F.col("__icid") == F.col("__cid"), "left")
            .select("invoice_id", F.coalesce(tx.email_ok(tx.norm_email(F.col("__email"))), F.lit(False)).alias("ok"))
        )
    inv = ledger.invoices.select(F.col("id").alias("__iid"), F.col("status").alias("old_status"))
    j = results.join(inv, F.col("invoice_id") == F.col("__iid"), "left")
    change = F.col("ok") & (F.col("old_status") == "draft")
    out = j.select(
        "invoice_id", "ok", "old_status", F.when(change, F.lit("sent")).otherwise(F.col("old_status")).alias("new_status"),
        F.coalesce(change, F.lit(False)).alias("changed"),
    )
    moved = out.filter(F.col("changed")).select(F.col("invoice_id").alias("__m"))
    invoices = ledger.invoices.join(moved, F.col("id") == F.col("__m"), "left").select(
        *[F.when(F.col("__m").isNotNull(), F.lit("sent")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
          for c in ledger.invoices.columns]
    )
    cust = ledger.customers.select(F.col("id").alias("__cid2"), F.col("email").alias("recipient_email"))
    inv_c = ledger.invoices.select(F.col("id").alias("__iid2"), F.col("customer_id").alias("__c2"))
    sent = (
        out.filter(F.col("ok"))
        .join(inv_c, F.col("invoice_id") == F.col("__iid2"))
        .join(cust, F.col("__c2") == F.col("__cid2"), "left")
        .select(F.col("invoice_id").alias("id"), "invoice_id", tx.ustrip(F.col("recipient_email")).alias("recipient_email"),
                ts_lit(as_of).alias("sent_at"))
    )
    return {"results": out, "invoices": invoices, "changed_invoices": moved.select(F.col("__m").alias("id")), "delivery_log": delivery_rows(sent, ledger.invoices)}



def _record_send_results_sql() -> str:
    from arledger.operators.tenants import SEND_READINESS_SQL, _sql_strip

    email = f"lower({_sql_strip('c.email')})"
    return f"""
WITH r AS ({SEND_READINESS_SQL}),
i AS (SELECT DISTINCT ON (id) id, customer_id, status FROM invoices),
c AS (SELECT DISTINCT ON (id) id, email FROM customers),
k AS (SELECT r.id AS invoice_id, i.status AS old_status,
        coalesce(contains({email}, '@') AND contains(split_part({email}, '@', -1), '.'), false) AS ok
      FROM r JOIN i ON i.id = r.id LEFT JOIN c ON c.id = i.customer_id WHERE r.ready)
SELECT invoice_id, ok, old_status, CASE WHEN ok AND old_status = 'draft' THEN 'sent' ELSE old_status END AS new_status,
       coalesce(ok AND old_status = 'draft', false) AS changed
FROM k
"""


RECORD_SEND_RESULTS_SQL = _record_send_results_sql()


def _message_fields_sql() -> str:
    from arledger.operators.tenants import SEND_READINESS_SQL, _sql_strip

    return f"""
WITH r AS ({SEND_READINESS_SQL}),
g AS (SELECT user_id, min(provider_account_email) AS ge FROM oauth_connections WHERE provider = 'google' GROUP BY 1),
j AS (SELECT i.id AS invoice_id, lower({_sql_strip('g.ge')}) AS from_email, p.business_email, c.email, c.name,
             i.subtotal, i.tax_amount, i.total_amount
      FROM invoices i JOIN r ON r.id = i.id AND r.ready LEFT JOIN customers c ON c.id = i.customer_id
      LEFT JOIN g ON g.user_id = i.owner_user_id LEFT JOIN business_profiles p ON p.user_id = i.owner_user_id)
SELECT invoice_id, from_email, coalesce(lower(nullif({_sql_strip('business_email')}, '')), from_email) AS reply_to,
  {_sql_strip('email')} AS to_email,
  CASE WHEN coalesce(regexp_extract({_sql_strip('name')}, '^(\\S+)', 1), '') = '' THEN 'there'
       ELSE regexp_extract({_sql_strip('name')}, '^(\\S+)', 1) END AS greeting,
  'R ' || CAST(CAST(round(subtotal, 2) AS DECIMAL(38,2)) AS VARCHAR) AS subtotal_text,
  CASE WHEN tax_amount > 0 THEN 'R ' || CAST(CAST(round(tax_amount, 2) AS DECIMAL(38,2)) AS VARCHAR) END AS vat_text,
  'R ' || CAST(CAST(round(total_amount, 2) AS DECIMAL(38,2)) AS VARCHAR) AS total_text
FROM j
"""


# The address, greeting and amount columns of invoice_messages (bodies and subject are free text).
INVOICE_MESSAGE_FIELDS_SQL = _message_fields_sql()
