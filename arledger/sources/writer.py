"""Sinks: the month-partitioned ledger folder and the monthly delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arledger.sources import schemas as S
from arledger.sources.ledger import Ledger

# Tables of the written ledger and the time column that names their month.
MONTH_COLUMNS = {
    "invoices": "invoice_date",
    "invoice_items": None,
    "payments": "payment_date",
    "reminder_events": "sent_at",
    "audit_logs": "created_at",
}


def _month(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def month_partitioned(ledger: Ledger) -> dict[str, DataFrame]:
    """Each written table with its ``month`` column; lines take their invoice's month."""
    inv = ledger.invoices.withColumn("month", _month("invoice_date"))
    inv_month = inv.select(F.col("id").alias("__iid"), "month")
    items = ledger.invoice_items.join(inv_month, F.col("invoice_id") == F.col("__iid"), "left").drop("__iid")
    return {
        "invoices": inv,
        "invoice_items": items,
        "payments": ledger.payments.withColumn("month", _month("payment_date")),
        "reminder_events": ledger.reminder_events.withColumn("month", _month("sent_at")),
        "audit_logs": ledger.audit_logs.withColumn("month", _month("created_at")),
    }


def read_written(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    schema = T.StructType(S.TABLES[name].fields + [T.StructField("month", T.StringType(), True)])
    return spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/{name}.parquet")


def write_ledger(ledger: Ledger, out_root: str, max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Write the fact tables partitioned by month into a new folder and report rows per month.

    Rows are rebalanced by month, so a month gives few files and a busy one is split across
    several tasks; ``max_rows_per_file`` caps file size. The write fails if the folder
    exists, so nothing is overwritten in place. The report is read back from what was written.
    """
    spark = ledger.spark
    for name, df in month_partitioned(ledger).items():
        (
            df.hint("rebalance", "month")
            .write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file)
            .partitionBy("month").parquet(f"{out_root.rstrip('/')}/{name}.parquet")
        )
    parts = [
        read_written(spark, out_root, name).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "month", "row_count")
        for name in MONTH_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_rows(sent: DataFrame, invoices: DataFrame) -> DataFrame:
    """Delivery log rows: one per sent delivery with a time, with its invoice number."""
    inv = invoices.select(F.col("id").alias("__iid"), F.col("invoice_number").alias("__num"))
    s = sent.filter(F.col("sent_at").isNotNull())
    return s.join(inv, F.col("invoice_id") == F.col("__iid"), "left").select(
        "id",
        F.date_format("sent_at", "yyyyMM").alias("month"),
        F.date_format("sent_at", "yyyy-MM-dd").alias("Date"),
        F.date_format("sent_at", "HH:mm:ss").alias("Time"),
        F.col("recipient_email").alias("To"),
        F.coalesce(F.col("__num"), F.lit("")).alias("Invoice"),
        F.lit("").alias("PDF"),
        F.lit("Sent").alias("Status"),
    )


def write_delivery_log(rows: DataFrame, out_root: str) -> None:
    """CSV files with the header Date,Time,To,Invoice,PDF,Status, one folder per month."""
    (
        rows.select("month", "Date", "Time", "To", "Invoice", "PDF", "Status")
        .write.mode("errorifexists").partitionBy("month").option("header", True).csv(out_root)
    )


DELIVERY_LOG_SQL = """
SELECT r.id, strftime(r.sent_at, '%Y%m') AS month, strftime(r.sent_at, '%Y-%m-%d') AS "Date",
       strftime(r.sent_at, '%H:%M:%S') AS "Time", r.recipient_email AS "To", coalesce(i.num, '') AS "Invoice",
       '' AS "PDF", 'Sent' AS "Status"
FROM reminder_events r LEFT JOIN (SELECT id, min(invoice_number) AS num FROM invoices GROUP BY id) i ON i.id = r.invoice_id
WHERE r.status = 'sent' AND r.sent_at IS NOT NULL
"""


WRITE_LEDGER_SQL = """
WITH m AS (SELECT id, min(strftime(invoice_date, '%Y-%m')) AS month FROM invoices GROUP BY id)
SELECT 'invoices' AS table_name, strftime(invoice_date, '%Y-%m') AS month, count(*) AS row_count FROM invoices GROUP BY 1, 2
UNION ALL SELECT 'invoice_items', m.month, count(*) FROM invoice_items i LEFT JOIN m ON m.id = i.invoice_id GROUP BY 1, 2
UNION ALL SELECT 'payments', strftime(payment_date, '%Y-%m'), count(*) FROM payments GROUP BY 1, 2
UNION ALL SELECT 'reminder_events', strftime(sent_at, '%Y-%m'), count(*) FROM reminder_events GROUP BY 1, 2
UNION ALL SELECT 'audit_logs', strftime(created_at, '%Y-%m'), count(*) FROM audit_logs GROUP BY 1, 2
"""
