"""Typed, lazy access to a ledger folder.

A ledger folder holds one Parquet dataset per table (``<root>/<table>.parquet``). Tables are
read with their declared schema; nothing is inferred and nothing is read until a job needs it,
so column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.sources import schemas as S

DEFAULT_AS_OF = datetime(2026, 10, 1, 0, 0, 0)


class MissingTableError(RuntimeError):
    """A table that a job requires is absent from the ledger folder."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; raise MissingTableError if it is absent."""
    schema = S.schema_of(name)
    path = f"{root.rstrip('/')}/{name}.{fmt}" if fmt != "parquet" else table_path(root, name)
    reader = spark.read.schema(schema)
    try:
        if fmt == "parquet":
            return reader.parquet(path)
        if fmt == "json":
            return reader.json(path)
        if fmt == "csv":
            return reader.option("header", True).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"table {name} is absent under {root}") from exc
        raise
    raise ValueError(f"unknown format {fmt}")


@dataclass
class Ledger:
    """The bundle of ledger tables, read on first use."""

    spark: SparkSession
    root: str | None = None
    fmt: str = "parquet"
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.root is None:
                raise MissingTableError(f"table {name} was not supplied")
            self.tables[name] = read_table(self.spark, self.root, name, self.fmt)
        return self.tables[name]

    def has(self, name: str) -> bool:
        try:
            self.table(name)
            return True
        except MissingTableError:
            return False

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        """A copy of this ledger with some tables replaced (for chaining jobs)."""
        merged = dict(self.tables)
        merged.update(tables)
        return Ledger(self.spark, self.root, self.fmt, merged)

    # Named accessors keep job code readable.
    users = property(lambda self: self.table("users"))
    business_profiles = property(lambda self: self.table("business_profiles"))
    oauth_connections = property(lambda self: self.table("oauth_connections"))
    customers = property(lambda self: self.table("customers"))
    invoices = property(lambda self: self.table("invoices"))
    invoice_items = property(lambda self: self.table("invoice_items"))
    payments = property(lambda self: self.table("payments"))
    reminder_events = property(lambda self: self.table("reminder_events"))
    audit_logs = property(lambda self: self.table("audit_logs"))
    customer_requests = property(lambda self: self.table("customer_requests"))
    invoice_requests = property(lambda self: self.table("invoice_requests"))
    billing_events = property(lambda self: self.table("billing_events"))
    tenant_requests = property(lambda self: self.table("tenant_requests"))


def open_ledger(spark: SparkSession, root: str, fmt: str = "parquet") -> Ledger:
    return Ledger(spark, root, fmt)


def conform_invoices(invoices: DataFrame) -> DataFrame:
    """Upgrade legacy invoice extracts: null amount_paid is 0, null balance_due is the total."""
    return invoices.withColumns(
        {
            "amount_paid": F.coalesce(F.col("amount_paid"), F.lit(0).cast(S.MONEY)),
            "balance_due": F.coalesce(F.col("balance_due"), F.col("total_amount")),
        }
    )


def invoice_conform_flag() -> F.Column:
    """True on a legacy invoice row that conform_invoices changes."""
    return F.col("amount_paid").isNull() | (F.col("balance_due").isNull() & F.col("total_amount").isNotNull())


def load_report(ledger: Ledger) -> DataFrame:
    """Read every table with its declared schema and report rows per table.

    Fails when a required table is absent. Invoices are conformed; ``conformed_rows`` counts
    the invoice rows where a conforming rule filled a value.
    """
    for name in S.REQUIRED_TABLES:
        ledger.table(name)
    parts = []
    for name in S.TABLES:
        if not ledger.has(name):
            continue
        df = ledger.table(name)
        if name == "invoices":
            agg = df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(invoice_conform_flag()).cast("bigint").alias("conformed_rows"),
            )
        else:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("bigint").alias("conformed_rows"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count", "conformed_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_LEDGER_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        + (
            "CAST(count(*) FILTER (WHERE amount_paid IS NULL OR (balance_due IS NULL AND total_amount IS NOT NULL)) AS BIGINT)"
            if name == "invoices" else "CAST(0 AS BIGINT)"
        )
        + f" AS conformed_rows FROM {name}"
        for name in S.TABLES
    ]
)
