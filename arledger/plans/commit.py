"""Writing the result of a run as a new ledger version.

A run returns full tables under their ledger names (``invoices``, ``payments``, ...), new audit
rows under ``audit``, and reports (``decisions``, ``rejects``, ...). Where it also names a table's
added rows (``new_payments``), only these are written, so a run never copies a history table to
add a few rows. Where it names the ids of changed rows (``changed_invoices``), only the months that hold
them are written. ``commit`` writes into a new folder: replaced tables or months as they are, added rows
under ``_added`` and reports under ``_reports``. Nothing is written in place; a later reader lays the new
folders over the old ones with ``open_version``, which takes all other months from where they were.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.functions.ordering import global_rank
from arledger.functions.status import ts_lit
from arledger.sources import schemas as S
from arledger.sources.ledger import Ledger, read_table, table_path

# Derived tables a run may produce besides the ledger tables.
WRITTEN = "_written"
MANIFEST = "name string, months array<string>"
DERIVED_TABLES = {
    "reminder_overrides": S.REMINDER_OVERRIDES, "reminder_settings": S.REMINDER_SETTINGS, "invoice_sequences": S.INVOICE_SEQUENCES,
}
ADDED = "_added"
# Tables written by month: the run's key of changed rows, the column that holds it, and the time that gives the month.
MONTHLY = {
    "invoices": ("changed_invoices", "id", "invoice_date"), "invoice_items": ("changed_invoices", "invoice_id", "created_at"),
    "customers": ("changed_customers", "id", "date_registered"),
}
# Tables written at the same time, so that small ones don't wait for each other.
WRITERS = 4


def numbered_audit(audit_logs: DataFrame, rows: DataFrame) -> DataFrame:
    """New audit rows, numbered after the log's largest id in time order."""
    base = audit_logs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__base"))
    order = [F.col(c).asc_nulls_first() for c in ("created_at", "entity_type", "entity_id", "event_type", "details_json")]
    ranked = global_rank(rows, order, "__n")
    # The largest existing id is one aggregate row.
    return ranked.crossJoin(base).withColumn("id", F.col("__base") + F.col("__n"))


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = S.TABLES.get(name) or DERIVED_TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _month(at: str) -> Column:
    return F.date_format(at, "yyyy-MM").alias("month")


def changed_months(old: DataFrame, new: DataFrame, ids: DataFrame, key: str, at: str) -> list[str | None]:
    """The months in which rows with the given ids stood before or stand now; None for rows without a time."""
    hit = ids.select(F.col("id").alias("__id"))
    found = [df.select(key, at).join(hit, F.col(key) == F.col("__id"), "left_semi").select(_month(at)) for df in (old, new)]
    # One row for each month.
    return [row["month"] for row in found[0].unionByName(found[1]).distinct().collect()]


def in_months(at: str, months: Sequence[str | None]) -> Column:
    """Whether a time lies in one of the months, as ranges that reach the scan."""
    inside = F.lit(False)
    numbers = sorted(int(m[:4]) * 12 + int(m[5:]) - 1 for m in months if m)
    first = lambda n: ts_lit(datetime(n // 12, n % 12 + 1, 1))
    opens = [n for n in numbers if n - 1 not in numbers]
    closes = [n + 1 for n in numbers if n + 1 not in numbers]
    for start, stop in zip(opens, closes, strict=True):
        inside = inside | ((F.col(at) >= first(start)) & (F.col(at) < first(stop)))
    return F.when(F.col(at).isNull(), F.lit(None in months)).otherwise(inside) if None in months else F.coalesce(inside, F.lit(False))


def commit(ledger: Ledger, result: dict[str, DataFrame], out_root: str) -> list[str]:
    """Write ``result`` into the new folder ``out_root``; return the names written."""
    out = out_root.rstrip("/")
    added = {name: result[f"new_{name}"] for name in S.TABLES if f"new_{name}" in result}
    if "audit" in result:
        added["audit_logs"] = result["audit"]
    keys = {key for key, _, _ in MONTHLY.values()}

    def table(name: str) -> tuple[str, list[str | None] | None]:
        df, months = _typed(result[name], name), None
        if name in MONTHLY and MONTHLY[name][0] in result:
            changed, key, at = MONTHLY[name]
            months = changed_months(ledger.table(name), df, result[changed], key, at)
            df = df.filter(in_months(at, months))
        df.write.mode("errorifexists").parquet(table_path(out, name))
        return name, months

    def rows(name: str) -> tuple[str, None]:
        df = numbered_audit(ledger.audit_logs, added[name]) if name == "audit_logs" else added[name]
        _typed(df, name).write.mode("errorifexists").parquet(table_path(out, f"{ADDED}/{name}"))
        return f"{ADDED}/{name}", None

    def report(name: str) -> tuple[str, None]:
        result[name].write.mode("errorifexists").parquet(table_path(out, f"_reports/{name}"))
        return f"_reports/{name}", None

    tasks = [(rows, name) for name in added]
    for name in result:
        if name in S.TABLES or name in DERIVED_TABLES:
            tasks += [(table, name)] if name not in added else []
        elif name != "audit" and name not in keys and name.removeprefix("new_") not in added:
            tasks.append((report, name))
    with ThreadPoolExecutor(WRITERS) as pool:
        written = list(pool.map(lambda task: task[0](task[1]), tasks))
    # Written last: a folder without this list is an unfinished run, which readers ignore.
    ledger.spark.createDataFrame(written, MANIFEST).coalesce(1).write.parquet(f"{out}/{WRITTEN}")
    return [name for name, _ in written]


def open_version(spark: SparkSession, base_root: str, *versions: str) -> Ledger:
    """The ledger of ``base_root`` after the runs written to ``versions``, oldest first.

    Tables that runs derive, such as day counters and reminder overrides, are read back too. A run
    that did not finish is ignored as a whole.
    """
    ledger = Ledger(spark, base_root)
    for version in versions:
        root = version.rstrip("/")
        try:
            names = {r["name"]: r["months"] for r in spark.read.schema(MANIFEST).parquet(f"{root}/{WRITTEN}").collect()}
        except AnalysisException:
            continue
        for name in S.TABLES:
            if name in names:
                new = read_table(spark, root, name)
                if names[name] is not None:
                    new = ledger.table(name).filter(~in_months(MONTHLY[name][2], names[name])).unionByName(new)
                ledger.tables[name] = new
            if f"{ADDED}/{name}" in names:
                ledger.tables[name] = ledger.table(name).unionByName(read_table(spark, f"{root}/{ADDED}", name))
        for name, schema in DERIVED_TABLES.items():
            if name in names:
                ledger.tables[name] = spark.read.schema(schema).parquet(table_path(root, name))
    return ledger
