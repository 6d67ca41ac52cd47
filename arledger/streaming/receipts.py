"""Daily receipts per tenant, maintained incrementally from the payments stream.

Payments are matched to the invoice snapshot (a stream-static join) for the tenant and
counted in one-day tumbling windows of payment_date. The watermark bounds the state: windows
older than the watermark are finalised and dropped, and rows arriving behind it are left to
the batch form (``repair``). Each micro-batch writes the windows it changed into a folder
named by its batch id, so a replayed batch rewrites the same folder; the current result is
the latest version of each window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.sources.schemas import MONEY


def receipts_stream(payments: DataFrame, invoices: DataFrame, watermark: str) -> DataFrame:
    """Streaming aggregate: (user_id, day) -> payment_count, total, in one-day tumbling windows."""
    owners = invoices.select(F.col("id").alias("__iid"), F.col("owner_user_id").alias("user_id"))
    p = payments.filter(F.col("payment_date").isNotNull()).withColumn("__ts", utc_instant(F.col("payment_date")))
    j = p.join(owners, F.col("invoice_id") == F.col("__iid"), "left")
    return (
        j.withWatermark("__ts", watermark)
        .groupBy("user_id", F.window("__ts", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("total"),
            # Every row of a UTC-day window has the same calendar date as wall time.
            F.min(F.to_date("payment_date")).alias("day"),
        )
        .select("user_id", "day", "payment_count", "total")
    )


def utc_instant(wall: Column) -> Column:
    """The instant of a UTC wall-clock time, whatever the session time zone.

    Watermarks and windows need instants; tumbling windows start at UTC midnight, so reading
    the wall time as UTC makes each window one calendar day of the ledger.
    """
    return F.to_timestamp(F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")))


def start_daily_receipts(
    payments: DataFrame, invoices: DataFrame, out_dir: str, checkpoint_dir: str, watermark: str = "3650 days",
    available_now: bool = True,
):
    """Start the query; each micro-batch writes its changed windows under ``out_dir/batch=<id>``."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        # Each batch owns its own folder, so a replay rewrites only what that batch wrote.
        df.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    w = receipts_stream(payments, invoices, watermark).writeStream.outputMode("update").foreachBatch(write_batch)
    w = w.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of every (user_id, day) window written so far."""
    rows = spark.read.schema(
        "user_id long, day date, payment_count long, total decimal(20,6), batch long"
    ).parquet(out_dir)
    latest = rows.groupBy("user_id", "day").agg(F.max_by(F.struct("payment_count", "total"), "batch").alias("v"))
    return latest.select("user_id", "day", "v.payment_count", "v.total")


def daily_receipts_batch(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """The batch form (and repair path): every (user_id, day) with at least one payment."""
    owners = invoices.select(F.col("id").alias("__iid"), F.col("owner_user_id").alias("user_id"))
    return (
        payments.filter(F.col("payment_date").isNotNull())
        .join(owners, F.col("invoice_id") == F.col("__iid"), "left")
        .groupBy("user_id", F.to_date("payment_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("total"))
    )


def late_days(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Days whose streamed count falls short of the payments table: rows arrived behind the watermark."""
    have = current.groupBy(F.col("day").alias("__d")).agg(F.sum("payment_count").alias("__have"))
    want = payments.filter(F.col("payment_date").isNotNull()).groupBy(F.to_date("payment_date").alias("day")).agg(F.count(F.lit(1)).alias("__want"))
    return want.join(have, F.col("day") == F.col("__d"), "left").filter(F.coalesce("__have", F.lit(0)) != F.col("__want")).select("day")


def repair(current: DataFrame, batch_form: DataFrame, late_days: DataFrame) -> DataFrame:
    """Replace the windows of ``late_days`` (days that received rows behind the watermark) with
    the batch figures; other windows keep the streamed values."""
    days = late_days.select(F.col("day").alias("__d")).distinct()
    kept = current.join(days, F.col("day") == F.col("__d"), "left_anti")
    redone = batch_form.join(days, F.col("day") == F.col("__d"), "left_semi")
    return kept.unionByName(redone.select(*current.columns))


STREAM_DAILY_RECEIPTS_SQL = """
SELECT i.owner_user_id AS user_id, CAST(p.payment_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(p.amount) AS DECIMAL(20,6)) AS total
FROM payments p LEFT JOIN (SELECT DISTINCT ON (id) id, owner_user_id FROM invoices) i ON i.id = p.invoice_id
WHERE p.payment_date IS NOT NULL
GROUP BY 1, 2
"""
