"""Cancelled lines and the sales they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_of, is_cancellation
from tillroll.operators.asof import latest_of_size


def cancellations_with_original_sale(tx: DataFrame) -> DataFrame:
    """Every cancelled line of a known customer beside the sale it most likely reverses.

    That is the customer's latest earlier line of the same stock code with at least as
    many units (ties: the smallest invoice); its columns are NULL if there is none. Each
    line is traced by itself, so several may name one sale. Repeated lines are kept.
    """
    cancelled = tx.where(is_cancellation() & (F.col("quantity") < 0) & F.col("customer_id").isNotNull())
    keys, units = ["customer_id", "stockcode"], (-F.col("quantity").cast("long")).alias("units")
    # No sale has more units than a 32-bit number can hold.
    requests = cancelled.select(*keys, "invoice_timestamp", units).where(F.col("units") < 1 << 31)
    sales = tx.where(~is_cancellation() & (F.col("quantity") > 0) & F.col("customer_id").isNotNull()).select(
        *keys, "invoice_timestamp", F.col("quantity").alias("units"), "invoice"
    )
    found = latest_of_size(sales, requests, keys, "invoice_timestamp", "units", "invoice")
    return (
        cancelled.withColumn("units", units)
        .join(found, [*keys, "invoice_timestamp", "units"], "left")
        .select(
            "invoice", "stockcode", "customer_id", "invoice_timestamp", "quantity",
            F.col("found").alias("sale_invoice"), F.col("found_at").alias("sale_timestamp"),
            F.datediff(date_of("invoice_timestamp"), date_of("found_at")).alias("days_to_cancel"),
        )
    )
