"""Approximate statistics: distinct counts, quantiles and heavy products.

Sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary
behind percentile_approx for quantiles) merge map-side, so a group holding a
third of the table costs one small sketch per task, not a shuffle of its rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import amount, month_key
from tillroll.plans.common import valid_sales
from tillroll.plans.customers import customer_totals

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(tx: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return (
        valid_sales(tx)
        .groupBy(month_key().alias("year_month"))
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"))
    )


def approx_distinct_products_by_country(tx: DataFrame) -> DataFrame:
    """Estimated distinct stock codes sold per country."""
    return (
        valid_sales(tx)
        .groupBy("country")
        .agg(F.approx_count_distinct("stockcode", DISTINCT_RSD).cast("double").alias("approx_products"))
    )


def approx_line_amount_quantiles(tx: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the line amount per country."""
    q = F.percentile_approx(amount(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        valid_sales(tx)
        .filter(amount().isNotNull())
        .groupBy("country")
        .agg(q.alias("__q"))
        .select(
            "country",
            F.col("__q")[0].cast("double").alias("p50"),
            F.col("__q")[1].cast("double").alias("p90"),
            F.col("__q")[2].cast("double").alias("p99"),
        )
    )


def approx_monetary_quartile_cutoffs(tx: DataFrame) -> DataFrame:
    """Approximate quartile cut points of revenue per customer (one row)."""
    q = F.percentile_approx("total_revenue", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        customer_totals(tx)
        .filter(F.col("total_revenue").isNotNull())
        .agg(q.alias("__q"))
        .select(
            F.col("__q")[0].cast("double").alias("q25"),
            F.col("__q")[1].cast("double").alias("q50"),
            F.col("__q")[2].cast("double").alias("q75"),
        )
    )


def approx_heavy_products(tx: DataFrame, min_share: Decimal | str = Decimal("0.01")) -> DataFrame:
    """Stock codes holding at least `min_share` of valid-sale lines, with their line counts.

    Counting per code is a map-side-combined aggregate whose result has one
    row per code, so the counts are exact at no extra cost; the share is
    compared exactly as lines >= share × all lines.
    """
    valid = valid_sales(tx)
    per_code = valid.groupBy("stockcode").agg(F.count(F.lit(1)).alias("__lines"))
    everything = valid.agg(F.count(F.lit(1)).alias("__all"))
    share = F.lit(Decimal(str(min_share)))
    return (
        per_code.crossJoin(F.broadcast(everything))
        .filter(F.col("__lines") >= share * F.col("__all"))
        .select("stockcode", F.col("__lines").cast("double").alias("approx_lines"))
    )
