"""What the withdrawal of an export file changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import amount, money, month_key
from tillroll.plans.common import valid_sales


def revenue_without_file(lines: DataFrame, source_file: str) -> DataFrame:
    """Monthly orders and revenue of `lines`, with and without the rows of `source_file`.

    An order that also has lines from elsewhere stays, so orders are compared one by one, in a single pass.
    """
    stays = ~F.col("source_file").eqNullSafe(source_file)
    orders = valid_sales(lines).groupBy(month_key().alias("year_month"), "invoice").agg(
        F.sum(amount()).alias("before"), F.sum(F.when(stays, amount())).alias("after"), F.bool_or(stays).alias("stays")
    )
    return orders.groupBy("year_month").agg(
        F.count("*").alias("orders_before"),
        F.count_if("stays").alias("orders_after"),
        money(F.sum("before")).alias("revenue_before"),
        money(F.sum("after")).alias("revenue_after"),
    )
