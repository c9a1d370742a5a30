"""Products that customers buy in one order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_ratio
from tillroll.plans.common import valid_sales


def products_bought_together(tx: DataFrame, min_support: Decimal | str = "0.01") -> DataFrame:
    """Pairs of stock codes that at least `min_support` of all orders hold, in both directions.

    support: share of the orders that hold both codes; confidence: share among the
    orders with `stockcode`; lift: confidence over the share of `other_code` in all orders.

    A pair is never more frequent than its rarer code, so rare codes go before pairs are
    formed. At most (codes per order / min_support) codes are left, which bounds both
    the broadcast list and the pairs of one order, however many lines that order has.
    """
    min_support = Decimal(str(min_support))
    if min_support <= 0:
        raise ValueError("min_support must be above 0")
    held = valid_sales(tx).select("invoice", "stockcode").distinct()
    # One row.
    orders = F.broadcast(valid_sales(tx).agg(F.count_distinct("invoice").alias("orders")))
    codes = held.groupBy("stockcode").agg(F.count("*").alias("n")).crossJoin(orders).where(F.col("n") >= F.lit(min_support) * F.col("orders"))
    baskets = (
        held.join(F.broadcast(codes.select("stockcode")), "stockcode")
        .groupBy("invoice")
        .agg(F.collect_list("stockcode").alias("codes"))
        .where(F.size("codes") > 1)
    )
    pairs = (
        baskets.select("codes", F.explode("codes").alias("stockcode"))
        .select("stockcode", F.explode(F.filter("codes", lambda c: c > F.col("stockcode"))).alias("other_code"))
        .groupBy("stockcode", "other_code")
        .agg(F.count("*").alias("baskets"))
    )
    named = codes.select("stockcode", "n", "orders")
    others = codes.select(F.col("stockcode").alias("other_code"), F.col("n").alias("other_n"))
    both = (
        pairs.join(F.broadcast(named), "stockcode")
        .join(F.broadcast(others), "other_code")
        .where(F.col("baskets") >= F.lit(min_support) * F.col("orders"))
        .select("baskets", "orders", F.explode(F.array(
            F.struct("stockcode", "other_code", "n", "other_n"),
            F.struct(F.col("other_code").alias("stockcode"), F.col("stockcode").alias("other_code"), F.col("other_n").alias("n"), F.col("n").alias("other_n")),
        )).alias("p"))
    )
    count = F.col("baskets").cast("decimal(19,0)")
    return both.select(
        "p.stockcode",
        "p.other_code",
        "baskets",
        exact_ratio(count, F.col("orders"), 6).alias("support"),
        exact_ratio(count, F.col("p.n"), 6).alias("confidence"),
        exact_ratio(count * F.col("orders"), F.col("p.n").cast("decimal(19,0)") * F.col("p.other_n"), 6).alias("lift"),
    )
