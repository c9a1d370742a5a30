"""How many customers shop: at the same time, and in any range of dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import date_of
from tillroll.plans.common import valid_sales

SKETCH_BITS = 14  # 2^14 registers: a standard error of about 0.8 %, and at most 16 KB a sketch


def peak_shoppers_by_day(tx: DataFrame, minutes: int = 30) -> DataFrame:
    """Per date, the largest number of customers shopping at once, and when it was first reached and left.

    A customer shops from each valid sale until `minutes` later; overlapping and touching
    times are one visit. Visits become a +1 and a -1, summed per instant. The running
    total needs no single task over all instants: each date sums its own, and starts
    from the total of the dates before it (one row per date).
    """
    moments = valid_sales(tx).select("customer_id", F.col("invoice_timestamp").alias("start")).distinct()
    per_customer = Window.partitionBy("customer_id").orderBy("start")
    length = F.make_dt_interval(mins=F.lit(minutes))
    before, after = F.lag("start").over(per_customer), F.lead("start").over(per_customer)
    edges = (
        moments.select("start", before.alias("before"), after.alias("after"))
        .select(
            F.col("start"),
            (F.col("before").isNull() | (F.col("before") + length < F.col("start"))).alias("opens"),
            (F.col("after").isNull() | (F.col("start") + length < F.col("after"))).alias("closes"),
            # A visit that is going on at midnight makes that date one with shoppers, even if nobody comes or goes.
            (F.col("start") + length).alias("end"),
        )
        .select(F.explode(F.array(
            F.struct(F.col("start").alias("at"), F.when(F.col("opens"), 1).otherwise(0).alias("change")),
            F.struct(F.col("end").alias("at"), F.when(F.col("closes"), -1).otherwise(0).alias("change")),
            F.struct(F.date_trunc("day", "end").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")),
        )).alias("e"))
        .select("e.*")
    )
    changes = edges.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", date_of("at"))
    midnight = F.col("at") == F.col("day").cast("timestamp_ntz")
    changes = changes.where((F.col("change") != 0) | midnight)

    # One row per date with an event: the number at its first instant, and the next change on a later date.
    days = Window.orderBy("day")
    totals = changes.groupBy("day").agg(F.sum("change").alias("total"), F.min(F.when(F.col("change") != 0, F.col("at"))).alias("first_change"))
    totals = totals.select(
        "day",
        F.coalesce(F.sum("total").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.min("first_change").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("later_change"),
    )
    in_day = Window.partitionBy("day").orderBy("at")
    return (
        changes.join(F.broadcast(totals), "day")
        .select(
            "day",
            "at",
            (F.col("carried") + F.sum("change").over(in_day)).alias("customers"),
            F.coalesce(
                F.min(F.when(F.col("change") != 0, F.col("at"))).over(in_day.rowsBetween(1, Window.unboundedFollowing)), "later_change"
            ).alias("until"),
        )
        .where("customers > 0")
        .groupBy(F.col("day").alias("shopping_date"))
        .agg(F.max(F.struct("customers", (-F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("at"))).alias("early"), "at", "until")).alias("peak"))
        .select("shopping_date", F.col("peak.customers").alias("peak_customers"), F.col("peak.at").alias("peak_start"), F.col("peak.until").alias("peak_end"))
    )


def summarize_days(tx: DataFrame) -> DataFrame:
    """`sale_date` and `customers`, a mergeable sketch of the customers with a valid sale on that date."""
    return valid_sales(tx).groupBy(date_of().alias("sale_date")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def add_day_summaries(tx: DataFrame, path: str) -> None:
    """Append the summaries of these lines to those stored at `path`, which are not read.

    A date may get several; lines that were already summarized change nothing.
    """
    summarize_days(tx).write.mode("append").parquet(path)


def distinct_customers_by_date_range(spark: SparkSession, path: str, days: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Estimated distinct customers of the last `days` days before and on each date with a sale, from stored summaries.

    Merging a sketch twice changes nothing, so a range of n days is the union of two
    blocks of 2^k days that overlap. Blocks double in length from step to step, and
    each step merges two sketches per date, whatever the length of the ranges.
    """
    stored = spark.read.parquet(path)
    dates = stored.select("sale_date").distinct()

    def merged(blocks: DataFrame, shift: int) -> DataFrame:
        """Each date's block united with the one that ends `shift` days before it."""
        ends = F.explode(F.array("sale_date", F.date_add("sale_date", shift))) if shift else F.col("sale_date")
        return blocks.select(ends.alias("sale_date"), "customers").groupBy("sale_date").agg(F.hll_union_agg("customers").alias("customers"))

    blocks, length, found = merged(stored, 0), 1, []
    for n in sorted(set(days)):
        if n < 1:
            raise ValueError("a range has at least one day")
        while 2 * length <= n:
            blocks, length = merged(blocks, length), 2 * length
        found.append(merged(blocks, n - length).withColumn("days", F.lit(n)))
    ranges = found[0]
    for more in found[1:]:
        ranges = ranges.unionByName(more)
    return ranges.join(dates, "sale_date", "left_semi").select(
        F.col("sale_date").alias("last_date"), "days", F.hll_sketch_estimate("customers").cast("double").alias("approx_customers")
    )
