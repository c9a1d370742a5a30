"""Keeping tables current as the feed brings new lines: the product master and customer totals.

Both tables are published as snapshot versions. An upsert reads the newest
version, merges the feed into it and publishes the result as the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import amount, date_of, money
from tillroll.operators import latest_per_key
from tillroll.plans.common import valid_sales
from tillroll.schema import LINE_COLUMNS
from tillroll.sources import snapshots

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("last_seen", T.TimestampNTZType()),
    ]
)


def _newest_per_code(lines: DataFrame) -> DataFrame:
    return latest_per_key(
        lines.select("stockcode", "description", F.col("invoice_timestamp").alias("last_seen")),
        ["stockcode"],
        [F.col("last_seen").desc(), F.col("description").asc_nulls_last()],
    )


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivery (ties broken by the line values, NULL first)."""
    order = [F.col("ingest_time").asc()] + [F.col(c).asc_nulls_first() for c in LINE_COLUMNS]
    return latest_per_key(feed, ["event_id"], order)


def upsert_product_master(history: DataFrame, feed: DataFrame, base: str) -> DataFrame:
    """Merge the feed's newest description per code into the product master and publish it.

    The master keeps the full timestamp of each code's newest line, so the
    merge is the same "newest line wins" rule over both inputs: applying the
    same feed again leaves every row as it was. The first run builds the
    master from the history.
    """
    spark = history.sparkSession
    current = snapshots.latest_version(spark, base)
    if current is None:
        master = _newest_per_code(history)
    else:
        master = snapshots.read_table(spark, current, "master", MASTER_SCHEMA)
    changes = _newest_per_code(distinct_events(feed))
    merged = latest_per_key(
        master.unionByName(changes), ["stockcode"], [F.col("last_seen").desc(), F.col("description").asc_nulls_last()]
    )
    version = snapshots.new_version(base)
    merged.write.parquet(f"{version}/master")
    snapshots.commit(spark, version)
    return snapshots.read_table(spark, version, "master", MASTER_SCHEMA).select(
        "stockcode", "description", date_of("last_seen").alias("last_seen_date")
    )


PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("revenue", T.DecimalType(25, 3)),
        T.StructField("last_purchase", T.TimestampNTZType()),
    ]
)
APPLIED_SCHEMA = T.StructType([T.StructField("event_id", T.LongType())])


def _invoice_partials(lines: DataFrame) -> DataFrame:
    """Exact revenue and latest time per (customer, invoice) over valid sales."""
    return (
        valid_sales(lines)
        .groupBy("customer_id", "invoice")
        .agg(F.sum(amount()).cast("decimal(25,3)").alias("revenue"), F.max("invoice_timestamp").alias("last_purchase"))
    )


def upsert_customer_totals(history: DataFrame, feed: DataFrame, base: str) -> DataFrame:
    """Merge new feed events into per-customer totals and publish them.

    Totals are kept at (customer, invoice) grain, which makes distinct
    invoice counts mergeable, together with the ids of applied events, which
    makes re-applying the same events a no-op.
    """
    spark = history.sparkSession
    current = snapshots.latest_version(spark, base)
    if current is None:
        partials = _invoice_partials(history)
        applied = spark.createDataFrame([], APPLIED_SCHEMA)
    else:
        partials = snapshots.read_table(spark, current, "partials", PARTIALS_SCHEMA)
        applied = snapshots.read_table(spark, current, "applied_events", APPLIED_SCHEMA)
    new_events = distinct_events(feed).join(applied, "event_id", "left_anti")
    merged = (
        partials.unionByName(_invoice_partials(new_events))
        .groupBy("customer_id", "invoice")
        .agg(F.sum("revenue").cast("decimal(25,3)").alias("revenue"), F.max("last_purchase").alias("last_purchase"))
    )
    version = snapshots.new_version(base)
    merged.write.parquet(f"{version}/partials")
    applied.unionByName(new_events.select("event_id")).write.parquet(f"{version}/applied_events")
    snapshots.commit(spark, version)
    return (
        snapshots.read_table(spark, version, "partials", PARTIALS_SCHEMA)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money(F.sum("revenue")).alias("total_revenue"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )

