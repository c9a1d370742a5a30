"""Alerts for customers who have bought nothing for some time, kept right while sales arrive in any order.

Stored per customer are the spells in which purchases follow each other closely. A silence lies
after each spell. So what is stored grows with a customer's silences, not with its purchases, and a
sale that arrives late only widens, joins or adds spells.

Each micro-batch of sales turns the newest version of the spells into the next one. The silences of
both versions are compared, and what differs is written as changes of alerts. Time is the latest
invoice time seen so far, so customers for whom no sale arrives get their alerts too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import date_of
from tillroll.plans.common import valid_sales
from tillroll.schema import FEED_SCHEMA
from tillroll.streaming.stores import read_latest, run_available, stream_batches, write_batch

QUIET_DAYS = 30
_SPELLS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first", T.TimestampNTZType()),
    T.StructField("last", T.TimestampNTZType()),
    T.StructField("next", T.TimestampNTZType()),
    T.StructField("latest_line", T.TimestampNTZType()),
])
_ALERTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("last_purchase", T.TimestampNTZType()),
    T.StructField("alert_time", T.TimestampNTZType()),
    T.StructField("next_purchase", T.TimestampNTZType()),
    T.StructField("change", T.StringType()),
])


def _later(c: str, days: int):
    return F.timestamp_add("DAY", F.lit(days), F.col(c))


def buying_spells(tx: DataFrame, known: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """The `known` spells after the lines `tx`: per customer, first and last purchase of each spell without a gap of
    `quiet_days` and the purchase that follows it, and one row with the latest line of all."""
    # One row per customer and day with a purchase, however many lines it has.
    days = valid_sales(tx).groupBy("customer_id", date_of().alias("day")).agg(
        F.min("invoice_timestamp").alias("first"), F.max("invoice_timestamp").alias("last")
    )
    by_time = Window.partitionBy("customer_id").orderBy("first")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    spells = (
        known.where("customer_id is not null").select("customer_id", "first", "last")
        .unionByName(days.drop("day"))
        .withColumn("last_before", last_before)
        .withColumn("starts", F.coalesce(F.col("first") >= _later("last_before", quiet_days), F.lit(False)).cast("int"))
        .withColumn("spell", F.sum("starts").over(so_far))
        .groupBy("customer_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("customer_id", "first", "last", F.lead("first").over(by_time).alias("next"))
    )
    latest = known.select("latest_line").unionByName(tx.select(F.col("invoice_timestamp").alias("latest_line"))).agg(F.max("latest_line").alias("latest_line"))
    return spells.unionByName(latest, allowMissingColumns=True)


def _silences(spells: DataFrame, quiet_days: int) -> DataFrame:
    """Last purchase before each silence that is long enough by the latest line, and the purchase that ended it."""
    latest = spells.agg(F.max("latest_line").alias("now"))
    long_enough = spells.where("customer_id is not null").join(F.broadcast(latest), _later("last", quiet_days) <= F.col("now"))
    return long_enough.select("customer_id", F.col("last").alias("last_purchase"), F.col("next").alias("next_purchase"))


def _alert_changes(before: DataFrame, after: DataFrame, quiet_days: int) -> DataFrame:
    told = _silences(before, quiet_days).select("customer_id", "last_purchase", F.struct("next_purchase").alias("told"))
    due = _silences(after, quiet_days).select("customer_id", "last_purchase", F.struct("next_purchase").alias("due"))
    change = F.when(F.col("due").isNull(), "withdrawn").when(F.col("told").isNull(), "quiet").otherwise("returned")
    return (
        told.join(due, ["customer_id", "last_purchase"], "full")
        .where(~F.col("told").eqNullSafe(F.col("due")))
        .select("customer_id", "last_purchase", _later("last_purchase", quiet_days).alias("alert_time"), "due.next_purchase", change.alias("change"))
    )


def quiet_customers_stream(spark: SparkSession, earlier: DataFrame, ingest_out: str, out: str, quiet_days: int = QUIET_DAYS) -> None:
    """Start from the purchases in `earlier`, then follow the ingested feed, writing every change of an alert to ``out/alerts``.

    A change is `quiet` (a new alert), `returned` (the customer's next purchase became known) or
    `withdrawn` (a sale that arrived late broke the silence).
    """

    def advance(lines: DataFrame, known: DataFrame, version: int) -> None:
        write_batch(buying_spells(lines, known, quiet_days), version, f"{out}/spells")
        write_batch(_alert_changes(known, _stored(lines.sparkSession, version), quiet_days), version, f"{out}/alerts")

    def _stored(session: SparkSession, version: int) -> DataFrame:
        return session.read.schema(_SPELLS).parquet(f"{out}/spells/batch_id={version}")

    advance(earlier, spark.createDataFrame([], _SPELLS), 0)
    fed = stream_batches(spark, f"{ingest_out}/lines", FEED_SCHEMA)
    run_available(fed, f"{out}/checkpoint/quiet_customers", "append", lambda b, i: advance(b, _stored(b.sparkSession, i), i + 1))


def quiet_customers_result(spark: SparkSession, out: str) -> DataFrame:
    """Every silence that stands, with the purchase that ended it, if any."""
    latest = read_latest(spark, f"{out}/alerts", _ALERTS, ["customer_id", "last_purchase"])
    return latest.where(F.col("change") != "withdrawn").drop("change")
