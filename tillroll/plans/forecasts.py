"""What products will sell and which customers will buy again, learned from earlier lines only."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_of
from tillroll.plans.common import valid_sales

PERIOD_DAYS = 28
BACKTESTS = 3


def _units_by_period(tx: DataFrame) -> DataFrame:
    """Per stock code: `units` in each 28-day period (0 is the one that ends with the latest date) and its `oldest` period."""
    last = F.broadcast(tx.agg(F.max(date_of()).alias("last_date")))  # one row
    per_period = (
        valid_sales(tx)
        .groupBy("stockcode", date_of().alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .crossJoin(last)
        .groupBy("stockcode", F.floor(F.datediff("last_date", "day") / PERIOD_DAYS).cast("int").alias("period"))
        .agg(F.sum("units").alias("units"))
    )
    return per_period.groupBy("stockcode").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("units"), F.max("period").alias("oldest")
    )


def _units(period: int | Column) -> Column:
    return F.coalesce(F.try_element_at("units", F.lit(period) if isinstance(period, int) else period), F.lit(0))


def _typical_units(period: int, length: int) -> Column:
    """Median units of the `length` periods before `period`, or of those since the code's first sale."""
    n = F.least(F.lit(length), F.col("oldest") - period)
    before = F.array_sort(F.transform(F.sequence(F.lit(period + 1), period + n), _units))
    middle = F.array_size(before) + 1
    return (before[F.floor(middle / 2).cast("int") - 1] + before[F.ceil(middle / 2).cast("int") - 1]) / F.lit(2.0)


def _forecast(codes: DataFrame, period: int, lengths: Sequence[int]) -> DataFrame:
    """`codes` that were sold before `period`, with the units expected in it."""
    errors = []
    for length in lengths:
        # How far off this length was in the periods just before, over all codes.
        missed = [F.when(F.col("oldest") > p, F.abs(_typical_units(p, length) - _units(p))) for p in range(period + 1, period + 1 + BACKTESTS)]
        errors.append(F.struct(sum((F.coalesce(F.sum(m), F.lit(0.0)) for m in missed), F.lit(0.0)).alias("error"), F.lit(-length).alias("less")))
    # Equally good lengths: the longest, which a single order sways least.
    best = codes.agg((-F.array_min(F.array(*errors))["less"]).alias("length"))
    known = codes.where(F.col("oldest") > period).crossJoin(F.broadcast(best))
    chosen = F.coalesce(*(F.when(F.col("length") == n, _typical_units(period, n)) for n in lengths))
    return known.withColumn("forecast_units", chosen)


def product_demand_forecast(tx: DataFrame, lengths: Sequence[int] = (1, 2, 3, 5, 7)) -> DataFrame:
    """Units each product was expected to sell in the latest 28 days, beside what it sold then and in the 28 days before.

    A product is expected to sell its median of the last few 28-day periods, so that one
    bulk order doesn't carry over. How many periods these are is chosen for all products
    together: the number that would have missed least in the three periods before.
    Nothing of the latest 28 days enters the forecast.
    """
    return _forecast(_units_by_period(tx), 0, lengths).select(
        "stockcode", "forecast_units", _units(0).cast("long").alias("actual_units"), _units(1).cast("long").alias("previous_units")
    )


def next_demand(tx: DataFrame, lengths: Sequence[int] = (1, 2, 3, 5, 7)) -> DataFrame:
    """Units each product is expected to sell in the 28 days after the latest date."""
    return _forecast(_units_by_period(tx), -1, lengths).select("stockcode", "forecast_units")


WITHIN_DAYS = 90
_FEATURES = ["recency", "days_90", "days_180", "days_365", "orders", "tenure"]


def _habits(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with a valid sale up to `as_of`: when and how often it bought, on a logarithmic scale."""
    day = date_of("invoice_timestamp")
    days = valid_sales(tx).where(day <= F.lit(as_of)).groupBy("customer_id", day.alias("day")).agg(F.count_distinct("invoice").alias("orders"))
    ago = F.datediff(F.lit(as_of), "day")
    found = days.groupBy("customer_id").agg(
        F.max("day").alias("last_purchase_date"), F.min(ago).alias("recency"), F.max(ago).alias("tenure"), F.sum("orders").alias("orders"),
        *(F.count_if(ago < n).alias(f"days_{n}") for n in (90, 180, 365)),
    )
    return found.withColumns({c: F.log1p(F.col(c).cast("double")) for c in _FEATURES})


def _bought_between(tx: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    day = date_of("invoice_timestamp")
    return valid_sales(tx).where((day > F.lit(after)) & (day <= F.lit(until))).select("customer_id", F.lit(True).alias("bought_again")).distinct()


def purchase_scores(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """`customer_id`, `last_purchase_date` and `score`: how likely each customer is to buy in the 90 days after `as_of`.

    A logistic regression learns from who bought in the 90 days up to `as_of`, given what
    was known before them. Later lines are never read. If everybody or nobody bought then,
    there is nothing to learn, and the score falls with the days since the last purchase.
    """
    known_then = as_of - dt.timedelta(days=WITHIN_DAYS)
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    answers = _habits(tx, known_then).join(_bought_between(tx, known_then, as_of), "customer_id", "left")
    training = assemble.transform(answers.withColumn("label", F.col("bought_again").isNotNull().cast("double"))).select("features", "label").cache()
    now = _habits(tx, as_of)
    kinds = training.select("label").distinct().count()
    if kinds == 2:
        model = LogisticRegression(regParam=0.01).fit(training)
        scored = model.transform(assemble.transform(now)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("score", 1 / (1 + F.col("recency")))
    training.unpersist()
    return scored.select("customer_id", "last_purchase_date", "score")


def latest_date(tx: DataFrame) -> dt.date | None:
    return tx.agg(F.max(date_of())).first()[0]


def repurchase_score(tx: DataFrame) -> DataFrame:
    """Every customer's score 90 days before the latest date, beside whether it has bought since."""
    last = latest_date(tx) or dt.date(1970, 1, 1)
    cutoff = last - dt.timedelta(days=WITHIN_DAYS)
    return (
        purchase_scores(tx, cutoff)
        .join(_bought_between(tx, cutoff, last), "customer_id", "left")
        .select("customer_id", "last_purchase_date", F.coalesce("bought_again", F.lit(False)).alias("bought_again"), "score")
    )
