"""Groups of customers who buy alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.common import valid_sales
from tillroll.session import shared_dir

MEASURES = ("total_orders", "units_per_order", "products_per_order")
STARTS = 5


def _buying_measures(tx: DataFrame) -> DataFrame:
    per_order = valid_sales(tx).groupBy("customer_id", "invoice").agg(
        F.sum("quantity").alias("units"), F.count_distinct("stockcode").alias("products")
    )
    return per_order.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        (F.sum("units") / F.count("*")).cast("double").alias("units_per_order"),
        (F.sum("products") / F.count("*")).cast("double").alias("products_per_order"),
    )


def _positions(customers: DataFrame) -> DataFrame:
    """`customers` with the logarithm of each measure, shifted and scaled to mean 0 and variance 1, as columns p0, p1, ..."""
    logs = [F.ln(m) for m in MEASURES]
    spread = customers.agg(*(F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"), (F.min(x) < F.max(x)).alias("differs")) for x in logs)).first()
    return customers.withColumns({
        f"p{i}": (x - s["mean"]) / s["sd"] if s["differs"] else F.lit(0.0) for i, (x, s) in enumerate(zip(logs, spread, strict=True))
    })


def _centres(customers: DataFrame, clusters: int, starts: int) -> list[Sequence[float]]:
    """The centres that keep squared distances smallest; the positions themselves if there are no more than `clusters`."""
    axes = [f"p{i}" for i in range(len(MEASURES))]
    positions = customers.groupBy(*axes).agg(F.count("*").cast("double").alias("customers"))
    few = positions.limit(clusters + 1).collect()
    if len(few) <= clusters:
        return sorted(tuple(r)[:-1] for r in few)
    points = VectorAssembler(inputCols=axes, outputCol="features").transform(positions).select("features", "customers").cache()
    # One start can end in a poor local minimum, so the best of several counts.
    models = (KMeans(k=clusters, seed=s, maxIter=20, tol=1e-3, weightCol="customers").fit(points) for s in range(starts))
    best = min(((m.summary.trainingCost, [c.tolist() for c in m.clusterCenters()]) for m in models))
    points.unpersist()
    return best[1]


def _nearest(centres: list[Sequence[float]]) -> Column:
    def distance(centre: Sequence[float]) -> Column:
        return sum(((F.col(f"p{i}") - F.lit(float(c))) ** 2 for i, c in enumerate(centre)), F.lit(0.0))

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("i")) for i, c in enumerate(centres))))["i"]


def customer_buying_styles(tx: DataFrame, clusters: int = 4, starts: int = STARTS) -> DataFrame:
    """Every customer with a valid sale, in one of `clusters` groups by orders, units per order and products per order.

    Groups are numbered from 1 by falling mean of units_per_order, so wholesale buyers come
    first. Customers with equal measures share a group; fewer different customers than
    groups get a group each.
    """
    shared_dir(tx.sparkSession)  # names the checkpoint folder
    # One row per customer, read by every step below.
    customers = _buying_measures(tx).checkpoint()
    placed = _positions(customers)
    centres = _centres(placed, clusters, starts)
    if not centres:
        return customers.withColumn("cluster", F.lit(1))
    grouped = placed.withColumn("group", _nearest(centres))
    units = grouped.groupBy("group").agg(F.avg("units_per_order").alias("units")).collect()  # at most `clusters` rows
    order = [r["group"] for r in sorted(units, key=lambda r: (-r["units"], r["group"]))]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("group")).cast("int")
    return grouped.select("customer_id", *MEASURES, number.alias("cluster"))
