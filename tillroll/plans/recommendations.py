"""Products that a customer is likely to buy next, from what customers with similar purchases bought.

Think of a walk from a customer to one of its products, to another buyer of that, and to one of
that buyer's products: products where such walks end often are recommended. Where customers
buy alike, that favours the products with most buyers; where groups of customers buy
different products, it stays within the group.

The walk is never spelled out as pairs of products. It follows the strongest singular vectors
of the table of customers and products, so work grows with the purchases. The product
list, with `TASTES` numbers for each product, must fit into the memory of the driver and of each task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_of
from tillroll.plans.common import valid_sales
from tillroll.plans.forecasts import latest_date
from tillroll.session import shared_dir

TASTES = 24
PASSES = 6
AFTER_DAYS = 90
_SCORES_AT_ONCE = 4_000_000
_SCHEMA = "customer_id string, rank int, stockcode string"


def _walked(baskets: DataFrame, ends: np.ndarray) -> np.ndarray:
    """For each product, the sum over its buyers of the mean of `ends` over what that buyer holds."""
    tastes = [f"t{i}" for i in range(ends.shape[1])]
    shared = baskets.sparkSession.sparkContext.broadcast(ends)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(shared.value)
        for batch in batches:
            sizes = batch["held"].map(len).to_numpy()
            held = np.concatenate(batch["held"].to_numpy())
            means = np.add.reduceat(shared.value[held], np.cumsum(sizes) - sizes) / sizes[:, None]
            for i, mean in enumerate(means.T):
                total[:, i] += np.bincount(held, np.repeat(mean, sizes), len(total))
        yield pd.DataFrame(total, columns=tastes).assign(place=np.arange(len(total)))

    parts = baskets.select("held").mapInPandas(step, ", ".join(f"{t} double" for t in tastes) + ", place long")
    rows = parts.groupBy("place").agg(*(F.sum(t).alias(t) for t in tastes)).toPandas().sort_values("place")
    shared.destroy()
    return rows[tastes].to_numpy()


def _product_tastes(baskets: DataFrame, buyers: np.ndarray, tastes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each product, how a purchase of it shifts a customer's tastes, and how tastes turn into a score for it.

    Subspace iteration: each pass over the baskets turns the vectors closer to the strongest ones.
    """
    scale = np.sqrt(buyers)[:, None]
    vectors = np.random.default_rng(0).normal(size=(len(buyers), min(tastes, len(buyers))))
    vectors[:, :1] = scale  # the strongest one: how popular products are
    for _ in range(PASSES):
        vectors, _ = np.linalg.qr(vectors)
        turned = _walked(baskets, vectors / scale) / scale
        strengths, mix = np.linalg.eigh(vectors.T @ turned)
        vectors, last = turned, vectors @ mix
    return last / scale, last * strengths.clip(0) * scale


def recommend(tx: DataFrame, as_of: dt.date, n: int = 10, tastes: int = TASTES) -> DataFrame:
    """The `n` products each customer will likeliest buy next of those it hasn't bought up to `as_of`; 1 is likeliest.

    Only valid sales dated up to `as_of` are read. A customer gets fewer than `n` products only if it has bought all others.
    """
    spark = tx.sparkSession
    shared_dir(spark)  # names the checkpoint folder
    sales = valid_sales(tx).where(date_of() <= F.lit(as_of))
    bought = sales.select("customer_id", "stockcode").distinct().checkpoint()
    # Equal scores go to the product with more buyers, then to the smaller code.
    products = sorted(map(tuple, bought.groupBy("stockcode").count().collect()), key=lambda p: (-p[1], p[0]))
    if not products:
        return spark.createDataFrame([], _SCHEMA)
    places = spark.createDataFrame([(code, i) for i, (code, _) in enumerate(products)], "stockcode string, place int")
    # At most one place per product, however many lines a customer has.
    baskets = bought.join(F.broadcast(places), "stockcode").groupBy("customer_id").agg(F.collect_list("place").alias("held")).checkpoint()
    codes = np.array([p[0] for p in products], object)
    learned = spark.sparkContext.broadcast((codes, *_product_tastes(baskets, np.array([p[1] for p in products], float), tastes)))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, shifts, scores_of = learned.value
        step = max(1, _SCORES_AT_ONCE // len(codes))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.iloc[start : start + step]
                scores = np.stack([shifts[held].mean(axis=0) for held in part["held"]]) @ scores_of.T
                # What is left of unrelated products is rounding noise.
                scores = np.round(scores / np.abs(scores).max(axis=1, keepdims=True), 9)
                for row, held in zip(scores, part["held"], strict=True):
                    row[held] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                who, rank = np.nonzero(np.take_along_axis(scores, best, axis=1) > -np.inf)
                yield pd.DataFrame({
                    "customer_id": part["customer_id"].to_numpy()[who], "rank": (rank + 1).astype("int32"), "stockcode": codes[best[who, rank]],
                })

    return baskets.mapInPandas(choose, _SCHEMA)


def recommend_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """What would have been recommended 90 days before the latest date, beside whether the customer has bought it since."""
    last = latest_date(tx) or dt.date(1970, 1, 1)
    cutoff = last - dt.timedelta(days=AFTER_DAYS)
    later = valid_sales(tx).where(date_of() > F.lit(cutoff)).select("customer_id", "stockcode", F.lit(True).alias("bought")).distinct()
    return (
        recommend(tx, cutoff, n)
        .join(later, ["customer_id", "stockcode"], "left")
        .select("customer_id", "rank", "stockcode", F.coalesce("bought", F.lit(False)).alias("bought"))
    )
