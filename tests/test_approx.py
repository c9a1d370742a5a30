"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.functions import amount
from tillroll.plans import approx, customers
from tillroll.plans.common import valid_sales
from tillroll.sources.tables import read_retail_lines


def test_distinct_counts_within_five_percent(spark, sf001):
    tx = read_retail_lines(spark, sf001)
    exact = dict(valid_sales(tx).groupBy(F.substring(F.col("invoice_timestamp").cast("string"), 1, 7)).agg(F.count_distinct("customer_id")).collect())
    got = dict(approx.approx_distinct_customers_by_month(tx).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_p = {r[0]: r[1] for r in valid_sales(tx).groupBy("country").agg(F.count_distinct("stockcode")).collect()}
    got_p = {r[0]: r[1] for r in approx.approx_distinct_products_by_country(tx).collect()}
    assert got_p.keys() == exact_p.keys()
    assert all(abs(got_p[k] - exact_p[k]) <= 0.05 * exact_p[k] for k in exact_p)


def _rank_ok(values: list, got: float, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    return any(abs(i + 1 - target) <= 0.01 * n and float(v) == got for i, v in enumerate(values))


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    tx = read_retail_lines(spark, sf001)
    amounts = {}
    for r in valid_sales(tx).filter(amount().isNotNull()).select("country", amount().alias("a")).collect():
        amounts.setdefault(r["country"], []).append(r["a"])
    for r in approx.approx_line_amount_quantiles(tx).collect():
        values = sorted(amounts[r["country"]])
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9) and _rank_ok(values, r["p99"], 0.99)
    revenue = sorted(r[0] for r in customers.customer_totals(tx).filter("total_revenue is not null").select("total_revenue").collect())
    cut = approx.approx_monetary_quartile_cutoffs(tx).collect()[0]
    assert _rank_ok(revenue, cut["q25"], 0.25) and _rank_ok(revenue, cut["q50"], 0.5) and _rank_ok(revenue, cut["q75"], 0.75)
    assert cut["q25"] <= cut["q50"] <= cut["q75"]


def test_heavy_products_hold_at_least_one_percent(spark, sf001):
    tx = read_retail_lines(spark, sf001)
    valid = valid_sales(tx)
    total = valid.count()
    exact = {r[0]: r[1] for r in valid.groupBy("stockcode").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_products(tx).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= got.keys()
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())
