"""Forecasts keep to what was known, and beat the plain guesses that they replace."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.lines import line, lines_df
from tillroll import jobs
from tillroll.plans import forecasts
from tillroll.session import job_dir
from tillroll.sources.snapshots import newest_table
from tillroll.sources.tables import read_retail_lines

LAST = dt.datetime(2011, 12, 9, 12)


def with_later_lines_changed(tx, days: int):
    """The lines of the latest `days` days doubled in quantity and moved to other customers and products, made up for the test."""
    late = F.datediff(F.lit(LAST.date()), F.col("invoice_timestamp").cast("date")) < days
    return tx.withColumns({
        "quantity": F.when(late, F.col("quantity") * 2).otherwise(F.col("quantity")),
        "stockcode": F.when(late, F.concat(F.lit("x"), "stockcode")).otherwise(F.col("stockcode")),
        "customer_id": F.when(late, F.reverse("customer_id")).otherwise(F.col("customer_id")),
    })


def test_demand_is_the_median_of_the_best_number_of_periods(spark):
    def sold(code: str, units: list[int]) -> list[tuple]:
        return [line(stockcode=code, quantity=n, ts=LAST - dt.timedelta(days=28 * i + 3)) for i, n in enumerate(units) if n]

    lines = sold("steady", [7, 10, 10, 10, 10, 10, 10, 10]) + sold("bulk", [4, 900, 4, 4, 4, 4, 4, 4, 4]) + sold("young", [5, 6]) + sold("new", [9])
    lines += sold("gone", [0, 0, 0, 0, 0, 0, 0, 0, 0, 50]) + [line(quantity=-1, ts=LAST)]
    found = {r["stockcode"]: tuple(r)[1:] for r in forecasts.product_demand_forecast(lines_df(spark, lines)).collect()}
    assert found == {"steady": (10.0, 7, 10), "bulk": (4.0, 4, 900), "young": (6.0, 5, 6), "gone": (0.0, 0, 0)}
    assert {r["stockcode"] for r in forecasts.next_demand(lines_df(spark, lines)).collect()} == {"steady", "bulk", "young", "new", "gone"}
    assert forecasts.product_demand_forecast(lines_df(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_demand_errors_are_small_and_later_lines_do_not_matter(spark, request, folder):
    tx = read_retail_lines(spark, request.getfixturevalue(folder))
    found = forecasts.product_demand_forecast(tx)
    rows = {r["stockcode"]: r for r in found.collect()}
    missed = sum(abs(r["forecast_units"] - r["actual_units"]) for r in rows.values())
    assert missed <= 1.1 * sum(abs(r["previous_units"] - r["actual_units"]) for r in rows.values())
    assert missed < sum(r["actual_units"] for r in rows.values())
    changed = forecasts.product_demand_forecast(with_later_lines_changed(tx, 28)).collect()
    assert {r["stockcode"]: r["forecast_units"] for r in changed} == {k: r["forecast_units"] for k, r in rows.items()}


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_scores_order_customers_and_later_lines_do_not_matter(spark, request, folder):
    tx = read_retail_lines(spark, request.getfixturevalue(folder))
    rows = forecasts.repurchase_score(tx).collect()
    again = [r["score"] for r in rows if r["bought_again"]]
    gone = [r["score"] for r in rows if not r["bought_again"]]
    right = sum((a > b) + (a == b) / 2 for a in again for b in gone)
    assert right >= 0.8 * len(again) * len(gone) > 0
    assert all(0 <= r["score"] <= 1 for r in rows)
    scores = {r["customer_id"]: r["score"] for r in rows}
    changed = {r["customer_id"]: r["score"] for r in forecasts.repurchase_score(with_later_lines_changed(tx, 90)).collect()}
    assert changed.keys() == scores.keys() and all(abs(changed[c] - scores[c]) <= 0.01 for c in scores)


def test_nothing_to_learn_from(spark):
    once = lines_df(spark, [line(customer_id="a", ts=LAST - dt.timedelta(days=95)), line(customer_id="b", ts=LAST - dt.timedelta(days=120)), line(ts=LAST, quantity=-1)])
    scores = {r["customer_id"]: r["score"] for r in forecasts.repurchase_score(once).collect()}
    assert scores["a"] > scores["b"]
    assert forecasts.repurchase_score(lines_df(spark, [])).count() == 0


def test_published_tables_cover_every_customer_and_product(spark, sf0001):
    jobs.product_demand_forecast(spark, sf0001)
    jobs.repurchase_score(spark, sf0001)
    sales = read_retail_lines(spark, sf0001).where("customer_id is not null and quantity > 0")
    for job, table, key in (("product_demand_forecast", "next_demand", "stockcode"), ("repurchase_score", "customer_scores", "customer_id")):
        published = newest_table(spark, job_dir(spark, job, sf0001), table)
        assert {r[0] for r in published.select(key).collect()} == {r[0] for r in sales.select(key).distinct().collect()}
