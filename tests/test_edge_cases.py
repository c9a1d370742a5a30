"""Hand-derived answers on tiny tables, one per semantic trap of the analyses."""

from __future__ import annotations

import inspect
from decimal import Decimal

from pyspark.sql import functions as F

from tests.lines import line, lines_df
from tillroll.plans import approx, customers, trends

D = Decimal


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_repeat_buyers_count_distinct_valid_invoices(spark):
    tx = lines_df(
        spark,
        [
            line(invoice="A", customer_id="c1"),
            line(invoice="A", customer_id="c1"),
            line(invoice="B", customer_id="c2"),
            line(invoice="C7", customer_id="c2"),
            line(customer_id="c3", quantity=1),
            line(customer_id="c3", quantity=0),
            line(customer_id="c3", quantity=-1),
            line(customer_id=None),
        ],
    )
    got = rows(customers.repeat_buyer_share(tx), "customer_type", "total_customers", "customer_pct")
    assert got == [("One-Time", 2, D("66.67")), ("Repeat Buyer", 1, D("33.33"))]


def test_vip_mean_is_compared_unrounded(spark):
    data = []
    for i in range(5):
        data += [line(invoice=f"a{i}", customer_id="c1", price=150), line(invoice=f"a{i}", customer_id="c1", price=150)]
        data += [line(invoice=f"b{i}", customer_id="c2", price="200.001")]
        data += [line(invoice=f"c{i}", customer_id="c3", price=200)]
    data += [line(invoice=f"d{i}", customer_id="c4", price=999) for i in range(4)]
    got = rows(customers.vip_customers(lines_df(spark, data)), "customer_id", "total_orders", "avg_order_value")
    assert got == [("c2", 5, D("200.00"))]


def test_rfm_reference_date_comes_from_all_lines(spark):
    tx = lines_df(
        spark,
        [
            line(ts="2010-01-01 10:00"),
            line(ts="2010-01-02 10:00"),
            line(ts="2010-01-03 10:00"),
            line(ts="2010-01-10 10:00", customer_id=None, quantity=-1),
        ],
    )
    got = customers.rfm_scores(tx).collect()[0]
    assert (got["recency"], got["frequency"], got["monetary"], got["avg_days_btw_purchase"]) == (7, 3, D("30.00"), 3)


def test_segment_rules_first_match_wins(spark):
    df = spark.createDataFrame([(4, 4, 4), (2, 4, 4), (3, 4, 4), (1, 4, 3), (4, 3, 4)], "r int, f int, m int")
    got = [r[0] for r in df.select(customers.segment_of(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["Champions", "At Risk High Value", "Loyal", "Churn Risk", "Needs Attention"]


def test_quartiles_break_ties_by_customer_id(spark):
    tx = lines_df(spark, [line(customer_id=f"c{i}", price=200) for i in range(1, 6)])
    q = rows(customers.customer_revenue_quartiles(tx), "customer_id", "quartile")
    assert q == [("c1", 1), ("c2", 1), ("c3", 2), ("c4", 3), ("c5", 4)]
    summary = rows(customers.revenue_quartile_summary(tx), "segment", "total_customers", "avg_order_value")
    assert summary == [("At Risk", 1, D("200.00")), ("Champion", 1, D("200.00")), ("Churned", 2, D("200.00")), ("Loyal", 1, D("200.00"))]
    rfm = rows(customers.rfm_segment_summary(tx), "segment", "total_customers", "avg_order_value", "avg_days_between_purchases")
    assert rfm == [("Champions", 1, D("200.00"), None), ("Churn Risk", 3, D("200.00"), None), ("Needs Attention", 1, D("200.00"), None)]


def test_previous_rows_skip_missing_months(spark):
    tx = lines_df(
        spark,
        [
            line(ts="2010-01-10 10:00", price=100),
            line(ts="2010-03-10 10:00", price=0),
            line(ts="2010-04-10 10:00", price=50),
            line(ts="2010-05-10 10:00", price=50),
        ],
    )
    growth = rows(trends.monthly_revenue_growth(tx), "year_month", "mom_pct")
    assert [g[1] for g in growth] == [None, D("-100.00"), None, D("0.00")]
    rolling = rows(trends.rolling_monthly_revenue(tx), "year_month", "rolling_3m_avg")
    assert [r[1] for r in rolling] == [D("100.00"), D("50.00"), D("50.00"), D("33.33")]
    trend = rows(trends.customer_monthly_trend(tx), "year_month", "mom_revenue_change")
    assert [t[1] for t in trend] == ["New", "Decreased", "Increased", "Flat"]


def test_trend_restarts_in_each_country(spark):
    tx = lines_df(spark, [line(ts="2010-01-10 10:00", country="UK"), line(ts="2010-02-10 10:00", country="DE")])
    assert [r[0] for r in rows(trends.customer_monthly_trend(tx), "mom_revenue_change")] == ["New", "New"]


def test_country_mean_is_taken_before_the_month_filter(spark):
    base = [
        line(customer_id="c1", ts="2010-01-10 10:00", price=60),
        line(customer_id="c1", ts="2010-02-10 10:00", price=60),
        line(customer_id="c2", ts="2010-01-10 10:00", price=10),
        line(customer_id="c2", ts="2010-02-10 10:00", price=10),
    ]
    with_c3 = base + [line(customer_id="c3", ts="2010-01-10 10:00", price=400)]
    assert customers.retained_high_value_customers(lines_df(spark, with_c3)).count() == 0
    got = rows(customers.retained_high_value_customers(lines_df(spark, base)), "customer_id", "total_revenue")
    assert got == [("c1", D("120.00"))]


# One-row summaries (and the two-row threshold sweep) still answer on an empty table.
SUMMARY_ROWS_ON_EMPTY = {
    "bulk_line_profile": 1,
    "data_quality_summary": 1,
    "approx_monetary_quartile_cutoffs": 1,
    "reference_date": 1,
    "concentration_threshold_sweep": 2,
}
