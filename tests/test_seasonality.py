"""Hand-derived seasonal profile of monthly revenue."""

from __future__ import annotations

from decimal import Decimal

from tests.lines import line, lines_df
from tillroll.plans import trends

D = Decimal


def test_calendar_months_average_their_years_against_the_mean_month(spark):
    tx = lines_df(
        spark,
        [
            # January in two years: 100 and 200.
            line(quantity=10, price_numeric=D("10"), ts="2010-01-01 00:00"),
            line(quantity=20, price_numeric=D("10"), ts="2011-01-31 23:59"),
            # December once: 300, on its last minute.
            line(quantity=30, price_numeric=D("10"), ts="2010-12-31 23:59"),
            # A valid sale without a price: July is observed, with no revenue.
            line(quantity=5, price_numeric=None, ts="2010-07-10 10:00"),
            # Neither a return nor a guest line is a sale.
            line(quantity=-4, ts="2010-06-01 00:00"),
            line(customer_id=None, ts="2010-06-02 00:00"),
        ],
    )
    got = [tuple(r) for r in trends.revenue_seasonality(tx).collect()]
    # Mean month: (100 + 200 + 300) / 3 = 200; January's mean 150 is index 75.
    assert got == [
        (1, 2, D("300.00"), D("150.00"), D("75.0")),
        (7, 1, None, None, None),
        (12, 1, D("300.00"), D("300.00"), D("150.0")),
    ]


def test_index_rounds_half_away_from_zero(spark):
    tx = lines_df(
        spark,
        [
            line(quantity=1, price_numeric=D("3"), ts="2010-01-05 00:00"),
            line(quantity=1, price_numeric=D("100"), ts="2010-02-05 00:00"),
            line(quantity=1, price_numeric=D("297"), ts="2010-03-05 00:00"),
        ],
    )
    got = {r["calendar_month"]: r["seasonal_index"] for r in trends.revenue_seasonality(tx).collect()}
    # Mean month 400 / 3: exact indexes 2.25, 75 and 222.75; the ties round up.
    assert got == {1: D("2.3"), 2: D("75.0"), 3: D("222.8")}
