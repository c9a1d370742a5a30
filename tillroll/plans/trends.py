"""Revenue over time: months, days, weekday-hour profile, per-customer and per-country series.

"Previous" and "trailing" always mean previous rows; a month without sales
has no row and is skipped, never filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import amount, date_of, is_cancellation, money, month_key, rounded_ratio
from tillroll.operators import previous_row, rolling_mean, top_k_per_group
from tillroll.plans.common import valid_sales


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Distinct invoices and rounded revenue per month with a valid sale."""
    return (
        valid_sales(tx)
        .groupBy(month_key().alias("year_month"))
        .agg(F.count_distinct("invoice").alias("total_orders"), money(F.sum(amount())).alias("total_revenue"))
    )


def _pct_change(cur: str, prev: str):
    return rounded_ratio(F.col(cur) - F.col(prev), F.col(prev), 2, scale_by=100)


def monthly_revenue_growth(tx: DataFrame) -> DataFrame:
    """Month-over-month change of rounded revenue in percent (NULL after a zero or on the first row)."""
    # One row per month: the unpartitioned window runs over a few dozen rows.
    m = previous_row(monthly_revenue(tx), "total_revenue", [], [F.col("year_month")], "prev_revenue")
    return m.select(
        "year_month", "total_orders", "total_revenue", "prev_revenue", _pct_change("total_revenue", "prev_revenue").alias("mom_pct")
    ).orderBy("year_month")


def rolling_monthly_revenue(tx: DataFrame, months: int = 3) -> DataFrame:
    """Trailing mean of monthly revenue over this row and up to months-1 rows before it."""
    m = rolling_mean(monthly_revenue(tx), "total_revenue", [F.col("year_month")], months, "__avg")
    return m.select(
        "year_month", F.col("total_revenue").alias("monthly_revenue"), money("__avg").alias("rolling_3m_avg")
    ).orderBy("year_month")


def next_month_revenue(tx: DataFrame) -> DataFrame:
    """Monthly revenue beside the next row's revenue."""
    return (
        monthly_revenue(tx)
        .withColumn("next_revenue", F.lead("total_revenue", 1).over(Window.orderBy("year_month")))
        .orderBy("year_month")
    )


def revenue_seasonality(tx: DataFrame) -> DataFrame:
    """Seasonal profile: each calendar month's mean monthly revenue against the mean month.

    Built on the monthly series (one rounded revenue per year and month with a
    valid sale), so a calendar month seen in several years averages those
    years, and a month without sales is absent rather than zero.
    seasonal_index is 100 × (this calendar month's mean) / (the mean over every
    month of the series), to 1 decimal; above 100 is a strong month. Means skip
    NULL revenues; a NULL or zero overall mean gives a NULL index.
    """
    # The lines collapse to one row per month before anything else is computed.
    months = monthly_revenue(tx)
    per_calendar_month = months.groupBy(F.substring("year_month", 6, 2).cast("int").alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.sum("total_revenue").alias("__sum"),
        F.count("total_revenue").alias("__n"),
    )
    # At most twelve rows, so the unpartitioned window is bounded by the calendar;
    # the overall totals come from the same single scan of the lines.
    everything = Window.partitionBy()
    all_sum = F.sum("__sum").over(everything)
    all_n = F.sum("__n").over(everything)
    return per_calendar_month.select(
        "calendar_month",
        "months_observed",
        money("__sum").alias("total_revenue"),
        rounded_ratio("__sum", "__n", 2).alias("avg_monthly_revenue"),
        rounded_ratio(F.col("__sum") * all_n, all_sum * F.col("__n"), 1, scale_by=100).alias("seasonal_index"),
    ).orderBy("calendar_month")


def customer_month_revenue(tx: DataFrame) -> DataFrame:
    """Rounded revenue per customer, country and month."""
    return (
        valid_sales(tx)
        .groupBy("customer_id", "country", month_key().alias("year_month"))
        .agg(money(F.sum(amount())).alias("total_revenue"))
    )


def customer_monthly_trend(tx: DataFrame) -> DataFrame:
    """Direction of spend versus the customer's previous active month in the same country.

    The window is per (customer, country), so its size is bounded by the number of months.
    """
    m = previous_row(
        customer_month_revenue(tx), "total_revenue", ["customer_id", "country"], [F.col("year_month")], "prev_month_revenue"
    )
    cur, prev = F.col("total_revenue"), F.col("prev_month_revenue")
    trend = (
        F.when(prev.isNull(), "New")
        .when(cur > prev, "Increased")
        .when(cur < prev, "Decreased")
        .when(cur == prev, "Flat")
    )
    return m.select(
        "customer_id", "country", "year_month", "prev_month_revenue", "total_revenue", trend.alias("mom_revenue_change")
    )


def country_monthly_revenue(tx: DataFrame) -> DataFrame:
    """Orders and revenue per country and month, with change from the country's previous active month."""
    m = (
        valid_sales(tx)
        .groupBy("country", month_key().alias("year_month"))
        .agg(F.count_distinct("invoice").alias("total_orders"), money(F.sum(amount())).alias("total_revenue"))
    )
    m = previous_row(m, "total_revenue", ["country"], [F.col("year_month")], "prev_revenue")
    return m.select(
        "country", "year_month", "total_orders", "total_revenue", "prev_revenue", _pct_change("total_revenue", "prev_revenue").alias("mom_pct")
    )


def daily_revenue(tx: DataFrame) -> DataFrame:
    """Distinct invoices, distinct customers and revenue per calendar day of valid sales."""
    # Pre-aggregate to (day, invoice, customer) so the two distinct counts expand few rows.
    per_invoice = (
        valid_sales(tx)
        .groupBy(date_of().alias("sale_date"), "invoice", "customer_id")
        .agg(F.sum(amount()).alias("__rev"))
    )
    return per_invoice.groupBy("sale_date").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        money(F.sum("__rev")).alias("revenue"),
    )


def weekday_hour_sales_profile(tx: DataFrame) -> DataFrame:
    """Valid lines, distinct invoices and revenue by weekday (1 = Monday) and hour, in wall-clock time."""
    return (
        valid_sales(tx)
        .groupBy(
            (F.weekday(date_of()) + 1).cast("int").alias("weekday"),
            F.hour("invoice_timestamp").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("invoice").alias("invoices"),
            money(F.sum(amount())).alias("revenue"),
        )
    )


def cancellation_summary_by_month(tx: DataFrame) -> DataFrame:
    """Cancelled invoices, lines and value (as a positive amount) per month, any customer."""
    return (
        tx.filter(is_cancellation())
        .groupBy(month_key().alias("year_month"))
        .agg(
            F.count_distinct("invoice").alias("cancelled_invoices"),
            F.count(F.lit(1)).alias("cancelled_lines"),
            money(-F.sum(amount())).alias("cancelled_value"),
        )
    )


def top_customers_by_country_month(tx: DataFrame, n: int = 3, ties: str = "rank") -> DataFrame:
    """Top-n customers by revenue in each country and month (NULL revenue ranks first).

    ties='rank' keeps ties with gaps, 'dense_rank' without gaps, and
    'row_number' keeps exactly n, breaking ties by customer_id.
    """
    order = [F.col("total_revenue").desc_nulls_first()]
    if ties == "row_number":
        order.append(F.col("customer_id").asc())
    ranked = top_k_per_group(customer_month_revenue(tx), ["country", "year_month"], order, n, "revenue_rank", ties)
    return ranked.select("country", "year_month", "customer_id", "total_revenue", "revenue_rank").orderBy(
        F.col("country").asc_nulls_last(), "year_month", "revenue_rank"
    )
