"""Customer analyses: totals, repeat buyers, VIPs, RFM scores and segments,
revenue quartiles, country activity and lifetime figures.

"Average order value" has three meanings here, kept as each analysis defines
it: the mean line amount (vip_customers), revenue over orders
(top_countries), and the mean of per-customer ratios (RFM and quartile
summaries).
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import amount, date_of, is_cancellation, is_valid_sale, money, month_index, rounded_ratio
from tillroll.operators import attach_group_aggregates, exact_ntile, exact_ntiles
from tillroll.plans.common import valid_sales


def _month_text(idx: str | Column) -> Column:
    """'YYYY-MM' from a 12 × year + month index."""
    c = F.col(idx) if isinstance(idx, str) else idx
    return F.format_string("%04d-%02d", F.floor((c - 1) / 12).cast("int"), ((c - 1) % 12 + 1).cast("int"))


def customer_totals(tx: DataFrame) -> DataFrame:
    """Distinct invoices and rounded revenue per customer over valid sales."""
    return (
        valid_sales(tx)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice").alias("total_orders"),
            money(F.sum(amount())).alias("total_revenue"),
        )
    )


def repeat_buyer_share(tx: DataFrame) -> DataFrame:
    """Count and percentage of repeat buyers (more than one order) and one-time buyers."""
    per_type = (
        customer_totals(tx)
        .select(F.when(F.col("total_orders") > 1, "Repeat Buyer").otherwise("One-Time").alias("customer_type"))
        .groupBy("customer_type")
        .agg(F.count(F.lit(1)).alias("total_customers"))
    )
    # At most two rows: a window over all of them is a one-task step on two rows.
    everyone = F.sum("total_customers").over(Window.partitionBy())
    return per_type.select(
        "customer_type",
        "total_customers",
        rounded_ratio(F.col("total_customers"), everyone, 2, scale_by=100).alias("customer_pct"),
    ).orderBy(F.col("total_customers").desc())


def vip_customers(tx: DataFrame, min_orders: int = 5, avg_value_above: Decimal | int | str = 200) -> DataFrame:
    """Customers with at least `min_orders` invoices whose mean line amount is strictly above the bar.

    The mean is compared exactly (sum > bar × count of non-NULL amounts) and
    only rounded for output.
    """
    bar = F.lit(Decimal(str(avg_value_above)))
    per_customer = (
        valid_sales(tx)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice").alias("total_orders"),
            F.sum(amount()).alias("__sum"),
            F.count(amount()).alias("__n"),
        )
    )
    return per_customer.filter(
        (F.col("total_orders") >= min_orders) & (F.col("__sum") > bar * F.col("__n"))
    ).select(
        "customer_id",
        "total_orders",
        rounded_ratio("__sum", "__n", 2).alias("avg_order_value"),
    )


def reference_date(tx: DataFrame) -> DataFrame:
    """One row: the latest calendar date of any line, returns and guests included."""
    return tx.agg(F.max(date_of()).alias("__ref_date"))


def rfm_metrics(tx: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Recency (days since the last valid sale), frequency (orders) and monetary value per customer.

    The reference date is the latest date in the whole table unless `as_of` is given.
    """
    per_customer = (
        valid_sales(tx)
        .groupBy("customer_id")
        .agg(
            F.max(date_of()).alias("__last"),
            F.count_distinct("invoice").alias("frequency"),
            money(F.sum(amount())).alias("monetary"),
        )
    )
    if as_of is None:
        # One row, so broadcasting it is bounded by construction.
        with_ref = per_customer.crossJoin(F.broadcast(reference_date(tx)))
    else:
        day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
        with_ref = per_customer.withColumn("__ref_date", F.lit(day))
    return with_ref.select(
        "customer_id",
        F.datediff("__ref_date", "__last").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_scores(tx: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """RFM metrics plus order value, the day ratio and three quartile scores (4 is best).

    r_score orders by recency descending, f_score by frequency and m_score by
    monetary ascending (NULL last); ties go by customer_id, so any input order
    gives the same scores. avg_days_btw_purchase is recency over
    (frequency - 1), truncated; it is not a gap between purchases.
    """
    m = rfm_metrics(tx, as_of).select(
        "*",
        F.round(
            F.try_divide(F.col("monetary").cast("decimal(24,3)"), F.col("frequency").cast("decimal(24,3)")), 6
        )
        .cast("decimal(24,6)")
        .alias("average_order_value"),
        F.expr("recency div nullif(frequency - 1, 0)").cast("int").alias("avg_days_btw_purchase"),
    )
    m = exact_ntiles(m, 4, {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}, "customer_id")
    return m.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "average_order_value",
        "avg_days_btw_purchase",
        "r_score",
        "f_score",
        "m_score",
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Five-way RFM label; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r <= 2) & (m >= 4), "At Risk High Value")
        .when((f >= 4) & (m >= 4), "Loyal")
        .when(r <= 2, "Churn Risk")
        .otherwise("Needs Attention")
    )


def _with_segment(scores: DataFrame) -> DataFrame:
    return scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_segments(tx: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """RFM scores and segment label per customer."""
    return _with_segment(rfm_scores(tx, as_of)).select("customer_id", "r_score", "f_score", "m_score", "segment")


def segment_migration(tx: DataFrame, earlier_date: _dt.date | str = "2010-12-31") -> DataFrame:
    """Customers by their RFM segment at an earlier date ('New' if they had not bought yet) and now.

    The earlier segments are those that the lines up to that date would have given.
    """
    day = earlier_date if isinstance(earlier_date, _dt.date) else _dt.date.fromisoformat(str(earlier_date))
    then = rfm_segments(tx.where(date_of() <= F.lit(day))).select("customer_id", F.col("segment").alias("earlier_segment"))
    now = rfm_segments(tx).select("customer_id", F.col("segment").alias("current_segment"))
    moves = (
        now.join(then, "customer_id", "left")
        .groupBy(F.coalesce("earlier_segment", F.lit("New")).alias("earlier_segment"), "current_segment")
        .agg(F.count("*").alias("customers"))
    )
    # At most 30 rows.
    everyone = F.sum("customers").over(Window.partitionBy("earlier_segment"))
    return moves.withColumn("pct_of_earlier", rounded_ratio(F.col("customers"), everyone, 2, scale_by=100))


def rfm_segment_summary(tx: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Size, mean order value and mean day ratio of each RFM segment.

    The mean order value averages each customer's monetary / frequency kept at
    14 decimal places, so only the final rounding to cents is visible.
    """
    scored = _with_segment(rfm_scores(tx, as_of))
    ratio = F.try_divide(F.col("monetary").cast("decimal(24,3)"), F.col("frequency").cast("decimal(24,3)"))
    summary = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(ratio).alias("__ratio_sum"),
        F.count(ratio).alias("__ratio_n"),
        F.sum("avg_days_btw_purchase").alias("__days_sum"),
        F.count("avg_days_btw_purchase").alias("__days_n"),
    )
    aov = F.try_divide(F.col("__ratio_sum"), F.nullif(F.col("__ratio_n").cast("decimal(20,0)"), F.lit(0)))
    return summary.select(
        "segment",
        "total_customers",
        money(aov).alias("avg_order_value"),
        rounded_ratio("__days_sum", "__days_n", 2).alias("avg_days_between_purchases"),
    ).orderBy(F.col("avg_order_value").desc_nulls_first())


def rfm_score_distribution(tx: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Customers per (r, f, m) score combination, with the segment it maps to."""
    return (
        rfm_segments(tx, as_of)
        .groupBy("r_score", "f_score", "m_score", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("r_score", "f_score", "m_score", "segment", "customers")
    )


QUARTILE_LABELS = {1: "Churned", 2: "At Risk", 3: "Loyal", 4: "Champion"}


def _quartile_label(q: Column) -> Column:
    expr = F.when(q == 1, QUARTILE_LABELS[1])
    for k in (2, 3, 4):
        expr = expr.when(q == k, QUARTILE_LABELS[k])
    return expr


def customer_revenue_quartiles(tx: DataFrame) -> DataFrame:
    """Revenue quartile (ascending, NULL last, ties by customer_id) and its label per customer."""
    ranked = exact_ntile(
        customer_totals(tx),
        4,
        [F.col("total_revenue").asc_nulls_last(), F.col("customer_id").asc()],
        "quartile",
    )
    return ranked.select(
        "customer_id",
        "total_orders",
        "total_revenue",
        "quartile",
        _quartile_label(F.col("quartile")).alias("segment"),
    )


def revenue_quartile_summary(tx: DataFrame, aov_above: Decimal | int | str = 150) -> DataFrame:
    """Customers and mean order value per revenue quartile, for quartiles whose mean is above the bar."""
    per_customer = customer_revenue_quartiles(tx).withColumn(
        "__ratio", rounded_ratio("total_revenue", "total_orders", 2)
    )
    summary = per_customer.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("__ratio").alias("__sum"),
        F.count("__ratio").alias("__n"),
    )
    bar = F.lit(Decimal(str(aov_above)))
    return (
        summary.filter(F.col("__sum") > bar * F.col("__n"))
        .select("segment", "total_customers", rounded_ratio("__sum", "__n", 2).alias("avg_order_value"))
        .orderBy(F.col("avg_order_value").desc_nulls_first())
    )


def customer_country_activity(tx: DataFrame) -> DataFrame:
    """First and last month, active months and revenue per customer and country (NULL country kept)."""
    return (
        valid_sales(tx)
        .withColumn("__m", month_index())
        .groupBy("customer_id", "country")
        .agg(
            F.min("__m").alias("__first"),
            F.max("__m").alias("__last"),
            F.count_distinct("__m").alias("active_months"),
            money(F.sum(amount())).alias("total_revenue"),
        )
        .select(
            "customer_id",
            "country",
            _month_text("__first").alias("first_month"),
            _month_text("__last").alias("last_month"),
            "active_months",
            "total_revenue",
        )
    )


def retained_high_value_customers(tx: DataFrame) -> DataFrame:
    """Customers active in more than one month of a country whose revenue there beats the country mean.

    The country mean is taken over all of the country's customers before the
    month filter; comparing revenue × count with the sum keeps it exact.
    """
    activity = customer_country_activity(tx)
    with_mean = attach_group_aggregates(
        activity,
        ["country"],
        [F.sum("total_revenue").alias("__sum"), F.count("total_revenue").alias("__n")],
    )
    return (
        with_mean.filter(
            (F.col("first_month") != F.col("last_month"))
            & (F.col("total_revenue") * F.col("__n") > F.col("__sum"))
        )
        .select("customer_id", "country", "first_month", "last_month", "active_months", "total_revenue")
        .orderBy(F.col("country").asc_nulls_last(), F.col("total_revenue").desc_nulls_first())
    )


def customer_segment_export(tx: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per customer: RFM figures and segment beside the revenue quartile and its label.

    The revenue quartile orders customers exactly as m_score does (revenue
    ascending, NULL last, ties by customer_id) over the same customers, so it
    is m_score itself and needs no second ranking or join.
    """
    scored = _with_segment(rfm_scores(tx, as_of))
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.col("segment").alias("rfm_segment"),
        F.col("m_score").alias("quartile"),
        _quartile_label(F.col("m_score")).alias("quartile_segment"),
    )


def customers_in_several_countries(tx: DataFrame) -> DataFrame:
    """Customers whose valid sales name at least two distinct countries.

    Countries come from distinct (customer, country) pairs, whose count per
    customer is bounded by the number of countries; orders come from a plain
    distinct count. Two map-side-combined aggregates and a join of their small
    results avoid expanding every line once per distinct aggregate.
    """
    valid = valid_sales(tx)
    countries = (
        valid.filter(F.col("country").isNotNull())
        .select("customer_id", "country")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("countries"), F.array_sort(F.collect_list("country")).alias("country_list"))
        .filter(F.col("countries") >= 2)
    )
    orders = valid.groupBy("customer_id").agg(F.count_distinct("invoice").alias("total_orders"))
    return countries.join(orders, "customer_id").select("customer_id", "countries", "country_list", "total_orders")


def customer_lifetime_summary(tx: DataFrame) -> DataFrame:
    """First and last purchase, orders, revenue, cancellations and countries per known customer."""
    valid = is_valid_sale()
    per_invoice = (
        tx.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice", "country")
        .agg(
            F.min(F.when(valid, F.col("invoice_timestamp"))).alias("__first"),
            F.max(F.when(valid, F.col("invoice_timestamp"))).alias("__last"),
            F.sum(F.when(valid, amount())).alias("__rev"),
            F.count_if(valid).alias("__valid_lines"),
        )
    )
    return per_invoice.groupBy("customer_id").agg(
        F.min("__first").alias("first_purchase"),
        F.max("__last").alias("last_purchase"),
        F.count_distinct(F.when(F.col("__valid_lines") > 0, F.col("invoice"))).alias("total_orders"),
        money(F.sum("__rev")).alias("total_revenue"),
        F.count_distinct(F.when(is_cancellation(), F.col("invoice"))).alias("cancelled_invoices"),
        F.count_distinct("country").alias("countries"),
    )


def customer_purchase_gaps(tx: DataFrame) -> DataFrame:
    """Number of purchase days, mean and largest gap in days between a customer's distinct purchase dates.

    Rows per customer are bounded by the calendar, so the per-customer window is small.
    """
    days = valid_sales(tx).select("customer_id", date_of().alias("__d")).distinct()
    w = Window.partitionBy("customer_id").orderBy("__d")
    gaps = days.withColumn("__gap", F.datediff("__d", F.lag("__d").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.datediff(F.max("__d"), F.min("__d")).alias("__span"),
            F.max("__gap").cast("int").alias("max_gap_days"),
        )
        .filter(F.col("purchase_days") >= 2)
        .select(
            "customer_id",
            "purchase_days",
            rounded_ratio(F.col("__span"), F.col("purchase_days") - 1, 2).alias("mean_gap_days"),
            "max_gap_days",
        )
    )


def customer_revenue_deciles(tx: DataFrame, buckets: int = 10) -> DataFrame:
    """Revenue concentration: customers ranked by revenue into equal-count buckets (1 = top spenders).

    Per bucket: customers, revenue (sum of the customers' rounded revenue),
    its share of all revenue and the cumulative share from the top bucket
    down, both rounded half away from zero to 2 decimals. Customers with
    NULL revenue rank last; ties go by customer_id.
    """
    ranked = exact_ntile(
        customer_totals(tx),
        buckets,
        [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()],
        "decile",
    )
    per_bucket = ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").alias("__rev")
    )
    # At most `buckets` rows: the unpartitioned windows below run on a handful of rows.
    everything = Window.partitionBy()
    running = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_bucket.select(
        "decile",
        "customers",
        money("__rev").alias("revenue"),
        rounded_ratio(F.col("__rev"), F.sum("__rev").over(everything), 2, scale_by=100).alias("revenue_share_pct"),
        rounded_ratio(F.sum("__rev").over(running), F.sum("__rev").over(everything), 2, scale_by=100).alias(
            "cumulative_share_pct"
        ),
    ).orderBy("decile")
