"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables (``<tables_dir>/<table>.parquet``), builds
one lazy DataFrame and returns it; nothing is collected. Jobs that also write
(reports, loads, upserts, streams) keep their outputs and state in the
session's shared folder (see :func:`tillroll.session.job_dir`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    approx, baskets, cohorts, combined, customers, forecasts, markets, products, quality, recommendations, reports, returns, styles,
    subtotals, traffic, trends, upserts, withdrawals,
)
from tillroll.session import job_dir
from tillroll.sources import exports, extracts, line_table, report_files
from tillroll.sources.snapshots import commit, new_version, newest_table
from tillroll.sources.tables import read_extract_rows, read_line_feed, read_retail_lines, table_path
from tillroll.streaming import exports as stream_exports
from tillroll.streaming import feed, silence


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_retail_lines(spark, tables_dir)


# Customers


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_totals(_lines(spark, tables_dir))


def repeat_buyer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_buyer_share(_lines(spark, tables_dir))


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.vip_customers(_lines(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_metrics(_lines(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_scores(_lines(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_segments(_lines(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str, earlier_date: str = "2010-12-31") -> DataFrame:
    return customers.segment_migration(_lines(spark, tables_dir), earlier_date)


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_segment_summary(_lines(spark, tables_dir))


def rfm_segment_summary_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2012-01-01") -> DataFrame:
    """RFM segment summary against a fixed reference date (default 2012-01-01)."""
    return customers.rfm_segment_summary(_lines(spark, tables_dir), as_of=_dt.date.fromisoformat(as_of))


def rfm_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_score_distribution(_lines(spark, tables_dir))


def customer_revenue_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_revenue_quartiles(_lines(spark, tables_dir))


def revenue_quartile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.revenue_quartile_summary(_lines(spark, tables_dir))


def customer_country_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_country_activity(_lines(spark, tables_dir))


def retained_high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.retained_high_value_customers(_lines(spark, tables_dir))


def customer_revenue_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_revenue_deciles(_lines(spark, tables_dir))


def customers_in_several_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customers_in_several_countries(_lines(spark, tables_dir))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_lifetime_summary(_lines(spark, tables_dir))


def customer_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_purchase_gaps(_lines(spark, tables_dir))


# Cohorts


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(_lines(spark, tables_dir))


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_activity(_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_lines(spark, tables_dir))


def cohort_retention_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention_long(_lines(spark, tables_dir))


def new_vs_returning_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.new_vs_returning_revenue_by_month(_lines(spark, tables_dir))


def country_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.country_cohort_retention(_lines(spark, tables_dir))


def customer_reactivation_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.customer_reactivation_by_month(_lines(spark, tables_dir))


def first_basket_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.first_basket_products(_lines(spark, tables_dir))


# Trends


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_revenue(_lines(spark, tables_dir))


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_revenue_growth(_lines(spark, tables_dir))


def rolling_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_monthly_revenue(_lines(spark, tables_dir))


def next_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.next_month_revenue(_lines(spark, tables_dir))


def revenue_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_seasonality(_lines(spark, tables_dir))


def customer_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.customer_month_revenue(_lines(spark, tables_dir))


def customer_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.customer_monthly_trend(_lines(spark, tables_dir))


def country_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.country_monthly_revenue(_lines(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_revenue(_lines(spark, tables_dir))


def weekday_hour_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekday_hour_sales_profile(_lines(spark, tables_dir))


def cancellation_summary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cancellation_summary_by_month(_lines(spark, tables_dir))


# Markets


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.top_countries(_lines(spark, tables_dir))


def country_order_value_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.country_order_value_ranking(_lines(spark, tables_dir))


def country_revenue_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.country_revenue_mix(_lines(spark, tables_dir))


def revenue_mix_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.revenue_mix_check(_lines(spark, tables_dir))


def product_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.product_country_revenue(_lines(spark, tables_dir))


def bulk_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.bulk_concentration(_lines(spark, tables_dir))


def concentration_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.concentration_threshold_sweep(_lines(spark, tables_dir))


def bulk_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.bulk_line_profile(_lines(spark, tables_dir))


def basket_size_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.basket_size_by_country(_lines(spark, tables_dir))


def guest_revenue_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.guest_revenue_share_by_country(_lines(spark, tables_dir))


# Products


def latest_product_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.latest_product_description(_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products(_lines(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products_by_country(_lines(spark, tables_dir), ties="rank")


def top_products_by_country_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products_by_country(_lines(spark, tables_dir), ties="dense_rank")


def top_products_by_country_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products_by_country(_lines(spark, tables_dir), ties="row_number")


def top_customers_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_customers_by_country_month(_lines(spark, tables_dir), ties="rank")


def top_customers_by_country_month_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_customers_by_country_month(_lines(spark, tables_dir), ties="dense_rank")


def top_customers_by_country_month_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_customers_by_country_month(_lines(spark, tables_dir), ties="row_number")


def description_variants_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.description_variants_per_code(_lines(spark, tables_dir))


def codes_sharing_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.codes_sharing_description(_lines(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.returns_by_product(_lines(spark, tables_dir))


def product_return_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_return_rate_by_country(_lines(spark, tables_dir))


def product_monthly_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_monthly_price_range(_lines(spark, tables_dir))


def product_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_name_history(_lines(spark, tables_dir))


def customer_buying_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return styles.customer_buying_styles(_lines(spark, tables_dir))


# Orders and traffic


def cancellations_with_original_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.cancellations_with_original_sale(_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(_lines(spark, tables_dir))


def revenue_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtotals.revenue_subtotals(_lines(spark, tables_dir))


def peak_shoppers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.peak_shoppers_by_day(_lines(spark, tables_dir))


def distinct_customers_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the lines per day, store that, and estimate the customers of date ranges from it."""
    folder = f"{new_version(job_dir(spark, 'daily_customers', tables_dir))}/days"
    traffic.add_day_summaries(_lines(spark, tables_dir), folder)
    return traffic.distinct_customers_by_date_range(spark, folder)


# Forecasts


def _publish(df: DataFrame, folder: str, name: str) -> None:
    """Write `df` as the newest version of the table `name` below `folder`."""
    version = new_version(folder)
    df.write.parquet(f"{version}/{name}")
    commit(df.sparkSession, version)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish what each product should sell in the next 28 days; return how the forecast did on the latest 28."""
    lines = _lines(spark, tables_dir)
    _publish(forecasts.next_demand(lines), job_dir(spark, "product_demand_forecast", tables_dir), "next_demand")
    return forecasts.product_demand_forecast(lines)


def repurchase_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every customer's score as of the latest date; return the scores of 90 days before and who has bought since."""
    lines = _lines(spark, tables_dir)
    last = forecasts.latest_date(lines)
    if last is not None:
        _publish(forecasts.purchase_scores(lines, last), job_dir(spark, "repurchase_score", tables_dir), "customer_scores")
    return forecasts.repurchase_score(lines)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish recommendations as of the latest date; return those of 90 days before and which of them were bought since."""
    lines = _lines(spark, tables_dir)
    last = forecasts.latest_date(lines)
    if last is not None:
        _publish(recommendations.recommend(lines, last), job_dir(spark, "recommend_products", tables_dir), "recommendations")
    return recommendations.recommend_products(lines)


# Quality


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.classify_lines(_lines(spark, tables_dir))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_line_report(_lines(spark, tables_dir))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_summary(_lines(spark, tables_dir))


# Approximate statistics


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_lines(spark, tables_dir))


def approx_distinct_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_products_by_country(_lines(spark, tables_dir))


def approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_line_amount_quantiles(_lines(spark, tables_dir))


def approx_monetary_quartile_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monetary_quartile_cutoffs(_lines(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_products(_lines(spark, tables_dir))


# Loading exports


def _export_folder(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "load_monthly_exports", tables_dir)


def _load_exports(spark: SparkSession, tables_dir: str) -> str:
    folder = _export_folder(spark, tables_dir)
    exports.append_export_rows(read_extract_rows(spark, tables_dir), f"{folder}/lines", f"{folder}/quarantine")
    return folder


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history and the text of the valid export rows: renamed, cast and merged by the extract loader, duplicates kept."""
    history = extracts.load_transactions(spark, [table_path(tables_dir, "retail_lines")], "parquet")
    delivered = exports.valid_export_text(read_extract_rows(spark, tables_dir))
    return extracts.merge_lines([history, extracts.to_lines(delivered, exports.RENAMED)])


def load_monthly_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the export rows, append new good rows to the monthly-partitioned line table, return the table."""
    folder = _load_exports(spark, tables_dir)
    return exports.read_loaded_lines(spark, f"{folder}/lines")


def quarantine_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exports as load_monthly_exports does and return the quarantined keys with their reason."""
    folder = _load_exports(spark, tables_dir)
    return exports.read_quarantine(spark, f"{folder}/quarantine").select("source_file", "line_no", "reason")


def extract_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.extract_file_report(read_extract_rows(spark, tables_dir))


def merge_lines_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history plus the validated export rows as one line table, repeats kept."""
    loaded = exports.loaded_export_rows(read_extract_rows(spark, tables_dir))
    return reports.merge_lines_history(_lines(spark, tables_dir), loaded, job_dir(spark, "merge_lines_history", tables_dir))


def withdraw_export_file(spark: SparkSession, tables_dir: str, source_file: str = "export_2012-03_s000.csv") -> DataFrame:
    """Load history and exports into one line table, take one export file out again, and return monthly revenue before and after."""
    base = job_dir(spark, "withdraw_export_file", tables_dir)
    line_table.start_line_table(_lines(spark, tables_dir), base)
    line_table.add_export_files(read_extract_rows(spark, tables_dir), base)
    before = line_table.read_line_table(spark, base)
    line_table.withdraw_export_file(spark, base, source_file)
    return withdrawals.revenue_without_file(before, source_file)


def load_exports_as_files_arrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the export files through validation into the line table; return what is loaded so far."""
    out = job_dir(spark, "load_exports_as_files_arrive", tables_dir)
    stream_exports.load_exports_stream(spark, table_path(tables_dir, "extract_rows"), out)
    return exports.read_loaded_lines(spark, f"{out}/lines")


# Writing results


def retail_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sixteen report analyses, publish all results together, and return their row counts."""
    return reports.refresh_reports(_lines(spark, tables_dir), job_dir(spark, "retail_report_refresh", tables_dir))


def refresh_from_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load exports and feed, publish one table of all lines with the sixteen reports, and read the newest monthly report."""
    lines = combined.combined_lines(
        _lines(spark, tables_dir), load_monthly_exports(spark, tables_dir), ingest_line_feed(spark, tables_dir)
    )
    folder = job_dir(spark, "refresh_from_all_sources", tables_dir)
    combined.publish_all(lines, folder)
    return newest_table(spark, folder, "monthly_revenue_growth")


def export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per country as CSV with one folder per country, read back from the files."""
    report = trends.country_monthly_revenue(_lines(spark, tables_dir))
    return report_files.export_report(report, job_dir(spark, "export_report", tables_dir), "csv", ["country"])


def export_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.export_monthly_report(_lines(spark, tables_dir), job_dir(spark, "export_monthly_report", tables_dir))


def customer_segment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.export_customer_segments(_lines(spark, tables_dir), job_dir(spark, "customer_segment_export", tables_dir))


# Upserts from the feed


def upsert_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upserts.upsert_product_master(
        _lines(spark, tables_dir), read_line_feed(spark, tables_dir), job_dir(spark, "upsert_product_master", tables_dir)
    )


def upsert_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upserts.upsert_customer_totals(
        _lines(spark, tables_dir), read_line_feed(spark, tables_dir), job_dir(spark, "upsert_customer_totals", tables_dir)
    )


# Streams over the feed


def _feed(tables_dir: str) -> str:
    return table_path(tables_dir, "line_feed")


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    out = job_dir(spark, "ingest_line_feed", tables_dir)
    feed.ingest_feed(spark, _feed(tables_dir), out)
    return out


def ingest_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into the line table once per event; return the ingested events."""
    return feed.ingested_lines(spark, _ingest(spark, tables_dir))


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose earliest arrival came more than an hour after the invoice time (written by the ingest stream)."""
    return feed.late_events(spark, _ingest(spark, tables_dir))


def stream_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered two or more times (tracked by the ingest stream)."""
    return feed.repeated_deliveries(spark, _ingest(spark, tables_dir))


def stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_monthly_revenue", tables_dir)
    feed.monthly_revenue_stream(spark, _ingest(spark, tables_dir), out)
    return feed.monthly_revenue_result(spark, out)


def stream_country_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_country_hourly_revenue", tables_dir)
    feed.country_hourly_revenue_stream(spark, _ingest(spark, tables_dir), out)
    return feed.country_hourly_revenue_result(spark, out)


def stream_hourly_revenue_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_hourly_revenue_with_watermark", tables_dir)
    feed.hourly_revenue_with_watermark_stream(spark, _feed(tables_dir), out)
    return feed.hourly_revenue_with_watermark_result(spark, out)


def stream_customer_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_customer_first_seen", tables_dir)
    feed.customer_first_seen_stream(spark, _ingest(spark, tables_dir), out)
    return feed.customer_first_seen_result(spark, out)


def stream_daily_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_daily_top_products", tables_dir)
    feed.daily_product_revenue_stream(spark, _ingest(spark, tables_dir), out)
    return feed.daily_top_products_result(spark, out)


def stream_customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_customer_sessions", tables_dir)
    feed.customer_slots_stream(spark, _ingest(spark, tables_dir), out)
    return feed.customer_sessions_result(spark, out)


def stream_quiet_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the feed after history and exports, and return every silence of 30 days with the purchase that ended it."""
    out = job_dir(spark, "stream_quiet_customers", tables_dir)
    earlier = combined.combined_lines(_lines(spark, tables_dir), load_monthly_exports(spark, tables_dir))
    silence.quiet_customers_stream(spark, earlier, _ingest(spark, tables_dir), out)
    return silence.quiet_customers_result(spark, out)
