"""Plan shape: no Python in the hot path, per-task top-k before shuffles, filters in the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

from tillroll import jobs

READ_ONLY = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "tillroll.jobs" and not name.startswith("_")
    and not any(w in name for w in ("stream", "ingest", "load", "quarantine", "merge", "refresh", "export", "upsert"))
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_python_udfs(spark, sf0001):
    for name in READ_ONLY:
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    for name in ("top_products_by_country", "top_customers_by_country_month", "latest_product_description"):
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert "WindowGroupLimit" in text, name


def test_valid_sale_filter_reaches_the_scan(spark, sf0001):
    text = plan(jobs.customer_totals(spark, sf0001))
    assert "isnotnull(customer_id" in text and "(quantity" in text
    assert "description" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_quartiles_use_no_single_partition_window(spark, sf0001):
    text = plan(jobs.customer_revenue_quartiles(spark, sf0001))
    assert "ntile" not in text.lower()


def test_seasonal_profile_scans_the_lines_once(spark, sf0001):
    text = plan(jobs.revenue_seasonality(spark, sf0001))
    assert text.count("FileScan parquet") == 1
    assert "isnotnull(customer_id" in text and "(quantity" in text


def test_country_rankings_read_only_the_columns_they_use(spark, sf0001):
    text = plan(jobs.country_order_value_ranking(spark, sf0001))
    assert text.count("FileScan parquet") == 1
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "description" not in schema and "stockcode" not in schema
