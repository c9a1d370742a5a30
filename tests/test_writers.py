"""Snapshot writers and upserts: all-or-nothing publishing, replacement, idempotence."""

from __future__ import annotations

import tempfile

from tillroll import jobs
from tillroll.plans import customers, reports, trends, upserts
from tillroll.plans.sql import text
from tillroll.session import job_dir
from tillroll.sources import snapshots
from tillroll.sources.tables import read_line_feed, read_retail_lines
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def test_report_refresh_writes_all_sixteen_and_counts_them(spark, sf0001):
    tx = read_retail_lines(spark, sf0001)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r["result_name"]: r["row_count"] for r in reports.refresh_reports(tx, base).collect()}
    assert len(counts) == 16
    assert counts["vip_customers"] == customers.vip_customers(tx).count()
    assert counts["repeat_buyer_share"] == customers.repeat_buyer_share(tx).count()
    first = snapshots.latest_version(spark, base)
    reports.refresh_reports(tx, base)
    assert snapshots.latest_version(spark, base) > first


def test_unpublished_version_is_invisible(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert snapshots.latest_version(spark, base) is None
    half_written = snapshots.new_version(base)
    spark.range(3).write.parquet(f"{half_written}/t")
    assert snapshots.latest_version(spark, base) is None
    snapshots.commit(spark, half_written)
    assert snapshots.latest_version(spark, base) == half_written


def test_monthly_export_is_partitioned_by_year(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = reports.export_monthly_report(read_retail_lines(spark, sf0001), base)
    assert out.columns[-1] == "year"
    assert all(r["year"] == int(r["year_month"][:4]) for r in out.collect())
    version = snapshots.latest_version(spark, base)
    assert len(spark.read.format("binaryFile").load(f"{version}/monthly_revenue_growth").inputFiles()) > 0


def test_upserts_equal_a_full_recompute_and_are_idempotent(spark, sf0001):
    tx, feed = read_retail_lines(spark, sf0001), read_line_feed(spark, sf0001)
    for name, fn in (("upsert_product_master", upserts.upsert_product_master), ("upsert_customer_totals", upserts.upsert_customer_totals)):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        first = spark_rows(fn(tx, feed, base))
        again = spark_rows(fn(tx, feed, base))
        expected = duck_rows(sf0001, text(name))
        assert_same_rows(first, expected)
        assert_same_rows(again, expected)


def test_all_sources_are_published_together_and_a_failed_run_stays_invisible(spark, sf0001):
    first = sorted(map(tuple, jobs.refresh_from_all_sources(spark, sf0001).collect()))
    folder = job_dir(spark, "refresh_from_all_sources", sf0001)
    lines = snapshots.newest_table(spark, folder, "lines")
    sources = [jobs.load_monthly_exports(spark, sf0001), jobs.ingest_line_feed(spark, sf0001), read_retail_lines(spark, sf0001)]
    columns = lines.columns
    assert lines.count() == sum(s.count() for s in sources)
    for source in sources:
        assert source.select(*columns).exceptAll(lines).count() == 0
    assert first == sorted(map(tuple, trends.monthly_revenue_growth(lines).collect())) and len(first) > 30
    # A run that dies after its first tables, and then a complete one.
    spark.range(1).write.parquet(f"{snapshots.new_version(folder)}/monthly_revenue_growth")
    assert snapshots.newest_table(spark, folder, "lines").count() == lines.count()
    assert sorted(map(tuple, jobs.refresh_from_all_sources(spark, sf0001).collect())) == first
