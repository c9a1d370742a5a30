"""Writing results: the report refresh, the monthly export, the CRM segment table and the merged history.

Every writer publishes a new snapshot version (see
:mod:`tillroll.sources.snapshots`) and returns what it wrote, read back from
storage, so the returned DataFrame is exactly what downstream readers see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans import cohorts, customers, markets, products, trends
from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA
from tillroll.sources import snapshots

# The sixteen analyses a report refresh runs, in the order they are written.
REPORT_ANALYSES = (
    ("repeat_buyer_share", customers.repeat_buyer_share),
    ("vip_customers", customers.vip_customers),
    ("rfm_segment_summary", customers.rfm_segment_summary),
    ("cohort_retention", cohorts.cohort_retention),
    ("monthly_revenue_growth", trends.monthly_revenue_growth),
    ("rolling_monthly_revenue", trends.rolling_monthly_revenue),
    ("top_countries", markets.top_countries),
    ("top_customers_by_country_month", trends.top_customers_by_country_month),
    ("latest_product_description", products.latest_product_description),
    ("customer_monthly_trend", trends.customer_monthly_trend),
    ("country_revenue_mix", markets.country_revenue_mix),
    ("bulk_concentration", markets.bulk_concentration),
    ("revenue_quartile_summary", customers.revenue_quartile_summary),
    ("top_products", products.top_products),
    ("top_products_by_country", products.top_products_by_country),
    ("retained_high_value_customers", customers.retained_high_value_customers),
)


def refresh_reports(tx: DataFrame, base: str) -> DataFrame:
    """Run all sixteen analyses, write each as its own table and publish them together.

    Returns one row per analysis with the row count of the written table.
    """
    spark = tx.sparkSession
    version = snapshots.new_version(base)
    for name, analysis in REPORT_ANALYSES:
        analysis(tx).write.parquet(f"{version}/{name}")
    snapshots.commit(spark, version)
    counts = [
        spark.read.parquet(f"{version}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("result_name"), "row_count"
        )
        for name, _ in REPORT_ANALYSES
    ]
    return reduce(DataFrame.unionByName, counts)


MONTHLY_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
        T.StructField("prev_revenue", T.DecimalType(18, 2)),
        T.StructField("mom_pct", T.DecimalType(18, 2)),
        T.StructField("year", T.IntegerType()),
    ]
)


def export_monthly_report(tx: DataFrame, base: str) -> DataFrame:
    """Write monthly revenue growth as Parquet partitioned by year, publish it, and read it back."""
    spark = tx.sparkSession
    version = snapshots.new_version(base)
    path = f"{version}/monthly_revenue_growth"
    growth = trends.monthly_revenue_growth(tx).withColumn("year", F.substring("year_month", 1, 4).cast("int"))
    growth.write.partitionBy("year").parquet(path)
    snapshots.commit(spark, version)
    return spark.read.schema(MONTHLY_EXPORT_SCHEMA).parquet(path)


SEGMENT_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(18, 2)),
        T.StructField("rfm_segment", T.StringType()),
        T.StructField("quartile", T.IntegerType()),
        T.StructField("quartile_segment", T.StringType()),
    ]
)


def export_customer_segments(tx: DataFrame, base: str) -> DataFrame:
    """Write the per-customer segment table sorted by customer_id and publish it as the new snapshot.

    The global sort range-partitions the files by customer_id, so a lookup of
    one customer reads one file's matching row groups.
    """
    spark = tx.sparkSession
    version = snapshots.new_version(base)
    path = f"{version}/customer_segments"
    customers.customer_segment_export(tx).orderBy("customer_id").write.parquet(path)
    snapshots.commit(spark, version)
    return spark.read.schema(SEGMENT_EXPORT_SCHEMA).parquet(path)


def merge_lines_history(history: DataFrame, loaded: DataFrame, base: str) -> DataFrame:
    """Write one invoice-line table from the history plus newly loaded lines, repeats kept.

    Each run writes a complete new version, so running the merge again never
    appends the same rows twice.
    """
    spark = history.sparkSession
    version = snapshots.new_version(base)
    path = f"{version}/lines"
    merged = history.select(*LINE_COLUMNS).unionByName(loaded.select(*LINE_COLUMNS))
    merged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LINE_SCHEMA.fields]).write.parquet(path)
    snapshots.commit(spark, version)
    return spark.read.schema(LINE_SCHEMA).parquet(path)
