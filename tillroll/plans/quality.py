"""Line flags and data-quality reports over every stored line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_cancellation, is_valid_sale
from tillroll.plans.common import tasks_for
from tillroll.schema import LINE_COLUMNS

#: For up to so many tasks, Spark writes shuffled rows straight to files (`spark.shuffle.sort.bypassMergeThreshold`).
#: For more it first holds and sorts all rows that a task read, and a compressed file holds millions in a few MB.
UNSORTED_TASKS = 200


def classify_lines(tx: DataFrame) -> DataFrame:
    """Every line unchanged, plus cancellation, return, guest and valid-sale flags."""
    return tx.select(
        *LINE_COLUMNS,
        F.coalesce(is_cancellation(), F.lit(False)).alias("is_cancellation"),
        F.coalesce(F.col("quantity") < 0, F.lit(False)).alias("is_return"),
        F.col("customer_id").isNull().alias("is_guest"),
        F.coalesce(is_valid_sale(), F.lit(False)).alias("is_valid_sale"),
    )


def _copies(tx: DataFrame) -> DataFrame:
    """One row per distinct line (NULL equal to NULL) with its number of copies.

    Nearly all lines differ, so a task's memory grows with its lines: more lines
    make more tasks. Copies of one line take the memory of one. From UNSORTED_TASKS
    on, tasks take up to twenty times the lines before their number grows again, as
    more of them would cost the tasks that write the shuffle more memory than they save.
    """
    tasks = tasks_for(tx)
    tasks = min(tasks, max(UNSORTED_TASKS, tasks // 20))
    return tx.repartition(tasks, *LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def repeated_line_report(tx: DataFrame) -> DataFrame:
    """Lines that occur at least twice with all eight values equal, with their number of copies."""
    return _copies(tx).filter(F.col("copies") >= 2)


def data_quality_summary(tx: DataFrame) -> DataFrame:
    """One row of counts of the data problems the analyses live with."""
    c = F.col("copies")

    def lines_where(cond):
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("long")

    return _copies(tx).agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("lines"),
        lines_where(F.col("customer_id").isNull()).alias("guest_lines"),
        lines_where(F.col("quantity") < 0).alias("negative_quantity_lines"),
        lines_where(F.col("quantity") == 0).alias("zero_quantity_lines"),
        lines_where(is_cancellation()).alias("cancelled_lines"),
        lines_where(F.col("description").isNull()).alias("null_description_lines"),
        lines_where(F.col("price_numeric").isNull()).alias("null_price_lines"),
        lines_where(F.col("price_numeric") == 0).alias("zero_price_lines"),
        lines_where(F.col("price_numeric") < 0).alias("negative_price_lines"),
        lines_where(F.col("country").isNull()).alias("null_country_lines"),
        (F.coalesce(F.sum(c), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
    )
