"""Comparison of two tables of invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import LINE_COLUMNS


def line_differences(history: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Lines that occur a different number of times in two tables, with both numbers.

    Two rows are the same line if all eight columns are equal, a NULL being equal to a
    NULL. Both tables go through one aggregate: copies are counted before the shuffle,
    and there is no join whose keys could be skewed or NULL.
    """
    both = history.select(*LINE_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        redelivered.select(*LINE_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    old, new = F.col("history_copies"), F.col("redelivered_copies")
    return (
        both.groupBy(*LINE_COLUMNS)
        .agg(F.sum("old").alias("history_copies"), F.sum("new").alias("redelivered_copies"))
        .where(old != new)
        .withColumn("change", F.when(new == 0, "lost").when(old == 0, "added").otherwise("repeated differently"))
    )
