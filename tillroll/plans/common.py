"""Steps several analyses share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions import is_valid_sale


LINES_PER_TASK = 200_000


def tasks_for(tx: DataFrame) -> int:
    """A number of tasks that grows with the lines, so that the memory of one task doesn't."""
    return tx.count() // LINES_PER_TASK + 1


def valid_sales(tx: DataFrame) -> DataFrame:
    """Lines with a customer and a positive quantity; nothing else is cleaned."""
    return tx.filter(is_valid_sale())
