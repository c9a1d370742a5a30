"""Export files enter the line table once and leave it without a trace."""

from __future__ import annotations

import tempfile

from tests.helpers import assert_same_rows, spark_rows
from tests.lines import line, lines_df
from tillroll.plans.trends import monthly_revenue
from tillroll.plans.withdrawals import revenue_without_file
from tillroll.schema import EXTRACT_SCHEMA, LINE_COLUMNS
from tillroll.sources import line_table


def delivered(file: str, no: int, invoice: str, quantity: str = "2", date: str = "1/15/2010 12:00"):
    """A made-up export row."""
    return (file, no, invoice, "P1", "mug", quantity, date, "10", "c1", "UK")


def test_a_file_can_be_withdrawn_and_delivered_again(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    history = lines_df(spark, [line(invoice="1", quantity=2), line(invoice="1", quantity=2), line(ts="2010-02-01")])
    rows = [delivered("a", 1, "1"), delivered("a", 2, "2"), delivered("a", 2, "2"), delivered("a", 3, "3", date="3/1/2010 9:00"), delivered("b", 1, "2"), delivered("b", 2, "4", "x")]
    raw = spark.createDataFrame(rows, EXTRACT_SCHEMA)

    def table():
        return line_table.read_line_table(spark, base)

    line_table.start_line_table(history, base)
    line_table.add_export_files(raw.where("source_file = 'b'"), base)
    without = spark_rows(table())
    line_table.add_export_files(raw, base)
    line_table.add_export_files(raw, base)
    line_table.start_line_table(history, base)
    full = table()
    loaded = spark_rows(full)
    assert len(without[1]) == 4 and len(loaded[1]) == 7
    report = revenue_without_file(full, "a")
    assert {tuple(map(str, r)) for r in report.collect()} == {
        ("2010-01", "2", "2", "100.00", "60.00"), ("2010-02", "1", "1", "10.00", "10.00"), ("2010-03", "1", "0", "20.00", "None"),
    }
    for _ in range(2):
        line_table.withdraw_export_file(spark, base, "a")
        assert_same_rows(spark_rows(table()), without)
    after = report.where("orders_after > 0").selectExpr("year_month", "orders_after total_orders", "revenue_after total_revenue")
    assert_same_rows(spark_rows(after), spark_rows(monthly_revenue(table().select(*LINE_COLUMNS))))
    line_table.withdraw_export_file(spark, base, "never loaded")
    line_table.add_export_files(raw, base)
    assert_same_rows(spark_rows(table()), loaded)
