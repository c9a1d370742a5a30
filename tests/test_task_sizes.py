"""The memory of one task stays the same when tables grow."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.lines import line, lines_df
from tillroll.plans import common, quality
from tillroll.plans.quality import data_quality_summary, repeated_line_report


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_lines_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "LINES_PER_TASK", 10)
    lines = lines_df(spark, [line(quantity=i // 2) for i in range(360)])
    assert repeated_line_report(lines.drop("invoice").selectExpr("'I1' AS invoice", "*")).count() == 180
    for query in (repeated_line_report, data_quality_summary):
        assert ", 37), REPARTITION_BY_NUM" in plan_of(query(lines))


def test_lines_are_compared_without_sorting_them_for_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(common, "LINES_PER_TASK", 1)
    lines = lines_df(spark, [line(quantity=i // 2) for i in range(600)]).selectExpr("* EXCEPT (invoice)", "'I1' AS invoice")
    report = repeated_line_report(lines)
    assert ", 200), REPARTITION_BY_NUM" in plan_of(report) and report.count() == 300
    monkeypatch.setattr(quality, "UNSORTED_TASKS", 20)
    assert ", 30), REPARTITION_BY_NUM" in plan_of(repeated_line_report(lines))
