"""Exports for reporting tools: every value survives each format, and a new export replaces the last."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from tillroll.sources import snapshots
from tillroll.sources.report_files import export_report, read_report

SCHEMA = "country string, note string, n bigint, price decimal(18,3), share double, day date, at timestamp_ntz"
# Deliberately awkward text, made up for the test.
TEXTS = [
    None, "", " ", " France ", "france", "France", 'say "hi", twice', "a/b=c%20", "two\nlines", "cr\rhere", "crlf\r\nend", "É ô", "007",
    "2011-01-02", "\\", "\\N", "\\\\N", "null", "__HIVE_DEFAULT_PARTITION__", '"', ",", "#x", "NaN",
]


def _rows():
    at = dt.datetime(2011, 12, 9, 12, 50, 1, 234567)
    rows = [(t, TEXTS[-i - 1], i, Decimal("1.005") * i, i / 3, at.date(), at) for i, t in enumerate(TEXTS)]
    return [*rows, rows[0], ("France", None, None, None, None, None, None)]


@pytest.mark.parametrize("format", ["parquet", "csv", "json"])
@pytest.mark.parametrize("folders", [[], ["country"]])
def test_every_value_survives(spark, format, folders):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = export_report(spark.createDataFrame(_rows(), SCHEMA), base, format, folders)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in spark.createDataFrame([], SCHEMA).schema]
    assert Counter(map(tuple, out.collect())) == Counter(_rows())


def test_a_new_export_replaces_the_last(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        snapshots.newest_table(spark, base, "report")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    export_report(first, base, "csv", ["k"])
    export_report(first.where("k = 'b'"), base, "csv", ["k"])
    assert [tuple(r) for r in read_report(spark, base, first.schema, "csv").collect()] == [("b", 2)]
    export_report(first.where("k = 'a'"), base)
    assert [tuple(r) for r in snapshots.newest_table(spark, base, "report").collect()] == [("a", 1)]


def test_what_a_format_cannot_hold_is_refused(spark):
    with pytest.raises(ValueError):
        export_report(spark.range(1).selectExpr("array(id) AS a"), "/tmp/unused", "csv")
    with pytest.raises(ValueError):
        export_report(spark.range(1), "/tmp/unused", "xlsx")
