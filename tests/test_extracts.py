"""Loading per-period extracts: renaming, strict casting, merging with duplicates kept.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.schema import EXTRACT_SCHEMA, LINE_SCHEMA
from tillroll.sources.extracts import load_transactions

D = Decimal
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"


def write_csv(folder: str, name: str, body: str) -> str:
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + body)
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_periods_are_renamed_cast_and_merged_with_duplicates(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = write_csv(
        folder,
        "2009.csv",
        "489434,85048,LED LIGHT ,12,12/1/2009 7:45,6.95,13085.0,United Kingdom\n"
        "C489449,22087,PAPER BUNTING,-12,12/1/2009 10:33,2.95,16321,Australia\n"
        "489436,21755,,1,2009-12-01 09:06:00,5.45,,United Kingdom\n",
    )
    second = write_csv(
        folder,
        "2010.csv",
        # The same line delivered again in the next period's extract.
        "489434,85048,LED LIGHT ,12,12/1/2009 7:45,6.95,13085.0,United Kingdom\n"
        '536365,"71053","WHITE, METAL LANTERN",6,2010-12-01 08:26,3.39,17850,United Kingdom\n',
    )
    df = load_transactions(spark, [first, second], format="csv")
    assert df.schema == LINE_SCHEMA
    led = ("489434", "85048", "LED LIGHT ", 12, dt.datetime(2009, 12, 1, 7, 45), D("6.950"), "13085", "United Kingdom")
    assert rows(df) == sorted(
        [
            led,
            led,
            ("C489449", "22087", "PAPER BUNTING", -12, dt.datetime(2009, 12, 1, 10, 33), D("2.950"), "16321", "Australia"),
            ("489436", "21755", None, 1, dt.datetime(2009, 12, 1, 9, 6), D("5.450"), None, "United Kingdom"),
            ("536365", "71053", "WHITE, METAL LANTERN", 6, dt.datetime(2010, 12, 1, 8, 26), D("3.390"), "17850", "United Kingdom"),
        ],
        key=repr,
    )


def test_parquet_extract_with_numeric_ids_and_zoned_times(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = spark.createDataFrame(
        [("489434", "85048", "LED", 12, dt.datetime(2009, 12, 1, 7, 45), 6.95, 13085.0, "United Kingdom")],
        "Invoice string, StockCode string, Description string, Quantity long, InvoiceDate timestamp, "
        "Price double, `Customer ID` double, Country string",
    )
    src.write.parquet(f"{folder}/2009")
    got = rows(load_transactions(spark, [f"{folder}/2009"]))
    assert got == [("489434", "85048", "LED", 12, dt.datetime(2009, 12, 1, 7, 45), D("6.950"), "13085", "United Kingdom")]


def test_own_column_names(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/p.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("inv,code,text,qty,when,unit,who,where\nA1,P1,mug,2,1/31/2011 23:59,1.5,c9,France\n")
    mapping = {
        "inv": "invoice", "code": "stockcode", "text": "description", "qty": "quantity",
        "when": "invoice_timestamp", "unit": "price_numeric", "who": "customer_id", "where": "country",
    }
    got = rows(load_transactions(spark, [path], format="csv", columns=mapping))
    assert got == [("A1", "P1", "mug", 2, dt.datetime(2011, 1, 31, 23, 59), D("1.500"), "c9", "France")]


@pytest.mark.parametrize(
    "line",
    [
        "1,P1,mug,two,12/1/2009 7:45,1.0,c1,UK\n",  # quantity not an integer
        "1,P1,mug,2,13/45/2009 7:45,1.0,c1,UK\n",  # no such date
        "1,P1,mug,2,12/1/2009 7:45,1.2.3,c1,UK\n",  # price not a number
    ],
)
def test_unreadable_values_stop_the_load(spark, line):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = write_csv(folder, "bad.csv", line)
    with pytest.raises(Exception, match="unreadable"):
        load_transactions(spark, [path], format="csv").collect()


def test_missing_columns_are_named(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/p.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Invoice,StockCode\n1,P1\n")
    with pytest.raises(ValueError, match="quantity"):
        load_transactions(spark, [path], format="csv")


HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"


@pytest.mark.parametrize(
    "row",
    [
        "I1,P1,mug,1,12/1/2009 7:45",  # ends early
        "I1,P1,mug,12.7,12/1/2009 7:45,2.5,c1,UK",
        "I1,P1,mug,1,12/1/2009 7:45,1.23456,c1,UK",
    ],
)
def test_values_that_would_be_lost_raise(spark, tmp_path, row):
    (tmp_path / "extract.csv").write_text(HEADER + "I0,P1,mug,1,12/1/2009 7:45,2.5,c1,UK\n" + row + "\n")
    with pytest.raises(Exception, match="Malformed|MALFORMED|unreadable"):
        load_transactions(spark, [str(tmp_path / "extract.csv")], format="csv").collect()


def test_numbers_of_any_type_keep_their_digits(spark, tmp_path):
    typed = "'I1' invoice, 'P1' stockcode, 'mug' description, timestamp_ntz'2010-01-01 10:00' invoice_timestamp, 'c1' customer_id, 'UK' country"
    for n, (quantity, price, whole) in enumerate([("12.0D", "0.065D", True), ("12", "float(0.065)", True), ("12.7D", "1D", False), ("1", "1.23456D", False)]):
        path = str(tmp_path / str(n))
        spark.sql(f"select {typed}, {quantity} quantity, {price} price_numeric").write.parquet(path)
        if whole:
            assert str(load_transactions(spark, [path]).first()["price_numeric"]) == "0.065"
        else:
            with pytest.raises(Exception, match="unreadable"):
                load_transactions(spark, [path]).collect()


def test_history_is_merged_with_the_text_of_valid_export_rows(spark, tmp_path):
    stored = ("1", "P1", "mug", 2, dt.datetime(2011, 12, 1, 7, 45), D("1.500"), "9", "France")
    spark.createDataFrame([stored, stored], LINE_SCHEMA).write.parquet(str(tmp_path / "retail_lines.parquet"))
    sold = ("2", "P1", " mug ", "3", "12/13/2011 7:05", "0.065", "9.0", " France")
    delivered = [
        ("a.csv", 2, *sold), ("a.csv", 2, *sold),  # the file came twice
        ("a.csv", 3, *sold),
        ("a.csv", 4, "3", "P1", "", "-1", "1/2/2012 17:30", "2.0", "", "France"),
        ("a.csv", 5, "4", "P1", "mug", "1O", "1/2/2012 17:30", "2.0", "", "France"),
        ("a.csv", 6, "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"),
    ]
    spark.createDataFrame(delivered, EXTRACT_SCHEMA).write.parquet(str(tmp_path / "extract_rows.parquet"))
    new = ("2", "P1", "mug", 3, dt.datetime(2011, 12, 13, 7, 5), D("0.065"), "9", "France")
    returned = ("3", "P1", None, -1, dt.datetime(2012, 1, 2, 17, 30), D("2.000"), None, "France")
    found = jobs.load_transactions(spark, str(tmp_path))
    assert found.schema == LINE_SCHEMA
    assert rows(found) == sorted([stored, stored, new, new, returned], key=repr)
