"""Load per-period transaction extracts (Parquet or CSV) into the invoice-line schema.

Each extract names its columns as the source system does. The usual header
names of the public online-retail extracts are mapped by default; a caller
can pass its own mapping. Every extract is renamed and cast on its own and
the results are merged with a union by name, so periods whose files differ in
column names or types still meet in one schema. Text is kept as delivered
(no trimming or other cleaning), and duplicate lines are kept: a line repeated
within or across extracts counts each time, as in the loaded history.

Casting is strict. A value that is present but cannot be read (a quantity
that is not an integer, a price that is not a number, a date in neither of
the accepted layouts) stops the load with an error rather than turning into
NULL, so no line silently loses a field. Row-level validation with a
quarantine is the export loader's job (`tillroll.sources.exports`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA

# Header names of the public online-retail extracts, and the line column each becomes.
SOURCE_COLUMNS = {
    "Invoice": "invoice",
    "InvoiceNo": "invoice",
    "StockCode": "stockcode",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_timestamp",
    "Price": "price_numeric",
    "UnitPrice": "price_numeric",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Text layouts accepted for the invoice date: the extracts' month/day/year with
# hours and minutes (12/1/2009 7:45), or an ISO timestamp (2009-12-01 07:45[:00]).
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def _text(c: Column) -> Column:
    """Trimmed text of a field to be parsed; blank means missing."""
    t = F.trim(c.cast("string"))
    return F.when(t == "", None).otherwise(t)


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """`parsed`, or an error naming the value when `raw` is present but unreadable."""
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw))).otherwise(
        parsed
    )


def _timestamp(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        # A zoned timestamp is read in the session time zone (UTC in the recommended session).
        return c.cast("timestamp_ntz")
    raw = _text(c)

    def part(i: int) -> Column:
        return F.regexp_extract(raw, _US_DATE, i).cast("int")

    # Built from the digits, so the wall-clock time never passes through a time zone.
    us = F.when(
        raw.rlike(_US_DATE), F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    )
    return _strict(F.coalesce(us, raw.try_cast("timestamp_ntz")), raw, "invoice date")


def _number(c: Column, dtype: T.DataType, target: str, what: str) -> Column:
    """The number in its target type; one that would lose digits there counts as unreadable."""
    raw = c if isinstance(dtype, T.NumericType) else _text(c)
    exact = "decimal(30,6)" if isinstance(dtype, T.FloatType) else "decimal(30,10)"  # single precision has 7 digits
    value = raw.try_cast(target)
    return _strict(F.when(value == raw.try_cast(exact), value), raw, what)


def _customer(c: Column, dtype: T.DataType) -> Column:
    # Spreadsheet exports store the id as a number (13085.0); the id is its integer digits.
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c.cast("long").cast("string")
    return F.regexp_replace(c.cast("string"), r"^([0-9]+)\.0$", "$1")


def to_lines(df: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Rename one extract's columns to the line schema and cast them; extra columns are dropped."""
    mapping = dict(SOURCE_COLUMNS if columns is None else columns)
    mapping.update({c: c for c in LINE_COLUMNS if c in df.columns and c not in mapping})
    found = {target: source for source, target in mapping.items() if source in df.columns}
    missing = [c for c in LINE_COLUMNS if c not in found]
    if missing:
        raise ValueError(f"extract lacks columns for {missing}; it has {df.columns}")
    types = {f.name: f.dataType for f in df.schema.fields}

    def col(target: str) -> Column:
        return F.col(f"`{found[target]}`")

    def dtype(target: str) -> T.DataType:
        return types[found[target]]

    return df.select(
        col("invoice").cast("string").alias("invoice"),
        col("stockcode").cast("string").alias("stockcode"),
        col("description").cast("string").alias("description"),
        _number(col("quantity"), dtype("quantity"), "int", "quantity").alias("quantity"),
        _timestamp(col("invoice_timestamp"), dtype("invoice_timestamp")).alias("invoice_timestamp"),
        _number(col("price_numeric"), dtype("price_numeric"), "decimal(12,3)", "price").alias("price_numeric"),
        _customer(col("customer_id"), dtype("customer_id")).alias("customer_id"),
        col("country").cast("string").alias("country"),
    )


def merge_lines(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of the mapped extracts in the line schema, duplicates kept."""
    merged = reduce(DataFrame.unionByName, frames)
    return merged.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LINE_SCHEMA.fields])


def load_transactions(
    spark: SparkSession,
    paths: Iterable[str],
    format: str = "parquet",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the extracts at `paths` (one per period), map them to the line schema and merge them.

    format is 'parquet' or 'csv' (CSV files carry a header row and are read as
    text, so no inference pass runs over the data). Duplicates are kept. A CSV line
    with missing or extra fields raises, as does a number that the schema can't hold exactly.

    A path may be a folder holding all of one period's files: each path is one
    scan, split across tasks by file and row group, so pass one folder per
    period rather than thousands of single files.
    """
    paths = list(paths)
    if not paths:
        raise ValueError("no extract paths given")
    if format not in ("parquet", "csv"):
        raise ValueError("format must be 'parquet' or 'csv'")
    frames = []
    for path in paths:
        if format == "csv":
            raw = spark.read.options(header=True, inferSchema=False, mode="FAILFAST", columnPruning=False).csv(path)
        else:
            raw = spark.read.parquet(path)
        frames.append(to_lines(raw, columns))
    return merge_lines(frames)
