"""Schemas of the invoice-line table, the raw export rows and the line feed."""

from pyspark.sql import types as T

# The eight columns of one invoice line, in table order.
LINE_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoice_timestamp",
    "price_numeric",
    "customer_id",
    "country",
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_timestamp", T.TimestampNTZType()),
        T.StructField("price_numeric", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Raw rows of the delivered CSV exports: every field is still text.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# The order in which a delivered CSV export names its columns.
EXPORT_CSV_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

# One delivered event of the till feed: an invoice line plus its event id and arrival time.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
        *LINE_SCHEMA.fields,
    ]
)

# Loaded export rows keep their file and line number beside the eight line columns.
LOADED_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *LINE_SCHEMA.fields,
    ]
)
