"""Readers for the stored tables, always with an explicit schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Reading with the declared schema (no inference) keeps
column types stable and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import EXTRACT_SCHEMA, FEED_SCHEMA, LINE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines in the eight-column line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded invoice-line history."""
    return read_lines(spark, table_path(tables_dir, "retail_lines"))


def read_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text rows of the delivered monthly export files."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(table_path(tables_dir, "extract_rows"))


def read_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The till feed as a static table (every delivery, in arrival order)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "line_feed"))
