"""Versioned snapshots: write a set of tables, then publish them all at once.

A job writes every table of one run into a fresh version folder and, last,
a small commit marker. Readers take the newest version that has a marker,
so a run that fails half-way is never seen ("all results or none"), and a
new run replaces the previous one for every reader without deleting files.
Version names start with the UTC time in milliseconds, so they sort in time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_committed"


def new_version(base: str) -> str:
    """A fresh, not yet published version folder under `base`."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{base}/v{int(now.timestamp() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version_dir: str) -> None:
    """Publish a version: write its marker after all of its tables."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version_dir, now)], "version string, committed_at timestamp_ntz").coalesce(1).write.json(
        f"{version_dir}/{_MARKER}"
    )


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest published version folder, or None before the first commit."""
    try:
        markers = spark.read.schema("version string, committed_at timestamp_ntz").json(f"{base}/v*/{_MARKER}")
        row = markers.agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    return row["v"] if row else None


def newest_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table `name` of the newest published version under `base`, for readers of reports."""
    version = latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"nothing is published under {base}")
    return spark.read.parquet(f"{version}/{name}")


def read_table(spark: SparkSession, version_dir: str, name: str, schema) -> DataFrame:
    """One table of a version, with its declared schema."""
    return spark.read.schema(schema).parquet(f"{version_dir}/{name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark can list `path` (a file or a folder)."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False
