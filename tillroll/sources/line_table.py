"""One invoice-line table of the history and delivered export files, from which a file can be withdrawn again.

Rows are written once, below ``loads/load=<id>``, and never touched afterwards. A published version of
the table is a short list: which files count from which load (no file name: the history). Adding or
withdrawing a file publishes a new list, so it moves no other rows, and readers see the table
either before or after. Loads that no list names, such as those of a failed run, don't count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import LINE_COLUMNS, LOADED_EXPORT_SCHEMA
from tillroll.sources import snapshots
from tillroll.sources.exports import KEY, loaded_export_rows

_FILES = "load string, source_file string"
_STORED = T.StructType([*LOADED_EXPORT_SCHEMA.fields, T.StructField("load", T.StringType())])


def _files(spark: SparkSession, base: str) -> DataFrame:
    version = snapshots.latest_version(spark, base)
    return spark.createDataFrame([], _FILES) if version is None else snapshots.read_table(spark, version, "files", _FILES)


def _publish(files: DataFrame, base: str) -> None:
    version = snapshots.new_version(base)
    files.coalesce(1).write.parquet(f"{version}/files")
    snapshots.commit(files.sparkSession, version)


def _write_load(rows: DataFrame, base: str) -> str:
    load = uuid.uuid4().hex
    rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in LOADED_EXPORT_SCHEMA.fields)).write.parquet(f"{base}/loads/load={load}")
    return load


def read_line_table(spark: SparkSession, base: str) -> DataFrame:
    """The newest published table: `source_file` and `line_no` (NULL for the history) and the line columns."""
    files = _files(spark, base)
    loads = files.groupBy("load").agg(F.bool_or(F.col("source_file").isNull()).alias("history")).collect()  # one row per run that loaded something

    def rows(history: bool) -> DataFrame:
        folders = [f"{base}/loads/load={r['load']}" for r in loads if r["history"] == history]
        return spark.read.schema(_STORED).option("basePath", f"{base}/loads").parquet(*folders) if folders else spark.createDataFrame([], _STORED)

    delivered = rows(False).join(files, ["load", "source_file"], "left_semi")
    return rows(True).unionByName(delivered).drop("load")


def start_line_table(history: DataFrame, base: str) -> None:
    """Write the history as the table's first rows, unless the table exists."""
    spark = history.sparkSession
    if snapshots.latest_version(spark, base) is None:
        load = _write_load(history.select(F.lit(None).alias("source_file"), F.lit(None).alias("line_no"), *LINE_COLUMNS), base)
        _publish(spark.createDataFrame([(load, None)], _FILES), base)


def add_export_files(raw: DataFrame, base: str) -> None:
    """Load the valid rows of all files in `raw` that the table doesn't hold yet; files that it holds add nothing."""
    spark = raw.sparkSession
    held = _files(spark, base)
    new = loaded_export_rows(raw.join(held.where("source_file is not null"), "source_file", "left_anti"))
    load = _write_load(new, base)
    added = spark.read.schema(_STORED).parquet(f"{base}/loads/load={load}").select(F.lit(load).alias("load"), "source_file").distinct()
    if not added.isEmpty():
        _publish(held.unionByName(added), base)


def withdraw_export_file(spark: SparkSession, base: str, source_file: str) -> None:
    """Take all rows of one file out of the table and forget it, so that a corrected delivery under its name can load."""
    files = _files(spark, base)
    if not files.where(F.col("source_file") == source_file).isEmpty():
        _publish(files.where(~F.col("source_file").eqNullSafe(source_file)), base)
