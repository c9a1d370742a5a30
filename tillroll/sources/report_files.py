"""Result tables written for reporting tools as Parquet, CSV or JSON, and read back without loss.

Each export is a new version below the given folder, and readers see only the
newest complete one; files of earlier exports are never touched. Every column
stays in the files. Partition folders carry copies of their columns (`by_<name>`,
URL-encoded), because a folder name cannot tell an empty text from a missing one.

In CSV, a missing value is `\\N`, and text that begins with a backslash gets one more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import snapshots

_OPTIONS = {
    "parquet": {},
    "json": {"lineSep": "\n"},
    "csv": {
        "header": True, "nullValue": "\\N", "emptyValue": "", "escape": '"', "multiLine": True, "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quoteAll": True, "enforceSchema": False,
    },
}
_TABLE = "report"


def _as_text(field: T.StructField, format: str) -> bool:
    """Whether a column is written as text, because the format's own notation would cut it."""
    if format == "csv":
        if isinstance(field.dataType, (T.BinaryType, T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            raise ValueError(f"CSV cannot hold column {field.name}: {field.dataType.simpleString()}")
        return True
    return format == "json" and isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType))


def _folder(column: str) -> Column:
    """A value as an ASCII folder name, as every file system and locale accepts it.

    Spark itself puts missing and empty values into one default folder, so text equal to that folder's name goes there too.
    """
    name = F.url_encode(F.col(f"`{column}`").cast("string"))
    return F.when(~name.isin("", "__HIVE_DEFAULT_PARTITION__"), name)


def export_report(df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` below `path` in place of the previous export there, and return what is read back."""
    if format not in _OPTIONS:
        raise ValueError(f"format must be one of {sorted(_OPTIONS)}")

    def written(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        value = value.cast("string") if _as_text(field, format) else value
        if format == "csv" and isinstance(field.dataType, T.StringType):
            value = F.when(value.startswith("\\"), F.concat(F.lit("\\"), value)).otherwise(value)
        return value.alias(field.name)

    version = snapshots.new_version(path)
    folders = [_folder(c).alias(f"by_{c}") for c in partition_by]
    out = df.select(*map(written, df.schema.fields), *folders)
    out.write.format(format).options(**_OPTIONS[format]).partitionBy(*(f"by_{c}" for c in partition_by)).save(f"{version}/{_TABLE}")
    snapshots.commit(df.sparkSession, version)
    return read_report(df.sparkSession, path, df.schema, format)


def read_report(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet") -> DataFrame:
    """The newest export below `path`, with the columns and types of `schema`."""
    version = snapshots.latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is exported to {path}")
    stored = T.StructType([T.StructField(f.name, T.StringType() if _as_text(f, format) else f.dataType) for f in schema.fields])

    def value(field: T.StructField) -> Column:
        stored = F.col(f"`{field.name}`")
        if format == "csv" and isinstance(field.dataType, T.StringType):
            stored = F.when(stored.startswith("\\"), F.substring(stored, F.lit(2), F.char_length(stored))).otherwise(stored)
        return stored.cast(field.dataType).alias(field.name)

    files = spark.read.format(format).schema(stored).options(**_OPTIONS[format]).load(f"{version}/{_TABLE}")
    return files.select(*map(value, schema.fields))
