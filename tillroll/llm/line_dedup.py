"""Removal of lines that earlier documents already hold, with levelled runs of line hashes.

The lines seen so far are kept as runs: tables of 128-bit line hashes with the
smallest id that holds each, bucketed and sorted by hash. A new batch of
documents is merge-anti-joined with every run, and the lines that are new become
a run of level 0. When a level has `fanout` runs they are merged into one run of
the next level, so there are only logarithmically many. Hashes are the runs'
only content, and batches are taken in ascending id order.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir

BLANKS = " \t\n\x0b\f\r"
LAST_ID = (1 << 63) - 1  # stands for a null id, which counts as the largest


def line_key(line: Column) -> Column:
    """The line without blanks at both ends and with A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key_hash(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")]


def line_positions(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """`doc`, `text_hash`, `pos`, `h1`, `h2` of every line whose key has `least_chars` code points or more."""
    return (
        docs.select(
            F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
            F.xxhash64("text").alias("text_hash"),
            F.posexplode(F.transform(F.split("text", "\n", -1), line_key)).alias("pos", "key"),
        )
        .where(F.char_length("key") >= least_chars)
        .select("doc", "text_hash", "pos", *_key_hash(F.col("key")))
    )


class LineRuns:
    """The lines of all batches added so far, as levelled sorted runs in the shared folder."""

    def __init__(self, spark: SparkSession, fanout: int = 4, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(t) for level in self.levels for t in level]

    def add(self, lines: DataFrame) -> None:
        """Store the lines of a batch that no run holds. The batch's ids must not be below earlier ones."""
        first = lines.groupBy("h1", "h2").agg(F.min("doc").alias("owner"))
        fresh = reduce(lambda new, run: new.join(run, ["h1", "h2"], "left_anti"), self.runs(), first)
        self.levels[0].append(self._write(fresh))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged = reduce(DataFrame.unionByName, [self.spark.table(t) for t in self.levels[level]])
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(merged))
                self.levels[level] = []

    def _write(self, run: DataFrame) -> str:
        self.written += 1
        table = f"{self.name}_{self.written}"
        (
            run.repartition(self.buckets, "h1", "h2")
            .write.bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2")
            .option("path", f"{shared_dir(self.spark)}/tillroll/{self.name}/{self.written}")
            .saveAsTable(table)
        )
        return table


def repeated_lines(docs: DataFrame, least_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """`doc`, `text_hash` and `drop`: the sorted positions of each document's lines to be removed."""
    spark = docs.sparkSession
    lines = line_positions(docs, least_chars).checkpoint()
    cuts = lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    runs = LineRuns(spark, fanout)
    for low, high in zip(bounds, bounds[1:], strict=False):
        batch = lines
        batch = batch if low is None else batch.where(F.col("doc") > low)
        batch = batch if high is None else batch.where(F.col("doc") <= high)
        runs.add(batch)
    owners = reduce(DataFrame.unionByName, runs.runs())
    return (
        lines.join(owners, ["h1", "h2"])
        .where("doc > owner")
        .groupBy("doc", "text_hash")
        .agg(F.array_sort(F.collect_set("pos")).alias("drop"))
    )


def dedupe_lines(docs: DataFrame, least_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """`docs` with repeated lines removed from `text`, plus `n_lines` (before) and `n_dropped`.

    A line whose key (see `line_key`) has at least `least_chars` code points stays
    only in the document with the smallest id among those that hold it, there as
    often as it occurs. Null texts count as one empty line and come back empty. A
    null id counts as the largest id; rows with equal ids count as one document.
    """
    drops = repeated_lines(docs, least_chars, batches, fanout)
    name = "__line_dedup_"
    keyed = docs.withColumns({
        f"{name}doc": F.coalesce("doc_id", F.lit(LAST_ID)), f"{name}hash": F.xxhash64("text"),
    })
    drops = drops.select(F.col("doc").alias(f"{name}doc"), F.col("text_hash").alias(f"{name}hash"), F.col("drop").alias(f"{name}drop"))
    lines, drop = F.split(F.coalesce("text", F.lit("")), "\n", -1), F.col(f"{name}drop")
    # What lies between two removed lines stays as a piece: linear in the lines and in the removed ones.
    ends = F.concat(drop, F.array(F.size(lines)))
    pieces = F.zip_with(F.concat(F.array(F.lit(-1)), drop), ends, lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return (
        keyed.join(drops, [f"{name}doc", f"{name}hash"], "left")
        .withColumns({
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(F.size(drop), F.lit(0)).cast("long"),
            "text": F.when(drop.isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(pieces), "\n")),
        })
        .drop(f"{name}doc", f"{name}hash", f"{name}drop")
    )
