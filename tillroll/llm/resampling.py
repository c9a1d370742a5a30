"""Documents drawn so that their words resemble those of a target text collection.

Each document is scored by the mean gain of its features: how much more frequent
a feature's hash bucket is in the target than in the documents. The gains are one
array, looked up for all features of a text at once. Gumbel noise fixed by the id
turns "the highest scores" into a draw with odds by score. The lowest score that
still gets in is found without sorting all documents: partitions report the median
of what they have left, the medians' median (weighted by how much is left) splits
the rest, and at least a quarter of it falls away each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

LAST_ID = (1 << 63) - 1  # stands for a null id, which counts as the largest
PIECE_BYTES = 1 << 20
KEY = ["loss", "id", "tie"]  # ascending: the best document first
#: What no word holds becomes a space; A-Z become lower case. Bytes above 127 belong to words.
WORD_BYTES = bytes(
    b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def feature_buckets(text: bytes, buckets: int, longest: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Per piece of a UTF-8 text: its words, and the bucket of every run of 1 to `longest` words that ends in it."""
    text, at, before = text.translate(WORD_BYTES), 0, []
    while at < len(text):
        end = len(text) if len(text) - at <= PIECE_BYTES else text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        found, known, at = list(map(crc32, new)), before + new, end
        for n in range(2, longest + 1):
            found += [crc32(b" ".join(known[i - n : i])) for i in range(max(n, len(before) + 1), len(known) + 1)]
        before = known[len(known) - longest + 1 :] if longest > 1 else []
        yield len(new), np.array(found, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for part in parts:
            for text in part["text"]:
                for _, found in feature_buckets(text or b"", buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # `buckets` rows at most
        out[bucket] = n
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, one added to every count; floored."""
    s, t, n = int(docs.sum()), int(target.sum()), len(docs)
    return np.array([
        math.floor(1000 * math.log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n)))) for a, b in zip(docs, target, strict=True)
    ], np.int64)


def _is(order: str, key: tuple[int, ...]) -> Column:
    here, there = F.struct(*KEY), F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(KEY, key, strict=True)))
    return {"below": here < there, "at": here == there, "above": here > there}[order]


def cutoff_key(keys: DataFrame, k: int, finish_rows: int = 1000) -> tuple[int, ...]:
    """The k-th smallest (loss, id, tie), for k from 1 to the number of rows. All columns are long and never null.

    The last `finish_rows` rows are sorted here, on the driver.
    """

    def median(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = pd.concat([pd.DataFrame(columns=KEY, dtype="int64"), *parts])
        if len(left):
            order = np.lexsort([left[c].to_numpy() for c in reversed(KEY)])
            yield left.iloc[[order[(len(left) - 1) // 2]]].assign(n=len(left))

    keys = keys.select(*KEY)
    while True:
        medians = sorted(tuple(r) for r in keys.mapInPandas(median, "loss long, id long, tie long, n long").collect())
        sizes = np.cumsum([m[-1] for m in medians])
        if sizes[-1] <= finish_rows:
            return sorted(tuple(r) for r in keys.collect())[k - 1]
        pivot = medians[int(np.searchsorted(sizes, (sizes[-1] + 1) // 2))][:-1]
        below, at = keys.agg(F.count_if(_is("below", pivot)), F.count_if(_is("at", pivot))).first()
        if below < k <= below + at:
            return pivot
        keys = keys.where(_is("below" if k <= below else "above", pivot)).checkpoint()
        k -= 0 if k <= below else below + at


def with_rank(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `rank`, the position from 1 in the whole table's order. Sorted by all executors."""
    place = F.col("__place")
    rows = rows.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("__part", F.shiftright(place, 33))
    # One row per partition.
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("__part").agg(F.count("*").alias("n"))
    parts = parts.select("__part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__earlier"))
    rank = F.col("__earlier") + place.bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(parts), "__part").withColumn("rank", rank).drop("__place", "__part", "__earlier")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
    longest: int = 1, seed: int = 2024,
) -> DataFrame:
    """`doc_id`, `n_features`, `weight`, `score` and `rank` of every row of `docs`; `rank` is null unless it is drawn.

    Both tables have a `text`. Features are runs of 1 to `longest` words. `percent` of
    the documents with at least `least_words` words are drawn, those with the highest
    scores; equal scores go by the smaller id, then by the text's hash. A null text has
    no words, and a document without words weighs 0. A null id is the largest and draws
    its noise as the text "null". Repeated rows each count. Other columns are not read.
    """
    shared_dir(docs.sparkSession)  # names the checkpoint folder
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 3), np.int64)
        for i, text in enumerate(texts):
            for words, found in feature_buckets(text or b"", buckets, longest):
                out[i] += words, len(found), gains[found].sum()
        out[:, 2] //= np.maximum(out[:, 1], 1)
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    h = F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = (
        docs.select("doc_id", F.xxhash64("text").alias("tie"), weigh(F.col("text").cast("binary")).alias("w"))
        .select("doc_id", "tie", "w.*", (F.col("w.weight") + noise).alias("score"))
        .withColumns({"loss": -F.col("score"), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))})
        .checkpoint()
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = F.col("n_words") >= least_words
    k = scored.where(eligible).count() * percent // 100
    if k == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    inside = eligible & ~_is("above", cutoff_key(scored.where(eligible), k))
    # Rows equal in the whole key can be more than there is room for.
    rank = F.when(F.col("rank") <= k, F.col("rank"))
    drawn = with_rank(scored.where(inside), KEY).select(*columns, rank.alias("rank"))
    return drawn.unionByName(scored.where(~inside).select(*columns, F.lit(None).cast("long").alias("rank")))
