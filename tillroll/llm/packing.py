"""Packing of tokenized documents into training sequences of fixed length, as a cutting-stock problem.

Documents longer than a sequence give whole sequences; what remains of each is
an item. Items are counted by length, and a linear program finds how often each
pattern (a set of lengths that fit into one sequence) is needed. Its columns are
generated as needed: a knapsack dynamic program finds the pattern that is worth
most at the current prices. The patterns are then filled with the documents,
ranked by length, in shards that fit in a task's memory. Items that fit no pattern
well, and the few that rounding leaves over, are laid end to end and cut.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.word_cache import library_encoder
from tillroll.session import shared_dir

STEP = 8  # lengths are counted in steps of so many tokens
SHARD_TOKENS = 1 << 25  # tokens that a task packs at a time, about
SLACK = 1e-7
CUT_COST = 0.01  # a cut item counts as so much longer


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Value and item counts of the most valuable pattern; prices[i] is for an item of size i + 1."""
    sizes = np.arange(1, len(prices) + 1)
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for space in range(1, room + 1):
        worth = prices[:space] + best[space - sizes[:space]]
        i = int(np.argmax(worth))
        best[space], last[space] = (worth[i], i + 1) if worth[i] > best[space - 1] + SLACK else (best[space - 1], 0)
    pattern, space = np.zeros(len(prices)), room
    while space:
        if last[space]:
            pattern[last[space] - 1] += 1
            space -= last[space]
        else:
            space -= 1
    return best[room], pattern


def cutting_patterns(demand: np.ndarray, room: int, tolerance: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used, to pack demand[i] items of size i + 1 into bins of size `room`.

    A bin costs 1. An item may also be cut up to fill gaps, which costs its share
    of a bin and CUT_COST on top, so patterns that waste more than that are not used.
    """
    wanted = np.flatnonzero(demand)
    n = len(wanted)
    # Slightly uneven demand: no two sizes run out at once, which would make steps of length zero.
    need = demand[wanted] + 1e-3 * np.random.default_rng(7).random(n)
    basis, inverse, times = np.eye(n), np.eye(n), need.copy()  # at first all items are cut
    cost = (wanted + 1) / room * (1 + CUT_COST)
    material = need @ (wanted + 1) / room
    for _ in range(6 * n):
        if cost @ times <= material * (1 + tolerance):
            break
        prices = np.zeros(len(demand))
        prices[wanted] = np.maximum(cost @ inverse, 0)
        value, pattern = best_pattern(prices, room)
        if value <= 1 + tolerance:
            break
        pattern = pattern[wanted]
        change = inverse @ pattern
        ratio = np.where(change > SLACK, times / np.where(change > SLACK, change, 1), np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        times -= step * change
        times[out], basis[out], cost[out] = step, pattern, 1
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    whole = cost == 1
    patterns = np.zeros((whole.sum(), len(demand)))
    patterns[:, wanted] = basis[whole]
    return patterns, np.maximum(times[whole], 0)


def fill_patterns(sizes: np.ndarray, patterns: np.ndarray, shares: np.ndarray) -> tuple[list[list[int]], list[int]]:
    """Items (indices of `sizes`) dealt into bins by pattern, and the items left over.

    `shares`: how often each pattern is wanted here. It is rounded up while items last.
    """
    order = np.argsort(sizes, kind="stable")
    edges = np.searchsorted(sizes[order], np.arange(1, patterns.shape[1] + 2))
    next_item, end = edges[:-1].copy(), edges[1:]
    bins: list[list[int]] = []
    for p in np.argsort(-shares, kind="stable"):
        used = np.flatnonzero(patterns[p])
        each = patterns[p][used].astype(np.int64)
        n = int(min(np.ceil(shares[p] - SLACK), ((end - next_item)[used] // each).min())) if len(used) else 0
        if n > 0:
            parts = [order[next_item[i] : next_item[i] + k * n].reshape(n, k) for i, k in zip(used, each, strict=True)]
            next_item[used] += each * n
            bins += np.concatenate(parts, 1).tolist()
    return bins, [int(i) for a, b in zip(next_item, end, strict=True) for i in order[a:b]]


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """`doc_id`, `n_tokens` and `ids` (little-endian, 32 bits, `end_id` last); a null text has only the end."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = library_encoder(path)
        for part in parts:
            for i in range(0, len(part), 256):
                some = part.iloc[i : i + 256]
                ids = [found + end for found in encoder.ids(some["text"].tolist())]
                yield pd.DataFrame({"doc_id": some["doc_id"], "n_tokens": [len(x) // 4 for x in ids], "ids": ids})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """One row per piece: its document, place, `ids` (little-endian, 32 bits) and checksum.

    Columns: `doc_id`, `start` (the document's ids before it), `length`, `ids`,
    `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` (gapless from 0). A
    document is its text's ids and then `end_id`; each of its ids lies in exactly
    one piece. Null texts count as empty. Rows with a null or repeated id are
    packed like any other.
    """
    spark = docs.sparkSession
    # Tokens are needed twice: counted for the linear program, then packed.
    stored = f"{shared_dir(spark)}/tillroll/tokens_{uuid.uuid4().hex}"
    tokenize(docs, tokenizer_path, end_id).withColumn("doc_id", F.col("doc_id")).write.option(
        "compression", "zstd"
    ).parquet(stored)
    tokens = spark.read.parquet(stored)
    step, room = min(STEP, length), length // min(STEP, length)
    rest = F.col("n_tokens") % length
    counted = tokens.where(rest > 0).groupBy(F.ceil(rest / step).alias("size")).count().toPandas()  # at most `room` + 1 rows
    demand = np.zeros(room)
    np.add.at(demand, counted["size"].to_numpy(np.int64).clip(1, room) - 1, counted["count"].to_numpy(float))
    patterns, times = cutting_patterns(demand, room)
    plan = spark.sparkContext.broadcast((patterns, times / max(1.0, demand.sum())))

    def pack_shard(shard: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        patterns, times = plan.value
        rows, sequence, items = [], first, []
        for d, (_, ids) in enumerate(shard):
            whole = len(ids) // 4 // length * length
            rows += [(d, start, length, sequence + i, 0) for i, start in enumerate(range(0, whole, length))]
            sequence += whole // length
            if len(ids) // 4 > whole:
                items.append((d, whole, len(ids) // 4 - whole))
        sizes = -(-np.array([n for *_, n in items], np.int64) // step)
        fits = np.flatnonzero(sizes <= room)
        bins, left = fill_patterns(sizes[fits], patterns, times * len(fits)) if len(patterns) else ([], list(range(len(fits))))
        for members in bins:
            offset = 0
            for d, start, n in (items[fits[i]] for i in members):
                rows.append((d, start, n, sequence, offset))
                offset += n
            sequence += 1
        offset = 0
        for d, start, n in (items[i] for i in [*fits[left], *np.flatnonzero(sizes > room)]):
            while n:
                taken = min(n, length - offset)
                rows.append((d, start, taken, sequence, offset))
                start, n, offset = start + taken, n - taken, offset + taken
                if offset == length:
                    sequence, offset = sequence + 1, 0
        out = pd.DataFrame(rows, columns=["doc", "start", "length", "sequence_id", "offset"])
        out["doc_id"] = pd.array([shard[d][0] for d in out["doc"]], "Int64")
        out["doc_tokens"] = [len(shard[d][1]) // 4 for d in out["doc"]]
        out["ids"] = [shard[d][1][4 * s : 4 * (s + n)] for d, s, n in zip(out["doc"], out["start"], out["length"], strict=True)]
        out["ids_crc32"] = [zlib.crc32(x) for x in out["ids"]]
        return out.drop(columns="doc"), sequence + (offset > 0)

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, shard, size = TaskContext.get().partitionId() << 40, [], 0
        for part in parts:
            for doc_id, ids in zip(part["doc_id"].astype("Int64"), part["ids"], strict=True):
                shard.append((doc_id, ids))
                size += len(ids) // 4
                if size >= SHARD_TOKENS:
                    out, sequence = pack_shard(shard, sequence)
                    yield out
                    shard, size = [], 0
        if shard:
            yield pack_shard(shard, sequence)[0]

    return tokens.select("doc_id", "ids").mapInPandas(
        pack,
        "start long, length long, sequence_id long, offset long, doc_id long, doc_tokens long, ids binary, ids_crc32 long",
    ).select("doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset")
