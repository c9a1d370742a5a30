"""Token-id files in Simple-8b: as many ids as fit go into each 64-bit word.

A word's upper four bits are its selector, which says how many ids of how many
bits it holds. An id of more than 60 bits follows an escape word as it is. A file
is a sequence of blocks (Parquet rows, so any store that Spark writes to will
do). A block holds whole documents: their ids, where each one ends, and the
number of ids before the block in its file, so blocks decode on their own and
all their words at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.word_cache import library_encoder

#: Ids in a word and bits of each, by selector. Selector 0 is the escape.
IDS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1 << 16  # a block ends with the document that reaches so many ids


def pack_words(values: np.ndarray) -> np.ndarray:
    """Simple-8b words (uint64) of unsigned 64-bit values."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    need = np.ones(n, np.uint8)  # the first selector whose ids are wide enough for each value
    for bits in BITS[1:]:
        need += values >= np.uint64(1 << int(bits))
    selector = np.zeros(n, np.uint8)
    widest, size = need, 1  # of `size` values from each place on
    for s in range(len(IDS) - 1, 0, -1):  # a selector with more ids replaces one with fewer
        while size < IDS[s] and len(widest):
            widest = np.maximum(widest[:-1], need[size:])
            size += 1
        fits = widest <= s
        if not fits.any():
            break  # then the following ones fit nowhere either
        np.putmask(selector[: len(fits)], fits, s)
    steps = np.where(selector, IDS[selector], 1).astype(np.uint8).tobytes()
    at, i = [], 0
    while i < n:
        at.append(i)
        i += steps[i]
    at = np.array(at, np.int64)
    kind = selector[at]
    sizes = np.where(kind, 1, 2)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(sizes.sum(), np.uint64)
    for s in range(1, len(IDS)):
        here = np.flatnonzero(kind == s)
        word = np.full(len(here), s << 60, np.uint64)
        for j in range(IDS[s]):
            word |= values[at[here] + j] << np.uint64(BITS[s] * j)
        words[place[here]] = word
    escaped = np.flatnonzero(kind == 0)
    words[place[escaped] + 1] = values[at[escaped]]
    return words


def unpack_words(words: np.ndarray) -> np.ndarray:
    """The values that `pack_words` was given."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    raw[np.flatnonzero(kind == 0) + 1] = True  # escaped values have upper bits, so none looks like an escape
    kind = np.where(raw, len(IDS), kind)
    count = np.append(IDS, 1)[kind]
    place = np.cumsum(count) - count
    out = np.zeros(count.sum(), np.uint64)
    out[place[raw]] = words[raw]
    for s in range(1, len(IDS)):
        here = np.flatnonzero(kind == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for j in range(IDS[s]):
            out[place[here] + j] = words[here] >> np.uint64(BITS[s] * j) & mask
    return out


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> None:
    """Write the ids of all documents, each ended by `end_id`, in ascending `doc_id` order (nulls first).

    Null texts count as empty. Rows with equal ids follow each other in an order that their texts fix.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part_no = library_encoder(tokenizer_path), TaskContext.get().partitionId()
        before, block_no, doc_ids, ids, size = 0, 0, [], [], 0

        def block() -> pd.DataFrame:
            words = pack_words(np.frombuffer(b"".join(ids), "<u4"))
            row = {"part": part_no, "block": block_no, "before": before, "doc_ids": doc_ids,
                   "ends": np.cumsum([len(x) // 4 for x in ids]), "words": words.astype("<u8").tobytes()}
            return pd.DataFrame([row])

        for part in parts:
            texts = part["text"].tolist()
            for doc_id, found in zip(part["doc_id"].astype("Int64"), encoder.ids(texts), strict=True):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(found + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    before, block_no, doc_ids, ids, size = before + size, block_no + 1, [], [], 0
        if ids:
            yield block()

    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInPandas(encode, "part long, block long, before long, doc_ids array<long>, ends array<long>, words binary")
        .write.parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids` (little-endian, 32 bits)."""
    blocks = spark.read.parquet(folder)
    # One row per file.
    files = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))

    def decode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                ids = unpack_words(np.frombuffer(row.words, "<u8")).astype("<u4")
                ends = np.asarray(row.ends)
                starts = np.concatenate(([0], ends[:-1]))
                yield pd.DataFrame({
                    "doc_id": pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"), "start": row.earlier + row.before + starts,
                    "n_tokens": ends - starts, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                })

    return blocks.join(F.broadcast(files), "part").select("earlier", "before", "doc_ids", "ends", "words").mapInPandas(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def new_folder(base: str) -> str:
    """A folder name below `base` that no other run uses."""
    return f"{base}/tillroll/token_files_{uuid.uuid4().hex}"
