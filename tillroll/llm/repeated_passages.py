"""Removal of passages that already occur earlier in the corpus, wherever they start.

A byte goes if some string of `least` bytes around it also starts earlier. Comparing
all such strings (windows) at once would need a suffix array of the whole corpus, so
the work is first divided by content:

1. The smallest hash of the short grams in a window is the window's key. Equal windows
   have equal keys, and neighbouring windows mostly share theirs: such a run of windows
   is a stretch, sent as a few numbers. Equal stretches are settled by these alone.
2. Of keys with several different stretches, one text of each stretch is fetched.
3. Each task sorts the suffixes of its stretches into a Burrows-Wheeler transform and
   extends strings backwards, breadth first. That yields the common prefixes of
   neighbouring suffixes by increasing length; after `least` steps, neighbours without
   one yet begin with equal windows. All of these but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 24  # bytes whose hashes choose the keys
BLOCK_BYTES = 1 << 20  # text hashed at once
PACK_BYTES = 40_000  # stretches compared at once, unless a key has more; few enough for ranks of 16 bits
MANY_STRETCHES = 20_000  # different stretches of one key that a task still compares at once
MANY_BYTES = 2_000_000  # the same for their text: a few long stretches weigh as much as many short ones
ROWS_AT_ONCE = 50_000  # windows sent by themselves at once
LAST_ID = (1 << 63) - 1  # stands for a null id, which counts as the largest
STEP = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
WIDTH_BITS = 21  # a stretch has fewer windows than this allows
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0x9E3779B97F4A7C15)
    return (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)


@lru_cache
def _powers(base: int) -> np.ndarray:
    """Powers modulo 2**64, enough for a block and its last piece."""
    out = np.full(2 * BLOCK_BYTES + 10_000, base, _U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """`best` (minimum or maximum) of every `width` neighbours."""
    span = 1
    while 2 * span <= width:
        x, span = best(x[:-span], x[span:]), 2 * span
    return best(x[: span - width], x[width - span :]) if span < width else x


def stretches(pieces: list[bytes], least: int, gram: int) -> tuple[np.ndarray, ...]:
    """Piece, start, windows, key, hash of the text, and whether a window may repeat inside, of every stretch. Each piece has `least` bytes or more; `gram` is a multiple of 8."""
    sizes = np.array([len(p) for p in pieces])
    offsets = np.cumsum(sizes) - sizes
    text = b"".join(pieces)
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    grams = _mixed(eight[: len(text) - gram + 1])
    for i in range(8, gram, 8):
        grams = _mixed(grams + eight[i : i + len(grams)])
    width = least - gram + 1
    keys = _slide(grams, width, np.minimum)
    # Runs of equal keys, cut where a piece's windows begin and end.
    cuts = np.concatenate((np.flatnonzero(keys[1:] != keys[:-1]) + 1, offsets, offsets + sizes - least + 1))
    cuts = np.unique(cuts)
    start, end = cuts[:-1], cuts[1:]
    piece = np.searchsorted(offsets, start, "right") - 1
    real = start < offsets[piece] + sizes[piece] - least + 1
    start, end, piece = start[real], end[real], piece[real]
    # Hash of a stretch's text: a polynomial in the words at each of its bytes.
    sums = np.zeros(len(eight) + 1, _U)
    np.cumsum(_mixed(eight) * _powers(STEP)[: len(eight)], out=sums[1:])
    whole = (sums[end + least - 8] - sums[start]) * _powers(pow(STEP, -1, 1 << 64))[start]
    # A window can only repeat in its own stretch if the gram that gives the key does.
    around = np.zeros(width - 1, _U)
    chosen = np.flatnonzero(_slide(np.concatenate((around, keys, around)), width, np.maximum) == grams)
    twice = np.append(grams[chosen[1:]] == grams[chosen[:-1]], False)
    next_gram = np.append(chosen[np.flatnonzero(twice) + 1], len(text))
    loops = next_gram[np.searchsorted(chosen[twice], start)] < end + width - 1
    return piece, start - offsets[piece], end - start, keys[start], whole ^ _mixed((end - start).astype(_U)), loops


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix of a byte array that ends with 0 and may hold more as separators.

    Suffixes end with their first separator, and separators count in order.
    """
    n, known = len(text), 1
    small = n + 256 < 1 << 21  # two ranks and a place fit into 64 bits
    part = _U(21 if small else 32)
    ends = np.cumsum(text == 0)
    rank = np.where(text == 0, ends, ends[-1] + text).astype(_U)
    place, new = np.arange(n, dtype=_U), np.zeros(n, np.int64)
    while known < 2 or new.sum() < n - 1:
        pairs = rank << part
        pairs[: n - known] |= rank[known:]
        # Rank, rank of what follows and place in one number: sorting numbers is much faster than sorting places by them.
        if small:
            pairs = np.sort(pairs << part | place)
            order = (pairs & _U((1 << 21) - 1)).astype(np.int64)
            pairs >>= part
        else:
            order = np.argsort(pairs)
            pairs = pairs[order]
        np.not_equal(pairs[1:], pairs[:-1], out=new[1:], casting="unsafe")
        rank[order] = np.cumsum(new) + 1
        known *= 2
    return rank.astype(np.int32) - 1


def equal_prefixes(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and where in that order a new prefix of `least` bytes begins.

    `text` ends with 0 and may hold more as separators. Suffixes with a separator in
    their prefix may be put together wrongly, but never with others.
    """
    n, rank = len(text), suffix_ranks(text)
    order = np.empty(n, np.int32)
    order[rank] = np.arange(n)
    before = text[order - 1]  # the Burrows-Wheeler transform
    moved = rank[order - 1]  # where the suffix one byte longer lies
    back = np.empty(n, np.int32)
    back[moved] = np.arange(n)
    # The next place of the same byte in the transform.
    follows = np.full(n, n, np.int32)
    same = text[order[1:]] == text[order[:-1]]
    follows[back[:-1][same]] = back[1:][same]
    new = np.zeros(n + 1, bool)
    new[[0, n]] = True
    low, high = np.array([0], np.int32), np.array([n - 1], np.int32)
    for length in range(least):
        widths = high - low + 1
        ends = np.cumsum(widths, dtype=np.int32)
        at = np.arange(ends[-1], dtype=np.int32) + np.repeat(low - ends + widths, widths)
        # Where a byte occurs last in an interval, the interval of the string with that byte in front ends.
        last = at[follows[at] > np.repeat(high, widths)]
        last = last[before[last] > 0] if length else last
        high = moved[last]
        high = high[~new[high + 1]]
        if not len(high):
            break
        new[high + 1] = True
        # It begins at the border before: all borders of shorter common prefixes are known by now.
        borders = np.flatnonzero(new).astype(np.int32)
        low = borders[np.searchsorted(borders, high, "right") - 1]
    return order, new[:-1]


def later_windows(texts: list[bytes], place: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that have an equal with a smaller place: their text, first window and number.

    `place` is that of each text's first window; the others follow it.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    # UTF-8 never uses 255, so 1 can be added to free 0 as separator.
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    row = np.repeat(np.arange(len(texts)), sizes + 1)
    inner = np.arange(len(joined)) - begins[row]
    latest = np.iinfo(np.int64).max
    at = np.where(inner <= sizes[row] - least, place[row] + inner, latest)
    order, new = equal_prefixes(joined, least)
    groups, sorted_at = np.flatnonzero(new), at[order]
    earliest = np.minimum.reduceat(sorted_at, groups)
    late = np.zeros(len(joined) + 2, np.int8)
    late[order + 1] = (sorted_at > np.repeat(earliest, np.diff(groups, append=len(joined)))) & (sorted_at < latest)
    change = np.diff(late)
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return row[first], inner[first], last - first


def _later_spans(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Spans of `rows` whose windows start earlier in a row of the same key. Rows of a key are compared together."""
    rows = rows.sort_values(["doc", "tie", "start"])
    doc = (rows[["doc", "tie"]] != rows[["doc", "tie"]].shift()).any(axis=1).cumsum()
    rows = rows.assign(place=doc * (1 << 40) + rows["start"]).sort_values("key", kind="stable", ignore_index=True)
    before = rows["bytes"].str.len().cumsum().shift(fill_value=0).to_numpy()
    new_key = np.flatnonzero(rows["key"] != rows["key"].shift())
    cuts = new_key[np.flatnonzero(np.diff(before[new_key] // PACK_BYTES, prepend=-1))]
    place, texts, found = rows["place"].to_numpy(), rows["bytes"].tolist(), []
    for a, b in zip(cuts, [*cuts[1:], len(rows)], strict=True):
        row, first, windows = later_windows(texts[a:b], place[a:b], least)
        found.append((row + a, first, windows))
    row, first, windows = map(np.concatenate, zip(*found, strict=True))
    out = rows.loc[row, ["doc", "tie", "start"]]
    start = out["start"] + first
    return out.assign(start=start, end=start + windows + least - 1)


def _stretch_rows(docs: DataFrame, least: int) -> DataFrame:
    """Numbers of all stretches: `key`, `whole` (hash of the text), `doc`, `tie`, and `place` (start and windows)."""

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, owners, size = [], [], 0

        def rows() -> pd.DataFrame:
            piece, start, windows, key, whole, loops = stretches(pieces, least, GRAM)
            doc, tie, base = np.array(owners, np.int64).T
            place = (start + base[piece]) << WIDTH_BITS | windows
            found = pd.DataFrame({
                "key": (key >> _U(32)).astype(np.uint32).view(np.int32), "whole": whole.view(np.int64), "doc": doc[piece], "tie": tie[piece], "place": place, "loops": loops,
            })
            # A stretch that repeats here is settled at once; scattered keys keep a common one from filling a task.
            found = found.sort_values(["doc", "tie", "place"])
            found["known"] = found.duplicated(["key", "whole"]) & (found[["doc", "tie", "place"]] != found[["doc", "tie", "place"]].shift()).any(axis=1)
            scattered = _mixed(found["place"].to_numpy().view(_U) + found["doc"].to_numpy().view(_U)) >> _U(32)
            found["key"] = np.where(found["known"], scattered.astype(np.uint32).view(np.int32), found["key"])
            return found

        for part in parts:
            for doc, tie, text in zip(part["doc"], part["tie"], part["text"], strict=True):
                for base in range(0, len(text) - least + 1, BLOCK_BYTES):
                    pieces.append(text[base : base + BLOCK_BYTES + least - 1])
                    owners.append((doc, tie, base))
                    size += len(pieces[-1])
                    if size >= BLOCK_BYTES:
                        yield rows()
                        pieces, owners, size = [], [], 0
        if pieces:
            yield rows()

    return docs.mapInPandas(find, "key int, whole long, doc long, tie int, place long, loops boolean, known boolean")


def repeated_spans(docs: DataFrame, least: int) -> DataFrame:
    """`doc`, `tie`, `start`, `end` of byte spans to remove; they may touch or overlap. `docs`: `doc`, `tie` and binary `text`."""
    by_text = Window.partitionBy("key", "whole").orderBy("doc", "tie", "place")
    by_key = Window.partitionBy("key")
    earliest = F.col("earlier") == 1
    n_bytes = F.col("place").bitwiseAND((1 << WIDTH_BITS) - 1) + least
    crowded = (F.col("texts") > MANY_STRETCHES) | (F.col("text_bytes") > MANY_BYTES)
    found = (
        _stretch_rows(docs, least)
        .repartition("key")  # serves both windows
        .withColumn("earlier", F.rank().over(by_text))
        .withColumn("texts", F.count_if(earliest & ~F.col("known")).over(by_key))
        .withColumn("text_bytes", F.sum(F.when(earliest & ~F.col("known"), n_bytes)).over(by_key))
        .withColumn("settled", F.col("known") | ~earliest)
        .where("settled or texts > 1 or loops")
        .groupBy("doc", "tie")
        .agg(F.sort_array(F.collect_list(F.struct("place", "key", "settled", crowded.alias("crowded")))).alias("s"))
        .select("doc", "tie", "s.place", "s.key", "s.settled", "s.crowded")
    )
    columns = ["key", "doc", "tie", "start", "end", "bytes"]

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """`rows` without the text of those whose text also starts earlier in one of them."""
        rows = rows.sort_values(["doc", "tie", "start"], ignore_index=True)
        again = rows["bytes"].notna() & rows.duplicated("bytes")
        first = rows.groupby("bytes", sort=False)[["doc", "tie", "start"]].transform("first")
        again &= (rows[["doc", "tie", "start"]] != first).any(axis=1)
        rows.loc[again, "key"], rows.loc[again, "bytes"] = rows.loc[again, "doc"], None
        return rows

    def sent(out: list[tuple]) -> pd.DataFrame:
        rows = pd.DataFrame(out, columns=columns)
        return settle(rows[rows["start"] < rows["end"]])

    def fetch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for doc, tie, text, *found in part[["doc", "tie", "text", "place", "key", "settled", "crowded"]].itertuples(index=False):
                span = (0, -1)
                for place, key, settled, crowded in zip(*(x.tolist() for x in found), strict=True):
                    start = place >> WIDTH_BITS
                    end = start + (place & ((1 << WIDTH_BITS) - 1)) + least - 1
                    if settled and start <= span[1]:
                        span = span[0], max(end, span[1])
                    elif settled:
                        out.append((doc, doc, tie, *span, None))
                        span = start, end
                    elif crowded:  # too many to compare at once: each window by itself, beside its equals
                        for first in range(start, end - least + 1, ROWS_AT_ONCE):
                            windows = ((i, text[i : i + least]) for i in range(first, min(first + ROWS_AT_ONCE, end - least + 1)))
                            out += [(crc32(w), doc, tie, i, i + least, w) for i, w in windows]
                            if len(out) >= ROWS_AT_ONCE:
                                yield sent(out)
                                out = []
                    else:
                        out.append((key, doc, tie, start, end, text[start:end]))
                out.append((doc, doc, tie, *span, None))
            yield sent(out)

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def spans(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows[rows.duplicated("key", keep=False) | (rows["end"] - rows["start"] > least)]
            return _later_spans(rows, least) if len(rows) else rows[columns[1:5]]

        waiting, size = [], 0
        for part in parts:
            settled = part["bytes"].isna()
            yield part.loc[settled, columns[1:5]]
            waiting.append(part[~settled])
            size += waiting[-1]["bytes"].str.len().sum()
            if size >= BLOCK_BYTES // 2:
                rows = pd.concat(waiting, ignore_index=True)
                last = rows["key"] == rows["key"].iloc[-1]  # may go on in the next part
                yield spans(rows[~last])
                rows = settle(rows[last])
                settled = rows["bytes"].isna()
                yield rows.loc[settled, columns[1:5]]
                waiting = [rows[~settled]]
                size = waiting[0]["bytes"].str.len().sum()
        if waiting:
            yield spans(pd.concat(waiting, ignore_index=True))

    texts = docs.join(found, ["doc", "tie"]).select("doc", "tie", "text", "place", "key", "settled", "crowded")
    fetched = texts.mapInPandas(fetch, "key long, doc long, tie int, start long, end long, bytes binary")
    return fetched.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "doc long, tie int, start long, end long")


def drop_repeated_passages(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` and `kept` (the bytes left) of every row of `docs`.

    A byte of the UTF-8 text goes if a string of `least_bytes` (32 or more) that covers
    it also starts earlier: in a document with a smaller id, or before it in the same
    one. Strings never reach over the end of a document, and all are judged by the
    texts as given. `n_spans` counts the runs of removed bytes. A null text counts as
    empty, a null id as the largest. Rows equal in id and text count as one document;
    those that share only the id are ordered by a hash of their text. `kept` can begin
    or end inside a character. Other columns are not read.
    """
    if least_bytes < GRAM + 8:
        raise ValueError(f"least_bytes must be {GRAM + 8} or more")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.hash(text).alias("tie"), text.cast("binary").alias("text")
    )
    spans = repeated_spans(texts, least_bytes).groupBy("doc", "tie").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("s"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, end in zip(texts, starts, ends, strict=True):
            if start is None:
                out.append((0, 0, text))
                continue
            reach = np.maximum.accumulate(end)
            apart = np.flatnonzero(start[1:] > reach[:-1]) + 1
            gone_from, gone_to = start[np.append(0, apart)], reach[np.append(apart - 1, len(start) - 1)]
            kept = b"".join(text[a:b] for a, b in zip([0, *gone_to], [*gone_from, len(text)], strict=True))
            out.append((len(text) - len(kept), len(gone_from), kept))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    return (
        texts.join(spans.select("doc", "tie", "s.start", "s.end"), ["doc", "tie"], "left")
        .select("doc", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "start", "end").alias("cut"))
        .select(F.nullif("doc", F.lit(LAST_ID)).alias("doc_id"), "n_bytes", "cut.*")
    )
