"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A document's words are lower-cased (A-Z) and cut into overlapping shingles; a
fingerprint bit is set if more than half of the shingles' 64-bit hashes have it.
Fingerprints that differ in at most `max_distance` bits are linked.

Links are found with the general pigeonhole principle. Correlated bits are put
together, which gives groups of 16 bits. If two fingerprints differ in at most d
bits and the groups' thresholds add up to d - groups + 1, then in some group they
differ in at most that group's threshold (-1: the group is not searched). Each
fingerprint gets the thresholds with the fewest expected candidates, found by
dynamic programming over exact counts of every group's 65,536 values, and then
looks up all values within them. Candidates are checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, merge_links

GROUPS, WIDTH = 4, 16  # 64 bits in four groups
LAYOUT_SAMPLE = 20_000  # fingerprints from which the correlation of bits is estimated
BLOCK = 4_096  # fingerprints with one group value that are compared in one piece, on either side
UNIT_ROWS = 100_000  # rows that one task compares at a time, about
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - n + 1], ends[n - 1 :]
    total = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 15):  # bounds the memory for the bits of a long text
        hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[i : i + (1 << 15)].tolist(), ends[i : i + (1 << 15)].tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `fp` (the fingerprint as a signed long), one row per row of `docs`."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], "<u8").view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of_texts(F.col(text_col)).alias("fp"))


def group_bits(sample: np.ndarray) -> list[list[int]]:
    """Bits dealt into GROUPS lists: each list takes the free bits most correlated with it."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0) if len(bits) else 0
    cov = bits.T @ bits
    scale = np.sqrt(np.maximum(np.diag(cov), 1e-9))
    near = np.abs(cov / np.outer(scale, scale))
    np.fill_diagonal(near, 0)
    free, out = list(range(64)), []
    for _ in range(GROUPS):
        group = [free.pop(int(np.argmax(near[np.ix_(free, free)].sum(1))))]
        while len(group) < WIDTH:
            group.append(free.pop(int(np.argmax(near[np.ix_(free, group)].sum(1)))))
        out.append(group)
    return out


def group_values(fps: np.ndarray, layout: list[list[int]]) -> np.ndarray:
    """Each fingerprint's value in each group, as an array of len(fps) x GROUPS."""
    one = np.uint64(1)
    return np.stack([sum(((fps >> np.uint64(b)) & one) << np.uint64(i) for i, b in enumerate(group)) for group in layout], 1).astype(np.int64)


def flips(radius: int) -> np.ndarray:
    """All masks with exactly `radius` of WIDTH bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), radius)], np.int64)


def within(counts: np.ndarray, most: int) -> np.ndarray:
    """[t + 1, value]: fingerprints whose value differs in at most t bits, for t = -1 to `most`."""
    values = np.arange(counts.size)
    rings = [sum(counts[values ^ m] for m in flips(t)) for t in range(most + 1)]
    return np.concatenate((np.zeros((1, counts.size)), np.cumsum(rings, 0)))


def allocate(near: np.ndarray, budget: int) -> np.ndarray:
    """Thresholds (rows x GROUPS, -1 or more) that add up to `budget` with the least cost.

    near[g, row, t + 1] is the cost of threshold t in group g.
    """
    groups, rows, levels = near.shape
    steps = budget + groups  # thresholds counted from -1
    best, choice = np.full((rows, steps + 1), np.inf), []
    best[:, 0] = 0
    for g in range(groups):
        new, pick = np.full_like(best, np.inf), np.zeros(best.shape, np.int64)
        for t in range(min(levels, steps + 1)):
            cost = best[:, : steps + 1 - t] + near[g][:, t : t + 1]
            better = cost < new[:, t:]
            new[:, t:][better], pick[:, t:][better] = cost[better], t
        best = new
        choice.append(pick)
    out, left = np.zeros((rows, groups), np.int64), np.full(rows, steps)
    for g in reversed(range(groups)):
        out[:, g] = choice[g][np.arange(rows), left]
        left = left - out[:, g]
    return out - 1


def link_unit(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Links among one unit's rows: each linked node with the smallest node of its group here."""
    nodes, at = np.unique(rows["node"].to_numpy(), return_inverse=True)
    cell, fp, probe = rows["cell"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), rows["probe"].to_numpy()
    members = np.flatnonzero(~probe)
    members = members[np.argsort(cell[members], kind="stable")]
    queries = np.flatnonzero(probe)
    low = np.searchsorted(cell[members], cell[queries], "left")
    n = np.searchsorted(cell[members], cell[queries], "right") - low
    root = np.arange(len(nodes))
    ends = np.cumsum(n)
    i = 0
    while i < len(queries):  # about a million candidates at a time
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + 1_000_000, "right")))
        q = np.repeat(np.arange(i, j), n[i:j])
        m = members[low[q] + np.arange(len(q)) - np.repeat(ends[i:j] - n[i:j] - (ends[i - 1] if i else 0), n[i:j])]
        q = queries[q]
        new = root[at[q]] != root[at[m]]
        q, m = q[new], m[new]
        near = np.bitwise_count(fp[q] ^ fp[m]) <= max_distance
        root = merge_links(root, at[q[near]], at[m[near]])
        i = j
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (`a`, `b`: nodes) that connect all nodes whose fingerprints are near each other.

    `distinct` has one row per fingerprint: `fp` and its `node` (long). Not every
    near pair is listed, but every such pair is connected through the links.
    """
    if not 0 <= max_distance <= 11:
        raise ValueError("max_distance must be between 0 and 11")
    budget, most = max_distance - GROUPS + 1, min(2, max_distance)
    spark = distinct.sparkSession
    sample = distinct.orderBy(F.xxhash64("fp"), "fp").limit(LAYOUT_SAMPLE).select("fp").toPandas()["fp"]
    layout = group_bits(sample.to_numpy(np.int64).view(np.uint64))

    def value_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            cells = group_values(rows["fp"].to_numpy().view(np.uint64), layout) + (np.arange(GROUPS) << WIDTH)
            cell, n = np.unique(cells, return_counts=True)
            yield pd.DataFrame({"cell": cell, "n": n})

    # At most GROUPS * 65,536 rows, however many fingerprints there are.
    found = distinct.select("fp").mapInPandas(value_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(GROUPS << WIDTH)
    counts[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    total = counts[: 1 << WIDTH].sum()
    near = np.stack([within(c, most) for c in counts.reshape(GROUPS, -1)])
    shared = spark.sparkContext.broadcast(near.astype(np.float32))
    units = int(max(1, -(-total * 24 // UNIT_ROWS)))
    lookups = np.array([0, *np.cumsum([len(flips(t)) for t in range(most + 1)])], float)

    def to_units(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near, masks = shared.value, [flips(t) for t in range(most + 1)]
        for rows in (r.iloc[i : i + 20_000] for r in parts for i in range(0, len(r), 20_000)):
            fps, nodes = rows["fp"].to_numpy(), rows["node"].to_numpy()
            values = group_values(fps.view(np.uint64), layout)
            cost = np.stack([near[g][:, values[:, g]].T for g in range(GROUPS)]) + lookups / 8
            limits = allocate(cost, budget)
            row, cell, probe = [], [], []
            for g in range(GROUPS):
                row.append(np.arange(len(fps)))
                cell.append(values[:, g] + (g << WIDTH))
                probe.append(np.zeros(len(fps), bool))
                for t, mask in enumerate(masks):
                    who = np.flatnonzero(limits[:, g] >= t)
                    looked = values[who, g][:, None] ^ mask
                    # Nobody else there: nothing to find.
                    some = near[g][1][looked] > (1 if t == 0 else 0)
                    row.append(np.repeat(who, len(mask))[some.ravel()])
                    cell.append(looked[some] + (g << WIDTH))
                    probe.append(np.ones(len(row[-1]), bool))
            row, cell, probe = map(np.concatenate, (row, cell, probe))
            # A value with many fingerprints is compared in blocks: each member meets every block of
            # lookups and each lookup every block of members.
            held = near[:, 1].reshape(-1)[cell]
            looking = near[:, -1].reshape(-1)[cell]
            blocks = np.ceil(np.stack((held, looking)) / BLOCK).astype(np.int64).clip(1)
            own = fps[row].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            own = own.astype(np.int64) % np.where(probe, blocks[1], blocks[0])
            copies = np.where(probe, blocks[0], blocks[1])
            take = np.repeat(np.arange(len(row)), copies)
            other = np.arange(len(take)) - np.repeat(np.cumsum(copies) - copies, copies)
            member, query = np.where(probe[take], other, own[take]), np.where(probe[take], own[take], other)
            # The block of lookups and of members is part of the cell's name.
            name = ((cell[take] << 20 | member) << 20) | query
            unit = (name.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.int64) % units
            yield pd.DataFrame({"unit": unit, "cell": name, "fp": fps[row[take]], "node": nodes[row[take]], "probe": probe[take]})

    return (
        distinct.select("fp", "node")
        .mapInPandas(to_units, "unit long, cell long, fp long, node long, probe boolean")
        .groupBy("unit")
        .applyInPandas(lambda rows: link_unit(rows, max_distance), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id`, one row per row of `docs`.

    `component_id` is the smallest id reachable over links. Null and wordless
    texts have fingerprint zero, which links like any other. Repeated rows each
    return a row. A row with a null id belongs to its fingerprint's group but
    never names it; if all ids of a fingerprint are null, so is the component.
    """
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    found = connected_components(fingerprint_links(distinct.where("node is not null"), max_distance))
    named = distinct.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The row with the smallest `doc_id` of each group, with all its columns.

    Of repeated rows with that id one stays. Rows with a null id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("doc_id").alias("n")).checkpoint()
    once = docs.join(kept.where("n = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("n > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(*docs.columns)
