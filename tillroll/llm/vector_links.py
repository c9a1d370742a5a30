"""Links between embeddings of high cosine similarity, by product quantisation.

Vectors are scaled to length one and sorted into the inverted lists of a coarse
k-means. Each keeps its residual (vector minus list centre) as one byte per
subspace, and the length of the error this coding makes.

A search looks up distances to coded vectors in small tables and checks what is
left with exact cosines in double precision. Nothing is lost on the way: two
vectors with cosine c lie sqrt(2 - 2c) apart, and a coded vector is dropped only if
it is farther than that plus its own coding error. If the two are in different
lists, the border between these lies within half that distance of at least one of
them. So each vector searches the lists whose border is that near, and a link that
only one end finds counts for both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, merge_links

TRAIN_SAMPLE = 20_000  # distinct vectors on which centres and codes are fitted
MAX_LISTS = 4_096
SUBSPACES = 8
BLOCK = 2_048  # vectors of one list that are compared in one piece, on either side
UNIT_ROWS = 20_000  # rows that one task compares at a time, about
SLACK = 1e-6  # covers rounding in distances, never in cosines


def k_means(x: np.ndarray, k: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Centres of k clusters (fewer if x has fewer rows)."""
    rng = np.random.default_rng(seed)
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        n = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, 1)


def unit_vectors(values: pd.Series, dims: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors count as padded with zeros."""
    out = np.zeros((len(values), dims))
    for i, v in enumerate(values):
        out[i, : len(v)] = v
    out /= np.abs(out).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.sqrt((out**2).sum(1, keepdims=True))


@dataclass
class Quantiser:
    """Centres of the inverted lists and, for each subspace, of the residuals."""

    centres: np.ndarray
    codebooks: list[np.ndarray]
    bounds: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> Quantiser:
        centres = k_means(x, lists)
        residuals = x - centres[nearest(x, centres)]
        bounds = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
        return cls(centres, [k_means(residuals[:, a:b], 256) for a, b in zip(bounds, bounds[1:], strict=False)], bounds)

    def parts(self, residuals: np.ndarray) -> list[np.ndarray]:
        return [residuals[:, a:b] for a, b in zip(self.bounds, self.bounds[1:], strict=False)]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's list, codes and distance from what the codes stand for."""
        own = nearest(x, self.centres)
        parts = self.parts(x - self.centres[own])
        codes = np.stack([nearest(p, book) for p, book in zip(parts, self.codebooks, strict=True)], 1)
        error = sum(((p - book[c]) ** 2).sum(1) for p, book, c in zip(parts, self.codebooks, codes.T, strict=True))
        return own, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """[row, list]: whether the list's border lies within half of `reach`, as it does for one of any two rows that near."""
        squared = (self.centres**2).sum(1) - 2 * x @ self.centres.T
        gaps = np.sqrt(np.maximum(((self.centres[:, None] - self.centres[None]) ** 2).sum(2), 0)) if len(self.centres) <= 512 else None
        between = gaps[own] if gaps is not None else np.stack([np.sqrt(((self.centres - self.centres[o]) ** 2).sum(1)) for o in own])
        return squared - squared[np.arange(len(x)), own][:, None] <= 2 * (reach / 2 + SLACK) * between + SLACK

    def distances(self, x: np.ndarray, list_no: int, codes: np.ndarray) -> np.ndarray:
        """[row, coded vector]: distances from the rows to vectors of one list, by table lookup."""
        total = np.zeros((len(x), len(codes)), np.float32)
        for part, book, code in zip(self.parts(x - self.centres[list_no]), self.codebooks, codes.T, strict=True):
            table = (part**2).sum(1)[:, None] + (book**2).sum(1) - 2 * part @ book.T
            total += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(total, 0))


def compare_unit(rows: pd.DataFrame, quantiser: Quantiser, least_cosine: float) -> pd.DataFrame:
    """For each node its links (counted with copies) and the smallest node of its group in this unit."""
    reach = np.sqrt(2 - 2 * least_cosine)
    nodes, at = np.unique(rows["node"].to_numpy(), return_inverse=True)
    root, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    x = np.frombuffer(b"".join(rows["vector"]), "<f8").reshape(len(rows), -1)
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(len(rows), -1)
    error, copies, query = rows["error"].to_numpy(), rows["copies"].to_numpy(), rows["query"].to_numpy()
    own, searched = rows["own"].to_numpy(), np.zeros((len(rows), -(-len(quantiser.centres) // 8)), np.uint8)
    searched[~query] = np.frombuffer(b"".join(rows["searched"][~query]), np.uint8).reshape(-1, searched.shape[1])
    for cell, where in rows.groupby("cell").indices.items():
        members, queries = where[~query[where]], where[query[where]]
        if not len(members):
            continue
        for some in (queries[i : i + 256] for i in range(0, len(queries), 256)):
            near = quantiser.distances(x[some], cell >> 40, codes[members]) <= reach + error[members] + 1e-3
            q, m = np.nonzero(near)
            for i in range(0, len(q), 50_000):
                a, b = some[q[i : i + 50_000]], members[m[i : i + 50_000]]
                linked = (at[a] != at[b]) & (np.einsum("ij,ij->i", x[a], x[b]) >= least_cosine)
                a, b = a[linked], b[linked]
                np.add.at(links, at[a], copies[b])
                # What b finds by its own search is counted there.
                unseen = searched[b, own[a] >> 3] & (128 >> (own[a] & 7)) == 0
                np.add.at(links, at[b[unseen]], copies[a[unseen]])
                root = merge_links(root, at[a], at[b])
    some = np.flatnonzero((links > 0) | (root != np.arange(len(nodes))))
    return pd.DataFrame({"node": nodes[some], "links": links[some], "least": nodes[root[some]]})


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`vec_id`, `n_links` (other vectors at or above `least_cosine`) and `component_id`, one row per row.

    `component_id` is the smallest id reachable over links. Equal vectors are
    compared once and counted as often as they occur. Null, empty and zero
    vectors, and those with null or non-finite components, link with nothing.
    A row with a null id counts as a link but names no component.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"))
    usable = F.coalesce(
        (F.size("v") > 0)
        & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
        & F.exists("v", lambda c: c != 0),
        F.lit(False),
    )
    # Sets of equal vectors; their number of rows never meets in one task.
    copies = (
        rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("v", "copies", "first", F.coalesce("first", F.xxhash64("v")).alias("node"))
        .checkpoint()
    )
    total, dims, nameless = copies.agg(F.count("v"), F.coalesce(F.max(F.size("v")), F.lit(1)), F.count_if(F.isnull("first"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = copies.orderBy(F.xxhash64("v"), "node").limit(TRAIN_SAMPLE).select("v").toPandas()["v"]
    quantiser = Quantiser.fit(unit_vectors(sample, dims), min(MAX_LISTS, max(1, round(total**0.5))))
    shared = vectors.sparkSession.sparkContext.broadcast(quantiser)
    reach = float(np.sqrt(2 - 2 * least_cosine))

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p.iloc[i : i + 4_096] for p in parts for i in range(0, len(p), 4_096)):
            x = unit_vectors(part["v"], dims)
            own, codes, error = shared.value.encode(x)
            wanted = shared.value.probes(x, own, reach)
            yield pd.DataFrame({
                "node": part["node"].to_numpy(), "copies": part["copies"].to_numpy(), "own": own, "error": error,
                "codes": [c.tobytes() for c in codes], "vector": [v.tobytes() for v in x],
                "probes": [np.flatnonzero(w) for w in wanted], "searched": [w.tobytes() for w in np.packbits(wanted, 1)],
            })

    coded = copies.select("v", "node", "copies").mapInPandas(
        encode, "node long, copies long, own long, error double, codes binary, vector binary, probes array<long>, searched binary"
    ).checkpoint()
    # One row per list: at most MAX_LISTS.
    held = dict(coded.groupBy("own").count().toPandas().itertuples(index=False))
    asked = dict(coded.select(F.explode("probes").alias("p")).groupBy("p").count().toPandas().itertuples(index=False))
    lists = len(quantiser.centres)
    member_blocks = [-(-held.get(i, 0) // BLOCK) or 1 for i in range(lists)]
    query_blocks = [-(-asked.get(i, 0) // BLOCK) or 1 for i in range(lists)]
    units = int(max(1, -(-(sum(asked.values()) + total) // UNIT_ROWS)))
    sizes = F.broadcast(
        vectors.sparkSession.createDataFrame(
            [(i, m, q) for i, (m, q) in enumerate(zip(member_blocks, query_blocks, strict=True))], "list long, mb long, qb long"
        )
    )
    # Every block of members of a list meets every block of the vectors that search it.
    body = ["node", "copies", "own", "error", "codes", "vector"]
    members = coded.withColumn("list", F.col("own")).join(sizes, "list").select(
        "list", F.expr("pmod(xxhash64(node), mb)").alias("m"), F.explode(F.expr("sequence(0L, qb - 1)")).alias("q"), F.lit(False).alias("query"), "searched", *body
    )
    queries = coded.withColumn("list", F.explode("probes")).join(sizes, "list").select(
        "list", F.explode(F.expr("sequence(0L, mb - 1)")).alias("m"), F.expr("pmod(xxhash64(node), qb)").alias("q"), F.lit(True).alias("query"), F.lit(None).cast("binary").alias("searched"), *body
    )
    compared = (
        members.unionByName(queries)
        .withColumn("cell", F.expr("shiftleft(list, 40) | shiftleft(m, 20) | q"))
        .withColumn("unit", F.pmod(F.xxhash64("list", "m", "q"), F.lit(units)))
        .drop("list", "m", "q")
        .groupBy("unit")
        .applyInPandas(lambda unit: compare_unit(unit, shared.value, least_cosine), "node long, links long, least long")
        .checkpoint()
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = connected_components(compared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    named = copies.join(links, "node", "left").join(found, "node", "left").select(
        "v", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("c")
    )
    if nameless:  # then a component's smallest node need not be an id
        ids = named.groupBy("c").agg(F.min("first").alias("id"))
        named = named.join(ids, "c").select("v", "first", "n", F.col("id").alias("c"))
    return (
        rows.withColumn("v", F.when(usable, F.col("v"))).join(named, "v", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"))
    )
