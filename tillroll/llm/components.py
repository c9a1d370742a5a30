"""Groups of linked rows: merging links inside one task, and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i] for every i.

    `root` holds the smallest index of each index's group (start with
    `np.arange(n)`); the updated array is returned.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    `links` has long columns `a` and `b`; the result has `node` and `component`.
    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Each
    step aggregates before it shuffles, and the links are checkpointed in
    between, so a lost executor repeats one step only. Links with a null end or
    from a node to itself are ignored.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or found[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (
            large.join(least, "a")
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .distinct()
            .checkpoint()
        )
