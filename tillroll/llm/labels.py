"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """`text` and `label` (0 or 1) of about `rows` labelled documents, or of all if there are fewer.

    Which ones is fixed by a hash of their id. A document with several labels
    counts as 1 if any of them is. Null labels, ids and texts are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 1)  # from 0 to 2**63 - 1
    chosen = known.where(hashed <= min((1 << 63) - 1, int(share * (1 << 63))))
    # The chosen labels are few at any size of the corpus.
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")
