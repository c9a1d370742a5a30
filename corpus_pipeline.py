"""Turns a corpus of documents into packed training sequences.

Toxic documents go first, then poor ones, then lines and documents that repeat
others; what remains is packed. Each stage takes `(spark, docs, tables_dir)` and
its result is written and read again before the next one starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.line_dedup import dedupe_lines
from tillroll.llm.line_quality import drop_poor, train_line_field
from tillroll.llm.packing import pack_documents
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.toxicity import ToxicityModel, drop_toxic
from tillroll.llm.word_cache import tokenizer_path
from tillroll.session import shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.7 or more."""
    return drop_toxic(docs, ToxicityModel.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), 0.7)


def remove_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return drop_poor(docs, train_line_field(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds. Documents stay, even if nothing is left of them."""
    cut = dedupe_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2,048."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, length=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_poor),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's `documents`; the result of each stays below the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/tillroll/corpus_{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
