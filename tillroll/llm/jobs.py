"""One function per query over the tables of a folder: each takes `(spark, tables_dir)` and returns a DataFrame.

They apply the operators of this package to whole tables and reduce long outputs
(token ids, payloads, texts) to lengths and checksums.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    fill_middle, html_text, line_dedup, line_quality, packing, prefix_bpe, repeated_passages, resampling, simhash, token_files,
    toxicity, vector_links, warc,
)
from tillroll.llm.word_cache import tokenizer_path
from tillroll.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # the operators' checkpoints need one
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of cosine 0.95 or more among all embeddings, and the one vector kept of each linked group."""
    found = vector_links.similar_vectors(_table(spark, tables_dir, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens: where each piece lies."""
    path = tokenizer_path("word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), path, end_id=1, length=2048).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as web archives with repeated payloads stored once, and the records as read back.

    Length and digest of a response are those of the payload read; a revisit has none, so its headers tell them.
    """
    folder = f"{shared_dir(spark)}/tillroll/warc_{uuid.uuid4().hex}"
    warc.write_warc(_table(spark, tables_dir, "pages"), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    responses = warc.read_warc(spark, folder).where("record_type = 'response'").withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": warc.digest_of(F.col("payload"))}
    )
    revisits = warc.read_warc(spark, folder, payload=False).where("record_type = 'revisit'")
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"),
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written to word-aligned files in id order and read back."""
    folder = f"{shared_dir(spark)}/tillroll/token_files_{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), 0, folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and what they decode to, as checksums."""
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, words = prefix_bpe.file_encoder(path)
        decimal = np.array([str(i) for i in range(max(bpe.tokens) + 1)], object)
        for part in parts:
            rows = []
            for ids in words.ids(part["text"].tolist()):
                ids = np.frombuffer(ids, "<u4")
                text, decoded = hashlib.sha256(), hashlib.sha256()
                for i in range(0, len(ids), 1 << 16):
                    some = ids[i : i + (1 << 16)]
                    text.update(("," * (i > 0) + ",".join(decimal[some])).encode())
                    decoded.update(bpe.decode(some.tolist()))
                rows.append((len(ids), text.hexdigest(), decoded.hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.assign(doc_id=part["doc_id"].to_numpy())

    return _table(spark, tables_dir, "documents").select("doc_id", "text").mapInPandas(
        digest, "n_tokens long, ids_sha256 string, decoded_sha256 string, doc_id long"
    ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def first_seen_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id holds."""
    return line_dedup.dedupe_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document. A third of the ids, by checksum, is never learned from."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.ToxicityModel.fit(docs, labels.where(~held_out))
    return model.score(docs.select("doc_id", "text"), "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = _table(spark, tables_dir, "documents")
    field = line_quality.train_line_field(docs, _table(spark, tables_dir, "labels"))
    return line_quality.judge_documents(docs.select("doc_id", "text"), field).select(
        "doc_id", *line_quality.COUNTS, "base_failed", "kept", "content_share"
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for words like those of the benchmark texts, and every document's score."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return resampling.draw_like_target(docs, target, percent=10, least_words=20, buckets=10_000, longest=1, seed=2024)


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, and restored from that, as checksums."""
    docs = _table(spark, tables_dir, "documents")
    restored = fill_middle.original_text(F.col("output"), F.col("form"))
    return fill_middle.fill_in_middle(docs, seed=7, percent=100, suffix_first_percent=50).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def first_seen_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that start earlier in the corpus."""
    return repeated_passages.drop_repeated_passages(_table(spark, tables_dir, "documents"), least_bytes=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
