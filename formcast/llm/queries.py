"""The operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.byte_pairs import decode_documents, encode_documents
from formcast.llm.centroids import cluster_vectors
from formcast.llm.decontamination import find_contamination
from formcast.llm.packing import pack_documents
from formcast.llm.quality_classifier import score_quality
from formcast.llm.quality_rules import judge_quality
from formcast.llm.sharding import shard_documents
from formcast.llm.similar import similar_documents
from formcast.llm.toxicity import score_toxicity
from formcast.llm.url_filter import judge_urls
from formcast.llm.vector_codes import compress_vectors

#: Host, beginning of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold; folds are dealt by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(_read(spark, tables, "documents"), width=3, percent=90)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 ids, with a checksum of its ids."""
    pieces = pack_documents(_read(spark, tables, "documents"), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores; a quarter of the labels is held out to test them."""
    return score_toxicity(_read(spark, tables, "documents"), _read(spark, tables, "labels"), lambda i: _fold(i, 4, 2))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules."""
    return judge_quality(_read(spark, tables, "documents"), _read(spark, tables, "labels"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores; a fifth of the labels is held out to test them."""
    return score_quality(_read(spark, tables, "documents"), _read(spark, tables, "labels"), lambda i: _fold(i, 5, 0))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in eight shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _read(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard_documents(rows, shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the URL rules let into the corpus."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_read(spark, tables, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, word for word or paraphrased."""
    return find_contamination(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Documents encoded with the multilingual vocabulary and decoded again, with a digest of either result."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    read_back = decode_documents(encode_documents(_read(spark, tables, "documents"), ranks), ranks)
    return read_back.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of the embeddings, with each one's inertia and a digest of its centroid."""
    found, centroids = cluster_vectors(_read(spark, tables, "embeddings"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, inertia[i], sum(inertia.values()), _digest(x)) for i, x in enumerate(centroids) if i in inertia]
    told = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return found.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings as 16 one-byte codes, with the error per vector and per label, and a digest of the codebooks."""
    found, codebooks = compress_vectors(_read(spark, tables, "embeddings"), carry=("label",))
    errors = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return found.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256")
    )


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
