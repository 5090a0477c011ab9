"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor wrote: bad documents go, then those that
break the quality rules; of similar documents one stays; documents that hold
benchmark items go; the rest is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.llm.decontamination import drop_contaminated
from formcast.llm.packing import pack_documents
from formcast.llm.quality_classifier import keep_good
from formcast.llm.quality_rules import keep_by_rules
from formcast.llm.similar import one_per_group
from formcast.llm.work import WorkFolder


def quality_classifier(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_by_rules(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return one_per_group(docs, width=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs, work = spark.read.parquet(f"{tables}/documents.parquet"), WorkFolder(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, tables))
    return docs
