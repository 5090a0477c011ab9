"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SAMPLE = 20_000


def sampled_texts(documents: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` (MAX_SAMPLE or fewer) of the given ids, chosen evenly by a hash of the id.

    ``ids`` has a column ``doc_id`` and further columns, which are kept. As the
    number of ids is bounded, they are broadcast and the texts stay where they are.
    """
    if rows > MAX_SAMPLE:
        raise ValueError(f"a training sample has at most {MAX_SAMPLE} rows")
    chosen = ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id")


def mean_labels(labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """One row per labelled document: ``doc_id`` and ``label``, the mean of its non-null labels."""
    known = labels.where(usable & F.col(label).isNotNull())
    return known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.avg(F.col(label).cast("double")).alias("label"))
