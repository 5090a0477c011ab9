"""Shared steps of the vector operators: usable vectors as integers, and exact sums over all rows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components could overflow a squared distance in 64 bits.
LARGEST = 1 << 27


def usable_vectors(embeddings: DataFrame, vector: str, dimensions: int, carry: Iterable[str] = ()) -> DataFrame:
    """``vec_id``, ``vector`` and the ``carry`` columns of vectors with ``dimensions`` finite components."""
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"), *carry)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return rows.where((F.size("vector") == dimensions) & finite)


def as_integers(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector."""
    whole = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions))
    if np.abs(whole).max(initial=0) > LARGEST:
        raise ValueError(f"a component times {scale} is beyond {LARGEST}, so distances would not fit 64 bits")
    return whole.astype(np.int64)


def part_sums(sums: np.ndarray) -> pa.RecordBatch:
    """A task's sums, one row for each that isn't 0."""
    slots = np.flatnonzero(sums)
    return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], names=["slot", "total"])


def whole_sums(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Exact sums (Python integers) over all tasks' ``slot`` and ``total``; the driver receives one row per slot."""
    found = np.zeros(int(np.prod(shape)), object)
    for slot, total in parts.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        found[slot] = int(total)
    return found.reshape(shape)


def moved_means(means: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """floor(sum / count) for each mean with rows; ``sums`` holds the sums and, last, the count. Others stay."""
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), means).astype(np.int64)
