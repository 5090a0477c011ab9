"""Exact k-means over integer vectors, by scalar lookup tables.

Vectors become integers, so each dimension takes few different values. They are
written once, in blocks that list the values occurring in each dimension and, for
each vector, which of them it has. In a round, a block tabulates the squared
difference between every such value and every centroid; the distances of all its
vectors are then sums of table rows, without further arithmetic.

Tasks return sums per centroid, so only the centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.vectors import as_integers, moved_means, part_sums, usable_vectors, whole_sums
from formcast.llm.work import WorkFolder

BLOCK_ROWS = 4096


class CodedBlock:
    """Vectors as places in lists of the values that occur in each dimension."""

    def __init__(self, values: np.ndarray, ends: np.ndarray, places: np.ndarray):
        self.values, self.ends = values, ends
        self.places = places.astype(np.int64) + (ends - np.diff(ends, prepend=0))[:, None]

    @staticmethod
    def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values of all dimensions back to back, where each dimension's end, and places (dimensions x vectors)."""
        pairs = [np.unique(column, return_inverse=True) for column in vectors.T]
        ends = np.cumsum([len(values) for values, _ in pairs])
        return np.concatenate([values for values, _ in pairs]), ends, np.stack([place for _, place in pairs]).astype(np.uint16)

    def vectors(self) -> np.ndarray:
        """The vectors themselves, one column each."""
        return self.values[self.places]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, of equally near ones the first, and its squared distance."""
        dimension = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))
        table = (self.values[:, None] - centroids.T[dimension]) ** 2
        distances = np.zeros((self.places.shape[1], len(centroids)), np.int64)
        for place in self.places:
            distances += table[place]
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(best)), best]


def _coded_blocks(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                own = batch.slice(first, BLOCK_ROWS)
                parts = CodedBlock.coded(as_integers(own.column(1), dimensions, scale))
                ids = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own.column(0))
                packed = [pa.array([x.tobytes()], pa.binary()) for x in parts]
                yield pa.RecordBatch.from_arrays([ids, *packed], names=["ids", "values", "ends", "places"])

    return rows.mapInArrow(run, "ids array<long>, values binary, ends binary, places binary")


def _blocks(batch: pa.RecordBatch) -> Iterator[CodedBlock]:
    values, ends, places = (batch.column(name) for name in ("values", "ends", "places"))
    for i in range(len(batch)):
        end = np.frombuffer(ends[i].as_buffer(), np.int64)
        yield CodedBlock(np.frombuffer(values[i].as_buffer(), np.int64), end, np.frombuffer(places[i].as_buffer(), np.uint16).reshape(len(end), -1))


def _sums(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid: the sums of its vectors' components, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for block in _blocks(batch):
                best, _ = block.nearest(centroids)
                vectors = block.vectors()
                for i in np.unique(best):
                    total[i, :-1] += vectors[:, best == i].sum(axis=1)
                total[:, -1] += np.bincount(best, minlength=len(centroids))
        yield part_sums(total)

    parts = blocks.select("values", "ends", "places").mapInArrow(run, "slot long, total long")
    return whole_sums(parts, (len(centroids), centroids.shape[1] + 1))


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, dimensions: int = 64, seed: int = 3, vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors by k-means in exact integer arithmetic.

    Needs ``vec_id`` and the column named by ``vector``; others are ignored. Each
    component x becomes floor(``scale`` * x). Vectors that are null, have another
    number of components than ``dimensions``, or hold a null or non-finite one
    are left out. The first centroids are the vectors whose "seed:vec_id" has the
    smallest SHA-256. Each round gives every vector to its nearest centroid, the
    first of equally near ones, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared) per vector, and the
    final centroids. With fewer vectors than ``clusters``, each is a centroid;
    without any, both results are empty. Repeated rows count as often as they
    occur, and equal centroids keep their numbers. A null id is like an empty one.
    Raises ValueError for components so large that distances would not fit 64 bits.
    """
    spark, work = embeddings.sparkSession, WorkFolder(embeddings.sparkSession, "centroids")
    rows = usable_vectors(embeddings, vector, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(clusters).select("vector").toArrow().column(0).combine_chunks()
    centroids = as_integers(first, dimensions, scale)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    blocks = work.save(_coded_blocks(rows, dimensions, scale))
    for _ in range(rounds):
        before, centroids = centroids, moved_means(centroids, _sums(blocks, centroids))
        if (before == centroids).all():
            break  # further rounds would change nothing

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(_blocks(batch)):
                best, distance = block.nearest(centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
                )

    return work.save(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")), centroids
