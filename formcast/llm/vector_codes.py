"""Product quantisation of vectors, with codebooks searched by Orchard's method.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. An entry's neighbours are listed by
their distance from it. A search starts at one entry and walks along its list; as
soon as it meets a better entry, it goes on with that one's list. It ends when the
next neighbour is more than twice as far from the current entry as the part is: by
the triangle inequality, neither that one nor any later one can be nearer. Entries
already compared are marked and passed over. All parts of a batch walk in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.llm.vectors import as_integers, moved_means, part_sums, usable_vectors, whole_sums
from formcast.llm.work import WorkFolder

SEARCH_ROWS = 16_384


class Codebook:
    """Entries with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, of equally near ones the first, and its squared distance."""
        found = [self._search(parts[i : i + SEARCH_ROWS]) for i in range(0, len(parts), SEARCH_ROWS)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2

    def _search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.zeros(len(parts), np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(axis=1)
        place = np.zeros(len(parts), np.int64)
        marked = np.zeros((len(parts), len(self.entries)), bool)
        marked[:, 0] = True
        walking = np.arange(len(parts))
        while len(walking):
            current, step = at[walking], place[walking]
            # Squared distances: twice as far is four times as much.
            goes_on = self.gaps[current, step] <= 4 * distance[walking]
            walking, current, step = walking[goes_on], current[goes_on], step[goes_on]
            place[walking] += 1
            entry = self.neighbours[current, step]
            new = ~marked[walking, entry]
            fresh, entry = walking[new], entry[new]
            marked[fresh, entry] = True
            own = ((parts[fresh] - self.entries[entry]) ** 2).sum(axis=1)
            better = (own < distance[fresh]) | (own == distance[fresh]) & (entry < at[fresh])
            moved = fresh[better]
            at[moved], distance[moved], place[moved] = entry[better], own[better], 0
            walking = walking[place[walking] < len(self.entries)]
        return at, distance


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _sums(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per part and entry: the sums of its parts' components, and their number."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(x) for x in codebooks]
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = _vectors(batch.column(0), parts * width)
            for i, book in enumerate(books):
                own = vectors[:, i * width : (i + 1) * width]
                entry, _ = book.nearest(own)
                np.add.at(total[i, :, :-1], entry, own)
                total[i, :, -1] += np.bincount(entry, minlength=entries)
        yield part_sums(total.ravel())

    return whole_sums(rows.select("vector").mapInArrow(run, "slot long, total long"), (parts, entries, width + 1))


def compress_vectors(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    dimensions: int = 64,
    vector: str = "embedding",
    carry: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Replace each vector by one byte for each of its parts.

    Needs ``vec_id`` and the column named by ``vector``; of the others, those in
    ``carry`` are kept. Each component x becomes floor(``scale`` * x). Vectors
    that are null, have another number of components than ``dimensions``, or hold
    a null or non-finite one are left out. Each part's codebook starts as that
    part of the vectors with the ``entries`` (256 at most) smallest ids; a round
    gives every part to its nearest entry, the first of equally near ones, and
    moves each entry to the floor of its parts' mean. Unused entries stay.

    Returns ``vec_id``, the ``carry`` columns, ``codes`` (binary) and ``error``
    (squared distances summed over the parts) per vector, and the codebooks as an
    array of parts, entries and components. With fewer vectors than ``entries``,
    codebooks have an entry for each; without any, both results are empty.
    Repeated rows count as often as they occur; null ids come last. Raises
    ValueError for components so large that distances would not fit 64 bits.
    """
    if dimensions % parts or entries > 256:
        raise ValueError("parts must divide the vectors equally, and a code has at most 256 entries")
    spark, work = embeddings.sparkSession, WorkFolder(embeddings.sparkSession, "vector-codes")
    usable = usable_vectors(embeddings, vector, dimensions, carry)
    kept = usable.select("vec_id", *carry).schema
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    codebooks = as_integers(first, dimensions, scale).reshape(-1, parts, dimensions // parts).transpose(1, 0, 2)
    names = [f.name for f in kept]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_integers(batch.column("vector"), dimensions, scale).astype(np.int32).ravel()
            ends = pa.array(np.arange(len(batch) + 1) * dimensions, pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.ListArray.from_arrays(ends, pa.array(values))], names=[*names, "vector"])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(x) for x in codebooks]
        for batch in batches:
            vectors = _vectors(batch.column("vector"), dimensions)
            found = [book.nearest(own) for book, own in zip(books, np.split(vectors, parts, axis=1), strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            packed = pa.array([x.tobytes() for x in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), packed, pa.array(error)], names=[*names, "codes", "error"])

    result = T.StructType([*kept, T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())])
    if not codebooks.size:
        return spark.createDataFrame([], result), codebooks
    rows = work.save(usable.mapInArrow(whole, T.StructType([*kept, T.StructField("vector", T.ArrayType(T.IntegerType()))])))
    for _ in range(rounds):
        before, codebooks = codebooks, moved_means(codebooks, _sums(rows, codebooks))
        if (before == codebooks).all():
            break  # further rounds would change nothing
    return work.save(rows.mapInArrow(coded, result)), codebooks
