"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. Pieces are dealt at
random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece first, each into the first sequence with
room for it. A tournament tree over the free room of the sequences finds that
one in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.text import blocks
from formcast.llm.tokens import piece_tokenizer

GROUP_BYTES = 16 << 20


class Tournament:
    """Free room of bins in order; each inner node holds the most room of a bin below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room for it; returns the bin and the item's offset there."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        chosen, left = node - self.leaves, room[node]
        room[node] = left - size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return chosen, left


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; ``lengths`` are in decreasing order and at most ``capacity``."""
    full = int(np.searchsorted(-lengths, -capacity, "right"))
    bins, offsets = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    tree = Tournament(len(lengths) - full, capacity)
    for i, length in enumerate(lengths[full:].tolist(), full):
        chosen, left = tree.place(length)
        bins[i], offsets[i] = full + chosen, capacity - left
    return bins, offsets


def _pieces(rows: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenised documents, each closed by ``end_id``, in pieces of at most ``capacity`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokenizer(tokenizer)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = encoder.encode(block)
                # Each text's closing id moves what follows by one more place.
                closed = np.insert(ids, bounds[1:], end_id)
                begin = bounds[:-1] + np.arange(len(block))
                total = np.diff(bounds) + 1
                n = -(-total // capacity)
                row = np.repeat(np.arange(len(block)), n)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * capacity
                length = np.minimum(total[row] - start, capacity)
                cuts = np.append(begin[row] + start, len(closed))
                width = 2 if closed.max() < 1 << 16 else 4
                packed = closed.astype(np.uint16 if width == 2 else np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)).take(pa.array(row)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(total[row]),
                        pa.array(np.full(len(row), width)),
                        pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(packed)]),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "width", "ids"],
                )

    return rows.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, width long, ids binary")


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` ids.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is a
    byte-level BPE file (by default byte_bpe_50k.json in TOKENIZER_DIR) which
    every executor can open. A document is its text's ids and then ``end_id``, so
    a null or empty text is one id long. Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``
    (ids of the whole document), ``sequence_id``, ``offset`` in the sequence, and
    ``token_ids`` as little-endian unsigned 32-bit integers. Repeated rows are
    packed as often as they occur.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // group_bytes + 1
    deal = F.pmod(F.xxhash64("doc_id", "start", F.crc32("ids")), F.lit(groups))

    def pack(table: pa.Table) -> pa.Table:
        order = np.lexsort([table.column(n).to_numpy() for n in ("start", "doc_id")] + [-table.column("length").to_numpy()])
        table = table.take(pa.array(order))
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        wide = [
            np.frombuffer(x.as_buffer(), np.uint16 if w == 2 else np.uint32).astype("<u4").tobytes()
            for x, w in zip(table.column("ids"), table.column("width").to_numpy(), strict=True)
        ]
        group = table.column("group")[0].as_py()
        columns = {n: table.column(n) for n in ("doc_id", "start", "length", "doc_tokens")}
        return pa.table(columns | {"sequence_id": pa.array(bins + (group << 32)), "offset": pa.array(offsets), "token_ids": pa.array(wide, pa.binary())})

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    return _pieces(rows, tokenizer, capacity, end_id).withColumn("group", deal).groupBy("group").applyInArrow(pack, schema)
