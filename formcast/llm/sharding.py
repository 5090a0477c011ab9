"""Sharding by a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring. A document hashes to a
place on the ring and belongs to the shard of the next point clockwise; if that
shard is full, it moves on to the next point whose shard has room. With
capacities that add up to the number of documents, shards end up equal to within
one, and adding a shard moves few documents that it does not take itself.

The ring is cut into a fixed number of cells. Where each cell's documents go
depends only on how many there are per cell, so only those counts reach the
driver; documents are placed by their rank within their cell.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def ring(shards: int, points: int, cells: int = CELLS) -> np.ndarray:
    """Owner of each cell that holds a virtual node, and -1 elsewhere; of several in a cell the least shard."""
    owners = np.full(cells, -1)
    for shard in reversed(range(shards)):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            owners[int.from_bytes(digest, "big") % cells] = shard
    return owners


def place_cells(counts: np.ndarray, owners: np.ndarray, capacity: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Send each cell's documents clockwise to shards with room.

    Returns runs (cell, first rank in the cell, documents, shard, first slot in
    the shard). The capacities must add up to at least the number of documents.
    """
    room, used = capacity.astype(np.int64).copy(), np.zeros(len(capacity), np.int64)
    waiting: list[list[int]] = []
    runs = []
    for turn in range(2 * len(counts)):
        cell = turn % len(counts)
        if turn < len(counts) and counts[cell]:
            waiting.append([cell, 0, int(counts[cell])])
        shard = owners[cell]
        while waiting and shard >= 0 and room[shard]:
            home, rank, left = waiting[0]
            taken = min(left, int(room[shard]))
            runs.append((home, rank, taken, int(shard), int(used[shard])))
            room[shard] -= taken
            used[shard] += taken
            waiting[0] = [home, rank + taken, left - taken]
            if taken == left:
                waiting.pop(0)
    if waiting:
        raise ValueError("the shards have too little room, or a shard has no point on the ring")
    return runs


def shard_documents(documents: DataFrame, shards: int = 8, points: int = 128) -> DataFrame:
    """Deal rows into shards 0 to ``shards`` - 1 whose row counts differ by one at most.

    Needs ``doc_id``; all other columns are kept, and ``shard`` and ``slot`` (the
    row's place in its shard, without gaps from 0) are added or replaced. A row
    without an id is placed by its text, if there is one. Rows with the same id
    start from the same place on the ring; where that cell is split between
    shards, they may part.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(*documents.columns))
    # As one column, so that no column of the documents clashes with the working ones.
    keyed = documents.select(F.struct("*").alias("document"), key.alias("key")).withColumn("cell", F.pmod("key", F.lit(CELLS)))
    counts = np.zeros(CELLS, np.int64)
    for cell, n in keyed.groupBy("cell").count().collect():
        counts[cell] = n
    total = int(counts.sum())
    capacity = total // shards + (np.arange(shards) < total % shards)
    runs = place_cells(counts, ring(shards, points), capacity)
    # At most one run per cell and one more per change of shard: bounded by the ring, not by the rows.
    cells: dict[int, list[tuple[int, int, int]]] = {}
    for cell, rank, _, shard, slot in runs:
        cells.setdefault(cell, []).append((rank, shard, slot - rank))
    table = documents.sparkSession.createDataFrame(
        list(cells.items()), "cell long, runs array<struct<rank: long, shard: int, shift: long>>"
    )
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("key")) - F.lit(1))
    run = F.element_at(F.filter("runs", lambda r: r["rank"] <= F.col("rank")), -1)
    placed = ranked.join(F.broadcast(table), "cell").withColumn("run", run)
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    return placed.select(*(F.col(f"document.`{c}`") for c in kept), F.col("run.shard").alias("shard"), (F.col("rank") + F.col("run.shift")).alias("slot"))
