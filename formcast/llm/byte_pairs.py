"""Byte-level BPE encoding and decoding with a ranks file, in two tiers.

Texts are split into pieces (words with their leading space, numbers, punctuation,
white space), and each piece is encoded by itself.

1. Most pieces are tokens of the vocabulary as they stand. A minimal perfect hash
   gives every token a slot of its own in a table without gaps; a piece is looked
   up for a whole block of texts at once and compared with the token in its slot,
   byte for byte.
2. Any other piece starts as a linked list of bytes. A heap holds the neighbours
   that may merge, by rank and place; the first is merged until none is left.
"""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.text import Block, blocks, mix
from formcast.llm.tokens import piece_starts

MOST_KNOWN = 1 << 19
LONGEST_KNOWN = 256
DECODED_IDS = 1 << 20

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id from a file of lines with a base64 token and its rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in file if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))) or not {bytes([b]) for b in range(256)} <= {t for _, t in ranked}:
        raise ValueError(f"{path} isn't a complete byte-level vocabulary")
    return [token for _, token in ranked]


def _eight_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pieces' bytes, eight at a time: which pieces are that long, and their next bytes as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    every = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    rows = np.arange(len(starts))
    for done in range(0, most, 8):
        if done:
            rows = rows[lengths[rows] > done]
        yield rows, every[starts[rows] + done] & _LOW_BYTES[np.minimum(lengths[rows] - done, 8)]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letters (1), numbers (2) and white space (3) among all code points, as tiktoken's own patterns see them."""
    every = np.array([*range(0xD800), *range(0xE000, sys.maxunicode + 1)], np.uint32).tobytes().decode("utf-32-le")
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for kind, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\s+"), 1):
        # Text that the pattern doesn't match is left out.
        plain = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        classes[np.frombuffer(bytes(plain.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    return classes


class PerfectHash:
    """Minimal perfect hash of a list of byte strings: n strings, n slots.

    Strings are dealt into buckets. Beginning with the largest, each bucket gets
    the first shift that sends all its strings to free slots.
    """

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens])
        self.longest = int(self.lengths.max())
        data = np.frombuffer(b"".join(tokens), np.uint8)
        hashes = self._hash(data, np.cumsum(self.lengths) - self.lengths, self.lengths)[0]
        self.buckets = len(tokens) // 3 + 1
        self.shifts = np.zeros(self.buckets, np.uint64)
        bucket = hashes % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        own = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        free, token_at = np.ones(len(tokens), bool), np.zeros(len(tokens), np.int64)
        for members in sorted(own, key=len, reverse=True):
            first, tries = 0, 8
            while True:
                shifts = np.arange(first, first + tries, dtype=np.uint64)
                slots = np.sort(self._slots(hashes[members], shifts[:, None]), axis=1)
                fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    break
                first, tries = first + tries, min(2 * tries, 4096)
            shift = shifts[fits.argmax()]
            slots = self._slots(hashes[members], np.full(1, shift))
            free[slots], token_at[slots], self.shifts[bucket[members[0]]] = False, members, shift
        self.token_at = token_at
        # The token of each slot, for the comparison.
        self.slot_lengths = self.lengths[token_at]
        self.slot_bytes = np.zeros((-(-self.longest // 8), len(tokens)), np.uint64)
        starts = (np.cumsum(self.lengths) - self.lengths)[token_at]
        for i, (rows, value) in enumerate(_eight_bytes(data, starts, self.slot_lengths, self.longest)):
            self.slot_bytes[i, rows] = value

    def _slots(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(hashes + shifts * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(len(self.lengths))).astype(np.int64)

    def _hash(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
        hashes, parts = lengths.astype(np.uint64), list(_eight_bytes(data, starts, lengths, self.longest))
        for rows, value in parts:
            hashes[rows] = mix(hashes[rows] * np.uint64(0xD6E8FEB86659FD93) + value)
        return hashes, parts

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which string each range of bytes equals, or -1."""
        hashes, parts = self._hash(data, starts, lengths)
        slots = self._slots(hashes, self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)])
        same = self.slot_lengths[slots] == lengths
        for (rows, value), known in zip(parts, self.slot_bytes, strict=True):
            same[rows] &= known[slots[rows]] == value
        return np.where(same, self.token_at[slots], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: of all neighbours that form a token, those of the least rank merge first, from the left."""
    n, rank_of, pop, push = len(piece), ranks.get, heapq.heappop, heapq.heappush
    end = list(range(1, n + 1))  # of the part that starts here; 0 once it is merged into the one before
    before = list(range(-1, n))  # where the part before this one starts
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, stop = pop(heap)
        middle = end[start]
        # The pair is gone if either part has merged with another since.
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        before[stop] = start
        if stop < n and (rank := rank_of(piece[start : end[stop]])) is not None:
            push(heap, (rank, start, end[stop]))
        if start and (rank := rank_of(piece[before[start] : stop])) is not None:
            push(heap, (rank, before[start], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class BytePairs:
    """A vocabulary ready to encode blocks of texts and to decode ids."""

    def __init__(self, tokens: list[bytes]):
        self.whole = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.data, self.lengths = np.frombuffer(b"".join(tokens), np.uint8), self.whole.lengths
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._forget()

    def _forget(self) -> None:
        """Merged pieces met before; at most MOST_KNOWN and those of one block."""
        self.known: dict[bytes, int] = {}
        self.merged, self.bounds = array("I"), array("q", [0])

    def _merged(self, piece: bytes) -> int:
        number = self.known.get(piece)
        if number is None:
            self.merged.extend(merge_bytes(piece, self.ranks))
            number = len(self.bounds) - 1
            self.bounds.append(len(self.merged))
            if len(piece) <= LONGEST_KNOWN:
                self.known[piece] = number
        return number

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts back to back, and the bounds of each text's ids."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        if len(self.bounds) > MOST_KNOWN or len(self.merged) > 16 * MOST_KNOWN:
            self._forget()
        text = block.data.tobytes()
        byte_of = np.flatnonzero((block.data & 0xC0) != 0x80)
        points = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), np.uint32)
        first = np.searchsorted(byte_of, block.offsets[:-1][np.diff(block.offsets) > 0])
        starts = byte_of[piece_starts(points, first, character_classes())]
        lengths = np.diff(starts, append=len(text))
        found = self.whole.find(block.data, starts, lengths)
        missed = np.flatnonzero(found < 0)
        begin = starts[missed]
        numbers = np.fromiter((self._merged(text[a:b]) for a, b in zip(begin.tolist(), (begin + lengths[missed]).tolist(), strict=True)), np.int64, len(missed))
        bounds, merged = np.array(self.bounds), np.array(self.merged, np.uint32)
        count = np.ones(len(starts), np.int64)
        count[missed] = bounds[numbers + 1] - bounds[numbers]
        ends = np.cumsum(count)
        ids = np.zeros(ends[-1], np.uint32)
        hit = np.flatnonzero(found >= 0)
        ids[ends[hit] - 1] = found[hit]
        own = count[missed]
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        ids[np.repeat(ends[missed] - own, own) + within] = merged[np.repeat(bounds[numbers], own) + within]
        return ids, np.append(0, ends)[np.searchsorted(starts, block.offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        found = []
        for first in range(0, len(ids), DECODED_IDS):
            own = ids[first : first + DECODED_IDS]
            lengths = self.lengths[own]
            ends = np.cumsum(lengths)
            found.append(self.data[np.arange(ends[-1]) + np.repeat(self.starts[own] - ends + lengths, lengths)].tobytes())
        return b"".join(found)


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every document's whole text, as tiktoken gives them for the GPT-2 split pattern.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is a
    .tiktoken file, read on the driver. Returns one row per input row: ``doc_id``,
    ``n_tokens`` and ``token_ids``, little-endian unsigned 32-bit integers. Null and
    empty texts have no ids. Special tokens written out in a text are plain text.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(BytePairs(read_ranks(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = encoder.encode(block)
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(block), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(bounds)), packed.cast(pa.binary())],
                    names=["doc_id", "n_tokens", "token_ids"],
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The result of ``encode_documents`` with ``decoded``, the bytes its ``token_ids`` stand for."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(BytePairs(read_ranks(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = vocabulary.value
        for batch in batches:
            decoded = [decoder.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])

    columns = encoded.select("doc_id", "n_tokens", "token_ids")
    return columns.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded binary")
