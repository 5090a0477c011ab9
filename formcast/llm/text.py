"""Vectorised text kernels over Arrow string columns.

A column is cut into blocks of whole texts of bounded size, and each block is
handled as one array of UTF-8 bytes: words are found and hashed with a fixed
number of numpy passes, whatever the number of texts. White space is the space
and the characters U+0009 to U+000D; a word is a maximal run of anything else.
Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_rng = np.random.default_rng(20240501)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POSITION = 4096
_POWER = _rng.integers(1, 2**63, _POSITION, dtype=np.uint64) | np.uint64(1)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = np.where(IS_SPACE, np.uint64(0), _BYTE_CODE)
_LOWER_CODE = _CODE.copy()
_LOWER_CODE[65:91] = _CODE[97:123]
_LINE_CODE = _BYTE_CODE.copy()
_LINE_CODE[10] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Whole texts back to back: row i holds data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most max_bytes, or of one longer text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


@dataclass
class Words:
    """The words of a block: hashes, byte ranges, and the index of each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


CODES = {"words": _CODE, "lower": _LOWER_CODE, "lines": _LINE_CODE, "bytes": _BYTE_CODE}


def hash_runs(data: np.ndarray, starts: np.ndarray, codes: str) -> np.ndarray:
    """Hash the bytes from each start to the next.

    ``codes`` tells which bytes count: "words" skips white space, "lower" also
    takes A-Z as a-z, "lines" skips line feeds only, "bytes" skips none. Each
    place in a run has a weight of its own, however long the run is.
    """
    codes = CODES[codes][data]
    place = np.arange(len(data), dtype=np.int64)
    lengths = np.diff(starts, append=len(data))
    place[starts[0] :] -= np.repeat(starts, lengths)
    codes *= _POWER[place & (_POSITION - 1)]
    if lengths.max() > _POSITION:
        far = np.flatnonzero(place >= _POSITION)
        codes[far] *= mix(place[far].astype(np.uint64) // np.uint64(_POSITION)) | np.uint64(1)
    return mix(np.add.reduceat(codes, starts))


def find_words(block: Block, lower: bool = False) -> Words:
    """Find and hash the words of a block; ``lower`` treats A-Z as a-z."""
    data, offsets = block.data, block.offsets
    word = ~IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes = hash_runs(data, starts, "lower" if lower else "words")
    stops = word.copy()
    stops[:-1] &= ~word[1:]
    tails = edges[1:] - 1
    stops[tails] = word[tails]
    ends = np.flatnonzero(stops) + 1
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and the word each starts at."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[i : i + n]
    last = np.repeat(words.first[1:], words.counts())[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(total[at]), at


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Each row's distinct windows, sorted; a shorter non-empty text is one shingle as a whole."""
    hashes, at = windows(words, width)
    bounds = np.searchsorted(at, words.first)
    counts = words.counts()
    sets = []
    for row in range(len(counts)):
        if 0 < counts[row] < width:
            whole = np.uint64(counts[row])
            for h in words.hashes[words.first[row] : words.first[row + 1]]:
                whole = np.uint64((int(whole) * 0x9E3779B97F4A7C15 + int(h)) & 0xFFFFFFFFFFFFFFFF)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            own = np.sort(hashes[bounds[row] : bounds[row + 1]])
            keep = np.ones(len(own), bool)
            keep[1:] = own[1:] != own[:-1]
            sets.append(own[keep])
    return sets
