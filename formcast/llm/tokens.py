"""Fast byte-level BPE over many texts.

Byte-level BPE first splits a text into pieces (words with their leading space,
numbers, punctuation, white space) and encodes each by itself. Most pieces occur
again and again, so here texts are split with numpy, and the tokenizer is asked
only for pieces not met before in this Python process.
"""

from __future__ import annotations

import json
import sys
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from formcast.llm.text import Block, hash_runs

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, everything):
            a, b = ord(run[0][0]), ord(run[0][-1])
            classes[a : b + 1] = kind
    classes[0xD800:0xE000] = _OTHER
    return classes


def piece_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray | None = None) -> np.ndarray:
    """Where the pieces of back-to-back texts start.

    ``points`` are code points, ``first`` the places where non-empty texts start.
    ``classes`` tells which code points are letters (1), numbers (2) and white
    space (3), for tokenizers that follow another version of Unicode.
    A piece is a run of letters, numbers or other signs with at most one space
    before it, an English ending such as 's, or white space up to the character
    before the next piece.
    """
    kind = (_character_classes() if classes is None else classes)[points]
    begins = np.ones(len(points), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[first] = True
    fresh = np.zeros(len(points) + 1, bool)
    fresh[first] = True
    before_word = np.zeros(len(points), bool)
    before_word[:-1] = (kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~fresh[1:-1]
    begins |= before_word
    begins[1:] &= ~(before_word[:-1] & (points[:-1] == 32))
    quotes = np.flatnonzero(begins & (points == 39))
    for ending in _ENDINGS:
        at = quotes[quotes + len(ending) < len(points)]
        for i, letter in enumerate(ending, 1):
            at = at[(points[at + i] == ord(letter)) & ~fresh[at + i]]
        begins[at + 1] = False
        after = at + 1 + len(ending)
        after = after[after < len(points)]
        attached = (kind[after] == _LETTER) | begins[after]
        begins[after[attached]] = True
    return np.flatnonzero(begins)


def _byte_ranks(path: str) -> dict[bytes, int] | None:
    """Ids by byte string, if the file is a byte-level BPE whose merges stand in the order of their ids."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    # Byte-level BPE files write printable bytes as themselves and the others from U+0100 on.
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    ids = [model["vocab"].get(m, -1) for m in merged]
    if not ids or any(a >= b for a, b in zip(ids, ids[1:])) or any(c not in model["vocab"] for c in byte):
        return None
    return {bytes(byte[c] for c in token): model["vocab"][token] for token in [*byte, *merged]}


class PieceTokenizer:
    """Encodes blocks of texts with a byte-level BPE file of the ``tokenizers`` library.

    Special tokens written out in a text are ordinary text. New pieces are
    encoded by tiktoken where the file's vocabulary can be stated as its ranks,
    which gives the same ids faster. Known pieces are kept in a hash table; when
    it is half full, it starts afresh, larger if a single block needs it.
    """

    def __init__(self, path: str, table_bits: int = 20):
        self.shift, self.size = np.uint64(64 - table_bits), 1 << table_bits
        if ranks := _byte_ranks(path):
            encoding = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
            self.encode_piece = encoding.encode_ordinary
        else:
            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True
            self.encode_piece = lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.zeros(self.size, np.uint64), np.zeros(self.size, np.int32)
        self.first, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The table slot of each hash, or -1 where it is unknown."""
        slots = (hashes >> self.shift).astype(np.int64)
        open_ = np.flatnonzero(self.keys[slots] != hashes)
        while len(open_):
            free = self.keys[slots[open_]] == 0
            slots[open_[free]] = -1
            open_ = open_[~free]
            slots[open_] = (slots[open_] + 1) % self.size
            open_ = open_[self.keys[slots[open_]] != hashes[open_]]
        return slots

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        new = [self.encode_piece(piece) for piece in pieces]
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        places = np.arange(len(self.first), len(self.first) + len(new))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(lengths) - lengths)
        self.length = np.append(self.length, lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(new), np.uint32, int(lengths.sum())))
        slots = (hashes >> self.shift).astype(np.int64)
        while len(slots):
            # One hash takes each free slot; the others move on.
            _, one = np.unique(slots, return_index=True)
            one = one[self.keys[slots[one]] == 0]
            self.keys[slots[one]], self.place[slots[one]] = hashes[one], places[one]
            rest = np.ones(len(slots), bool)
            rest[one] = False
            slots, hashes, places = (slots[rest] + 1) % self.size, hashes[rest], places[rest]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts back to back, and the bounds of each text's ids."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        text = block.data.tobytes()
        byte_of = np.flatnonzero((block.data & 0xC0) != 0x80)
        points = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), np.uint32)
        first = np.searchsorted(byte_of, block.offsets[:-1][np.diff(block.offsets) > 0])
        starts = byte_of[piece_starts(points, first)]
        hashes = hash_runs(block.data, starts, "bytes") | np.uint64(1)
        slots = self._slots(hashes)
        if (missing := np.flatnonzero(slots < 0)).size:
            new, at = np.unique(hashes[missing], return_index=True)
            if len(self.first) + len(new) > self.size // 2:
                new, missing = np.unique(hashes, return_index=True)
                at = np.arange(len(missing))
                while len(new) > self.size // 2:
                    self.shift, self.size = self.shift - np.uint64(1), 2 * self.size
                self._forget()
            ends = np.append(starts[1:], len(text))[missing[at]].tolist()
            self._learn(new, [text[a:b].decode("utf-8") for a, b in zip(starts[missing[at]].tolist(), ends, strict=True)])
            slots = self._slots(hashes)
        place = self.place[slots]
        length = self.length[place]
        stop = np.cumsum(length)
        ids = self.ids[np.arange(stop[-1]) + np.repeat(self.first[place] - stop + length, length)]
        return ids, np.append(0, stop)[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The process's tokenizer for a file, with the pieces it has met in earlier tasks."""
    return PieceTokenizer(path)
