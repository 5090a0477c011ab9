"""Surface statistics of texts: counts of words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

import numpy as np

from formcast.llm.text import IS_SPACE, Block, Words, hash_runs, mix, windows

SYMBOLS = b"#*$%&|<>"

_SPACE, _CONTINUED, _SYMBOL, _UPPER, _LOWER, _DIGIT, _SHOUT, _STOP = range(1, 9)
_KIND = np.zeros(256, np.uint8)
_KIND[IS_SPACE] = _SPACE
_KIND[0x80:0xC0] = _CONTINUED
_KIND[list(SYMBOLS)] = _SYMBOL
_KIND[65:91] = _UPPER
_KIND[97:123] = _LOWER
_KIND[48:58] = _DIGIT
_KIND[list(b"!?")] = _SHOUT
_KIND[list(b".,;:")] = _STOP

NAMES = (
    "log_words", "word_length", "symbols", "upper", "digits", "shouts", "stops", "lines",
    "duplicate_lines", "repeated_words", "stutter", "short_words", "long_words",
)


def _per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def surface_counts(block: Block, words: Words) -> dict[str, np.ndarray]:
    """Exact counts per text.

    ``word_chars``: characters in words; ``n_symbols``: characters of SYMBOLS;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in runs of three that occur twice or more.
    """
    kind, offsets = _KIND[block.data], block.offsets
    rows = len(block)
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(block.data == 10) + 1)
    line_starts = line_starts[line_starts < len(block.data)]
    n_dup = np.zeros(rows, np.int64)
    if len(line_starts):
        in_line = np.diff(np.searchsorted(words.starts, np.append(line_starts, len(block.data))))
        row = np.searchsorted(offsets, line_starts, "right") - 1
        hashes = mix(hash_runs(block.data, line_starts, "lines") + mix(row.astype(np.uint64)))[in_line > 0]
        _, first = np.unique(hashes, return_index=True)
        row = row[in_line > 0]
        n_dup = np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)
    hashes, at = windows(words, 3)
    covered = np.zeros(len(words.hashes) + 3, bool)
    if len(at):
        row = np.searchsorted(words.first, at, "right") - 1
        order = np.argsort(keys := hashes + mix(row.astype(np.uint64)))
        same = keys[order[1:]] == keys[order[:-1]]
        again = at[order[np.append(same, False) | np.insert(same, 0, False)]]
        for i in range(3):
            covered[again + i] = True
    return {
        "n_words": words.counts(),
        "word_chars": _per_row((kind != _SPACE) & (kind != _CONTINUED), offsets),
        "n_symbols": _per_row(kind == _SYMBOL, offsets),
        "n_dup_lines": n_dup,
        "n_repeat_words": _per_row(covered[: len(words.hashes)], words.first),
    }


def profile(block: Block, words: Words) -> np.ndarray:
    """The statistics named in NAMES, one row of floats per text; an empty text has zeros."""
    kind, counts = _KIND[block.data], surface_counts(block, words)
    n, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    share = lambda k: _per_row(kind == k, block.offsets)
    letters = np.maximum(share(_UPPER) + share(_LOWER), 1)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    lengths = words.ends - words.starts
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            np.log1p(counts["word_chars"] / n),
            counts["n_symbols"] / chars,
            share(_UPPER) / letters,
            share(_DIGIT) / chars,
            share(_SHOUT) / n,
            share(_STOP) / n,
            _per_row(block.data == 10, block.offsets) / n,
            np.log1p(counts["n_dup_lines"]),
            counts["n_repeat_words"] / n,
            _per_row(again, words.first) / n,
            _per_row(lengths == 1, words.first) / n,
            _per_row(lengths > 20, words.first) / n,
        ],
        axis=1,
    )
