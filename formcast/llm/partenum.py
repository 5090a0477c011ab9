"""PartEnum signatures: sets of similar size and high Jaccard similarity share one.

Sets are compared within bands of sizes. For a pair of sets in a band, the
Jaccard threshold bounds how many elements can differ (the Hamming distance
``k``). The feature domain is cut into more partitions than that, so some hold the
same elements in both sets; subsets of partitions are enumerated, and the hash of
one in which nothing differs is a signature that the pair shares. Subsets are
pairs of partitions where few elements can differ, and single ones else, which
gives the fewest signatures.

Partitions with few elements are alike in many sets and would link much that has
little in common. So there are more partitions than needed, and each set leaves
out as many of the weakest, by an order that depends on their content alone. Of
the partitions that a pair shares, the strongest is then kept by both, so no
qualifying pair is ever missed.
"""

from __future__ import annotations

import bisect
from functools import lru_cache

import numpy as np

from formcast.llm.text import mix

#: Up to this many differing elements, pairs of partitions are enumerated.
FEW = 4
#: Partitions beyond those needed, as a share of the elements that may differ.
SPARE = 0.6


@lru_cache(maxsize=8)
def band_ends(percent: int) -> list[int]:
    """Largest set size of each band; similar sets lie in one band or two neighbours."""
    ends, low = [], 1
    while low < 2**40:
        ends.append(max(low, 100 * low // percent))
        low = ends[-1] + 1
    return ends


def signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of hashed features for Jaccard >= percent / 100.

    A set joins the comparisons of its own band and, if a similar set can be that
    small, of the band below. Sets so small that only equal ones qualify get no
    signature: equal sets are to be merged beforehand. The lowest bit of a
    signature is that of the lower band of its comparison.
    """
    if not len(own):
        return np.zeros(0, np.uint64)
    ends = band_ends(percent)
    band = bisect.bisect_left(ends, len(own))
    found = []
    for group in (band - 1, band):
        if group < 0 or 100 * ends[group] < percent * len(own):
            continue
        differing = (100 - percent) * ends[group] // percent
        if not differing:
            continue
        few = differing <= FEW
        spare = 0 if few else int(SPARE * differing) + 1
        parts = differing + (2 if few else 1) + spare
        spread = mix(own + np.uint64(group + 1))
        part = (spread >> np.uint64(32)).astype(np.int64) * parts >> 32
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, spread)
        hashed = mix(sums + np.arange(1, parts + 1, dtype=np.uint64) * np.uint64(1000003))
        if few:
            a, b = np.triu_indices(parts, 1)
            hashed = mix(hashed[a] * np.uint64(3) + hashed[b])
        else:
            hashed = hashed[np.lexsort((hashed, np.bincount(part, minlength=parts)))[spare:]]
        found.append(mix(hashed + np.uint64(group)) & ~np.uint64(1) | np.uint64(group & 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
