"""Word shingles of whole texts as sorted 64-bit hashes, and sketches of such sets."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words in a UTF-8 text.

    A-Z count as a-z; words are separated by ASCII white space. A text with
    fewer words is one shingle, a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(codes))
    runs = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mix(runs + codes[k : k + len(runs)])
    return np.unique(runs)


class OnePermutationSketch:
    """One-permutation hashing with optimal densification, cut into bands.

    The hash space is cut into ``bands * rows`` bins; the smallest hash of a
    set in each bin is the sketch. An empty bin borrows from the first filled
    bin in an order drawn for that bin alone, the same for every set, so two
    sets agree in each position with a probability of their Jaccard similarity.
    """

    def __init__(self, bands: int, rows: int, seed: int = 7):
        self.bands, self.rows = bands, rows
        self.bins = bands * rows
        rng = np.random.default_rng(seed)
        self.order = np.argsort(rng.random((self.bins, self.bins)), axis=1).astype(np.int32)
        self.width = np.uint64((2**64 - 1) // self.bins + 1)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """The sketch of a set given as sorted distinct hashes (at least one)."""
        bins = (hashes // self.width).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        values = np.zeros(self.bins, np.uint64)
        filled = np.zeros(self.bins, bool)
        values[bins[first]], filled[bins[first]] = hashes[first], True
        empty = np.flatnonzero(~filled)
        if len(empty):
            order = self.order[empty]
            source = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
            values[empty] = values[source]
        return values

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band; sets that agree in a whole band share its key."""
        parts = self.minima(hashes).reshape(self.bands, self.rows)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            keys = mix(keys + parts[:, k])
        return keys
