"""Word shingles of texts as sets of 64-bit hashes, and their circulant MinHash sketches."""

from __future__ import annotations

import numpy as np
import xxhash

#: Word hashes are kept up to this many words, then forgotten.
MEMO_WORDS = 50_000
#: Places that the two permutations permute.
UNIVERSE = 1 << 20
#: Rows of the permuted table that are compared at once.
CHUNK = 4096


class WordHashes(dict):
    """64-bit hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class Shingler:
    """Distinct shingles of ``width`` words, as sorted hashes."""

    def __init__(self, width: int) -> None:
        self.width, self.hashes = width, WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        """A text of fewer words than the width is one shingle; one without words has none.

        Words are divided by ASCII white space, and A-Z count as lower case: what ``bytes`` methods do.
        """
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(self.hashes) > MEMO_WORDS:
            self.hashes.clear()
        values = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        if not width:
            return values
        joined = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            joined = _mixed(joined + values[i : len(words) - width + 1 + i])
        return np.unique(joined)


class CirculantMinHash:
    """``bands`` keys for a set; sets that share a key may be similar.

    One permutation scatters the elements over the universe.  The second one, shifted by one place for each
    coordinate, ranks them, and a coordinate is the smallest rank in the set.  As the shifted copies are
    neighbouring slices of one table, an element's ranks in all coordinates are read at once.
    """

    def __init__(self, bands: int, rows: int) -> None:
        random = np.random.default_rng(20)
        self.bands, self.rows = bands, rows
        self.scatter = random.permutation(UNIVERSE).astype(np.uint32)
        ranks = random.permutation(UNIVERSE).astype(np.uint32)
        around = np.append(ranks, ranks[: bands * rows - 1])
        self.shifted = np.lib.stride_tricks.sliding_window_view(around, bands * rows)
        self.weights = random.integers(1, 1 << 63, rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest rank in every coordinate."""
        places = self.scatter[shingles & np.uint64(UNIVERSE - 1)]
        parts = [self.shifted[places[i : i + CHUNK]].min(axis=0) for i in range(0, len(places), CHUNK)]
        return np.minimum.reduce(parts)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit key for each band."""
        banded = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        keys = (banded * self.weights).sum(axis=1, dtype=np.uint64) + np.arange(self.bands, dtype=np.uint64)
        return _mixed(_mixed(keys) + np.arange(self.bands, dtype=np.uint64)).view(np.int64)
