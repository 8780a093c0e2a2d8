"""A small read-only hash index for tasks that perform a lookup at every text position."""

import numpy as np

from sproutcast.llm.arrays import ragged_indices


class HashIndex:
    """Index of well-mixed 64-bit hashes, allowing duplicates. A bitmap rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of all matches in ``queries`` and in the original hash array, in query order."""
        candidates = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        starts, stops = (
            np.searchsorted(self._sorted, queries[candidates], side)
            for side in ("left", "right")
        )
        rows, offsets = ragged_indices(stops - starts)
        return candidates[rows], self._order[starts[rows] + offsets]
