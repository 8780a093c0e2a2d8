"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the (height, rank) quadrant. A dart hits
a set if its height is below the element's weight. Each dart is assigned to one signature coordinate, which keeps the
hit with the minimum rank. Two sets agree in a coordinate with a probability equal to their weighted Jaccard
similarity. Darts are generated only up to a rank that fills all coordinates, so a set of ``n`` elements costs about
``n + k log k`` steps for ``k`` coordinates, rather than ``n k``.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from sproutcast.llm.arrays import GOLDEN_GAMMA, ragged_indices, mix64

# Maps the top 16 bits of a unit-area cell's hash to its dart count, which is Poisson-distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(darts) for darts in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Weighted sets as parallel arrays. Each entry has a set index (``owner``), hashed ``element`` and ``weight``."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> "WeightedSets":
        return WeightedSets(*(column[mask] for column in self))


def compute_dart_signatures(
    sets: WeightedSets, n_sets: int, signature_size: int
) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate. The rank identifies the dart; empty sets get infinity."""
    min_ranks = np.full((n_sets, signature_size), np.inf)
    total_weights = np.bincount(sets.owner, sets.weight, n_sets)
    # Enough hits to fill every coordinate for about 7 in 8 sets. The rest retry, doubling the rank limit each time.
    expected_hits = signature_size * (math.log(signature_size) + 2)
    while (unfilled := np.isinf(min_ranks).any(axis=1) & (total_weights > 0)).any():
        sets = sets.where(unfilled[sets.owner])
        for owner, rank, uniform in _iter_dart_hits(
            sets, expected_hits / total_weights[sets.owner]
        ):
            np.minimum.at(
                min_ranks.ravel(),
                owner * signature_size + (uniform * signature_size).astype(np.int64),
                rank,
            )
        expected_hits *= 2
    return min_ranks


def _bits_to_uniform(bits: np.ndarray, shift: int, n_bits: int) -> np.ndarray:
    return ((bits >> np.uint64(shift)) & np.uint64((1 << n_bits) - 1)).view(
        np.int64
    ) * 2.0**-n_bits


def _iter_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the set index, rank and a uniform sample for each dart below an entry's weight and within its rank limit.

    Both axes are split at 1, 3, 7, 15 and so on. The region for height interval ``i`` and rank interval ``j`` is
    divided into ``2^j`` rows and ``2^i`` columns of unit-area cells. This keeps the number of needlessly visited
    cells low for any weight and rank limit.
    """
    active_entries = np.arange(len(rank_limits))
    for i in count():
        height_start = 2.0**i - 1
        entries = active_entries = active_entries[
            sets.weight[active_entries] > height_start
        ]
        if not len(active_entries):
            return
        for j in count():
            rank_start = 2.0**j - 1
            cell_height = 2.0 ** (i - j)
            entries = entries[rank_limits[entries] > rank_start]
            if not len(entries):
                break
            # Extent of the region within each entry's weight and rank limit, measured in cells.
            height = np.minimum(
                (sets.weight[entries] - height_start) / cell_height, 2**j
            )
            width = np.minimum((rank_limits[entries] - rank_start) * cell_height, 2**i)
            entry_idx, column = ragged_indices(np.ceil(width).astype(np.int64))
            seeds = mix64(
                sets.element[entries[entry_idx]]
                + (column << 12 | i << 6 | j).view(np.uint64) * GOLDEN_GAMMA
            )
            column_idx, row = ragged_indices(
                np.ceil(height).astype(np.int64)[entry_idx]
            )
            cell_hashes = mix64(seeds[column_idx] + row.view(np.uint64) * GOLDEN_GAMMA)
            cell_idx, dart_idx = ragged_indices(
                _POISSON_LOOKUP[(cell_hashes >> np.uint64(48)).view(np.int64)]
            )
            dart_hashes = mix64(
                cell_hashes[cell_idx] + dart_idx.view(np.uint64) * GOLDEN_GAMMA
            )
            column_idx = column_idx[cell_idx]
            rank_offset = column[column_idx] + _bits_to_uniform(dart_hashes, 32, 32)
            is_hit = (
                row[cell_idx] + _bits_to_uniform(dart_hashes, 16, 16)
                < height[entry_idx][column_idx]
            ) & (rank_offset < width[entry_idx][column_idx])
            owners = sets.owner[entries[entry_idx]]
            yield owners[column_idx[is_hit]], rank_start + rank_offset[
                is_hit
            ] / cell_height, _bits_to_uniform(dart_hashes[is_hit], 0, 16)
