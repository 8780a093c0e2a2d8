"""Group sliding text windows by minimizer so that identical windows get the same key regardless of position.

A *window* is a fixed number of consecutive bytes of one text. Its *anchor* (minimizer) is the substring of a quarter
of its length with the lowest hash, taking the leftmost on ties. The anchor depends only on the window's content, and
adjacent windows usually share it. An *anchor run* is a sequence of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from sproutcast.llm.arrays import GOLDEN_GAMMA, is_run_start, mix64
from sproutcast.llm.words import RaggedArray

_BLOCK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 32) - 1)
_HASH_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


class Stretches(NamedTuple):
    """Anchor runs as parallel arrays. Each run covers the windows starting at flat byte offsets ``[first, stop)``."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray

    def where(self, mask: np.ndarray) -> "Stretches":
        return Stretches(*(column[mask] for column in self))


def count_anchor_positions(window_size: int) -> int:
    """Return the number of possible anchor positions in a window, which is also the maximum windows per run."""
    return window_size - max(window_size // 4, 1) + 1


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:], covered.bit_length())
        covered += step
    return values


def iter_anchor_runs(texts: RaggedArray, window_size: int) -> Iterator[Stretches]:
    """Yield the anchor runs of the texts one block at a time. A run that crosses a block boundary is split in two."""
    n_positions = count_anchor_positions(window_size)
    for block_start in range(0, len(texts.values) - window_size + 1, _BLOCK_SIZE):
        block = texts.values[
            block_start : block_start + _BLOCK_SIZE + window_size - 1
        ].astype(np.uint64)
        hashes = _sliding_reduce(
            block,
            window_size - n_positions + 1,
            lambda left, right, level: left * _HASH_MULTIPLIERS[level] + right,
        )
        hashes *= GOLDEN_GAMMA
        indexed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            indexed_hashes, n_positions, lambda left, right, _: np.minimum(left, right)
        )
        run_starts = np.flatnonzero(is_run_start(minimizers))
        anchor = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        row = texts.row_at(anchor + block_start)
        runs = Stretches(
            row,
            np.maximum(run_starts + block_start, texts.bounds[row]),
            np.minimum(
                np.append(run_starts[1:], len(minimizers)) + block_start,
                texts.bounds[row + 1] - window_size + 1,
            ),
            anchor + block_start,
            hashes[anchor].view(np.int64),
        )
        yield runs.where(runs.first < runs.stop)
