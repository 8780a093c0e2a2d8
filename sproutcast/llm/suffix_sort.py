"""Deep-shallow suffix sorting to a fixed depth within a single task.

Multikey quicksort separates suffixes by their first few symbols. The groups that are still tied share long
prefixes, which quicksort would scan one symbol per pass; blind tries skip directly to the first mismatch.

A symbol is eight bytes. Every pass is vectorized across all groups. A suffix's *rank* is the number of suffixes known
to be smaller, so tied suffixes share a rank and a pass only has to increase ranks.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sproutcast.llm.arrays import is_run_start

SYMBOL_BYTES = 8
SHALLOW_BYTES = 24


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Each run of equal ``buckets`` is sorted independently. Ordering ``starts`` by rank gives the suffix array,
    and two suffixes in a bucket share a rank if and only if their first ``depth`` bytes match.
    """
    prefixes = sliding_window_view(data, depth)
    ranks = _run_start_indices(is_run_start(buckets))
    # Each group's last element is its pivot, so randomize the order to avoid the worst case on sorted input.
    tied = np.random.default_rng(0).permutation(
        _find_tied_indices(ranks, np.arange(len(ranks)))
    )
    tied = _multikey_quicksort(
        ranks, tied, _pack_symbols(prefixes[starts[tied], :SHALLOW_BYTES])
    )
    _blind_trie_sort(ranks, tied, _pack_symbols(prefixes[starts[tied]]))
    return ranks


def _pack_symbols(prefixes: np.ndarray) -> np.ndarray:
    """Pack each row of bytes into uint64 symbols, preserving lexicographic order."""
    if padding := -prefixes.shape[1] % SYMBOL_BYTES:
        prefixes = np.pad(prefixes, ((0, 0), (0, padding)))
    return np.ascontiguousarray(prefixes).view(">u8").astype(np.uint64)


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)


def _find_tied_indices(ranks: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the indices of the entries in ``suffixes`` that share a rank with another entry."""
    suffix_ranks = ranks[suffixes]
    return np.flatnonzero(np.bincount(suffix_ranks)[suffix_ranks] > 1)


def _last_value_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    last_values = np.empty(groups.max() + 1, values.dtype)
    last_values[groups] = values
    return last_values[groups]


def _multikey_quicksort(
    ranks: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Refine the ranks of ``suffixes`` in place by their rows of ``symbols``, and return the suffixes still tied.

    Each pass three-way partitions every group around its pivot symbol. Only the equal partition advances a symbol.
    """
    rows = np.arange(len(suffixes))
    depths = np.zeros(len(suffixes), np.int64)
    while len(rows):
        active_suffixes = suffixes[rows]
        groups, current_symbols = ranks[active_suffixes], symbols[rows, depths]
        pivots = _last_value_per_group(groups, current_symbols)
        is_smaller, is_equal = current_symbols < pivots, current_symbols == pivots
        n_smaller, n_equal = (
            np.bincount(groups[mask], minlength=len(ranks))[groups]
            for mask in (is_smaller, is_equal)
        )
        ranks[active_suffixes] = groups + ~is_smaller * (
            n_smaller + ~is_equal * n_equal
        )
        depths += is_equal
        unsorted = _find_tied_indices(ranks, active_suffixes)
        unsorted = unsorted[depths[unsorted] < symbols.shape[1]]
        rows, depths = rows[unsorted], depths[unsorted]
    return suffixes[_find_tied_indices(ranks, suffixes)]


def _blind_trie_sort(
    ranks: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Rank each tied group in the leaf order of its blind trie, whose nodes store only a depth and a branching symbol.

    A trie starts as the path to one leaf. A single comparison with that leaf gives the depth and symbol at which
    each other suffix diverges from the path. Left branches are ranked from the root down and right branches
    from the leaf up. The suffixes in each branch form a subtrie in the next pass.
    """
    rows = np.arange(len(suffixes))
    height = symbols.shape[1]
    while len(rows):
        groups = ranks[suffixes[rows]]
        leaves = _last_value_per_group(groups, rows)
        branch_depths = (symbols[rows] != symbols[leaves]).argmax(axis=1)
        branch_symbols = symbols[rows, branch_depths]
        leaf_symbols = symbols[leaves, branch_depths]
        positions = np.select(
            [branch_symbols < leaf_symbols, branch_symbols > leaf_symbols],
            [branch_depths, 2 * height - branch_depths],
            height,
        )
        nodes = groups * (2 * height + 1) + positions
        order = np.lexsort((branch_symbols, nodes))
        rows, groups = rows[order], groups[order]
        rank_offsets = _run_start_indices(
            is_run_start(nodes[order], branch_symbols[order])
        ) - _run_start_indices(is_run_start(groups))
        ranks[suffixes[rows]] = groups + rank_offsets
        rows = rows[positions[order] != height]
        rows = rows[_find_tied_indices(ranks, suffixes[rows])]
