"""Convert texts to weighted sets of word shingles and compute their exact similarity.

A shingle's weight is its occurrence count. Similarity is the weighted Jaccard coefficient: the sum of the minimum
weights divided by the sum of the maximum weights. A text shorter than the shingle size becomes a single shingle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from sproutcast.llm.arrays import GOLDEN_GAMMA, is_run_start, ragged_indices, mix64
from sproutcast.llm.darts import WeightedSets
from sproutcast.llm.words import hash_ngrams, hash_words, text_portions

# Tolerance that prevents floating-point error from rejecting a similarity exactly at the threshold.
SIMILARITY_EPSILON = 1e-9

_MAX_CELLS_PER_BLOCK = 1 << 22


def build_weighted_shingles(texts: Sequence[str], shingle_size: int) -> WeightedSets:
    shingles_per_text = [
        np.sort(hash_ngrams(words, min(shingle_size, len(words)) or 1))
        for words in hash_words(texts).rows()
    ]
    text_indices = np.repeat(
        np.arange(len(texts)),
        [len(text_shingles) for text_shingles in shingles_per_text],
    )
    shingles = np.concatenate(shingles_per_text)
    run_starts = np.flatnonzero(is_run_start(text_indices, shingles))
    return WeightedSets(
        text_indices[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def build_token_sets(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return one token per shingle occurrence in each text. Jaccard on tokens equals weighted Jaccard on shingles."""
    token_sets = []
    for texts in text_portions(column):
        text_indices, shingles, weights = build_weighted_shingles(texts, shingle_size)
        shingle_indices, occurrence_indices = ragged_indices(weights)
        tokens = (
            mix64(shingles)[shingle_indices]
            + occurrence_indices.view(np.uint64) * GOLDEN_GAMMA
        )
        token_sets += np.split(
            tokens.view(np.int64),
            np.searchsorted(text_indices[shingle_indices], np.arange(1, len(texts))),
        )
    return token_sets


def meets_jaccard_threshold(intersection_size, total_size, threshold: float):
    """Check whether two sets overlap and meet the Jaccard threshold. ``total_size`` is the sum of their sizes."""
    return (intersection_size > 0) & (
        intersection_size
        >= threshold * (total_size - intersection_size) - SIMILARITY_EPSILON
    )


def build_adjacency_matrix(
    token_sets: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the boolean matrix of matching pairs among a few hundred token sets, using an incidence matrix product."""
    sizes = np.array([len(tokens) for tokens in token_sets])
    _, token_indices, counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[token_indices] > 1
    rows = np.repeat(np.arange(len(token_sets)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[token_indices[is_shared]]
    intersection_sizes = np.zeros((len(token_sets), len(token_sets)))
    n_columns = np.count_nonzero(counts > 1)
    block_width = max(_MAX_CELLS_PER_BLOCK // len(token_sets), 1)
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(token_sets), min(block_width, n_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return meets_jaccard_threshold(
        intersection_sizes, sizes[:, None] + sizes, threshold
    )
