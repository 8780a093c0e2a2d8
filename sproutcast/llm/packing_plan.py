"""Build a bin-packing plan for training sequences using only the histogram of chunk lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear program (LP) minimizes
the number of sequences needed for all chunks, allowing fractional counts of each configuration. It is solved with
multiplicative weights: each length has a price, a knapsack finds the highest-value configuration, a small amount of it
is added, and the prices of the lengths it covers decay. The solution is then rounded down, and the remaining chunks
are packed with best-fit decreasing.

The cost of planning depends on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np

# Maximum number of LP rows. Adjacent lengths are grouped into size classes, then separated again during rounding.
MAX_CLASSES = 128

# Per solver pass: the number of steps taken to cover a size class, and the log of its price decay factor.
_PASSES = ((4, 2.0), (4, 0.7), (8, 0.25))

# Minimum step size, in sequences. Anything smaller would be lost in rounding.
_MIN_STEP = 1.0

# Strategies to try: (fraction of the solution to use, fraction of a sequence that the actual lengths may leave empty).
# Conservative strategies reserve chunks of every length to fill the gaps between the remaining chunks.
_ROUNDING_STRATEGIES = ((1, 1), (1, 1 / 256), (0.9, 0), (0.75, 0), (0.5, 0))


class PackingLayout(NamedTuple):
    """A layout used by ``sequences`` sequences, each holding ``pieces[length]`` chunks of each length."""

    pieces: Counter
    sequences: int


def solve_bounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a bounded knapsack exactly, returning the count of each size that maximizes the total price."""
    max_unit_price = (prices / sizes).max()
    # A solution containing an item is worth at most its price plus the remaining capacity at the best unit price.
    upper_bounds = max_unit_price * (capacity - sizes) + prices
    best_values, choices = np.zeros(capacity + 1), []
    for item in np.argsort(-upper_bounds).tolist():
        if upper_bounds[item] <= best_values[-1] * (1 + 1e-12):
            break
        size, n_copies = int(sizes[item]), 1
        remaining = min(int(limits[item]), capacity // size) if prices[item] else 0
        while n_copies := min(n_copies, remaining):
            candidate_values = best_values[: -n_copies * size] + n_copies * prices[item]
            choices.append(
                (item, n_copies, candidate_values > best_values[n_copies * size :])
            )
            np.maximum(
                best_values[n_copies * size :],
                candidate_values,
                out=best_values[n_copies * size :],
            )
            remaining = remaining - n_copies
            n_copies = 2 * n_copies

    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    for item, n_copies, is_selected in reversed(choices):
        space_after = free_space - (capacity + 1 - len(is_selected))
        if space_after >= 0 and is_selected[space_after]:
            counts[item], free_space = counts[item] + n_copies, space_after
    return counts


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Return fractional amounts of configurations (tuples of counts per size) that cover ``demands`` exactly.

    Initial prices are proportional to size. Each later pass warm-starts from the prices at which the previous pass
    first fully covered a size, and uses a smaller decay.
    """
    warm_start_prices = sizes / capacity
    for n_steps, decay in _PASSES:
        usage = defaultdict(float)
        unmet_demand = demands.astype(float)
        initial_prices = warm_start_prices / warm_start_prices.max()
        while (is_unmet := unmet_demand > 1e-9 * demands).any():
            prices = initial_prices * np.exp(decay * unmet_demand / demands) * is_unmet
            warm_start_prices = prices if is_unmet.all() else warm_start_prices
            counts = solve_bounded_knapsack(
                sizes, prices, np.ceil(unmet_demand), capacity
            )
            is_used = counts > 0
            step = max((demands[is_used] / counts[is_used]).min() / n_steps, _MIN_STEP)
            step = min(step, (unmet_demand[is_used] / counts[is_used]).min())
            usage[tuple(counts.tolist())] += step
            unmet_demand -= step * counts
    return dict(usage)


class _UnassignedPieces:
    """Counts, by length, of the chunks not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def pick(
        self,
        chunk_counts: Counter,
        free_space: int,
        min_length: int,
        max_length: int,
        max_chunks: int,
    ) -> int:
        """Add up to ``max_chunks`` chunks within the length range, longest first, and return the remaining space."""
        while max_chunks and (
            index := bisect_right(self.lengths, min(max_length, free_space))
        ):
            if (length := self.lengths[index - 1]) < min_length:
                break
            if n_selected := min(
                max_chunks,
                free_space // length,
                self.counts[length] - chunk_counts[length],
            ):
                chunk_counts[length] += n_selected
            max_chunks = max_chunks - n_selected
            free_space = free_space - n_selected * length
            max_length = length - 1
        return free_space

    def take(self, chunk_counts: Counter, max_sequences: int) -> PackingLayout:
        """Remove chunks for as many copies of ``chunk_counts`` as are available, up to ``max_sequences``."""
        n_sequences = min(
            max_sequences,
            *(self.counts[length] // count for length, count in chunk_counts.items()),
        )
        for length, count in chunk_counts.items():
            self.counts[length] -= n_sequences * count
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
        return PackingLayout(chunk_counts, n_sequences)


def _round_to_layouts(
    usage: Mapping[tuple[int, ...], float],
    size_classes: Sequence[np.ndarray],
    unassigned: _UnassignedPieces,
    capacity: int,
    max_padding: int,
) -> Iterator[PackingLayout]:
    """Round configuration amounts down and yield layouts of actual lengths that leave at most ``max_padding`` unused.

    The shortest chunk of a configuration is chosen last, as the best fit for the remaining space.
    """
    for counts, amount in usage.items():
        slots = [
            [int(lengths[0]), int(lengths[-1]), count]
            for lengths, count in zip(size_classes, counts)
            if count
        ]
        slots[0][2] -= 1
        n_sequences = int(amount + 1e-6)
        while n_sequences and unassigned.lengths:
            chunk_counts, free_space = Counter(), capacity
            for slot in (*reversed(slots), (1, capacity, capacity)):
                free_space = unassigned.pick(chunk_counts, free_space, *slot)
            if free_space > max_padding:
                break
            yield (layout := unassigned.take(chunk_counts, n_sequences))
            n_sequences -= layout.sequences


def pack_best_fit_decreasing(
    layouts: Sequence[PackingLayout], histogram: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Add each chunk, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    layouts_by_space = defaultdict(list)
    free_spaces = []

    def add_layout(layout: PackingLayout, free_space: int) -> None:
        if layout.sequences:
            if not layouts_by_space[free_space]:
                insort(free_spaces, free_space)
            layouts_by_space[free_space].append(layout)

    for layout in (*layouts, PackingLayout(Counter(), sum(histogram.values()))):
        add_layout(
            layout,
            capacity - sum(length * count for length, count in layout.pieces.items()),
        )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            chunk_counts, n_sequences = layouts_by_space[free_space].pop()
            if not layouts_by_space[free_space]:
                del free_spaces[index]
            per_sequence = min(free_space // length, remaining)
            n_updated = min(n_sequences, remaining // per_sequence)
            add_layout(PackingLayout(chunk_counts, n_sequences - n_updated), free_space)
            add_layout(
                PackingLayout(
                    chunk_counts + Counter({length: per_sequence}), n_updated
                ),
                free_space - per_sequence * length,
            )
            remaining -= per_sequence * n_updated
    return [
        layout
        for free_space in free_spaces
        for layout in layouts_by_space[free_space]
        if layout.pieces
    ]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts that hold exactly ``histogram[length]`` chunks of each length."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    full_length_layout = PackingLayout(
        Counter({capacity: 1}), histogram.get(capacity, 0)
    )
    short_counts = {
        length: count
        for length, count in sorted(histogram.items())
        if count and length < capacity
    }
    if not short_counts:
        return pack_best_fit_decreasing([full_length_layout], {}, capacity)
    size_classes = np.array_split(
        np.array(list(short_counts)), min(len(short_counts), MAX_CLASSES)
    )
    counts_by_class = np.array_split(
        np.array(list(short_counts.values())), len(size_classes)
    )
    sizes = np.array(
        [
            round(np.average(lengths, weights=weights))
            for lengths, weights in zip(size_classes, counts_by_class)
        ]
    )
    usage = solve_configurations(
        sizes, np.array([counts.sum() for counts in counts_by_class]), capacity
    )

    def round_solution(
        solution_fraction: float, padding_fraction: float
    ) -> list[PackingLayout]:
        reserved = Counter(
            {
                length: count - int(solution_fraction * count + 0.5)
                for length, count in short_counts.items()
            }
        )
        unassigned = _UnassignedPieces(Counter(short_counts) - reserved)
        scaled_usage = {
            config: solution_fraction * amount for config, amount in usage.items()
        }
        layouts = [
            full_length_layout,
            *_round_to_layouts(
                scaled_usage,
                size_classes,
                unassigned,
                capacity,
                int(padding_fraction * capacity),
            ),
        ]
        return pack_best_fit_decreasing(
            layouts, reserved + Counter(unassigned.counts), capacity
        )

    return min(
        starmap(round_solution, _ROUNDING_STRATEGIES),
        key=lambda layouts: sum(layout.sequences for layout in layouts),
    )
