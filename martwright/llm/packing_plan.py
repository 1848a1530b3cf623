"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Follows Krell et al. (2021): enumerate the low-depth size combinations that fill a window exactly,
solve for the repeat counts that reproduce the histogram, round them, and pack the remaining pieces
greedily. The cost depends on the number of size classes, not on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import sizes_to_offsets, offsets_to_segment_ids

# Stop adding combinations once none would improve the fit by at least this many pieces.
_TOLERANCE = 0.25
_STEPS_PER_SIZE = 6
# Maximum fraction of a window that a greedily packed sequence may leave empty.
_GREEDY_SLACK = 0.004


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout with `pieces[size]` pieces of each size, used for `repeats` sequences."""

    pieces: Counter[int]
    repeats: int


class Combinations:
    """All ways to fill `capacity` with copies of one size plus at most two longer pieces.

    Repeating the shortest size keeps the list small while still filling windows from short
    documents alone. As a matrix, it has one row per size and one column per combination. Size 0
    denotes an empty slot.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        sizes = np.arange(1, capacity + 1)
        short, copies = _index_pairs(capacity // sizes)
        short, copies = short + 1, copies + 1
        remaining = capacity - short * copies
        short_indices, middle = _index_pairs(remaining // 2 + 1)
        slots = np.stack(
            [
                remaining[short_indices] - middle,
                middle,
                short[short_indices],
                copies[short_indices],
            ]
        )
        is_longer_or_empty = ((slots[:2] > slots[2]) | (slots[:2] == 0)).all(axis=0)
        self._long, self._middle, self._short, self._copies = slots[
            :, is_longer_or_empty
        ].copy()
        has_equal_pair = (self._long == self._middle) & (self._long > 0)
        self._norms = np.sqrt(
            self._copies**2 + (self._long > 0) + (self._middle > 0) + 2 * has_equal_pair
        )

    def column(self, index: int) -> np.ndarray:
        """Return the number of pieces of each size in the combination at `index`."""
        sizes = [self._long[index], self._middle[index], self._short[index]]
        counts = np.bincount(sizes, [1, 1, self._copies[index]], self._capacity + 1)
        counts[0] = 0
        return counts

    def steepest(self, residual: np.ndarray) -> tuple[int, float]:
        """Return the index and slope of the combination most correlated with `residual`."""
        slopes = residual[self._short] * self._copies
        slopes += residual[self._long] + residual[self._middle]
        slopes /= self._norms
        best_index = int(slopes.argmax())
        return best_index, slopes[best_index]


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Plan nearly full sequences, given `histogram[size]` pieces of each size >= 1.

    The last histogram index is the window size. Patterns never use more pieces than are available.
    Pieces that cannot fill a window are omitted from the plan for the caller to split.
    """
    remaining = histogram.copy()
    columns, weights = solve_repeats(Combinations(len(histogram) - 1), histogram)
    layouts = [
        Counter({int(size): int(column[size]) for size in np.flatnonzero(column)})
        for column in columns
    ]
    repeats = [
        _consume_pieces(remaining, layout, int(weight))
        for layout, weight in zip(layouts, weights, strict=True)
    ]
    for index in np.argsort(-(weights % 1), kind="stable"):
        repeats[index] += _consume_pieces(remaining, layouts[index], 1)
    patterns = [
        PackingPattern(layout, count)
        for layout, count in zip(layouts, repeats, strict=True)
        if count
    ]
    return [*patterns, *_pack_greedily(remaining)]


def solve_repeats(
    combinations: Combinations, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram using the Lawson-Hanson active set method.

    Return the active combinations (one per row, at most as many as there are sizes) and their
    positive weights, which are fractional repeat counts.
    """
    active = np.empty((0, len(histogram)))
    weights = np.empty(0)
    gram = np.empty((0, 0))
    for _ in range(_STEPS_PER_SIZE * len(histogram)):
        best_index, slope = combinations.steepest(histogram - weights @ active)
        if slope < _TOLERANCE:
            break
        active = np.vstack([active, combinations.column(best_index)])
        weights = np.append(weights, 0)
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = active @ active[-1]
        while ((unconstrained := np.linalg.solve(gram, active @ histogram)) < 0).any():
            # Step towards the unconstrained solution until a weight reaches zero, then drop it.
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[negative_indices] / (
                weights[negative_indices] - unconstrained[negative_indices]
            )
            keep_mask = np.arange(len(weights)) != negative_indices[step_sizes.argmin()]
            weights = np.maximum(
                weights + step_sizes.min() * (unconstrained - weights), 0
            )[keep_mask]
            active = active[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        weights = unconstrained
    return active, weights


def _pack_greedily(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Pack the remaining pieces longest first, yielding only patterns that nearly fill a window."""
    capacity = len(remaining) - 1
    for max_size in range(capacity, 0, -1):
        while remaining[max_size]:
            layout, free_space = Counter(), capacity
            for size in np.flatnonzero(remaining[: max_size + 1])[::-1].tolist():
                if copies := min(free_space // size, int(remaining[size])):
                    layout[size] = copies
                    free_space -= size * copies
            if free_space > _GREEDY_SLACK * capacity:
                break
            yield PackingPattern(
                layout, _consume_pieces(remaining, layout, int(remaining[max_size]))
            )


def _consume_pieces(
    remaining: np.ndarray, layout: Counter[int], max_repeats: int
) -> int:
    """Deduct up to `max_repeats` repeats of `layout` from `remaining` and return how many fit."""
    repeats = min(
        max_repeats,
        *(int(remaining[size]) // copies for size, copies in layout.items()),
    )
    for size, copies in layout.items():
        remaining[size] -= repeats * copies
    return repeats


def _index_pairs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with 0 <= j < counts[i]."""
    offsets = sizes_to_offsets(counts)
    segment_ids = offsets_to_segment_ids(offsets)
    return segment_ids, np.arange(offsets[-1]) - offsets[segment_ids]
