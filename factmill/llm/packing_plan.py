"""Plan how to pack chunks into sequences using only a histogram of chunk lengths.

Implements the linear grouping scheme for bin packing (Fernandez de la Vega and Lueker 1981). Large
chunks are split into equal-count groups and rounded up to their group's maximum length. With so few
distinct sizes, the optimal mix of configurations is a small linear program (Gilmore and Gomory
1961). Actual lengths then replace the rounded ones, and best-fit decreasing packs the remainder.

Sequences with the same layout are processed together, so time and memory depend on the capacity
and the number of groups rather than the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops when no configuration can reduce the sequence count by this fraction.
_TOLERANCE = 1e-4
_MAX_PRICING_ROUNDS = 200


class SequenceLayout(NamedTuple):
    """A layout shared by ``count`` sequences, stored as ``(chunk length, repeats)`` pairs."""

    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, repeats: int = 1) -> SequenceLayout:
        return SequenceLayout(count, (*self.contents, (length, repeats)))

    @property
    def used(self) -> int:
        return sum(length * repeats for length, repeats in self.contents)


def plan_sequences(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int = 256,
    small_ratio: float = 0.125,
) -> list[SequenceLayout]:
    """Return sequence layouts that pack exactly ``counts[length]`` chunks of each length.

    Chunks no longer than ``small_ratio * capacity`` are treated as small. Rounding wastes at most
    one sequence per ``n_groups`` large chunks.
    """
    large = {
        size: n
        for size, n in counts.items()
        if small_ratio * capacity < size < capacity
    }
    groups = _equal_count_groups(large, n_groups)
    sizes = np.array([max(group) for group in groups], np.int64)
    demands = np.array([group.total() for group in groups], float)

    layouts = []
    for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
        filled = [SequenceLayout(count)]
        for group in np.repeat(np.arange(len(groups)), configuration):
            filled = [
                part
                for layout in filled
                for part in _fill_from_group(layout, groups[group])
            ]
        layouts += filled

    ungrouped = Counter({size: n for size, n in counts.items() if size not in large})
    return _best_fit_decreasing(layouts, sum(groups, ungrouped), capacity)


def _equal_count_groups(counts: Mapping[int, int], n_groups: int) -> list[Counter]:
    """Split chunks, longest first, into equal-count groups and return their length histograms.

    Groups that round up to the same length are merged.
    """
    groups = defaultdict(Counter)
    group_size = -(-sum(counts.values()) // n_groups)
    free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                group, free_slots = groups[length], group_size
            n_assigned = min(count, free_slots)
            group[length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return list(groups.values())


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Minimise the number of sequences and yield each configuration with its count, rounded down.

    Uses the revised simplex method with column generation and a knapsack pricing subproblem.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    # Perturb the demands to prevent cycling on degenerate pivots.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity)
        n_pivots = 0
        while n_pivots < len(sizes):
            values = candidates @ inverse.sum(axis=0)
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[values.argmax()]
            direction = inverse @ entering
            ratios = np.where(
                direction > 1e-7, solution / np.maximum(direction, 1e-7), np.inf
            )
            leaving = ratios.argmin()
            solution = solution - ratios[leaving] * direction
            pivot_row = inverse[leaving] / direction[leaving]
            changed = np.flatnonzero(direction)
            inverse[changed] -= np.outer(direction[changed], pivot_row)
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
            n_pivots += 1
        if not n_pivots:
            break
    for configuration, count in zip(basis, np.floor(solution + 0.01)):
        if count > 0:
            yield configuration, int(count)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration with the highest total price that includes it."""
    best = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for group in np.flatnonzero(prices > 0):
        size, price = sizes[group], prices[group]
        while size <= capacity:
            new_values = best[:-size] + price
            last_added[size:][new_values > best[size:]] = group
            np.maximum(best[size:], new_values, out=best[size:])
            size, price = 2 * size, 2 * price
    candidates = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_added[free_space] >= 0)):
        groups = last_added[free_space[unfilled]]
        candidates[unfilled, groups] += 1
        free_space[unfilled] -= sizes[groups]
    return candidates


def _fill_from_group(
    layout: SequenceLayout, group: Counter
) -> Iterator[SequenceLayout]:
    """Move one chunk from ``group`` into each sequence of ``layout``, while chunks remain."""
    n_unfilled = layout.count
    for length, count in group.items():
        if n_assigned := min(n_unfilled, count):
            group[length], n_unfilled = count - n_assigned, n_unfilled - n_assigned
            yield layout.adding(n_assigned, length)
    if n_unfilled and layout.contents:
        yield layout._replace(count=n_unfilled)


def _best_fit_decreasing(
    layouts: list[SequenceLayout], counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack each chunk, longest first, into the fullest sequence it fits in, or start a new one."""
    by_free_space = sorted((capacity - layout.used, layout) for layout in layouts)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, (length,))
            free_space, layout = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (capacity, SequenceLayout(count))
            )
            # The chosen sequence remains the best fit until another chunk no longer fits.
            repeats = min(free_space // length, count)
            n_sequences = min(layout.count, count // repeats)
            insort(
                by_free_space,
                (
                    free_space - repeats * length,
                    layout.adding(n_sequences, length, repeats),
                ),
            )
            if n_sequences < layout.count and layout.contents:
                insort(
                    by_free_space,
                    (free_space, layout._replace(count=layout.count - n_sequences)),
                )
            count -= n_sequences * repeats
    return [layout for _, layout in by_free_space]
