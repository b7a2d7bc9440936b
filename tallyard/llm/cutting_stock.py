"""The cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).

It works on a histogram of lengths, so its size depends on the capacity and never on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The search ends this close to its lower bound. Every basis is feasible, so ending after the last
# permitted pricing step instead would only cost padding.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 150
_TOLERANCE = 1e-9


class CuttingPlan(NamedTuple):
    """`copies[p]` bins hold `patterns[p, i]` items of size i each, which meets demand exactly."""

    patterns: np.ndarray
    copies: np.ndarray


class Layout(NamedTuple):
    """The lengths that occur, the sizes that they are rounded up to, their demand and its plan."""

    lengths: np.ndarray
    sizes: np.ndarray
    demand: np.ndarray
    plan: CuttingPlan


def plan_layout(histogram: np.ndarray, max_sizes: int) -> Layout:
    """The layout for `histogram[n]` items of each length n, from 0 up to the capacity."""
    lengths = np.flatnonzero(histogram)
    capacity = len(histogram) - 1
    sizes, demand = size_classes(lengths, histogram[lengths], max_sizes)
    if len(sizes) == 0:
        return Layout(
            lengths, sizes, demand, CuttingPlan(np.zeros((0, 0), np.int64), demand)
        )
    return Layout(lengths, sizes, demand, plan_cuts(sizes, demand, capacity))


def plan_layout_with_splits(
    histogram: np.ndarray, max_sizes: int, max_waste: float
) -> tuple[int, Layout]:
    """A stride at which to split the items that fill no bin by themselves, and the layout then.

    The stride starts at the capacity, which splits nothing. It is halved until at most `max_waste`
    of the room stays empty, not counting the last bin and one that rounding the plan may add.
    """
    stride = capacity = len(histogram) - 1
    total = np.arange(capacity + 1) @ histogram
    most_bins = np.ceil(total / (capacity * (1 - max_waste))) + 1
    layout = plan_layout(histogram, max_sizes)
    while layout.plan.copies.sum() > most_bins and stride > 1:
        stride //= 2
        layout = plan_layout(_split_histogram(histogram, stride), max_sizes)
    return stride, layout


def _split_histogram(histogram: np.ndarray, stride: int) -> np.ndarray:
    """The histogram after every item below the capacity is split into strides and a rest."""
    n_strides, rest = np.divmod(np.arange(len(histogram) - 1), stride)
    split = np.zeros_like(histogram)
    np.add.at(split, rest, histogram[:-1])
    split[0], split[stride], split[-1] = 0, n_strides @ histogram[:-1], histogram[-1]
    return split


def size_classes(
    lengths: np.ndarray, counts: np.ndarray, most: int
) -> tuple[np.ndarray, ...]:
    """Round ascending lengths up to at most so many sizes; returns the sizes and their demand.

    The length whose rounding adds the least padding is given up first.
    """
    sizes, demand = lengths.copy(), counts.copy()
    while len(sizes) > most:
        cheapest = np.argmin(demand[:-1] * np.diff(sizes))
        demand[cheapest + 1] += demand[cheapest]
        sizes = np.delete(sizes, cheapest)
        demand = np.delete(demand, cheapest)
    return sizes, demand


def plan_cuts(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> CuttingPlan:
    """Round the linear program's solution down, and fit the few items left into further bins."""
    patterns, usage = solve_relaxation(sizes, demand, capacity)
    copies = np.zeros(len(patterns), dtype=np.int64)
    left = demand.copy()
    for row, pattern in enumerate(patterns):
        available = np.min(left[pattern > 0] // pattern[pattern > 0])
        copies[row] = min(int(usage[row] + 1e-3), available)
        left -= copies[row] * pattern
    rest = _first_fit_decreasing(sizes, left, capacity)
    return CuttingPlan(
        np.vstack([patterns[copies > 0], rest]),
        np.concatenate([copies[copies > 0], np.ones(len(rest), dtype=np.int64)]),
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, and how often to use each, for the fewest bins if fractions are allowed.

    This is the revised simplex method. Its dual prices value the sizes, and a knapsack finds the
    patterns that are worth more than the one bin they cost.
    """
    # A trace of extra demand, different for each size, keeps the method from cycling.
    uneven = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    program = _Basis(uneven)
    for row, pattern in _greedy_patterns(sizes, uneven, capacity):
        program.bring_in(pattern, row)

    bound = np.sum(sizes * demand.astype(float)) / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        columns = _best_patterns(sizes, program.prices(), capacity)
        bound = max(
            bound, program.usage.sum() / _matvec(columns, program.prices()).max()
        )
        if program.usage.sum() <= bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in sizes:
            worth = _matvec(columns, program.prices())
            if worth.max() <= 1 + _TOLERANCE:
                break
            program.bring_in(columns[worth.argmax()])
    return program.patterns, program.usage


class _Basis:
    """As many patterns as sizes, whose usage meets the demand; at first, one item to a bin."""

    def __init__(self, demand: np.ndarray) -> None:
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.usage = demand.copy()
        self._inverse = np.eye(len(demand))

    def prices(self) -> np.ndarray:
        return self._inverse.sum(axis=0)

    def bring_in(self, pattern: np.ndarray, row: int | None = None) -> None:
        """Put a pattern in place of a row's, by default the one whose usage it exhausts first."""
        direction = _matvec(self._inverse, pattern)
        if row is None:
            limiting = np.flatnonzero(direction > _TOLERANCE)
            row = limiting[np.argmin(self.usage[limiting] / direction[limiting])]
        step = self.usage[row] / direction[row]
        pivot_row = self._inverse[row] / direction[row]
        self.usage = np.maximum(self.usage - step * direction, 0)
        self._inverse -= np.outer(direction, pivot_row)
        self.patterns[row], self._inverse[row], self.usage[row] = (
            pattern,
            pivot_row,
            step,
        )


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Unlike `@`, this starts no threads, which on a busy machine cost far more than they save."""
    return np.einsum("ij,j", matrix, vector)


def _greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """A good start: patterns filled from the largest size down, each with the size it exhausts."""
    left = demand.copy()
    wanted = np.ones(len(sizes), dtype=bool)
    while wanted.any():
        pattern = np.zeros(len(sizes), dtype=np.int64)
        room = capacity
        while (fitting := np.flatnonzero(wanted & (sizes <= room))).size:
            item = fitting[np.argmax(sizes[fitting])]
            pattern[item], room = divmod(room, sizes[item])
        held = np.flatnonzero(pattern)
        exhausted = held[np.argmin(left[held] / pattern[held])]
        left -= left[exhausted] / pattern[exhausted] * pattern
        wanted[exhausted] = False
        yield exhausted, pattern


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, the most valuable pattern that holds it, by an unbounded knapsack."""
    best = np.zeros(capacity + 1)
    last_item, last_copies = np.zeros((2, capacity + 1), dtype=np.int64)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        copies = 1
        while (width := copies * size) <= capacity and copies * price > best[width]:
            with_item = best[:-width] + copies * price
            better = np.flatnonzero(with_item > best[width:])
            best[better + width] = with_item[better]
            last_item[better + width], last_copies[better + width] = item, copies
            copies *= 2

    patterns = np.eye(len(sizes), dtype=np.int64)
    room = capacity - sizes
    while (unfinished := np.flatnonzero(best[room] > 0)).size:
        item = last_item[room[unfinished]]
        copies = last_copies[room[unfinished]]
        patterns[unfinished, item] += copies
        room[unfinished] -= copies * sizes[item]
    return patterns


def _first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """One pattern per bin. At most one bin ends up half empty, which bounds their number."""
    room = np.full(2 * int(sizes @ demand) // capacity + 1, capacity)
    bins = np.zeros((len(room), len(sizes)), dtype=np.int64)
    for item in np.argsort(-sizes):
        placed = np.minimum(np.cumsum(room // sizes[item]), demand[item])
        bins[:, item] = np.diff(placed, prepend=0)
        room -= bins[:, item] * sizes[item]
    return bins[room < capacity]
