"""One island of a grouping genetic algorithm for bin packing (Falkenauer, J. Heuristics 1996).

Each gene is an entire bin. A packing is encoded as the bin index of each item, with items sorted
by decreasing length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 24
_ELIMINATED_BINS = 6


class Island:
    """Evolves a population of bin packings for the given item lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self._random = rng

    def lower_bound(self) -> int:
        """Return a lower bound on the number of bins (Martello and Toth, 1990).

        For any length threshold, gaps next to large items that are smaller than the threshold
        cannot hold any item of at least that length.
        """
        tokens = np.bincount(self.lengths, self.lengths, self.capacity + 1)
        gaps = self.capacity - self.lengths[2 * self.lengths > self.capacity]
        unusable = np.cumsum(np.bincount(gaps, gaps, self.capacity + 1) - tokens)[
            : (self.capacity + 1) // 2
        ]
        return max(
            math.ceil((tokens.sum() + unusable.max(initial=0)) / self.capacity),
            len(gaps),
            1,
        )

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fractional bonus that favours full and nearly empty bins."""
        fill_ratios = self.fills(packing) / self.capacity
        return len(fill_ratios) - 0.5 * float(fill_ratios @ fill_ratios) / len(
            fill_ratios
        )

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, with ``noise`` randomly perturbing the order."""
        is_placed = packing != _UNPLACED
        in_use = np.bincount(packing[is_placed]) > 0
        result = packing.astype(np.int32)
        result[is_placed] = (np.cumsum(in_use) - 1)[packing[is_placed]]
        unplaced = np.flatnonzero(~is_placed)
        if noise:
            unplaced = unplaced[
                np.argsort(
                    -self.lengths[unplaced]
                    * self._random.normal(1, noise, len(unplaced))
                )
            ]

        free_space = self.capacity - np.bincount(
            result[is_placed], self.lengths[is_placed]
        ).astype(np.int64)
        num_bins = len(free_space)
        open_bins = np.flatnonzero(free_space)
        # Encode each gap's size and bin index in one integer so the sorted list supports binary search.
        gaps = np.sort(free_space[open_bins] << 32 | open_bins).tolist()
        assigned_bins = []
        for required in (self.lengths[unplaced] << 32).tolist():
            index = bisect_left(gaps, required)
            if index < len(gaps):
                gap = gaps.pop(index) - required
            else:
                gap = (self.capacity << 32 | num_bins) - required
                num_bins = num_bins + 1
            if gap >> 32:
                insort(gaps, gap)
            assigned_bins.append(gap & 0xFFFFFFFF)
        result[unplaced] = assigned_bins
        return result

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fuller bins intact and eliminate the receiver's bins that held their items."""
        loads = self.fills(donor)
        injected = np.zeros(len(loads), bool)
        well_filled = np.flatnonzero(loads >= loads.mean())
        injected[
            self._random.choice(
                well_filled, self._random.integers(1, _INJECTED_BINS + 1)
            )
        ] = True
        from_donor = injected[donor]
        has_duplicate = np.zeros(receiver.max() + 1, bool)
        has_duplicate[receiver[from_donor]] = True
        return np.where(
            from_donor,
            donor + len(has_duplicate),
            np.where(has_duplicate[receiver], _UNPLACED, receiver),
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate a few random bins, weighted by free space, and mark their items as unplaced."""
        is_placed = packing != _UNPLACED
        loads = np.bincount(packing[is_placed], self.lengths[is_placed])
        priorities = np.where(
            loads > 0, self.capacity - loads, 0
        ) / self._random.exponential(size=len(loads))
        eliminated = np.zeros(len(loads), bool)
        eliminated[
            np.argsort(-priorities)[: self._random.integers(1, _ELIMINATED_BINS + 1)]
        ] = True
        return np.where((eliminated & (priorities > 0))[packing], _UNPLACED, packing)

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the population after ``num_offspring`` offspring, best first. Stops early at a proven optimum.

        An empty population is seeded with best-fit decreasing, and the best packing is always retained
        (elitism), so the result is never worse than that baseline.
        """
        bound = self.lower_bound()
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        # Key by cost to deduplicate the population.
        pool = {
            self.cost(packing): packing
            for packing in population or [self.best_fit(empty_packing)]
        }
        for step in range(min(len(pool) - population_size, 0), num_offspring):
            costs = sorted(pool)
            if costs[0] <= bound:
                break
            if step < 0:
                child = self.best_fit(empty_packing, self._random.uniform(0.02, 0.3))
            else:
                receiver, donor = (
                    pool[costs[min(self._random.integers(len(costs), size=2))]]
                    for _ in range(2)
                )
                child = self.best_fit(
                    self.mutate(self.crossover(receiver, donor)),
                    self._random.choice([0, 0.2]),
                )
            pool[self.cost(child)] = child
            while len(pool) > population_size:
                del pool[max(pool)]
        return [pool[cost] for cost in sorted(pool)]
