"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996), where each gene
is a whole bin. A packing is an array of bin indices, one per item, numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 8
_MUTATED_BINS = 3
# Relative noise applied to the longest-first item order in every initial packing but the first.
_INITIAL_POPULATION_NOISE = 0.2


@dataclass(frozen=True)
class Island:
    """A bin packing instance with its own random number generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the cost to minimise: prefer fewer bins, then uneven loads that may free a bin."""
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads / self.capacity).sum())

    def found(self, size: int) -> list[np.ndarray]:
        """Initialise a population with best-fit decreasing and, unless optimal, noisy variants."""
        population = []
        for noise in [0, *[_INITIAL_POPULATION_NOISE] * (size - 1)]:
            priority = self.lengths * (
                1 + noise * self.random.standard_normal(len(self.lengths))
            )
            population.append(
                self._best_fit(np.full(len(self.lengths), _UNASSIGNED), priority)
            )
            if self._is_optimal(population[-1]):
                break
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the ``size`` best distinct packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            costs = sorted(by_cost)[:size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if self._is_optimal(by_cost[costs[0]]):
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            child = self.cross(
                by_cost[costs[min(rank_a, rank_b)]], by_cost[costs[donor_rank]]
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, remove overlapping bins and repack.

        Prefers donor bins whose items are in underfilled bins of the receiver. As a mutation,
        a few additional receiver bins with free capacity are also removed.
        """
        donor_loads = self._loads(donor)
        free_space = self.capacity - self._loads(receiver)
        weights = np.bincount(donor, free_space[receiver]) + 1
        n_injected = self.random.integers(1, _MAX_INJECTED_BINS + 1)
        injected = self._draw(
            weights * (donor_loads >= np.median(donor_loads)), n_injected
        )[donor]
        removed_bins = self._draw(free_space, _MUTATED_BINS)
        removed_bins[receiver[injected]] = True
        child = np.where(removed_bins[receiver], _UNASSIGNED, receiver)
        child[injected] = len(free_space) + donor[injected]
        return self._best_fit(child, self.lengths)

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of up to ``count`` bins chosen by weighted sampling without replacement."""
        sample_keys = weights / self.random.exponential(size=len(weights))
        return (sample_keys > 0) & (sample_keys >= np.sort(sample_keys)[-count:][0])

    def _best_fit(self, packing: np.ndarray, priority: np.ndarray) -> np.ndarray:
        """Place each unassigned item, highest priority first, in the fullest bin that fits it."""
        is_assigned = packing != _UNASSIGNED
        loads = np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(int)
        packing[is_assigned] = (np.cumsum(loads > 0) - 1)[packing[is_assigned]]
        free = self.capacity - loads[loads > 0]
        open_ids = np.flatnonzero(free)
        open_bins = sorted(zip(free[open_ids].tolist(), open_ids.tolist()))
        n_bins = len(free)
        items = np.flatnonzero(~is_assigned)
        items = items[np.argsort(-priority[items], kind="stable")]
        assignments = []
        for length in self.lengths[items].tolist():
            best_idx = bisect_left(open_bins, (length, 0))
            if best_idx < len(open_bins):
                remaining, bin_id = open_bins.pop(best_idx)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        packing[items] = assignments
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def _is_optimal(self, packing: np.ndarray) -> bool:
        volume_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )
