"""A single island of an island-model grouping genetic algorithm for bin packing.

A packing is an array that maps each item to its bin, and each gene is a whole bin. See Falkenauer,
"A hybrid grouping genetic algorithm for bin packing", Journal of Heuristics, 1996.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass
from itertools import count

import numpy as np

UNASSIGNED = -1
INJECTED_BINS = 4
EMPTIED_BINS = 6


@dataclass(frozen=True)
class Island:
    """A bin packing problem instance with its own random number generator."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, population_size: int) -> list[np.ndarray]:
        """Initialize the population with one best-fit decreasing packing plus jittered variants."""
        packings = [self.best_fit(np.full(len(self.sizes), UNASSIGNED))]
        while len(packings) < population_size and not self.is_optimal(packings[0]):
            packings.append(
                self.best_fit(np.full(len(self.sizes), UNASSIGNED), jitter=0.02)
            )
        return packings

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the fittest packings, best first, after ``num_offspring`` steps or at optimum."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in packings), key=_cost_key
        )
        for _ in range(num_offspring):
            del ranked[population_size:]
            if self.is_optimal(ranked[0][1]):
                break
            # Choose each parent by binary tournament selection.
            receiver_idx, donor_idx = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.best_fit(
                self.mutate(self.cross(ranked[receiver_idx][1], ranked[donor_idx][1]))
            )
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                bisect.insort(ranked, (cost, child), key=_cost_key)
        return [packing for _, packing in ranked[:population_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and empty overlapping receiver bins."""
        fill_ratios = self.loads(donor) / self.capacity
        donor_bins = np.argsort(
            fill_ratios + self.random.uniform(0, 0.002, len(fill_ratios))
        )[-INJECTED_BINS:]
        is_injected = _items_in_bins_mask(donor, donor_bins)
        child = np.where(
            _items_in_bins_mask(receiver, receiver[is_injected]), UNASSIGNED, receiver
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled by unused capacity, then try to fill one new bin exactly."""
        loads = self.loads(packing)
        waste = np.where(loads > 0, self.capacity - loads, 0)
        bins_to_empty = np.argsort(waste / self.random.exponential(size=len(waste)))[
            -EMPTIED_BINS:
        ]
        packing = np.where(
            _items_in_bins_mask(packing, bins_to_empty), UNASSIGNED, packing
        )
        unassigned = self.random.permutation(np.flatnonzero(packing == UNASSIGNED))
        packing[
            unassigned[_find_subset_sum(self.capacity, self.sizes[unassigned].tolist())]
        ] = len(loads)
        return packing

    def best_fit(self, packing: np.ndarray, jitter: float = 0) -> np.ndarray:
        """Place each unassigned item, largest first, into the fullest bin it fits in."""
        packing, loads = packing.copy(), self.loads(packing)
        items = np.flatnonzero(packing == UNASSIGNED)
        items = items[
            np.argsort(-self.sizes[items] * self.random.normal(1, jitter, len(items)))
        ]
        min_size = self.sizes[items].min(initial=self.capacity)
        open_bins = np.flatnonzero((loads > 0) & (loads + min_size <= self.capacity))
        bins_by_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        for unused_bin, item, size in zip(
            count(len(loads)), items, self.sizes[items].tolist()
        ):
            idx = bisect.bisect_left(bins_by_space, (size,))
            free_space, target_bin = (
                bins_by_space.pop(idx)
                if idx < len(bins_by_space)
                else (self.capacity, unused_bin)
            )
            packing[item] = target_bin
            if free_space - size >= min_size:
                bisect.insort(bins_by_space, (free_space - size, target_bin))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favors uneven loads."""
        fill_ratios = self.loads(packing) / self.capacity
        return float(len(fill_ratios) - np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the bin count meets the lower bound (volume or items over half a bin)."""
        volume_bound = -(-self.sizes.sum() // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.sizes > self.capacity)
        )


def _find_subset_sum(target: int, sizes: list[int]) -> list[int]:
    """Return indices of sizes that sum to ``target``, if any, using bitsets of reachable sums."""
    reachable = [1]
    for size in sizes:
        reachable.append((reachable[-1] | reachable[-1] << size) & ((2 << target) - 1))
    indices = []
    for i in reversed(range(len(sizes))):
        if reachable[i + 1] >> target & 1 and not reachable[i] >> target & 1:
            indices.append(i)
            target -= sizes[i]
    return indices


def _items_in_bins_mask(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    bin_mask = np.zeros(packing.max() + 2, bool)
    bin_mask[bins] = True
    return bin_mask[packing]


def _cost_key(entry: tuple[float, np.ndarray]) -> float:
    return entry[0]
