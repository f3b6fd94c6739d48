"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. A packing is an array of each item's bin id, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

POPULATION_SIZE = 6
CROSSOVER_BINS = 3
EMPTIEST_BINS = 2
MUTATION_BINS = 10
# Relative noise added to item lengths before sorting them longest first to build the initial population.
INITIAL_POPULATION_NOISE = 0.05

_UNPLACED = -1


class Island:
    """Evolves a population of packings for one set of items with positive ``lengths``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def found(self) -> list[np.ndarray]:
        """Create the initial population. It includes plain best-fit decreasing, so results are never worse."""
        unplaced = np.full(len(self._lengths), _UNPLACED, np.int32)
        baseline = self._best_fit(unplaced)
        n_variants = 0 if self._is_optimal(baseline) else POPULATION_SIZE - 1
        return [
            baseline,
            *(
                self._best_fit(unplaced, INITIAL_POPULATION_NOISE)
                for _ in range(n_variants)
            ),
        ]

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it best first. Stop early if the bin count reaches its lower bound."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            by_cost = {
                cost: by_cost[cost] for cost in sorted(by_cost)[:POPULATION_SIZE]
            }
            ranked = list(by_cost.values())
            if self._is_optimal(ranked[0]):
                break
            receiver_idx, donor_idx = np.sort(
                self._random.integers(len(ranked), size=2)
            )
            for child in (
                self.cross(ranked[receiver_idx], ranked[donor_idx]),
                self.mutate(ranked[0]),
            ):
                by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:POPULATION_SIZE]]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours packings closer to freeing a bin."""
        fill_ratios = self._fills(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover by injecting some of the donor's fuller bins into the receiver.

        Donor bins whose items are in underfilled receiver bins are favoured. Receiver bins that would duplicate an
        injected item are removed, and their remaining items are reinserted using best fit.
        """
        loads = self._fills(donor)
        slack = self._capacity - self._fills(receiver)
        weights = np.bincount(donor, slack[receiver] + 1e-3) * (
            loads >= np.median(loads)
        )
        injected = np.isin(donor, self._draw(weights, CROSSOVER_BINS))
        child = np.where(np.isin(receiver, receiver[injected]), _UNPLACED, receiver)
        child[injected] = donor[injected] + len(slack)
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bins and a slack-weighted sample of bins, then reinsert their items using best fit."""
        slack = self._capacity - self._fills(packing)
        removed = [
            *np.argsort(-slack)[:EMPTIEST_BINS],
            *self._draw(slack + slack.mean() + 1e-3, MUTATION_BINS),
        ]
        return self._best_fit(
            np.where(np.isin(packing, removed), _UNPLACED, packing),
            self._random.random(),
        )

    def _best_fit(self, partial: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the bin where it leaves the least slack."""
        items = np.flatnonzero(partial == _UNPLACED)
        noisy_lengths = self._lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        slack = self._capacity - self._fills(partial)
        usable = np.flatnonzero(
            slack >= self._lengths[items].min(initial=self._capacity)
        )
        bins_by_slack = sorted(zip(slack[usable].tolist(), usable.tolist()))
        n_bins = len(slack)
        assignments = []
        for length in self._lengths[items].tolist():
            idx = bisect_left(bins_by_slack, (length,))
            if idx < len(bins_by_slack):
                bin_slack, bin_id = bins_by_slack.pop(idx)
            else:
                bin_slack = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if bin_slack > length:
                insort(bins_by_slack, (bin_slack - length, bin_id))
            assignments.append(bin_id)
        packing = partial.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self._lengths)[1:].astype(np.int64)

    def _is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest_bins

    def _draw(self, weights: np.ndarray, n_samples: int) -> np.ndarray:
        cum_weights = np.cumsum(weights)
        return np.searchsorted(
            cum_weights, self._random.random(n_samples) * cum_weights[-1], "right"
        )
