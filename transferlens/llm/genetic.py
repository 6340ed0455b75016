"""One island of a grouping genetic algorithm for bin packing.

A packing is an array that maps each item to its bin. Genes are whole bins (Falkenauer, "A Hybrid Grouping
Genetic Algorithm for Bin Packing", 1996), so crossover preserves well-filled bins.
"""

import bisect
from collections.abc import Sequence

import numpy as np

POPULATION_SIZE = 4
INJECTED_BINS = 4
LEAST_FILLED_BINS = 24
UNPLACED = -1


class Island:
    """A small population of packings of the same items, ordered from most to least fit."""

    def __init__(
        self,
        lengths: np.ndarray,
        capacity: int,
        packings: Sequence[np.ndarray],
        seed: Sequence[int],
    ):
        """Initialize the population from ``packings``, or from best-fit decreasing and exact fill if it is empty."""
        self.lengths = lengths
        self.capacity = capacity
        self.random = np.random.default_rng(seed)
        self.fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )
        self._ranked: dict[tuple[int, float], np.ndarray] = {}
        for packing in packings or (
            self._best_fit(np.full(len(lengths), UNPLACED)),
            self._fill_bins_exactly(),
        ):
            self._admit(packing)

    @property
    def population(self) -> list[np.ndarray]:
        return [self._ranked[cost] for cost in sorted(self._ranked)]

    def evolve(self, max_offspring: int) -> None:
        """Generate up to ``max_offspring`` packings, stopping early if the bin count reaches its lower bound."""
        for _ in range(max_offspring):
            if min(self._ranked)[0] <= self.fewest_bins:
                return
            population = self.population
            parents = self.random.permutation(len(population))
            self._admit(self.cross(population[parents[0]], population[parents[-1]]))

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled bins from ``donor`` into ``receiver``.

        Candidates are the donor bins that contain items from the receiver's underfilled bins. Receiver
        bins that now contain a duplicate item are removed, along with one underfilled bin as a mutation.
        Their remaining items are reinserted using best fit.
        """
        loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        underfilled = self.random.permutation(
            np.argsort(loads, kind="stable")[:LEAST_FILLED_BINS]
        )[: INJECTED_BINS + 1]
        candidates = np.unique(donor[_items_in_bins_mask(receiver, underfilled)])
        injected = _items_in_bins_mask(
            donor,
            candidates[
                np.argsort(-donor_loads[candidates], kind="stable")[:INJECTED_BINS]
            ],
        )
        removed = _items_in_bins_mask(
            receiver, np.append(receiver[injected], underfilled[0])
        )
        return self._best_fit(
            np.where(
                injected, len(loads) + donor, np.where(removed, UNPLACED, receiver)
            )
        )

    def _admit(self, packing: np.ndarray) -> None:
        """Add a packing and evict the least fit one if the population exceeds its size limit.

        Packings are ranked by fewest bins, then by most uneven loads, since those are closer to emptying a bin.
        """
        loads = self._loads(packing)
        self._ranked[len(loads), -float(np.square(loads).sum())] = packing
        if len(self._ranked) > POPULATION_SIZE:
            del self._ranked[max(self._ranked)]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:]

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing, then renumber the bins consecutively from 0."""
        unplaced = np.flatnonzero(packing == UNPLACED)
        unplaced = unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        free = self.capacity - self._loads(packing).astype(np.int64)
        usable = np.flatnonzero(
            (free < self.capacity)
            & (free >= self.lengths[unplaced].min(initial=self.capacity))
        )
        open_bins = sorted(zip(free[usable].tolist(), usable.tolist()))
        for new_bin, (item, length) in enumerate(
            zip(unplaced.tolist(), self.lengths[unplaced].tolist()), len(free)
        ):
            idx = bisect.bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(idx) if idx < len(open_bins) else (self.capacity, new_bin)
            )
            packing[item] = bin_id
            if remaining > length:
                bisect.insort(open_bins, (remaining - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fill_bins_exactly(self) -> np.ndarray:
        """Start each bin with the longest remaining item, then fill it exactly with one or two more if possible."""
        length_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        sorted_items = np.argsort(self.lengths, kind="stable")
        offsets = np.cumsum(length_counts) - length_counts
        packing = np.empty(len(self.lengths), np.int64)
        bin_id, remaining = 0, self.capacity
        for _ in range(len(packing)):
            length = self._next_length(length_counts, remaining)
            if not length:
                bin_id, remaining = bin_id + 1, self.capacity
                length = self._next_length(length_counts, remaining)
            length_counts[length] -= 1
            packing[sorted_items[offsets[length] + length_counts[length]]] = bin_id
            remaining -= length
        return packing

    def _next_length(self, length_counts: np.ndarray, remaining: int) -> int:
        """Return the next item length to place, or 0 if no available item fits the ``remaining`` capacity."""
        if not remaining or length_counts[remaining]:
            return remaining
        (fitting,) = length_counts[:remaining].nonzero()
        if not len(fitting):
            return 0
        pairable = (
            fitting[length_counts[remaining - fitting] > (2 * fitting == remaining)]
            if remaining < self.capacity
            else ()
        )
        return int(
            pairable[self.random.integers(len(pairable))]
            if len(pairable)
            else fitting[-1]
        )


def _items_in_bins_mask(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    bin_mask = np.zeros(len(packing), bool)
    bin_mask[bins] = True
    return bin_mask[packing]
