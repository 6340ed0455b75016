"""Apply byte-pair encoding (BPE) merges to a batch of words using an index of pair occurrences."""

import heapq
from dataclasses import dataclass

import numpy as np

from transferlens.llm.batches import lengths_to_offsets, run_start_mask

NO_TOKEN = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge table. The merge with rank r replaces the token pair ``(left[r], right[r])`` with ``merged[r]``."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(cls, triples: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from ``(left, right, merged)`` triples in rank order.

        Raises ValueError if a token is used before the last merge that produces it, which never happens
        in a trained merge list.
        """
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T.copy()
        rank_by_token = dict(zip(merged.tolist(), range(len(merged))))
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, triple in enumerate(triples)
            for token in triple[:2]
        ):
            raise ValueError(
                "Every merge must come after the merges that make its two parts"
            )
        pairs = left << 32 | right
        order = np.argsort(pairs)
        return cls(
            left,
            right,
            merged,
            np.append(pairs[order], np.iinfo(np.int64).max),
            np.append(order, -1),
        )

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, packed as ``left << 32 | right``, or -1 if it has no merge rule."""
        indices = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.sorted_ranks[indices], -1
        )


def apply_merges(
    merges: Merges, offsets: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``merges`` within each word ``tokens[offsets[w]:offsets[w + 1]]`` and return the new offsets and tokens."""
    index = _PairIndex(merges, np.insert(tokens.astype(np.int32), offsets, NO_TOKEN))
    while index.active_ranks:
        index.merge(heapq.heappop(index.active_ranks))
    is_token = index.tokens != NO_TOKEN
    return (
        lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))],
        index.tokens[is_token],
    )


class _PairIndex:
    """A doubly linked list of tokens, with ``NO_TOKEN`` sentinels around each word and an index of pair positions.

    A merge only creates pairs of higher rank, so each rank is applied once across all words. Stale
    positions are removed lazily: they stay in the index and are skipped when their rank is processed.
    """

    def __init__(self, merges: Merges, tokens: np.ndarray):
        self.merges = merges
        self.tokens = tokens
        positions = np.arange(len(tokens), dtype=np.int32)
        self.next = positions + 1
        self.previous = positions - 1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._list_pairs_at(positions[:-1])

    def merge(self, rank: int) -> None:
        left = self.merges.left[rank]
        right = self.merges.right[rank]
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.next[positions]
        successors = self.next[right_positions]
        self.tokens[positions], self.tokens[right_positions] = (
            self.merges.merged[rank],
            NO_TOKEN,
        )
        self.next[positions], self.previous[successors] = successors, positions
        affected = np.sort(np.concatenate([self.previous[positions], positions]))
        self._list_pairs_at(affected[run_start_mask(affected)])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting with the leftmost."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _list_pairs_at(self, positions: np.ndarray) -> None:
        pairs = (
            self.tokens[positions].astype(np.int64) << 32
            | self.tokens[self.next[positions]]
        )
        order = np.argsort(pairs)
        positions, pairs = positions[order], pairs[order]
        starts = np.flatnonzero(run_start_mask(pairs))
        bounds = [*starts.tolist(), len(positions)]
        for rank, start, end in zip(
            self.merges.ranks(pairs[starts]).tolist(), bounds, bounds[1:]
        ):
            if rank < 0:
                continue
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:end])
