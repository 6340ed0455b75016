"""A word-level FM-index of one shard, with vectorized search over many cursors.

The text is stored only as its Burrows-Wheeler transform (BWT), in a wavelet tree that gives frequent words
short paths. The number of bits per word is therefore close to the word entropy (Ferragina and Manzini,
"Opportunistic Data Structures with Applications", 2000). The longest common prefix (LCP) and LCP interval
arrays used to shorten a match are uncompressed and take ten bytes per word.
"""

import numpy as np

from transferlens.llm.batches import lengths_to_offsets, run_start_mask

SEPARATOR = 0

# The query stream is split into chunks of this many words, with one cursor per chunk.
CURSOR_WORDS = 160


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))[:-1].astype(
            np.uint32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_bits_mask
        )


class WaveletTree:
    """A frequency-balanced wavelet tree over a sequence of symbols.

    Every symbol from 0 to the maximum must occur, and there must be at least two distinct symbols.
    Each node splits its symbol range at the frequency-weighted median. All nodes share one bit vector,
    and ``bases`` holds the offsets that map a rank in a node to a position in its child.
    """

    def __init__(self, symbols: np.ndarray):
        cum_counts = lengths_to_offsets(np.bincount(symbols))
        self.depths = np.zeros(len(cum_counts) - 1, np.uint8)
        low = np.array([0])
        high = np.array([len(self.depths)])
        levels, bit_count, node_count = [], 0, 0
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            splits = np.clip(
                np.searchsorted(cum_counts, cum_counts[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            bits = symbols >= np.repeat(splits.astype(symbols.dtype), sizes)
            starts = bit_count + lengths_to_offsets(sizes)[:-1]
            bit_count = bit_count + len(bits)
            node_count = node_count + len(splits)

            low = np.append(low, splits)
            high = np.append(splits, high)
            sizes = cum_counts[high] - cum_counts[low]
            is_internal = high - low > 1
            children = node_count + np.cumsum(is_internal) - 1
            targets = np.where(
                is_internal,
                bit_count + lengths_to_offsets(sizes * is_internal)[:-1],
                cum_counts[low],
            )
            levels.append(
                (
                    bits,
                    splits,
                    starts,
                    children.reshape(2, -1).T,
                    targets.reshape(2, -1).T,
                )
            )
            self.depths[low[~is_internal]] = len(levels)
            symbols = np.append(symbols.compress(~bits), symbols.compress(bits))[
                np.repeat(is_internal, sizes)
            ]
            low, high = low[is_internal], high[is_internal]

        bits, self.splits, starts, children, targets = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        ones = self.bits.rank(starts)
        self.children = children.ravel()
        self.bases = (targets - np.stack([starts - ones, ones], 1)).ravel()

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus each symbol's rank at its ``positions``.

        ``positions`` has one column per symbol.
        """
        order = np.argsort(self.depths[symbols], kind="stable")
        symbols = symbols[order]
        current_pos = positions.take(order, 1)
        depths = self.depths[symbols]
        nodes = np.zeros(len(symbols), np.int64)
        for num_done in np.searchsorted(
            depths, np.arange(depths.max(initial=0)), "right"
        ).tolist():
            active_nodes = nodes[num_done:]
            active_pos = current_pos[:, num_done:]
            goes_right = symbols[num_done:] >= self.splits[active_nodes]
            edges = 2 * active_nodes + goes_right
            ones = self.bits.rank(active_pos)
            active_pos[:] = self.bases[edges] + np.where(
                goes_right, ones, active_pos - ones
            )
            active_nodes[:] = self.children[edges]
        result = np.empty_like(current_pos)
        result[:, order] = current_pos
        return result


class FmIndex:
    """An index for finding n-grams of up to ``depth`` words in ``text``.

    Word IDs are consecutive from 1, and ``SEPARATOR`` terminates each passage. An occurrence that starts
    where ``duplicate_mask`` is set represents multiple copies of its passage and is counted twice.
    """

    def __init__(self, text: np.ndarray, duplicate_mask: np.ndarray, depth: int):
        self.depth, self.size = depth, len(text)
        suffix_array, self.common = _sort_suffixes(text, depth)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.doubled = BitVector(duplicate_mask[suffix_array])
        self.enclosing = _enclosing_ranges(self.common)

    def matching_statistics(self, stream: np.ndarray, occurrences: int) -> np.ndarray:
        """Return the length of the longest match starting at each word of ``stream``.

        A match must occur at least ``occurrences`` times and is capped at ``depth`` words. Each cursor runs
        a backward search, tracking the suffix array interval of its match. If the match cannot be extended
        by the next word, it is truncated on the right until it can (Ohlebusch et al., "Computing Matching
        Statistics and Maximal Exact Matches on Compressed Full-Text Indexes", 2010).
        """
        match_lengths = np.zeros(len(stream), np.int64)
        starts = np.arange(0, len(stream), CURSOR_WORDS)
        cursors = np.minimum(starts + CURSOR_WORDS + self.depth - 1, len(stream)) - 1
        lengths = np.zeros_like(cursors)
        ranges = np.stack([lengths, lengths + self.size])
        while len(cursors):
            words = stream[cursors]
            extended = self.transform.sorted_positions(words, ranges)
            matched = (
                np.diff(extended + self.doubled.rank(extended), axis=0)[0]
                >= occurrences
            ) & (words != SEPARATOR)
            should_advance = matched | (lengths == 0)
            ranges = np.where(matched, extended, ranges)
            lengths = lengths + matched
            matched_in_chunk = matched & (cursors < starts + CURSOR_WORDS)
            match_lengths[cursors[matched_in_chunk]] = lengths[matched_in_chunk]

            boundary = np.where(
                self.common[ranges[0]] >= self.common[ranges[1]], ranges[0], ranges[1]
            )
            boundary_lcp = self.common[boundary]
            lengths = np.where(
                matched, np.minimum(lengths, self.depth - 1), boundary_lcp
            )
            ranges = np.where(
                lengths == boundary_lcp, self.enclosing.take(boundary, 1), ranges
            )

            cursors = cursors - should_advance
            if (cursors < starts).any():
                active = cursors >= starts
                cursors = cursors[active]
                starts = starts[active]
                lengths = lengths[active]
                ranges = ranges.compress(active, 1)
        return match_lengths


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted by the first ``depth`` words, and its LCP array.

    Uses generalized prefix doubling: each round ranks longer prefixes by packing as many ranks of
    shorter prefixes as fit into one integer key.
    """
    size = len(text)
    rank_bits = len(text).bit_length()
    ranks_per_key = 63 // rank_bits
    ranks_by_len = {1: np.append(text, np.zeros(2 * depth, text.dtype))}
    order = np.argsort(text) if depth == 1 else None
    while (prefix_len := max(ranks_by_len)) < depth:
        next_len = min(ranks_per_key * prefix_len, depth)
        keys = np.zeros(size, np.int64)
        for offset in (
            *range(0, next_len - prefix_len, prefix_len),
            next_len - prefix_len,
        ):
            keys = keys << rank_bits | ranks_by_len[prefix_len][offset : offset + size]
        order = np.argsort(keys)
        ranks_by_len[next_len] = np.zeros_like(ranks_by_len[prefix_len])
        ranks_by_len[next_len][order] = np.cumsum(run_start_mask(keys[order])) - 1

    padded_lcp = np.zeros(size + 1, np.int16)
    lcp = padded_lcp[1:-1]
    for prefix_len, ranks in reversed(ranks_by_len.items()):
        rows = np.flatnonzero(lcp + prefix_len <= depth)
        while len(rows):
            rows = rows[
                ranks[order[rows] + lcp[rows]] == ranks[order[rows + 1] + lcp[rows]]
            ]
            lcp[rows] += prefix_len
            rows = rows[lcp[rows] + prefix_len <= depth]
    return order, padded_lcp


def _enclosing_ranges(lcp: np.ndarray) -> np.ndarray:
    """Return the LCP interval for each pair of adjacent suffixes: all suffixes that share their common prefix."""
    intervals = np.zeros((2, len(lcp)), np.int32)
    intervals[1] = len(lcp) - 1
    for prefix_len in np.flatnonzero(np.bincount(lcp))[1:].tolist():
        boundaries = np.flatnonzero(lcp == prefix_len)
        outer_boundaries = np.flatnonzero(lcp < prefix_len)
        insert_idx = np.searchsorted(outer_boundaries, boundaries)
        intervals[:, boundaries] = (
            outer_boundaries[insert_idx - 1],
            outer_boundaries[insert_idx],
        )
    return intervals
