"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Shingles are hashed into buckets. Each bucket's register stores only the leading zero count of its minimum
hash and the ten bits after the first set bit, which takes two bytes compared with eight for MinHash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transferlens.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from transferlens.llm.words import Words, count_per_segment, mix64, rolling_fingerprints

BUCKETS = 192
MANTISSA_BITS = 10
BUCKET_BITS = 24
VALUE_BITS = 64 - BUCKET_BITS
EMPTY = 0

# LSH bands are sized so that a pair exactly at the threshold shares no band with at most this probability.
MISS_PROBABILITY = 1e-6

# A pair is pruned without verification only if its estimate is this many standard errors below the threshold.
STANDARD_ERRORS = 6.0

# Densification probe order: for each bucket, the sequence of buckets to try copying from when it is empty.
_LENDERS = np.argsort(mix64(np.arange(1, BUCKETS**2 + 1)).reshape(BUCKETS, BUCKETS))


@dataclass(frozen=True)
class Shingles:
    """Shingle fingerprints for a batch of texts. Text t has ``counts[t]`` fingerprints, including duplicates."""

    prints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        """Build shingles of ``length`` words after ASCII lowercasing.

        A text with fewer than ``length`` words yields one shingle, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        padded = np.insert(
            words.fingerprints(), np.repeat(words.first[1:], length - 1), 0
        )
        counts = np.maximum(words.window_counts(length), words.counts > 0)
        starts = words.first[:-1] + (length - 1) * np.arange(len(counts))
        return cls(
            rolling_fingerprints(padded, length)[concat_ranges(starts, counts)], counts
        )

    def set_sizes(self) -> np.ndarray:
        text_id_bits = len(self.counts).bit_length()
        keys = (
            lengths_to_run_ids(self.counts).view(np.uint64) << (64 - text_id_bits)
            | self.prints >> text_id_bits
        )
        return count_per_segment(
            run_start_mask(np.sort(keys)), lengths_to_offsets(self.counts)
        )

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as integer IDs below ``len(prints)``."""
        keys = np.sort(
            lengths_to_run_ids(self.counts) << 32
            | np.unique(self.prints, return_inverse=True)[1]
        )
        keys = keys[run_start_mask(keys)]
        return np.split(
            keys & 0xFFFFFFFF,
            np.searchsorted(keys, np.arange(1, len(self.counts)) << 32),
        )

    def registers(self) -> np.ndarray:
        """Return one row of ``BUCKETS`` registers per text."""
        buckets = (
            (self.prints & (1 << BUCKET_BITS) - 1) * BUCKETS >> BUCKET_BITS
        ).view(np.int64)
        min_hashes = np.full(len(self.counts) * BUCKETS, 1 << VALUE_BITS, np.uint64)
        np.minimum.at(
            min_hashes,
            lengths_to_run_ids(self.counts) * BUCKETS + buckets,
            self.prints >> BUCKET_BITS,
        )
        fraction, bit_length = np.frexp(np.maximum(min_hashes, 1))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        # Store the leading zero count plus one, so an unused bucket encodes as EMPTY.
        return (
            ((VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa)
            .astype(np.uint16)
            .reshape(-1, BUCKETS)
        )


def registers_per_band(threshold: float) -> int:
    valid_sizes = (
        size
        for size in range(1, 17)
        if (1 - threshold**size) ** (BUCKETS // size) <= MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def compute_band_keys(registers: np.ndarray, threshold: float) -> np.ndarray:
    """Return one LSH key per text and band. Similar texts share at least one key with high probability.

    Short texts would all collide on their empty buckets, so each empty bucket is first filled from a
    non-empty one (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    is_filled = registers != EMPTY
    values = registers.astype(np.uint64) * BUCKETS + np.arange(BUCKETS, dtype=np.uint64)
    text_ids, buckets = np.nonzero(~is_filled & is_filled.any(1, keepdims=True))
    for probe in _LENDERS.T:
        if not len(text_ids):
            break
        source_buckets = probe[buckets]
        found = is_filled[text_ids, source_buckets]
        values[text_ids[found], buckets[found]] = values[
            text_ids[found], source_buckets[found]
        ]
        text_ids = text_ids[~found]
        buckets = buckets[~found]
    size = registers_per_band(threshold)
    num_bands = BUCKETS // size
    keys = mix64(np.arange(1, num_bands + 1))
    for idx in range(size):
        keys = mix64(keys + values[:, idx * num_bands : (idx + 1) * num_bands])
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of one non-empty set to others, and the bucket count per estimate.

    Different minima can round to the same register value. With a and b shingles per bucket, the minima are
    exponentially distributed at those rates, and a register near x spans about x / (2 ln 2) / 2^MANTISSA_BITS.
    Integrating over x gives the expected number of random collisions, which is subtracted.
    """
    used_buckets = np.count_nonzero(other_registers | registers, axis=1)
    matches = np.count_nonzero(other_registers == registers, axis=1) - (
        BUCKETS - used_buckets
    )
    a, b = size / BUCKETS, other_sizes / BUCKETS
    collision_prob = (
        a
        * b
        / (a + b) ** 2
        * (1 - np.exp(-a - b) * (1 + a + b))
        / (2 * np.log(2))
        / (1 << MANTISSA_BITS)
    )
    expected_collisions = BUCKETS * collision_prob
    return (matches - expected_collisions) / (
        used_buckets - expected_collisions
    ), used_buckets


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, used_buckets: np.ndarray
) -> np.ndarray:
    """Return whether each pair's true similarity could reach ``threshold``, given its estimate.

    An extra margin of two buckets accounts for very small samples.
    """
    return (
        estimates
        >= threshold
        - STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / used_buckets)
        - 2 / used_buckets
    )
