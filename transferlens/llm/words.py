"""Vectorized word tokenization and fingerprinting of words and word n-grams.

A word is a maximal run of characters other than space and U+0009 to U+000D. Fingerprints are 64-bit hashes
that depend only on the bytes, so they are consistent across tasks.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from transferlens.llm.batches import binary_array, unpack_binary_array, concat_ranges

WHITE_SPACE = r"[\x20\x09-\x0D]"
NEWLINE = 10
SPACE = 32

# Words up to this length are hashed in vectorized 8-byte chunks. Longer words are hashed individually.
SHORT_WORD_BYTES = 32

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as one byte buffer with offsets.

    ``data`` holds all texts as newline-terminated UTF-8, and text t begins at ``text_starts[t]``.
    Word w is ``data[starts[w]:ends[w]]``. Text t contains words ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on whitespace. A null text has no words."""
        offsets, data = unpack_binary_array(texts)
        data = np.insert(data, offsets[1:], NEWLINE)
        text_starts = offsets + np.arange(len(offsets))
        edges = np.flatnonzero(np.diff(is_white_space(data), prepend=True))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def window_counts(self, length: int) -> np.ndarray:
        return np.maximum(self.counts - length + 1, 0)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the first word index of every window of ``length`` words that fits within one text."""
        return concat_ranges(self.first[:-1], self.window_counts(length))

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each word range ``[start, end)``, without trailing whitespace."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[starts].tolist(), self.ends[ends - 1].tolist()
            )
        ]

    def fingerprints(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * _GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as small integer ids, which are only valid within this batch of texts."""
        words_and_gaps = binary_array(
            np.append(np.stack([self.starts, self.ends], 1), len(self.data)), self.data
        )
        return (
            words_and_gaps.take(2 * np.arange(len(self.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data - np.uint8(9) < 5)


def is_one_of(data: np.ndarray, values: Iterable[int]) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in values:
        mask |= data == value
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def rolling_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a fingerprint for each sliding window of ``length`` values in ``hashes``."""
    window_count = max(len(hashes) - length + 1, 0)
    window_hashes = hashes[:window_count].copy()
    for offset in range(1, length):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + window_count]
    return mix64(window_hashes)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any interval ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the ``flags`` set between each pair of consecutive ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))
