"""A minimal perfect hash function for 128-bit keys, built from a cascade of bit arrays.

At each level, keys that do not collide set their bit, and colliding keys move to the next level. A
key's index is the rank of its bit, i.e. the number of set bits before it (Limasset et al., 2017).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sitepulse.llm.arrays import segment_offsets, mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """``words`` holds the concatenated bit arrays of all levels, delimited by ``level_bounds``."""

    words: np.ndarray
    level_bounds: np.ndarray
    set_before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from ``keys``, distinct rows of two uint64 values."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            n_words = _BITS_PER_KEY * len(keys) // 64 + 1
            bits = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(bits, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bits]]
        words = np.concatenate([np.zeros(0, np.uint64), *levels])
        return cls.from_arrays(
            words, segment_offsets(np.array([len(level) for level in levels]))
        )

    @classmethod
    def from_arrays(cls, words: np.ndarray, level_bounds: np.ndarray) -> "PerfectHash":
        return cls(words, level_bounds, segment_offsets(np.bitwise_count(words)))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's zero-based index. Unknown keys map to another key's index or -1."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_bounds.tolist())):
            bits = _bit_positions(keys[pending], level, end - start)
            word_idx = start + (bits >> 6)
            bit_mask = np.uint64(1) << (bits & 63).view(np.uint64)
            found = (self.words[word_idx] & bit_mask) != 0
            low_bits = self.words[word_idx[found]] & (bit_mask[found] - np.uint64(1))
            indices[pending[found]] = self.set_before[
                word_idx[found]
            ] + np.bitwise_count(low_bits)
            pending = pending[~found]
        return indices


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(64 * n_words)).view(np.int64)
