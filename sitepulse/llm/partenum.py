"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and a bounded Hamming distance. For each size band, the element
domain is partitioned into groups, and each group into a few parts. A signature is the projection of
a set onto a subset of a group's parts, and all subsets that exclude ``omitted`` parts are
enumerated. Two sets that differ in at most ``omitted`` parts of a group share a signature for it.

This implementation uses more groups than are needed to guarantee one shared signature. Similar sets
then have a known minimum overlap, so a join can skip empty signatures and the most frequent ones.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from sitepulse.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    mix64,
    segment_ids,
    ranges,
    segment_sums,
)

_FIRST_BAND_MAX_SIZE = 128
_EPSILON = 1e-6


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, indexed by (set, size band) entry.

    A set has an entry in its primary band, and in the band below if that can contain similar sets.

    Per entry: ``set_no`` is the set index, ``home`` flags the primary band, and ``overlap`` is the
    minimum number of signatures shared with any similar set in that band. Per signature: ``value``
    is its hash and ``entry`` is its entry index.
    """

    set_no: np.ndarray
    home: np.ndarray
    overlap: np.ndarray
    value: np.ndarray
    entry: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that is exact for any threshold, but only selective from about 0.7 up."""

    threshold: float
    parts: int = 3
    omitted: int = 1
    extra_groups: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if not 0 <= self.omitted < self.parts:
            raise ValueError("A signature must keep at least one part of its group")

    def sign(self, elements: np.ndarray, sizes: np.ndarray) -> Signatures:
        """Compute signatures for concatenated sets of 64-bit hashes. Empty sets get no entry."""
        set_idx, is_primary, band_max = self._entries(sizes)
        size = sizes[set_idx]
        max_distance = self._differences(band_max, band_max / self.threshold)
        n_groups = np.ceil(
            (1 + self.extra_groups) * (max_distance + 1) / (self.omitted + 1)
        )
        n_groups = n_groups.astype(np.int64)
        group_bounds = segment_offsets(n_groups)

        members = elements[ranges(segment_offsets(sizes)[set_idx], size)]
        part_idx = (members >> 33).view(np.int64) * np.repeat(
            n_groups * self.parts, size
        ) >> 31
        part_idx += np.repeat(group_bounds[:-1] * self.parts, size)
        part_hashes = np.zeros(group_bounds[-1] * self.parts, np.uint64)
        np.add.at(part_hashes, part_idx, members)
        part_hashes = [part_hashes[i :: self.parts] for i in range(self.parts)]

        # Minimum number of parts that must differ before a group has no shared signature.
        min_diffs = np.minimum(
            sum(hashes != 0 for hashes in part_hashes), self.omitted + 1
        )
        max_match_size = np.where(is_primary, size / self.threshold, band_max)
        overlap = segment_sums(min_diffs, group_bounds) - self._differences(
            size, max_match_size
        )

        # Add a catch-all signature for the rare sets that might share only empty signatures.
        entries = [np.flatnonzero(overlap < 1)]
        values = [np.zeros(len(entries[0]), np.uint64)]
        group_to_entry = segment_ids(n_groups)
        for i, subset in enumerate(
            combinations(part_hashes, self.parts - self.omitted)
        ):
            hashes = sum(subset)
            non_empty = np.flatnonzero(hashes)
            entries.append(group_to_entry[non_empty])
            values.append(hashes[non_empty] + np.uint64(i))
        entry_idx = np.concatenate(entries)
        value = mix64(
            np.concatenate(values)
            + (band_max.view(np.uint64) * GOLDEN_GAMMA)[entry_idx]
        )
        return Signatures(set_idx, is_primary, np.maximum(overlap, 1), value, entry_idx)

    def _entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's set index, primary-band flag and band upper bound."""
        bounds = [_FIRST_BAND_MAX_SIZE]
        while bounds[-1] < sizes.max(initial=0):
            bounds.append(math.ceil(bounds[-1] * max(1.75, 1 / self.threshold)))
        bounds = np.array(bounds)
        band = np.searchsorted(bounds, sizes)
        primary = np.flatnonzero(sizes)
        secondary = np.flatnonzero(
            (band > 0) & (sizes * self.threshold <= bounds[band - 1] + _EPSILON)
        )
        set_idx = np.concatenate([primary, secondary])
        is_primary = np.arange(len(set_idx)) < len(primary)
        return set_idx, is_primary, bounds[band[set_idx] - ~is_primary]

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of at most these sizes."""
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return np.floor((size + other_size) * max_diff_ratio + _EPSILON).astype(
            np.int64
        )
