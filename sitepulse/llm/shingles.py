"""Sets of word shingles, as sorted 64-bit hashes, and their exact Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    change_mask,
    mix64,
    segment_ids,
    ranges,
    segment_sums,
)
from sitepulse.llm.text_blocks import text_blocks

_MATRIX_CELLS = 1 << 21


def shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, concatenated shingle sets and set sizes for each block of texts.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle
    of all its words, and a text with no words produces an empty set.
    """
    for rows, block in text_blocks(pc.ascii_lower(texts)):
        words = block.words()
        starts = segment_offsets(words.counts + width)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[ranges(starts[:-1], words.counts)] = block.hashes(words)
        rolling_hashes = padded_hashes
        for offset in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded_hashes[offset:]

        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = mix64(rolling_hashes[ranges(starts[:-1], counts)])
        bounds = segment_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct_mask = change_mask(shingles)
        distinct_mask[bounds[:-1][counts > 0]] = True
        yield rows, shingles[distinct_mask], segment_sums(distinct_mask, bounds)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Minimum Jaccard similarities for sets to be linked (``threshold``) or close (``close_threshold``)."""

    threshold: float
    close_threshold: float

    def close(self, left: Column, right: Column) -> Column:
        overlap = F.size(F.array_intersect(left, right))
        return (
            overlap / (F.size(left) + F.size(right) - overlap) >= self.close_threshold
        )

    def linked(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        overlaps = intersection_sizes(left, right)
        size_sums = np.add.outer(
            left.value_lengths().to_numpy(), right.value_lengths().to_numpy()
        )
        return overlaps / (size_sums - overlaps) >= self.threshold


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every left-right pair of sets by matrix multiplication."""
    sides = [_sort_by_element(sets) for sets in (left, right)]
    distinct_elements = [elements[change_mask(elements)] for elements, _ in sides]
    shared_elements = np.intersect1d(*distinct_elements, assume_unique=True)
    overlaps = np.zeros((len(left), len(right)))
    chunk_size = max(1, _MATRIX_CELLS // max(overlaps.shape))
    for start in range(0, len(shared_elements), chunk_size):
        columns = shared_elements[start : start + chunk_size]
        left_matrix, right_matrix = (
            _membership_matrix(*side, n, columns)
            for side, n in zip(sides, overlaps.shape)
        )
        overlaps += left_matrix @ right_matrix.T
    return overlaps


def _sort_by_element(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements, kind="stable")
    return elements[order], segment_ids(sets.value_lengths().to_numpy())[order]


def _membership_matrix(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, columns: np.ndarray
) -> np.ndarray:
    starts = np.searchsorted(elements, columns)
    counts = np.searchsorted(elements, columns, side="right") - starts
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_ids[ranges(starts, counts)], segment_ids(counts)] = 1
    return matrix
