"""Multi-probe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

Each hash rotates a unit vector with three rounds of random sign flips and fast Hadamard transforms,
then returns the nearest signed axis. A table's bucket key combines several such hashes. Additional
probes substitute the next-nearest axes where the margin to the nearest axis is smallest.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from sitepulse.llm.arrays import mix64

_ROTATION_ROUNDS = 3
_TRIAL_PAIRS = 2000
# Buckets per probe in each table, sized so that dissimilar vectors rarely collide.
_BUCKETS_PER_PROBE = 64


@dataclass(frozen=True)
class CrossPolytope:
    """An LSH scheme with ``tables`` hash tables of ``2 ** bits`` buckets each."""

    dimensions: int
    bits: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        n_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytope":
        """Choose enough tables to find a pair of similarity ``cosine`` with probability ``recall``.

        The per-table collision probability is data-independent, so it is estimated on random pairs.
        """
        bits = math.ceil(math.log2(max(n_vectors, 1) * probes * _BUCKETS_PER_PROBE))
        single_table = cls(
            max(16, 1 << (dimensions - 1).bit_length()), bits, 1, probes, seed
        )
        first, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, single_table.dimensions)
        )
        first = normalize_rows(first)
        orthogonal = normalize_rows(
            orthogonal - first * np.sum(first * orthogonal, axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        left, right = (
            single_table.buckets(vectors)[:, 0] for vectors in (first, second)
        )
        n_collisions = np.count_nonzero(
            ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1)
        )
        collision_prob = max(n_collisions, 1) / (_TRIAL_PAIRS + 1)
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the home bucket."""
        columns = to_padded_columns(vectors, self.dimensions)
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        keys = mix64(np.full((columns.shape[1], 1), table + 1, np.uint64))
        costs = np.zeros(keys.shape, np.float32)
        bits_per_hash = self.dimensions.bit_length()
        for bits_used in range(0, self.bits, bits_per_hash):
            # The last hash uses fewer axes if needed to match the target bucket count.
            n_axes = 1 << min(bits_per_hash, self.bits - bits_used) - 1
            rotated = rotate(columns, rng)[:n_axes].T
            nearest_axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            projections = np.take_along_axis(rotated, nearest_axes, axis=1)
            vertices = (2 * nearest_axes + (projections < 0)).view(np.uint64)
            vertex_costs = np.square(np.abs(projections[:, :1]) - np.abs(projections))

            keys = mix64(keys[:, :, None] + vertices[:, None, :]).reshape(len(keys), -1)
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(keys), -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(v, best_probes, axis=1) for v in (keys, costs)
            )
        return keys


def to_padded_columns(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Transpose row vectors and zero-pad them to ``dimensions``, the layout ``rotate`` expects."""
    columns = np.zeros((dimensions, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    return columns


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for _ in range(_ROTATION_ROUNDS):
        signs = rng.choice(np.array([-1, 1], columns.dtype), (len(columns), 1))
        columns = hadamard(columns * signs)
    return columns


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns whose length is a power of two."""
    size = len(columns)
    result = columns / math.sqrt(size)
    for level in range(size.bit_length() - 1):
        pairs = result.reshape(size >> level + 1, 2, -1)
        upper, lower = pairs[:, 0], pairs[:, 1]
        result = np.stack([upper + lower, upper - lower], axis=1)
    return result.reshape(columns.shape)


def unit_vectors(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert each list array to a matrix of unit row vectors, zero-padded to a common width."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    columns = np.arange(max(sizes.max() for sizes in lengths))
    matrices = [np.zeros((len(array), len(columns))) for array in arrays]
    for matrix, array, sizes in zip(matrices, arrays, lengths):
        matrix[columns < sizes[:, None]] = array.flatten().to_numpy()
    return [normalize_rows(matrix) for matrix in matrices]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))
