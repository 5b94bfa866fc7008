"""Prune dissimilar candidates from hash buckets without shuffling their vectors.

A vector's **sketch** is the sign of each of its coordinates after random rotations. Two vectors at
an angle ``a`` differ in each sign with a probability of ``a / pi`` (Charikar, 2002).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.cross_polytope import to_padded_columns, rotate
from sitepulse.workspace import lookup

SKETCH_WORDS = 4
MAX_FILTERED_BUCKET_SIZE = 16

_SKETCH_BITS = 64 * SKETCH_WORDS
# In fewer dimensions, Hadamard rotations are a poor approximation of random rotations.
_MIN_DIMENSIONS = _SKETCH_BITS


@dataclass(frozen=True)
class SignSketch:
    """Sign sketch scheme. Two sketches match if their Hamming distance is at most ``tolerance``."""

    dimensions: int
    tolerance: int
    seed: int

    @classmethod
    def tuned(
        cls, dimensions: int, cosine: float, miss: float, seed: int
    ) -> "SignSketch":
        """Build a scheme with a false negative rate below ``miss`` at a similarity of exactly ``cosine``."""
        p_flip = math.acos(cosine) / math.pi
        distance_pmf = [
            math.comb(_SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (_SKETCH_BITS - n)
            for n in range(_SKETCH_BITS + 1)
        ]
        tolerance = next(
            n for n in range(_SKETCH_BITS + 1) if sum(distance_pmf[n + 1 :]) < miss
        )
        # Allow one extra differing bit for rounding error, which matters at a cosine of one.
        return cls(
            max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length()),
            tolerance + 1,
            seed,
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's sketch, packed into ``SKETCH_WORDS`` 64-bit integers."""
        rotated = rotate(
            to_padded_columns(vectors, self.dimensions),
            np.random.default_rng(self.seed),
        )
        return np.ascontiguousarray(
            np.packbits(rotated[:_SKETCH_BITS].T < 0, axis=1)
        ).view(np.int64)

    def alike(self, left: Column, right: Column) -> Column:
        xor_words = (left[i].bitwiseXOR(right[i]) for i in range(SKETCH_WORDS))
        return sum(map(F.bit_count, xor_words)) <= self.tolerance


def filter_postings_by_sketch(
    postings: DataFrame, sketches: DataFrame, scheme: SignSketch
) -> DataFrame:
    """Drop postings whose sketch matches no candidate in their bucket.

    ``postings`` holds materialised rows of ``id``, ``key`` and ``home``, and ``sketches`` holds the
    ``sketch`` of each ``id``. Buckets with more than ``MAX_FILTERED_BUCKET_SIZE`` rows are never
    collected into an array and pass through unfiltered.
    """

    def has_match(posting: Column) -> Column:
        def is_match(other: Column) -> Column:
            is_candidate = (posting.id != other.id) & (posting.home | other.home)
            return is_candidate & scheme.alike(posting.sketch, other.sketch)

        return F.exists("met", is_match)

    bucket_sizes = postings.groupBy("key").count()
    oversized_buckets = lookup(
        bucket_sizes.filter(F.col("count") > MAX_FILTERED_BUCKET_SIZE).select("key")
    )
    filtered_postings = (
        postings.join(oversized_buckets, "key", "left_anti")
        .join(sketches, "id")
        .groupBy("key")
        .agg(F.collect_list(F.struct("id", "home", "sketch")).alias("met"))
        .select("key", F.inline(F.filter("met", has_match)))
    )
    return postings.join(oversized_buckets, "key", "left_semi").unionByName(
        filtered_postings.drop("sketch")
    )
