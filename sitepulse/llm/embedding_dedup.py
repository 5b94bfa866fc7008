"""Near-duplicate detection for embeddings, using cross-polytope LSH and cosine verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.bucket_census import find_candidate_probes
from sitepulse.llm.corpus import (
    checkpoint_and_release,
    deduplicate_by_id,
    set_default_arrow_batch_size,
)
from sitepulse.llm.cross_polytope import CrossPolytope, unit_vectors
from sitepulse.llm.linking import MAX_CELL_ITEMS, link_candidates
from sitepulse.llm.shards import ShardingConfig
from sitepulse.llm.sign_sketch import SignSketch, filter_postings_by_sketch
from sitepulse.workspace import checkpoint, lookup, apply_join_hint

_EPSILON = 1e-9
# Fraction of the false-negative budget (1 - recall) spent on the sketch filter rather than LSH.
_SKETCH_MISS_RATE = 0.001
_SKETCH_BATCH_VALUES = 1 << 16
_PROFILE_SCHEMA = "id long, digest binary, sketch array<long>"


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 3,
    seed: int = 1,
    cell_items: int = MAX_CELL_ITEMS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the vector
    has that minimum id).

    Links are verified in double precision, so there are no false positives. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability,
    regardless of input size. Identical vectors are processed once. Only vectors that collide in a
    bucket are compared, after a compact sketch filters out those with only dissimilar candidates.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked, nor are vectors of different lengths. Rows with a null id are dropped, duplicate ids
    keep the greatest row, and other columns are ignored. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    set_default_arrow_batch_size(embeddings.sparkSession)
    # Upcasting is lossless, so single-precision vectors are upcast only inside the tasks.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    values = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("value")
    )
    ids = F.col("vec_id").cast("long").alias("id")
    vectors = deduplicate_by_id(embeddings.select(ids, values), "id")
    valid_vectors = vectors.filter(_is_valid_vector(F.col("value")))
    n_vectors, dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("value"))
    ).first()
    sketch_miss_prob = _SKETCH_MISS_RATE * (1 - recall)
    sketch = SignSketch.tuned(dimensions or 1, threshold, sketch_miss_prob, seed)
    lsh = CrossPolytope.tuned(
        dimensions or 1, n_vectors, threshold, recall + sketch_miss_prob, probes, seed
    )
    candidate_probes = checkpoint_and_release(
        find_candidate_probes(valid_vectors, n_vectors, lsh, sharding)
    )

    candidates = vectors.join(lookup(candidate_probes.select("id").distinct()), "id")
    profiles = checkpoint(
        candidates.mapInArrow(partial(_profile_batches, sketch), _PROFILE_SCHEMA)
    )
    representatives = checkpoint(
        profiles.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    deduped_probes = checkpoint(
        candidate_probes.join(
            apply_join_hint(representatives.select("id")), "id", "left_semi"
        )
    )
    sketches = apply_join_hint(profiles.select("id", "sketch"))
    postings = checkpoint(filter_postings_by_sketch(deduped_probes, sketches, sketch))
    to_verify = representatives.select("id", "copies").join(postings, "id", "left_semi")
    items = checkpoint(vectors.join(lookup(to_verify), "id"))
    linked = link_candidates(items, postings, CosineSimilarity(threshold), cell_items)

    components_by_digest = representatives.join(linked, "id", "left").select(
        "digest",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    members = profiles.select("id", "digest").join(
        checkpoint(components_by_digest), "digest"
    )
    component_id = F.coalesce("component_id", "id")
    return vectors.join(members, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


@dataclass(frozen=True)
class CosineSimilarity:
    """Cosine similarity measure for ``link_candidates``.

    Two vectors within half the threshold angle of a third are within the full angle of each other.
    """

    threshold: float

    def close(self, left: Column, right: Column) -> Column:
        half_angle_cosine = math.cos(math.acos(self.threshold) / 2) + _EPSILON
        cosine = F.arrow_udf(_row_cosines, "double")(left, right)
        return (F.size(left) == F.size(right)) & (cosine >= half_angle_cosine)

    def linked(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        left_unit, right_unit = unit_vectors(left, right)
        same_length = np.equal.outer(
            *(side.value_lengths().to_numpy() for side in (left, right))
        )
        return same_length & (left_unit @ right_unit.T >= self.threshold)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _profile_batches(
    sketch: SignSketch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _SKETCH_BATCH_VALUES // sketch.dimensions)
    for chunk in (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        values = chunk["value"]
        vectors = np.split(
            values.flatten().to_numpy(), np.cumsum(values.value_lengths())[:-1]
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "digest": [xxhash.xxh3_128_digest(vector) for vector in vectors],
                "sketch": sketch.sketches(*unit_vectors(values)).tolist(),
            }
        )


def _row_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(np.einsum("ij,ij->i", *unit_vectors(left, right)))
