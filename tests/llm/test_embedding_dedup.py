import math
from collections import Counter

import numpy as np
import pytest

from sitepulse.llm import queries
from sitepulse.llm.bucket_census import find_candidate_probes
from sitepulse.llm.cross_polytope import CrossPolytope, hadamard, normalize_rows
from sitepulse.llm.embedding_dedup import dedup_embeddings
from sitepulse.llm.shards import ShardingConfig
from sitepulse.llm.sign_sketch import (
    MAX_FILTERED_BUCKET_SIZE,
    SignSketch,
    filter_postings_by_sketch,
)
from tests.llm import brute_force
from tests.llm.corpora import load_sample_rows, add_conflicting_columns
from tests.support import to_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(rows):
    ids = [i for i, _ in rows]
    vectors = normalize_rows(np.array([vector for _, vector in rows]))
    edges = [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1))
    ]
    components = brute_force.find_connected_components(ids, edges)
    return sorted(
        (i, n_links, component_id, i == component_id)
        for i, (component_id, n_links) in components.items()
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(5):
        matrix = np.kron([[1, 1], [1, -1]], matrix) / math.sqrt(2)
    np.testing.assert_allclose(hadamard(np.eye(32)), matrix)


def test_recall_at_threshold_holds_for_small_and_large_datasets():
    rng = np.random.default_rng(5)
    first, orthogonal = (normalize_rows(rng.normal(size=(500, 50))) for _ in range(2))
    orthogonal = normalize_rows(
        orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
    )
    second = 0.95 * first + math.sqrt(1 - 0.95**2) * orthogonal
    for n_vectors in 1000, 10**10:
        lsh = CrossPolytope.tuned(50, n_vectors, 0.95, 0.99, probes=3, seed=1)
        left = lsh.buckets(first)
        right = lsh.buckets(second)
        collisions = (left == right[:, :, :1]) | (right == left[:, :, :1])
        assert collisions.any(axis=(1, 2)).mean() >= 0.97
        assert (left == np.roll(left, 1, axis=0)[:, :, :1]).mean() < 0.001


def test_colliding_probes_are_returned_once_with_multi_hop_sharding(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(150, 16))[[*range(150), *range(60), *[0] * 90]]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    lsh = CrossPolytope(dimensions=16, bits=14, tables=4, probes=3, seed=1)
    keys = lsh.buckets(normalize_rows(vectors)).view(np.int64)
    probes = [
        (index[0], int(key), index[2] == 0) for index, key in np.ndenumerate(keys)
    ]
    bucket_sizes = Counter(keys.ravel().tolist())
    home_buckets = set(keys[:, :, 0].ravel().tolist())
    colliding_probes = {probe for probe in probes if bucket_sizes[probe[1]] > 1}

    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, value array<double>"
    )
    actual = to_sorted_tuples(
        find_candidate_probes(
            vectors_df, len(vectors), lsh, ShardingConfig(2000, fan_out=3)
        )
    )

    assert len(actual) == len(set(actual)) < len(probes)
    assert (
        {probe for probe in colliding_probes if probe[1] in home_buckets}
        <= set(actual)
        <= colliding_probes
    )


@pytest.mark.parametrize("dimensions", [2, 50, 700])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(dimensions):
    rng = np.random.default_rng(dimensions)
    first, orthogonal = (
        normalize_rows(rng.normal(size=(3000, dimensions))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
    )
    sketcher = SignSketch.tuned(dimensions, 0.95, miss=1e-6, seed=1)

    def compute_hamming_distances(cosine):
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        differing_bits = sketcher.sketches(first) ^ sketcher.sketches(second)
        return np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)

    assert (
        compute_hamming_distances(0.95).max()
        <= sketcher.tolerance
        < compute_hamming_distances(0.3).min()
    )


def test_sketch_filter_drops_only_unmatched_postings_in_small_buckets(spark):
    large_bucket_ids = range(MAX_FILTERED_BUCKET_SIZE + 1)
    vectors = np.random.default_rng(3).normal(size=(len(large_bucket_ids), 64))
    vectors[1] = vectors[0] + 0.1 * vectors[1]
    sketcher = SignSketch.tuned(64, 0.95, miss=1e-6, seed=1)
    sketches = list(enumerate(sketcher.sketches(vectors).tolist()))
    expected_postings = [
        (0, 7, True),
        (1, 7, False),
        *((i, 9, True) for i in large_bucket_ids),
    ]
    unmatched_postings = [(2, 7, True), (0, 8, False), (1, 8, False), (3, 8, True)]

    actual = filter_postings_by_sketch(
        spark.createDataFrame(
            expected_postings + unmatched_postings, "id long, key long, home boolean"
        ),
        spark.createDataFrame(sketches, "id long, sketch array<long>"),
        sketcher,
    )

    assert to_sorted_tuples(actual.select("id", "key", "home")) == sorted(
        expected_postings
    )


def test_dense_and_sparse_clusters_match_brute_force(spark, many_partitions):
    rng = np.random.default_rng(1)
    cluster_specs = [
        (120, 0.0),
        (120, 0.05),
        (120, 0.17),
        (60, 0.25),
        (200, 9.0),
        *[(3, 0.2)] * 30,
    ]
    vectors = [
        rng.normal(size=48) + stddev * rng.normal(size=(n, 48))
        for n, stddev in cluster_specs
    ]
    rows = list(enumerate(rng.permutation(np.concatenate(vectors)).tolist()))
    actual = dedup_embeddings(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), recall=0.99999, cell_items=16
    )
    assert to_sorted_tuples(actual) == brute_force_dedup(rows)


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    parallel_vectors = [[3.0, 4.0], [3.0, 4.0], [3e300, 4e300], [3e-300, 4e-300]]
    rows = [
        *enumerate(invalid_vectors + parallel_vectors),
        (20, [3.0, 4.0, 0.0]),
        (21, [-3.0, -4.0]),
    ]
    rows += [(12, [3.0, 4.0]), (12, None), (None, [3.0, 4.0])]

    actual = dedup_embeddings(
        add_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    )

    singletons = [(i, 0, i, True) for i in [*range(12), 20, 21]]
    assert to_sorted_tuples(actual) == sorted(
        singletons + [(i, 3, 12, i == 12) for i in range(12, 16)]
    )
    assert dedup_embeddings(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_dedup(load_sample_rows("embeddings", "vec_id", "embedding"))
    assert to_sorted_tuples(queries.similar_embeddings(spark, corpus_dir)) == expected
