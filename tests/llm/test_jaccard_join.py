import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.llm import queries
from sitepulse.llm.components import connected_components
from sitepulse.llm.jaccard_join import jaccard_join
from sitepulse.llm.partenum import PartEnum
from sitepulse.llm.shards import ShardingConfig
from tests.llm import brute_force
from tests.llm.corpora import (
    TEXT_SCHEMA,
    get_max_text_by_id,
    generate_near_duplicates,
    make_edge_case_texts,
    load_sample_rows,
)
from tests.support import to_sorted_tuples


@settings(max_examples=300, deadline=None)
@given(
    common=st.integers(1, 900),
    split=st.floats(0, 1),
    percent=st.sampled_from([50, 75, 80, 100]),
    shape=st.sampled_from([(3, 1), (4, 2), (1, 0)]),
    domain_bits=st.sampled_from([40, 60, 64]),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_have_required_signature_overlap(
    common, split, percent, shape, domain_bits, seed
):
    """A small ``domain_bits`` skews all elements into a few partitions, leaving the rest empty."""
    n_differing = common * 100 // percent - common
    rng = np.random.default_rng(seed)
    elements = rng.integers(1, 2**domain_bits, common + n_differing, np.uint64)
    n_left_only = round(split * n_differing)
    sets = elements[: n_left_only + common], elements[n_left_only:]
    signatures = PartEnum(percent / 100, *shape).sign(
        np.concatenate(sets), np.array([*map(len, sets)])
    )

    def is_candidate_pair(a, b):
        shared = np.intersect1d(
            signatures.value[signatures.entry == a],
            signatures.value[signatures.entry == b],
        )
        return (
            signatures.home[[a, b]].any()
            and len(shared) >= signatures.overlap[[a, b]].max()
        )

    left_entries, right_entries = (
        np.flatnonzero(signatures.set_no == set_no) for set_no in (0, 1)
    )
    assert any(is_candidate_pair(a, b) for a in left_entries for b in right_entries)


def test_connected_components_on_long_path_and_large_star_graphs(
    spark, many_partitions
):
    ids = random.Random(1).sample(range(-5000, 5000), 1500)
    edges = [*zip(ids[:499], ids[1:500]), *((ids[500], leaf) for leaf in ids[501:])]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (i, component_id)
        for i, (component_id, _) in brute_force.find_connected_components(
            ids, edges
        ).items()
    ]
    assert to_sorted_tuples(actual) == sorted(
        row for row in expected if row[0] != row[1]
    )


def test_join_is_exact_with_small_shards_and_cells(spark, many_partitions):
    rows = generate_near_duplicates(1)
    documents = spark.createDataFrame(rows, TEXT_SCHEMA)
    joined = jaccard_join(
        documents, sharding=ShardingConfig(10_000, fan_out=3), cell_items=3
    )
    assert to_sorted_tuples(joined) == brute_force.jaccard_join(dict(rows))


def test_join_without_link_counts_is_exact_with_custom_threshold_and_width(spark):
    rows = generate_near_duplicates(2)
    joined = jaccard_join(
        spark.createDataFrame(rows, TEXT_SCHEMA), 0.8, 3, False, cell_items=4
    )
    assert to_sorted_tuples(joined) == [
        row[:3] for row in brute_force.jaccard_join(dict(rows), 80, 3)
    ]


def test_handles_edge_cases(odd_documents, no_documents):
    assert to_sorted_tuples(jaccard_join(odd_documents)) == brute_force.jaccard_join(
        get_max_text_by_id(make_edge_case_texts())
    )
    assert jaccard_join(no_documents).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force.jaccard_join(
        dict(load_sample_rows("documents", "doc_id", "text"))
    )
    assert to_sorted_tuples(queries.similar_documents(spark, corpus_dir)) == expected


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        PartEnum(0.0)
