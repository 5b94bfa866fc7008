import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.llm import queries
from sitepulse.llm.arrays import segment_ids
from sitepulse.llm.loser_tree import PADDING, merge_runs
from sitepulse.llm.shards import ShardingConfig
from sitepulse.llm.suffix_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    TEXT_SCHEMA,
    get_max_text_by_id,
    generate_near_duplicates,
    make_edge_case_texts,
    load_sample_rows,
)
from tests.support import to_sorted_tuples


def compute_lcp_array(strings):
    return [0, *(len(commonprefix(pair)) for pair in zip(strings, strings[1:]))]


def outcome(result_df):
    return {
        row.doc_id: ([*map(tuple, row.removed)], bytes(row.kept))
        for row in result_df.collect()
    }


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.integers(1, 80), min_size=1, max_size=300),
    st.integers(1, 20),
    st.randoms(),
)
def test_loser_tree_merge_returns_sort_order_and_lcp_array(run_sizes, length, seed_rng):
    rng = random.Random(seed_rng.random())
    runs = [
        sorted(bytes(rng.choices(b"\0\0\0a\xff", k=length)) for _ in range(n))
        for n in run_sizes
    ]
    strings = [string for run in runs for string in run]
    padded_rows = np.array([[*string, *[0] * PADDING] for string in strings], np.uint8)
    run_lcp = np.concatenate([compute_lcp_array(run) for run in runs])

    order, merged_lcp = merge_runs(
        padded_rows, run_lcp, segment_ids(np.array(run_sizes))
    )

    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)
    assert merged_lcp.tolist() == compute_lcp_array(sorted(strings))


def test_default_minimum_duplicate_length_is_50_bytes(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (1, f"{passage}|{passage}"),
        (2, f"(({passage}))"),
        (3, passage[1:]),
        (4, passage),
    ]
    assert outcome(
        remove_repeated_passages(spark.createDataFrame(rows, TEXT_SCHEMA))
    ) == {
        1: ([], rows[0][1].encode()),
        2: ([(2, 52)], b"(())"),
        3: ([], passage[1:].encode()),
        4: ([(0, 50)], b""),
    }


def test_multi_stage_shuffle_matches_brute_force(spark, many_partitions):
    rows = generate_near_duplicates(3)
    result_df = remove_repeated_passages(
        spark.createDataFrame(rows, TEXT_SCHEMA), 50, ShardingConfig(10_000, 3)
    )
    assert outcome(result_df) == brute_force.deduplicate_passages(dict(rows))


@pytest.mark.parametrize("min_bytes", [9, 30])
def test_handles_skewed_anchors_and_periodic_texts(spark, min_bytes):
    rng = random.Random(min_bytes)
    fragments = ["a" * 11, "ab" * 7, "b", "\0", "abc"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for i in range(150)
    ]
    documents_df = spark.createDataFrame(rows, TEXT_SCHEMA)
    result_df = remove_repeated_passages(
        documents_df, min_bytes, ShardingConfig(600, 8)
    )
    assert outcome(result_df) == brute_force.deduplicate_passages(dict(rows), min_bytes)


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    expected = brute_force.deduplicate_passages(
        get_max_text_by_id(make_edge_case_texts())
    )
    assert outcome(remove_repeated_passages(odd_documents)) == expected
    assert remove_repeated_passages(no_documents).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    texts = dict(load_sample_rows("documents", "doc_id", "text"))
    byte_lengths = {i: len(text.encode()) for i, text in texts.items()}
    assert to_sorted_tuples(queries.repeated_passages(spark, corpus_dir)) == [
        (
            i,
            byte_lengths[i],
            byte_lengths[i] - len(deduped),
            len(removed_spans),
            brute_force.sha256(deduped),
        )
        for i, (removed_spans, deduped) in brute_force.deduplicate_passages(
            texts
        ).items()
    ]
