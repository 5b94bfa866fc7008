import duckdb
import numpy as np
import pyarrow as pa
import pytest

from sitepulse.llm import queries, queries_sql
from sitepulse.llm.line_dedup import drop_repeated_lines
from sitepulse.llm.perfect_hash import PerfectHash
from tests.llm import brute_force
from tests.llm.corpora import (
    TEXT_SCHEMA,
    get_max_text_by_id,
    generate_near_duplicates,
    make_edge_case_texts,
)
from tests.support import assert_same_rows, get_executed_plan, to_sorted_tuples

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
parametrize_broadcast = pytest.mark.parametrize(
    "broadcast_bytes", [10**9, -1], ids=["sent", "asked"]
)


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_assigns_unique_contiguous_indices(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(size))
    assert 8 * perfect_hash.words.nbytes <= 4 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@parametrize_broadcast
def test_matches_brute_force_with_many_shards(spark, many_partitions, broadcast_bytes):
    rows = generate_near_duplicates(4)
    cleaned = drop_repeated_lines(
        spark.createDataFrame(rows, TEXT_SCHEMA), 40, 5, 3, broadcast_bytes
    )
    expected = list(brute_force.deduplicate_lines(dict(rows)))
    assert to_sorted_tuples(cleaned.select(*COLUMNS)) == expected
    assert sum(row[3] for row in expected) > 100


@parametrize_broadcast
def test_handles_edge_cases(odd_documents, no_documents, broadcast_bytes):
    cleaned = drop_repeated_lines(odd_documents, broadcast_bytes=broadcast_bytes)
    assert cleaned.columns == odd_documents.columns
    assert to_sorted_tuples(cleaned.select(*COLUMNS, "doomed")) == [
        (*row, "extra")
        for row in brute_force.deduplicate_lines(
            get_max_text_by_id(make_edge_case_texts())
        )
    ]
    assert (
        drop_repeated_lines(no_documents, broadcast_bytes=broadcast_bytes).collect()
        == []
    )


def test_thresholds_count_code_points_and_distinct_documents(spark):
    short_line = "é" * 39
    long_line = "é" * 40
    rare_line = "y" * 40
    rows = [
        (i, f"{short_line}\n{long_line}" + f"\n{rare_line}" * 2 * (i < 4))
        for i in range(5)
    ]
    cleaned = drop_repeated_lines(spark.createDataFrame(rows, TEXT_SCHEMA))
    assert to_sorted_tuples(cleaned.select("doc_id", "n_dropped")) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_query_matches_reference_sql_without_shuffling_texts(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.REPEATED_LINES_SQL))
    actual = queries.repeated_lines(spark, corpus_dir)
    assert_same_rows(actual, expected)
    assert "Exchange" not in get_executed_plan(actual)
