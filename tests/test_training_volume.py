"""Tests for shuffle counts and per-task sort sizes during training, using synthetic readings."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from sitepulse import session, workspace
from sitepulse.operators import ordered
from sitepulse.schema import WIRE_FIELDS
from sitepulse.sources.result_store import read_results
from sitepulse.streaming import training
from sitepulse.streaming.training import LandedTraining
from tests.support import get_executed_plan, to_sorted_tuples


def batches(spark, n_batches: int) -> DataFrame:
    """Build interleaved batches of ten readings, with ``temp`` set to the position in the batch."""
    return spark.range(10 * n_batches).selectExpr(
        "-7 * id AS reading_id",
        f"id % {n_batches} % 5 AS site_id",
        f"id % {n_batches} AS batch_no",
        "TIMESTAMP_NTZ'2025-03-04 01:00:00' AS landed_at",
        *(f"string(10 - id div {n_batches}) AS {field}" for field in WIRE_FIELDS),
    )


def capture_inputs(monkeypatch, module, func_name: str) -> list[DataFrame]:
    """Spy on a function and return a list that records the first argument of each later call."""
    original_func = getattr(module, func_name)
    input_dfs = []

    def spy(df, *args):
        input_dfs.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return input_dfs


def assert_result_positions(store, n_batches: int) -> None:
    expected = [
        (batch_no, pos, float(pos))
        for batch_no in range(n_batches)
        for pos in range(1, 11)
    ]
    assert (
        to_sorted_tuples(read_results(store).select("file_id", "pos", "temp"))
        == expected
    )


def test_small_batches_get_row_numbers_without_range_partitioning(
    spark, store, monkeypatch
):
    input_dfs = capture_inputs(monkeypatch, ordered, "range_slices")
    LandedTraining(store).deliver(batches(spark, 20), 0)
    assert_result_positions(store, 20)
    assert not any("reading_id" in df.columns for df in input_dfs)


def test_batch_exceeding_task_row_limit_is_range_partitioned(
    spark, store, monkeypatch, many_partitions
):
    monkeypatch.setattr(training, "TASK_ROWS", 9)
    input_dfs = capture_inputs(monkeypatch, ordered, "range_slices")
    LandedTraining(store).deliver(batches(spark, 3), 0)
    assert_result_positions(store, 3)
    assert any("reading_id" in df.columns for df in input_dfs)


def test_raw_readings_are_not_shuffled_when_batch_keys_fit_broadcast_threshold(
    spark, store, monkeypatch
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 20 * 40)
    input_dfs = capture_inputs(monkeypatch, training, "valid_readings")
    LandedTraining(store).deliver(batches(spark, 20), 0)
    assert_result_positions(store, 20)
    assert "hashpartitioning" not in get_executed_plan(input_dfs[0])


def test_sort_parallelism_scales_with_row_count(spark, store, monkeypatch):
    n_batches = 200 * spark.sparkContext.defaultParallelism
    split_size_key = "spark.sql.files.maxPartitionBytes"
    monkeypatch.setattr(ordered, "SORT_ROWS", 500)
    monkeypatch.setitem(session.SMALL_SCAN_SETTINGS, split_size_key, "256k")
    original_split_size = spark.conf.get(split_size_key)
    with session.temporary_settings(spark, {"spark.sitepulse.siteBuckets": 1}):
        LandedTraining(store, limits=(10**6,) * 3).deliver(batches(spark, n_batches), 0)
    assert_result_positions(store, n_batches)
    # With one bucket and one generation, each result file contains every row sorted by its task.
    result_paths = Path(store.root).glob("*/table=results/*/*/part-*")
    assert max(len(path.read_text().splitlines()) for path in result_paths) < 1000
    assert spark.conf.get(split_size_key) == original_split_size


@pytest.mark.parametrize("n_rows", [200, 100_000_000])
def test_small_groups_get_row_numbers_in_one_shuffle(spark, n_rows):
    args = batches(spark, 20), ["site_id", "batch_no"], ["reading_id"], "pos"
    numbered_df = ordered.number_small_groups(*args, n_rows)
    assert get_executed_plan(numbered_df).count("Exchange") == 1
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        ordered.with_row_number(*args)
    )
