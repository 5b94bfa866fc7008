"""Tests for count-or-time batching, including keys that span partitions and Arrow batches."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sitepulse.operators.batching import BatchRule, count_or_time_batches
from tests import brute_force


def run_batching(
    spark, times: dict[str, list[int]], rule: BatchRule, key="name", **resume_state
) -> dict:
    rows = [
        (name, *row)
        for name, key_times in times.items()
        for row in enumerate(key_times)
    ]
    df = spark.createDataFrame(rows, "name string, place int, time bigint")
    batched_df = count_or_time_batches(
        df, key, ["place"], F.col("time") * 10**6, rule, **resume_state
    )
    assignments = {name: [] for name in times}
    for row in sorted(batched_df.collect()):
        assignments[row.name].append((row.batch_no, row.pos, row.close_reason))
    return assignments


def test_timeout_resets_at_closing_row_and_does_not_fire_while_idle(spark):
    actual = run_batching(spark, {"a": [0, 1, 2, 3, 12, 50, 51]}, BatchRule(3, 10))["a"]
    assert [batch_no for batch_no, _, _ in actual] == [1, 1, 1, 2, 2, 3, 4]
    assert [reason for _, _, reason in actual if reason] == [
        "count",
        "time",
        "time",
        "final",
    ]


def test_count_limit_takes_precedence_over_time_limit(spark):
    assert run_batching(spark, {"a": [0, 99]}, BatchRule(2, 10))["a"] == [
        (1, 1, None),
        (1, 2, "count"),
    ]


def test_batching_resumes_from_previous_state(spark):
    resume_state = {"first_batch_no": F.lit(8), "first_clock": F.lit(0)}
    actual = run_batching(spark, {"a": [10, 11]}, BatchRule(5, 10), **resume_state)
    assert actual["a"] == [(8, 1, "time"), (9, 1, "final")]


@pytest.mark.parametrize("size", [1, 2, 7, 37, 64, 150, 5000])
@pytest.mark.parametrize(
    "steps", [(0,), (0, 0, 0, 0, 1), (0, 1, 2, 30), (-9, -1, 0, 1, 10)]
)
def test_hot_keys_match_brute_force(spark, many_partitions, size, steps):
    rng = random.Random(size)
    row_counts = {"a": 1, "b": 36, "hot": 900, "i": 2, "j": 1, "warm": 300, "z": 74}
    times = {
        name: list(accumulate(rng.choices(steps, k=n)))
        for name, n in row_counts.items()
    }
    expected = {
        name: brute_force.batches(key_times, size, 20)
        for name, key_times in times.items()
    }
    assert run_batching(spark, times, BatchRule(size, 20)) == expected


def test_unkeyed_batching_matches_brute_force(spark, many_partitions):
    times = list(accumulate(random.Random(1).choices([0, 0, 1, 5], k=1500)))
    actual = run_batching(spark, {"a": times}, BatchRule(16, 20), key=None)
    assert actual["a"] == brute_force.batches(times, 16, 20)


@pytest.mark.parametrize("limits", [(0, 300), (1000, 0)])
def test_limits_must_be_positive(limits):
    with pytest.raises(ValueError):
        BatchRule(*limits)
