"""Tests for detecting gaps between a device's valid readings, using synthetic data."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from sitepulse.functions.times import epoch_second
from sitepulse.operators import ordered
from sitepulse.operators.quality import find_reading_gaps
from sitepulse.schema import MEASURES
from tests.support import to_sorted_tuples

MIDNIGHT = 1_741_564_800


def collect_gaps(
    spark, events: list[tuple[int, bool]], longer_than: int = 300
) -> list[tuple]:
    """Return (start, duration, invalid count) per gap in (seconds after midnight, is_valid) events."""
    readings_df = spark.createDataFrame(events, "at bigint, valid boolean").select(
        F.lit(1).alias("site_id"),
        F.lit("a").alias("device"),
        (F.col("at") + MIDNIGHT).cast("string").alias("ts"),
        *(
            F.when(F.col("valid"), "1").otherwise("ERR").alias(name)
            for name in MEASURES
        ),
    )
    start_offset = epoch_second("silent_from") - MIDNIGHT
    return to_sorted_tuples(
        find_reading_gaps(readings_df, longer_than).select(
            start_offset, "silent_seconds", "n_invalid"
        )
    )


def test_continuous_readings_are_collapsed_into_intervals_before_sorting(
    spark, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        ordered, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
    )
    events = [(ts, True) for ts in [*range(3000), 4000]] + [(3500, False)]
    assert collect_gaps(spark, events) == [(2999, 1001, 1)]
    assert sum(df.count() for df in checkpointed_dfs) <= 12


@pytest.mark.parametrize("longer_than", [0, 7, 300])
def test_gaps_match_brute_force_over_consecutive_timestamps(spark, longer_than):
    rng, ts, events = random.Random(longer_than), -50 * (longer_than + 1), []
    for _ in range(1500):
        ts += rng.choice([0, 0, 1, 2, longer_than // 2, longer_than, longer_than + 1])
        events.append((ts, rng.random() < 0.6))
    assert collect_gaps(spark, events, longer_than) == [
        (start, end - start, sum(start < ts < end for ts, _ in events))
        for start, end in pairwise(sorted({ts for ts, is_valid in events if is_valid}))
        if end - start > longer_than
    ]
