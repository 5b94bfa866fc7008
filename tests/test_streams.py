"""Tests that streaming output matches a single run despite micro-batching, restarts and failures."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from sitepulse.plans import live, live_sql
from sitepulse.plans.common import TARGET_RANGES, saved_models
from sitepulse.sources.tables import stream_table
from sitepulse.streaming.monitoring import (
    DeviceWindows,
    DistinctReadings,
    LatestConditions,
    RangeCrossingMonitor,
)
from sitepulse.streaming.scoring import (
    ClusterOccupancy,
    ClusterSessions,
    LiveScoring,
    OnlineCenters,
)
from tests.feeds import append_to_feed, run_with_failures, split_into_batches
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def load_models(spark, odd_tables):
    return partial(saved_models, spark, odd_tables)


@pytest.fixture
def feed_readings(odd_tables):
    def run_job(job, order_by=None):
        run_with_failures(
            job,
            "sensor_readings",
            split_into_batches(odd_tables, "sensor_readings", order_by),
        )
        return job

    return run_job


@pytest.fixture
def feed_messages(odd_tables):
    def run_job(job):
        first, second, third = split_into_batches(
            odd_tables, "topic_messages", "msg_offset"
        )
        run_with_failures(
            job, "topic_messages", [first, second, pa.concat_tables([first, third])]
        )
        return job

    return run_job


def test_late_readings_are_aggregated_in_their_event_time_windows(
    store, feed_readings, odd_tables
):
    means_df = feed_readings(DeviceWindows(store)).means()
    assert_same_rows(means_df, run_sql(live_sql.STREAM_DEVICE_WINDOWS, odd_tables))


def test_late_readings_do_not_overwrite_newer_conditions(
    store, feed_readings, odd_tables
):
    conditions_df = feed_readings(LatestConditions(store)).conditions()
    assert_same_rows(
        conditions_df, run_sql(live_sql.STREAM_LATEST_CONDITIONS, odd_tables)
    )


def test_range_crossing_state_persists_across_micro_batches(
    store, feed_readings, odd_tables
):
    crossings_df = feed_readings(
        RangeCrossingMonitor(store, TARGET_RANGES), "reading_id"
    ).crossings()
    assert_same_rows(crossings_df, run_sql(live_sql.STREAM_WEATHER_WATCH, odd_tables))


def test_each_reading_is_scored_exactly_once(
    store, load_models, feed_readings, odd_tables
):
    scores_df = feed_readings(LiveScoring(store, load_models)).scores()
    assert_same_rows(scores_df, run_sql(live_sql.SCORE_LIVE_READINGS, odd_tables))


def test_late_points_are_merged_into_cluster_sessions(
    store, load_models, feed_readings, odd_tables
):
    sessions_df = feed_readings(ClusterSessions(store, load_models)).stays()
    assert_same_rows(sessions_df, run_sql(live_sql.STREAM_CLUSTER_STAYS, odd_tables))


def test_online_center_updates_are_idempotent_per_batch(
    spark, store, load_models, feed_readings, odd_tables
):
    centers_df = feed_readings(OnlineCenters(store, load_models), "batch_no").centers()
    assert_same_rows(centers_df, live.stream_online_centers(spark, odd_tables))


def test_readings_are_deduplicated_across_micro_batches(
    store, feed_messages, odd_tables
):
    readings_df = feed_messages(DistinctReadings(store)).readings()
    assert_same_rows(
        readings_df, run_sql(live_sql.STREAM_DISTINCT_READINGS, odd_tables)
    )


def test_cluster_occupancy_ignores_redelivered_offsets(
    store, load_models, feed_messages, odd_tables
):
    windows_df = feed_messages(ClusterOccupancy(store, load_models)).windows()
    assert_same_rows(windows_df, run_sql(live_sql.STREAM_CLUSTER_OCCUPANCY, odd_tables))


def test_handles_out_of_order_offsets_in_small_micro_batches(
    spark, store, load_models, odd_tables
):
    job = ClusterOccupancy(store, load_models)
    batches = split_into_batches(odd_tables, "topic_messages", None)
    for batch in [*batches, batches[0]]:
        append_to_feed(job, "topic_messages", batch)
    feed_dir = str(Path(store.root).with_name("feed"))
    job.catch_up(stream_table(spark, feed_dir, "topic_messages", bytes_per_delivery=1))
    assert store.last_number() == len(batches)
    assert_same_rows(
        job.windows(), run_sql(live_sql.STREAM_CLUSTER_OCCUPANCY, odd_tables)
    )
