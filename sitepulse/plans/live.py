"""Queries that run the scoring and monitoring streams to completion over the archived tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitepulse.plans.common import TARGET_RANGES, create_store, saved_models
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

# Micro-batch size for order-independent jobs. Also bounds the input reprocessed after a failure.
BYTES_PER_DELIVERY = 256 << 30

_stream_in_deliveries = partial(stream_table, bytes_per_delivery=BYTES_PER_DELIVERY)


def score_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a cluster using its site's latest model as of its arrival time."""
    job = LiveScoring(
        create_store(spark, "scores"), partial(saved_models, spark, data_dir)
    )
    return job.catch_up(
        _stream_in_deliveries(spark, data_dir, "sensor_readings")
    ).scores()


def stream_cluster_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster size and error from the topic in 10-minute windows with a 5-minute slide."""
    job = ClusterOccupancy(
        create_store(spark, "occupancy"), partial(saved_models, spark, data_dir)
    )
    return job.catch_up(
        _stream_in_deliveries(spark, data_dir, "topic_messages")
    ).windows()


def stream_cluster_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings into periods of continuous reporting per device and cluster."""
    job = ClusterSessions(
        create_store(spark, "stays"), partial(saved_models, spark, data_dir)
    )
    return job.catch_up(
        _stream_in_deliveries(spark, data_dir, "sensor_readings")
    ).stays()


def stream_online_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's centers incrementally per batch, without refitting on earlier readings."""
    job = OnlineCenters(
        create_store(spark, "centers"), partial(saved_models, spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "sensor_readings")).centers()


def stream_device_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each device's measures over 5-minute tumbling windows."""
    job = DeviceWindows(create_store(spark, "windows"))
    return job.catch_up(
        _stream_in_deliveries(spark, data_dir, "sensor_readings")
    ).means()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest conditions per site and device to serve current-weather queries."""
    job = LatestConditions(create_store(spark, "conditions"))
    return job.catch_up(
        _stream_in_deliveries(spark, data_dir, "sensor_readings")
    ).conditions()


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings across producer retries, producer restarts and broker redeliveries."""
    job = DistinctReadings(create_store(spark, "first-readings"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).readings()


def stream_weather_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when readings enter or leave the target weather ranges, per site and device."""
    job = RangeCrossingMonitor(create_store(spark, "crossings"), TARGET_RANGES)
    return job.catch_up(stream_table(spark, data_dir, "sensor_readings")).crossings()
