"""Queries that ingest CSV files and messages into batch files and load those into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.times import MICROS_PER_SECOND, epoch_micros
from sitepulse.operators.batching import count_or_time_batches
from sitepulse.operators.prepare import drop_null_devices, filter_valid_timestamps
from sitepulse.plans.common import read_sensor_readings, create_store
from sitepulse.schema import WIRE_FIELDS
from sitepulse.sources.batch_files import audit_file_names
from sitepulse.sources.compaction import daily_totals, load_files
from sitepulse.sources.csv_files import check_csv_files
from sitepulse.sources.messages import (
    validate_payloads,
    decode_payloads,
    filter_by_topic,
)
from sitepulse.sources.producer import publish_csv
from sitepulse.sources.tables import read_table, stream_table, write_table
from sitepulse.sources.topics import FolderTopic
from sitepulse.streaming.consumer import BATCHES, Consumer
from sitepulse.workspace import new_temp_path, repartition_for_parallelism


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each site's CSV file against the wire schema before publishing."""
    return check_csv_files(read_table(spark, data_dir, "csv_lines"))


def publish_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV reading as a JSON message and return the topic's decoded messages."""
    topic = FolderTopic(new_temp_path(spark, "topics"))
    publish_csv(read_table(spark, data_dir, "csv_lines"), topic)
    return decode_payloads(topic.read(spark)).select(
        "site_id",
        "line_no",
        *WIRE_FIELDS,
        F.col("payload").cast("string").alias("message")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode messages, flagging invalid ones and quarantining their payloads."""
    messages = filter_by_topic(read_table(spark, data_dir, "topic_messages")).drop(
        "received_at"
    )
    is_invalid = F.col("status") != "ok"
    decoded = decode_payloads(messages.distinct()).withColumns(
        {"quarantined": is_invalid, "payload": F.when(is_invalid, F.col("payload"))}
    )
    stored = write_table(decoded, new_temp_path(spark, "messages"), ["quarantined"])
    return stored.select("site_id", "msg_offset", "status", *WIRE_FIELDS)


def consume_to_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each site's messages into files of 1,000 readings or 300 seconds and list the files."""
    consumer = Consumer(create_store(spark, "batches"))
    consumer.catch_up(stream_table(spark, data_dir, "topic_messages")).flush()
    return consumer.store.read(BATCHES).drop("offsets")


def batch_messages_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches that a single consumer of all sites' messages would produce."""
    order_cols = ["received_at", "site_id", "msg_offset"]
    messages = validate_payloads(
        repartition_for_parallelism(
            filter_by_topic(read_table(spark, data_dir, "topic_messages"))
        )
    )
    valid_messages = (
        messages.filter(F.col("status") == "ok").select(order_cols).distinct()
    )
    return (
        count_or_time_batches(
            valid_messages, None, order_cols, epoch_micros("received_at")
        )
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.size(F.collect_set("site_id")).cast("bigint").alias("n_sites"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("closed_at"),
            F.max("close_reason").alias("close_reason"),
        )
    )


def batch_readings_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to per-device batches bounded by row count or elapsed event time."""
    readings = filter_valid_timestamps(
        drop_null_devices(read_sensor_readings(spark, data_dir))
    )
    order_cols = ["second", "reading_id"]
    batched = count_or_time_batches(
        readings.select("device", *order_cols),
        "device",
        order_cols,
        F.col("second") * MICROS_PER_SECOND,
    )
    return batched.select(
        "reading_id",
        "device",
        F.col("batch_no").alias("device_batch_no"),
        "close_reason",
    )


def audit_batch_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing batch files and consumer restarts from the file names."""
    return audit_file_names(read_table(spark, data_dir, "batch_files"))


def compact_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact batch files into a date-partitioned table and return totals per day and site.

    The older half is loaded first. The newer half is loaded twice to simulate a retry after an
    unacknowledged attempt.
    """
    files = read_table(spark, data_dir, "batch_files")
    modified_micros = epoch_micros("modified_at")
    is_older = (
        modified_micros
        <= files.agg(F.percentile_approx(modified_micros, 0.5)).first()[0]
    )
    store = create_store(spark, "readings-by-day")
    for predicate in (is_older, ~is_older, ~is_older):
        load_files(store, files.filter(predicate))
    return daily_totals(store)
