"""Tests for consuming topic messages into batch files."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from sitepulse.operators.batching import BatchRule
from sitepulse.plans import common_sql, ingestion_sql
from sitepulse.schema import WIRE_FIELDS
from sitepulse.sources import filesystem
from sitepulse.sources.csv_files import read_csv_lines
from sitepulse.sources.producer import publish_csv
from sitepulse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from sitepulse.streaming.consumer import BATCHES, QUARANTINE, Consumer
from tests.feeds import append_to_feed, run_with_failures, split_into_batches
from tests.made_up_tables import as_arrow, at
from tests.support import (
    assert_same_rows,
    count_max_broadcast_rows,
    run_sql,
    to_sorted_tuples,
)


def send(consumer: Consumer, *offset_times: tuple[int, float]) -> Consumer:
    rows = [
        (1, "telemetry", offset, at(time), b'{"n":\n%d}' % offset)
        for offset, time in offset_times
    ]
    return consumer.catch_up(
        append_to_feed(consumer, "topic_messages", as_arrow("topic_messages", rows))
    )


def written(consumer: Consumer) -> dict[str, list[int]]:
    paths = Path(consumer.store.root).rglob("batch_*.json")
    texts = {path.name: path.read_text() for path in paths}
    assert not any("\n" in text for text in texts.values())
    return {
        name: [message["n"] for message in json.loads(text)]
        for name, text in texts.items()
    }


def test_batches_are_unaffected_by_failures_and_redeliveries(
    store, odd_tables, many_partitions
):
    consumer = Consumer(store)
    first, second, third = split_into_batches(
        odd_tables, "topic_messages", "msg_offset"
    )
    with_redeliveries = pa.concat_tables([second, third])
    run_with_failures(consumer, "topic_messages", [first, second, with_redeliveries])
    consumer.flush().flush()

    batches_df = store.read(BATCHES).drop("offsets")
    assert_same_rows(
        batches_df, run_sql(ingestion_sql.CONSUME_TO_BATCH_FILES, odd_tables)
    )
    columns = ["site_id", "msg_offset", "batch_no", "pos", *WIRE_FIELDS]
    batched_sql = common_sql.build_query(
        common_sql.SITE_BATCHES, f"SELECT {', '.join(columns)} FROM batched"
    )
    assert_same_rows(
        consumer.written_readings().select(columns), run_sql(batched_sql, odd_tables)
    )
    quarantine_sql = common_sql.build_query(
        common_sql.MESSAGES,
        """SELECT site_id, msg_offset, received_at, status, payload
           FROM messages NATURAL JOIN payloads WHERE status <> 'ok'""",
    )
    assert_same_rows(store.read(QUARANTINE), run_sql(quarantine_sql, odd_tables))


def test_open_batch_and_timer_persist_across_restarts(store):
    consumer = Consumer(store, rule=BatchRule(3, 10))
    assert written(send(consumer, (0, 0), (1, 1))) == {}
    assert written(send(consumer, (2, 2))) == {
        "batch_1_20250309_015002.json": [0, 1, 2]
    }
    assert len(written(send(consumer, (3, 11)))) == 1
    assert written(send(consumer, (4, 12), (5, 13)))[
        "batch_2_20250309_015012.json"
    ] == [3, 4]


def test_batch_numbering_continues_after_flush(store):
    consumer = Consumer(store).flush()
    send(send(consumer, (0, 0)).flush(), (1, 5)).flush()
    assert written(consumer) == {
        "batch_1_20250309_015000.json": [0],
        "batch_2_20250309_015005.json": [1],
    }


def test_file_mtimes_follow_batch_order_when_close_times_tie(store, many_partitions):
    send(Consumer(store, rule=BatchRule(1, 10)), *((offset, 0) for offset in range(12)))
    files_by_mtime = sorted(
        (path.stat().st_mtime, path.name) for path in Path(store.root).rglob("batch_*")
    )
    assert [int(name.split("_")[1]) for _, name in files_by_mtime] == list(range(1, 13))


def test_batch_names_are_preserved_on_unmounted_filesystem(store, monkeypatch):
    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    consumer = send(
        Consumer(store, rule=BatchRule(2, 10)), (0, 0), (5, 1), (6, 2)
    ).flush()
    assert to_sorted_tuples(
        consumer.written_readings().select("batch_name", "msg_offset")
    ) == [
        ("batch_1_20250309_015001", 0),
        ("batch_1_20250309_015001", 5),
        ("batch_2_20250309_015002", 6),
    ]


def test_offset_lookup_broadcasts_at_most_one_row_per_batch(store):
    consumer = Consumer(store, rule=BatchRule(100, 10))
    readings_df = send(consumer, *((3 * n, 0) for n in range(300))).written_readings()
    expected = [(n // 100 + 1, n % 100 + 1, 3 * n) for n in range(300)]
    assert (
        to_sorted_tuples(readings_df.select("batch_no", "pos", "msg_offset"))
        == expected
    )
    assert count_max_broadcast_rows(readings_df) <= 3


def test_folder_topic_is_read_from_earliest_offset(spark, store, tmp_path):
    topic = FolderTopic(str(tmp_path / "topics"), "air")
    consumer = Consumer(store, "air")
    consumer.catch_up(topic.subscribe(spark))
    for values in ([10, 11], [12, 13, 14]):
        rows = [(4, position, b'{"n": %d}' % n) for position, n in enumerate(values)]
        with topic.journal(spark).delivery() as delivery:
            topic.publish(
                spark.createDataFrame(rows, ["site_id", "position", "payload"]),
                delivery,
            )
    consumer.catch_up(topic.subscribe(spark)).flush()
    assert list(written(consumer).values()) == [[10, 11, 12, 13, 14]]


def test_new_appended_and_overwritten_csv_files_are_ingested_once_in_order(
    spark, store, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topics"))
    consumer = Consumer(store)
    partition_dir = tmp_path / "csv" / "site_id=3"
    partition_dir.mkdir(parents=True)
    runs = [
        {"day_9.csv": "ts a b", "day_10.csv": "device,ts x,c"},
        {"day_9.csv": "ts a b d", "day_10.csv": "ts e f", "day_11.csv": "ts a b"},
        {},
    ]
    for files in runs:
        for name, lines in files.items():
            (partition_dir / name).write_text(lines.replace(" ", "\n"))
        publish_csv(read_csv_lines(spark, str(partition_dir.parent)), topic)
        consumer.catch_up(topic.subscribe(spark))
    ingested_rows = (
        consumer.flush().written_readings().orderBy("batch_no", "pos").collect()
    )
    assert "".join(row.ts for row in ingested_rows) == "abcdefab"


def test_kafka_records_are_unkeyed_and_preserve_per_site_order(spark):
    rows = [
        (site, offset, bytes([offset])) for offset in (2, 0, 1) for site in (49, 50)
    ]
    records_df = to_kafka_records(
        spark.createDataFrame(rows, ["site_id", "position", "payload"]), 4
    )
    assert records_df.columns == ["partition", "headers", "value"]
    assert [row.value[0] for row in records_df.collect() if row.partition == 2] == [
        0,
        1,
        2,
    ]

    timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    broker_metadata = {
        "topic": F.lit("air"),
        "offset": F.lit(7),
        "timestamp": F.lit(timestamp),
    }
    message = min(from_kafka_records(records_df.withColumns(broker_metadata)).collect())
    assert message == (49, "air", 7, timestamp.replace(tzinfo=None), b"\x00")
    assert KafkaTopic("broker:9092").subscription()["startingOffsets"] == "earliest"
