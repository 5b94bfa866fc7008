"""Topics of unkeyed messages that preserve ordering within each site.

``publish`` takes ``site_id``, ``position`` (zero-based within the site) and ``payload``, and
appends the messages as part of a delivery to the topic's ``journal``. ``subscribe`` streams rows
with the ``topic_messages`` schema, starting from the earliest offset.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.times import to_utc
from sitepulse.schema import TABLE_SCHEMAS, TOPIC
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.tables import create_empty_df
from sitepulse.workspace import lookup

_RECORD = TABLE_SCHEMAS["topic_messages"]
_ORIGIN = "file_name string, line_no bigint"
_MESSAGES = Table("messages", f"{_RECORD}, {_ORIGIN}")
_END_OFFSETS = Table("ends", "site_id bigint, next_offset bigint", keys=("site_id",))
_SITE_HEADER = "site_id"


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic, for backfills and for sites without a broker.

    Messages are stored in the journal, so they are committed atomically with the producer's state.
    """

    folder: str
    name: str = TOPIC

    def journal(self, spark: SparkSession) -> DeliveryStore:
        return DeliveryStore(spark, f"{self.folder}/{self.name}")

    def publish(self, messages: DataFrame, delivery: Delivery) -> None:
        spark = messages.sparkSession
        offset = F.col("position")
        df = messages.unionByName(
            create_empty_df(spark, _ORIGIN), allowMissingColumns=True
        )
        if delivery.number > 0:
            df = df.join(lookup(delivery.store.read(_END_OFFSETS)), "site_id", "left")
            offset += F.coalesce("next_offset", F.lit(0))
        now = to_utc(F.lit(datetime.now(UTC)))
        metadata_cols = {
            "topic": F.lit(self.name),
            "msg_offset": offset,
            "received_at": now,
        }
        delivery.write(_MESSAGES, df.withColumns(metadata_cols))
        next_offset = (F.max("msg_offset") + 1).alias("next_offset")
        delivery.write(
            _END_OFFSETS,
            delivery.written(_MESSAGES).groupBy("site_id").agg(next_offset),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages, with their source ``file_name`` and ``line_no`` where available."""
        return self.journal(spark).read(_MESSAGES)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        path_pattern = self.journal(spark).folders(_MESSAGES.name)
        return spark.readStream.schema(_RECORD).parquet(
            path_pattern, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic whose ``partitions`` are shared by the sites. Requires Spark's Kafka connector.

    The site ID comes from a record header, falling back to the partition number. Producers need a
    ``journal_folder``. Progress is committed after sending, so publishing is at-least-once.
    """

    servers: str
    name: str = TOPIC
    partitions: int = 1
    journal_folder: str | None = None
    messages_per_delivery: int = 100_000_000

    def journal(self, spark: SparkSession) -> DeliveryStore:
        if not self.journal_folder:
            raise ValueError("Publishing to Kafka needs a journal folder")
        return DeliveryStore(spark, f"{self.journal_folder}/{self.name}")

    def publish(self, messages: DataFrame, delivery: Delivery) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages, self.partitions).write.format("kafka").options(
            **options
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        records = spark.readStream.format("kafka").options(**self.subscription()).load()
        return from_kafka_records(records)

    def subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.messages_per_delivery),
            # Split a high-volume site's partition across multiple tasks.
            "maxRecordsPerPartition": "500000",
        }


Topic = FolderTopic | KafkaTopic


def to_kafka_records(messages: DataFrame, n_partitions: int) -> DataFrame:
    """Build Kafka records, keeping each site in one task because ordering is only per producer."""
    sorted_df = messages.repartition("site_id").sortWithinPartitions(
        "site_id", "position"
    )
    header_value = F.col("site_id").cast("string").cast("binary").alias("value")
    return sorted_df.select(
        F.pmod("site_id", F.lit(n_partitions)).cast("int").alias("partition"),
        F.array(F.struct(F.lit(_SITE_HEADER).alias("key"), header_value)).alias(
            "headers"
        ),
        F.col("payload").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    header_value = F.get(
        F.filter("headers", lambda header: header.key == _SITE_HEADER), 0
    ).value
    return records.select(
        F.coalesce(header_value.cast("string").try_cast("bigint"), "partition").alias(
            "site_id"
        ),
        "topic",
        F.col("offset").alias("msg_offset"),
        to_utc(F.col("timestamp")).alias("received_at"),
        F.col("value").alias("payload"),
    )
