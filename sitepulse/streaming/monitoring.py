"""Streaming jobs that monitor device readings without using a model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ranges import Ranges
from sitepulse.functions.times import from_epoch_seconds, round_down
from sitepulse.operators.conditions import find_range_crossings
from sitepulse.operators.prepare import device_points, drop_null_devices, points
from sitepulse.schema import FLAGS, MEASURES, PLACE_KEY, TOPIC, WIRE_FIELDS, WIRE_SCHEMA
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.messages import decode_payloads, filter_by_topic
from sitepulse.streaming.job import StreamJob
from sitepulse.streaming.merging import upsert_totals, exclude_existing_keys
from sitepulse.workspace import checkpoint

_DEVICE_KEY_SCHEMA = "site_id bigint, device string"
WINDOW_SUMS = Table(
    "window_sums",
    f"{_DEVICE_KEY_SCHEMA}, slot bigint, n_points bigint, {', '.join(f'{name} double' for name in MEASURES)}",
    keys=(*PLACE_KEY, "slot"),
)
CONDITIONS = Table(
    "conditions",
    f"{_DEVICE_KEY_SCHEMA}, reading_id bigint, read_at timestamp_ntz, "
    f"{', '.join(f'{name} float' for name in MEASURES)}, light int, motion int, n_points bigint",
    keys=PLACE_KEY,
)
DISTINCT_READINGS = Table(
    "readings", f"site_id bigint, msg_offset bigint, {WIRE_SCHEMA}", read_back=True
)
CROSSINGS = Table(
    "crossings",
    f"reading_id bigint, {_DEVICE_KEY_SCHEMA}, crossing string, ts string, humidity float, temp float",
)
RANGE_STATES = Table("sides", f"{_DEVICE_KEY_SCHEMA}, inside boolean", keys=PLACE_KEY)


@dataclass(frozen=True)
class DeviceWindows(StreamJob):
    """Maintains mean measures per site, device and tumbling event-time window.

    Late readings are never dropped.
    """

    store: DeliveryStore
    window_seconds: int = 300

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = round_down(F.col("second"), self.window_seconds)
        return device_points(stream).select(
            *PLACE_KEY, window_start.alias("slot"), *MEASURES
        )

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        sums = batch_df.groupBy(*WINDOW_SUMS.keys).agg(
            F.count("*").alias("n_points"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
        upsert_totals(delivery, WINDOW_SUMS, sums, "slot")

    def means(self) -> DataFrame:
        return self.store.read(WINDOW_SUMS).select(
            *PLACE_KEY,
            from_epoch_seconds(F.col("slot")).alias("window_start"),
            "n_points",
            *((F.col(name) / F.col("n_points")).alias(name) for name in MEASURES),
        )


@dataclass(frozen=True)
class LatestConditions(StreamJob):
    """Maintains the latest point by event time for each site and device.

    State is bounded at one row per site and device, so it is kept in a streaming aggregation.
    """

    store: DeliveryStore
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_point = F.max(F.struct("second", "reading_id", *MEASURES, *FLAGS))
        return (
            device_points(stream)
            .groupBy(*PLACE_KEY)
            .agg(latest_point.alias("newest"), F.count("*").alias("n_points"))
            .select(*PLACE_KEY, "newest.*", "n_points")
        )

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        delivery.write(
            CONDITIONS,
            batch_df.withColumn("read_at", from_epoch_seconds(F.col("second"))),
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Replays go to a no-op sink so that Spark still saves its state."""
        if self.store.holds(self.store.number_for(batch_id)):
            batch_df.write.save(format="noop", mode="append")
        super().deliver(batch_df, batch_id)

    def conditions(self) -> DataFrame:
        return self.store.read(CONDITIONS)


@dataclass(frozen=True)
class DistinctReadings(StreamJob):
    """Deduplicates readings by site, device and ``ts``, keeping the first message.

    The output table also serves as the deduplication state.
    """

    store: DeliveryStore
    topic: str = TOPIC

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = decode_payloads(filter_by_topic(stream, self.topic)).dropna(
            subset=["ts", "device"]
        )
        return readings.select("site_id", "msg_offset", *WIRE_FIELDS)

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        dedup_keys = [*PLACE_KEY, "ts"]
        values = F.struct(
            *(name for name in batch_df.columns if name not in dedup_keys)
        )
        deduplicated = batch_df.groupBy(*dedup_keys).agg(
            F.min_by(values, "msg_offset").alias("first")
        )
        new_readings = exclude_existing_keys(
            self.store, DISTINCT_READINGS, deduplicated, dedup_keys, "ts"
        )
        delivery.write(DISTINCT_READINGS, new_readings.select(*dedup_keys, "first.*"))

    def readings(self) -> DataFrame:
        return self.store.read(DISTINCT_READINGS)


@dataclass(frozen=True)
class RangeCrossingMonitor(StreamJob):
    """Reports when a device enters or leaves ``ranges``. A site's readings must arrive in order."""

    store: DeliveryStore
    ranges: Ranges

    def prepare(self, stream: DataFrame) -> DataFrame:
        return points(drop_null_devices(stream)).select(
            "reading_id", "site_id", *WIRE_FIELDS
        )

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        previous_states = self.store.near(batch_df).read(RANGE_STATES)
        crossings = checkpoint(
            find_range_crossings(batch_df, self.ranges, previous_states)
        )
        is_in_range = F.max_by(F.col("crossing") == "enter", "reading_id")
        delivery.write(CROSSINGS, crossings)
        delivery.write(
            RANGE_STATES, crossings.groupBy(*PLACE_KEY).agg(is_in_range.alias("inside"))
        )

    def crossings(self) -> DataFrame:
        return self.store.read(CROSSINGS)
