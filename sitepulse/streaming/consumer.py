"""Streaming job that consumes a topic and writes numbered batch files for each site."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.names import batch_name, file_stem
from sitepulse.functions.times import epoch_micros
from sitepulse.operators.batching import BatchRule, count_or_time_batches
from sitepulse.schema import BATCH_KEY, TOPIC
from sitepulse.session import run_concurrently
from sitepulse.sources.batch_files import file_readings, read_batch_folder
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.messages import validate_payloads, filter_by_topic
from sitepulse.sources.text_files import write_named_files
from sitepulse.streaming.job import StreamJob
from sitepulse.streaming.merging import read_stored_matches
from sitepulse.streaming.offsets import deduplicate_messages, consume_after_last_offset
from sitepulse.workspace import checkpoint, lookup

BATCHES = Table(
    "batches",
    "site_id bigint, batch_no bigint, n_rows bigint, first_offset bigint, last_offset bigint, "
    "closed_at timestamp_ntz, close_reason string, batch_name string, offsets array<bigint>",
)
OPEN_BATCHES = Table(
    "open_batches",
    "site_id bigint, batch_no bigint, clock timestamp_ntz, "
    "messages array<struct<msg_offset: bigint, received_at: timestamp_ntz, payload: binary>>",
    keys=("site_id",),
)
QUARANTINE = Table(
    "quarantine",
    "site_id bigint, msg_offset bigint, received_at timestamp_ntz, status string, payload binary",
)

_FILES = "files"
_MESSAGE = ("msg_offset", "received_at", "payload")
# The range join between messages and batches is binned into blocks of 1,024 offsets.
_OFFSET_BLOCK_BITS = 10


@dataclass(frozen=True)
class Consumer(StreamJob):
    """Groups each site's messages into batches by ``rule`` and writes each as one JSON array.

    Undecodable messages go to ``QUARANTINE``, and written batches are recorded in ``BATCHES``.
    Stopping the job does not close open batches: they resume on restart with the same batch number
    and timer.
    """

    store: DeliveryStore
    topic: str = TOPIC
    rule: BatchRule = BatchRule()

    @property
    def batch_folder(self) -> str:
        """Path pattern of the batch file folders, as accepted by ``watch_batch_folder``."""
        return self.store.folders(_FILES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_by_topic(stream, self.topic)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch under an even delivery number, reserving odd ones for flushes."""
        super().deliver(batch_df, 2 * batch_id)

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        messages = consume_after_last_offset(validate_payloads(batch_df), delivery)
        is_valid = F.col("status") == "ok"
        readings = messages.filter(is_valid).select("site_id", *_MESSAGE)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._write(self._cut(readings), delivery),
            lambda: delivery.write(
                QUARANTINE, deduplicate_messages(messages.filter(~is_valid))
            ),
        )

    def flush(self) -> Self:
        """Close open batches as ``final``. Call only after the input ends and the job stops."""
        last_number = self.store.last_number()
        if last_number % 2 == 0:
            open_batches = self.store.read(OPEN_BATCHES).filter(F.size("messages") > 0)
            close_cols = {"close_reason": F.lit("final"), "closed": F.lit(True)}
            with self.store.delivery(last_number + 1) as delivery:
                self._write(open_batches.withColumns(close_cols), delivery)
        return self

    def written_readings(self) -> DataFrame:
        """Return the readings in the batch files, each with its source ``msg_offset``."""
        files = read_batch_folder(self.store.spark, self.batch_folder).select(
            "site_id",
            "file_id",
            file_stem(F.col("file_name")).alias("batch_name"),
            "file_text",
        )
        # Offsets compress very well, so their size on disk underestimates the join's memory use.
        batches = lookup(
            self.store.read(BATCHES).select(*BATCH_KEY, "batch_name", "offsets")
        )
        join_keys = ["site_id", "batch_name"]
        readings = file_readings(files)
        msg_offset = F.get("offsets", F.col("pos") - 1).alias("msg_offset")
        return (
            readings.join(batches, join_keys)
            .filter(F.col("pos").between(1, F.size("offsets")))
            .select(
                *join_keys,
                "pos",
                *readings.drop(*join_keys, "pos").columns,
                "batch_no",
                msg_offset
            )
        )

    def _cut(self, messages: DataFrame) -> DataFrame:
        """Group messages into one row per batch, continuing from each site's open batch.

        Batch boundaries depend only on offsets and timestamps, so payloads are shuffled just once.
        """
        open_batches = read_stored_matches(
            self.store, OPEN_BATCHES, messages, ["site_id"]
        )
        messages = messages.unionByName(
            open_batches.select("site_id", F.inline("messages"))
        )
        offset_block = F.shiftright("msg_offset", _OFFSET_BLOCK_BITS).alias("stretch")
        offset_ranges = (
            self._number(deduplicate_messages(messages.drop("payload")), open_batches)
            .groupBy(*BATCH_KEY, offset_block)
            .agg(
                F.min("msg_offset").alias("first"),
                F.max("msg_offset").alias("last"),
                F.max("close_reason").alias("close_reason"),
                F.min_by("clock", "pos").alias("clock"),
            )
        )
        batches = (
            messages.select("*", offset_block)
            .join(lookup(offset_ranges), ["site_id", "stretch"])
            .filter("msg_offset BETWEEN first AND last")
            .groupBy(*BATCH_KEY)
            .agg(
                F.sort_array(F.collect_set(F.struct(*_MESSAGE))).alias("messages"),
                F.max("close_reason").alias("close_reason"),
                F.min_by("clock", "msg_offset").alias("clock"),
            )
        )
        deduplicated = F.expr(
            "filter(messages, (m, i) -> i = 0 OR m.msg_offset > get(messages, i - 1).msg_offset)"
        )
        is_closed = F.col("close_reason") != "final"
        return checkpoint(
            batches.withColumns({"messages": deduplicated, "closed": is_closed})
        )

    def _number(self, messages: DataFrame, open_batches: DataFrame) -> DataFrame:
        resume_state = open_batches.select(
            "site_id", F.col("batch_no").alias("first_no"), "clock"
        )
        with_state = messages.join(lookup(resume_state), "site_id", "left")
        return count_or_time_batches(
            with_state.withColumn("clock", F.coalesce("clock", "received_at")),
            "site_id",
            ["msg_offset"],
            epoch_micros("received_at"),
            self.rule,
            first_batch_no=F.coalesce("first_no", F.lit(1)),
            first_clock=epoch_micros("clock"),
        )

    def _write(self, batches: DataFrame, delivery: Delivery) -> None:
        """Write the ``closed`` batches and update each site's open batch state."""
        messages = F.col("messages")
        is_closed = F.col("closed")
        closed_at = F.element_at(messages, -1).received_at
        closed_batches = batches.filter(is_closed).withColumns(
            {
                "n_rows": F.size(messages),
                "offsets": messages.msg_offset,
                "first_offset": messages[0].msg_offset,
                "last_offset": F.element_at(messages, -1).msg_offset,
                "closed_at": closed_at,
                "batch_name": batch_name(F.col("batch_no"), closed_at),
            }
        )
        # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
        json_objects = F.array_join(messages.payload.cast("array<string>"), ", ")
        for line_break in "\r\n":
            json_objects = F.replace(json_objects, F.lit(line_break), F.lit(" "))
        file_cols = {
            "file_name": F.concat("batch_name", F.lit(".json")),
            "file_text": F.concat(F.lit("["), json_objects, F.lit("]")),
            # A backlog closes many batches at once, and file watchers order by modification time,
            # so break ties with the batch number.
            "modified_at": closed_at
            + F.col("batch_no") * F.expr("INTERVAL 1 MILLISECOND"),
        }

        last_closed_at = F.max_by(closed_at, F.when(is_closed, F.col("batch_no")))
        open_batches = batches.groupBy("site_id").agg(
            F.max(F.col("batch_no") + is_closed.cast("int")).alias("batch_no"),
            F.coalesce(last_closed_at, F.min_by("clock", "batch_no")).alias("clock"),
            F.flatten(F.collect_list(F.when(~is_closed, messages))).alias("messages"),
        )
        run_concurrently(
            batches.sparkSession,
            lambda: write_named_files(
                closed_batches.withColumns(file_cols), delivery.folder(_FILES)
            ),
            lambda: delivery.write(BATCHES, closed_batches),
            lambda: delivery.write(OPEN_BATCHES, open_batches),
        )
