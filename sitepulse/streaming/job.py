"""Base class for streaming jobs. Each micro-batch is committed as exactly one store delivery."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sitepulse.session import limit_listing_parallelism
from sitepulse.sources.deliveries import Delivery, DeliveryStore


class StreamJob(ABC):
    """A streaming job that stores its output, state and checkpoint under ``store.root``.

    Jobs keep most state in tables rather than per-key stateful operators. This spreads a hot key's
    rows across many tasks and supports arbitrarily late data without unbounded executor state.
    """

    store: DeliveryStore
    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. Filters and projections here can push down to the source."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Write the output of one micro-batch. Store reads still return the pre-batch state."""

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, skipping replays of one that was committed before a failure."""
        delivery_number = self.store.number_for(batch_id)
        if not self.store.holds(delivery_number):
            with self.store.delivery(delivery_number) as delivery:
                self.process(batch_df, delivery)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at ``interval`` (e.g. ``"1 minute"``).

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .foreachBatch(self.deliver)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available input, then stop."""
        with limit_listing_parallelism(stream.sparkSession):
            self.start(stream).awaitTermination()
        return self
