"""Streaming jobs that apply saved models to incoming readings.

Each job takes ``load_models``, a function that returns model versions with the schema of the
``saved_models`` table. It is called for every delivery, so the jobs pick up refitted models.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.times import epoch_second, from_epoch_seconds, round_down
from sitepulse.operators.conditions import (
    SESSION_KEY,
    merge_sessions,
    build_partial_sessions,
)
from sitepulse.operators.models import get_latest_models
from sitepulse.operators.online import update_states, get_current_centers, init_states
from sitepulse.operators.prepare import device_points, points
from sitepulse.operators.scoring import (
    get_models_as_of_landing,
    score_with_models,
    score_with_site_models,
)
from sitepulse.schema import BATCH_KEY, MEASURES, PLACE_KEY, TOPIC
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.messages import decode_payloads, filter_by_topic
from sitepulse.streaming.job import StreamJob
from sitepulse.streaming.merging import upsert_totals, union_stored_matches
from sitepulse.streaming.offsets import consume_unseen_messages

SCORES = Table(
    "scores",
    "reading_id bigint, site_id bigint, device string, model_id bigint, generation string, "
    "prediction int",
)
OCCUPANCY = Table(
    "occupancy",
    "site_id bigint, slot bigint, prediction int, n_points bigint, cost double",
    keys=("site_id", "slot", "prediction"),
)
SESSIONS = Table(
    "stays",
    "site_id bigint, device string, prediction int, first_second bigint, last_second bigint, "
    "n_points bigint",
    keys=SESSION_KEY,
)
ONLINE_STATES = Table(
    "centers",
    "site_id bigint, centers array<array<double>>, totals array<double>",
    ("site_id",),
)


@dataclass(frozen=True)
class _ModelJob(StreamJob):
    store: DeliveryStore
    load_models: Callable[[], DataFrame]


class LiveScoring(_ModelJob):
    """Scores each point once, using its site's latest model as of the point's ``landed_at``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("reading_id", *PLACE_KEY, "landed_at", *MEASURES)

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        models = get_models_as_of_landing(batch_df, self.load_models())
        scored = score_with_models(
            points(batch_df), models, ["site_id", "landed_at"], "left"
        )
        delivery.write(SCORES, scored)

    def scores(self) -> DataFrame:
        return self.store.read(SCORES)


@dataclass(frozen=True)
class ClusterOccupancy(_ModelJob):
    """Counts a topic's messages per site, cluster and tumbling window of ``received_at``.

    Each message is counted in one window of ``step_seconds``. Sliding windows are aggregated from
    these counts on read.
    """

    topic: str = TOPIC
    step_seconds: int = 300

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = decode_payloads(filter_by_topic(stream, self.topic))
        return points(readings).select(
            "site_id", "msg_offset", "received_at", *MEASURES
        )

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        unseen = consume_unseen_messages(batch_df, delivery)
        window_start = round_down(epoch_second("received_at"), self.step_seconds)
        counts = (
            score_with_site_models(unseen, self.load_models())
            .groupBy("site_id", window_start.alias("slot"), "prediction")
            .agg(F.count("*").alias("n_points"), F.sum("sq_distance").alias("cost"))
        )
        upsert_totals(delivery, OCCUPANCY, counts, "slot")

    def windows(self, n_steps: int = 2) -> DataFrame:
        """Return cluster sizes and mean squared distances over sliding windows.

        Each window is ``n_steps`` steps long and slides by one step.
        """
        window_starts = F.array(
            *(F.col("slot") - lag * self.step_seconds for lag in range(n_steps))
        )
        return (
            self.store.read(OCCUPANCY)
            .withColumn("start", F.explode(window_starts))
            .withColumn("window_start", from_epoch_seconds(F.col("start")))
            .groupBy("site_id", "window_start", "prediction")
            .agg(
                F.sum("n_points").alias("n_points"),
                (F.sum("cost") / F.sum("n_points")).alias("mean_sq_distance"),
            )
        )


@dataclass(frozen=True)
class ClusterSessions(_ModelJob):
    """Sessionizes points by device and cluster, splitting on gaps over ``max_gap_seconds``.

    Late points are never dropped and may merge two sessions into one.
    """

    max_gap_seconds: int = 300

    def prepare(self, stream: DataFrame) -> DataFrame:
        return device_points(stream).select(*PLACE_KEY, "second", *MEASURES)

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        partial_sessions = build_partial_sessions(
            score_with_site_models(batch_df, self.load_models()), self.max_gap_seconds
        )
        partial_sessions = union_stored_matches(self.store, SESSIONS, partial_sessions)
        delivery.write(SESSIONS, merge_sessions(partial_sessions, self.max_gap_seconds))

    def stays(self) -> DataFrame:
        return self.store.read(SESSIONS).select(
            *SESSION_KEY,
            from_epoch_seconds(F.col("first_second")).alias("first_at"),
            from_epoch_seconds(F.col("last_second")).alias("last_at"),
            "n_points",
        )


class OnlineCenters(_ModelJob):
    """Updates each site's cluster centers batch by batch, starting from its latest saved model.

    A site's batches must arrive in order and must not be split across micro-batches.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("reading_id", *BATCH_KEY, *MEASURES)

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        stored_states = self.store.near(batch_df).read(ONLINE_STATES)
        initial_states = init_states(get_latest_models(self.load_models(), ["site_id"]))
        states = stored_states.unionByName(
            initial_states.join(stored_states, "site_id", "left_anti")
        )
        delivery.write(
            ONLINE_STATES, update_states(points(batch_df), states, census=batch_df)
        )

    def centers(self) -> DataFrame:
        return get_current_centers(self.store.read(ONLINE_STATES))
