"""Streaming job that scores batch files of any age with the models from a training run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.prepare import points
from sitepulse.operators.scoring import score_with_models
from sitepulse.sources.batch_files import FILE_KEY, file_readings
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.model_store import MODELS
from sitepulse.streaming.job import StreamJob
from sitepulse.streaming.training import LEDGER
from sitepulse.workspace import (
    checkpoint,
    lookup,
    apply_join_hint,
    repartition_for_parallelism,
)

FILE_SCORES = Table(
    "file_scores",
    "file_id bigint, pos int, site_id bigint, device string, trained_on boolean, "
    "generation string, model_id bigint, prediction int, center array<double>",
)


@dataclass(frozen=True)
class BacklogScoring(StreamJob):
    """Scores every point in every file with the model of its site's latest generation.

    This includes files that predate the model or arrived after the last generation limit.
    ``trained_on`` flags points in the model's training set. The prediction is null for sites
    without a model.
    """

    store: DeliveryStore
    training: DeliveryStore

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        file_key = list(FILE_KEY)
        files = checkpoint(batch_df.select(file_key))
        training_store = self.training.near(files)
        version = self.training.last_number()
        latest_model = F.max(F.struct("generation", "model_id", "centers")).alias(
            "current"
        )
        models = (
            training_store.read(MODELS, version).groupBy("site_id").agg(latest_model)
        )
        trained_files = (
            training_store.read(LEDGER, version, F.col("status") == "trained")
            .join(apply_join_hint(files), file_key, "left_semi")
            .select(*file_key, F.col("generation").alias("joined"))
        )
        readings = points(
            file_readings(
                repartition_for_parallelism(batch_df.select(*file_key, "file_text"))
            )
        )
        scored = score_with_models(
            readings.join(lookup(trained_files), file_key, "left"),
            models.select("site_id", "current.*"),
            ["site_id"],
            "left",
        )
        detail_cols = {
            "trained_on": F.coalesce(
                F.col("joined") == F.col("generation"), F.lit(False)
            ),
            "center": F.get("centers", "prediction"),
        }
        delivery.write(FILE_SCORES, scored.withColumns(detail_cols))

    def scores(self) -> DataFrame:
        return self.store.read(FILE_SCORES)
