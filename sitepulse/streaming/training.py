"""Training job that builds each site's three generations of models and results from batch files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.cluster_reports import PREVIEW_ROWS, top_n_per_group
from sitepulse.operators.generations import check_limits, generation_for
from sitepulse.operators.kmeans import fit_groups, total_size
from sitepulse.operators.lloyd import TASK_ROWS, KMeansParams
from sitepulse.operators.ordered import (
    number_small_groups,
    with_row_number,
    with_running_sum,
)
from sitepulse.operators.prepare import has_finite_measures, valid_readings
from sitepulse.operators.scoring import with_nearest_center
from sitepulse.schema import (
    GENERATION_LIMITS,
    MEASURES,
    SET_KEY,
    TYPED_SCHEMA,
    WIRE_FIELDS,
)
from sitepulse.session import run_concurrently, use_small_scans
from sitepulse.sources.batch_files import FILE_KEY, file_readings
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.model_store import MODELS, metadata_json
from sitepulse.sources.result_store import replace_results
from sitepulse.streaming.job import StreamJob
from sitepulse.streaming.merging import read_stored_matches, exclude_existing_keys
from sitepulse.workspace import (
    checkpoint,
    lookup,
    apply_join_hint,
    repartition_for_parallelism,
)

_LOG = logging.getLogger(__name__)

_SET = "site_id bigint, generation string"
# One row per file. The status is empty, past_limit, failed (with an error), trained or adopted.
LEDGER = Table(
    "ledger",
    "file_id bigint, site_id bigint, n_rows bigint, total_rows bigint, status string, "
    "generation string, training_rows bigint, error string, file_name string, "
    "modified_at timestamp_ntz",
    read_back=True,
)
# The ledger's latest running totals, stored so that deliveries need not rescan a site's history.
TOTALS = Table(
    "totals", f"{_SET}, total_rows bigint, training_rows bigint", keys=("site_id",)
)
# Readings from trained and adopted files. rows_before is the training set's size before the file.
TRAINING_ROWS = Table(
    "training_rows",
    f"{_SET}, rows_before bigint, file_id bigint, pos int, {TYPED_SCHEMA}",
    partition_by=("generation",),
    read_back=True,
)
# Metrics and first scored rows of each training set's latest refit. Table history has all refits.
REFITS = Table(
    "refits",
    f"{_SET}, model_id bigint, n_points bigint, n_rounds int, silhouette double, "
    "sizes array<bigint>, costs array<double>",
    SET_KEY,
)
PREVIEWS = Table(
    "previews",
    f"{_SET}, model_id bigint, row_no int, {TYPED_SCHEMA}, prediction int",
    SET_KEY,
)

_LEARNT = ("trained", "adopted")
_ROW_ORDER = ("rows_before", "pos")


@dataclass(frozen=True)
class Training(StreamJob):
    """Routes each incoming file to a generation and refits the generations that received new data.

    A file with an infinite measure cannot be fitted. It counts toward the limits but is marked as
    failed in the ledger and excluded from training. Duplicate files are ignored. Models are written
    to ``MODELS`` and scored readings to ``RESULTS``, so each can be replaced independently.
    """

    store: DeliveryStore
    limits: Sequence[int] = GENERATION_LIMITS
    params: KMeansParams = KMeansParams()

    file_order = ("modified_at", "file_id")
    reading_order = "pos"

    def __post_init__(self) -> None:
        check_limits(self.limits)

    def process(self, batch_df: DataFrame, delivery: Delivery) -> None:
        incoming_files = checkpoint(self._files(batch_df))
        prior_totals = read_stored_matches(
            self.store, TOTALS, incoming_files, ["site_id"]
        )
        new_files = exclude_existing_keys(
            self.store, LEDGER, incoming_files, FILE_KEY, "file_id"
        )
        readings = checkpoint(valid_readings(self._readings(batch_df, new_files)))
        self.record(
            checkpoint(self._route(new_files, readings, prior_totals)),
            prior_totals,
            readings,
            delivery,
        )

    def record(
        self,
        ledger: DataFrame,
        prior_totals: DataFrame,
        readings: DataFrame,
        delivery: Delivery,
    ) -> None:
        """Write new ``ledger`` rows, update site totals, and refit the affected training sets.

        ``readings`` must have the file key and either a ``pos`` in the file or a ``reading_id``.
        """
        max_counts = (
            F.max(name).alias(name) for name in ("total_rows", "training_rows")
        )
        totals = (
            prior_totals.unionByName(ledger.select(prior_totals.columns))
            .groupBy(*SET_KEY)
            .agg(*max_counts)
        )
        run_concurrently(
            ledger.sparkSession,
            lambda: delivery.write(LEDGER, ledger),
            lambda: delivery.write(TOTALS, totals),
            lambda: self._learn(ledger, readings, delivery),
        )

    def _files(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*FILE_KEY).agg(
            *(F.min(name).alias(name) for name in ("file_name", "modified_at")),
            F.count("*").alias("n_copies"),
        )

    def _readings(self, batch_df: DataFrame, files: DataFrame) -> DataFrame:
        file_key = list(FILE_KEY)
        file_contents = filter_by_files(
            repartition_for_parallelism(batch_df.select(*file_key, "file_text")), files
        )
        if not files.filter(F.col("n_copies") > 1).isEmpty():
            file_contents = file_contents.dropDuplicates(file_key)
        return file_readings(file_contents)

    def _learn(
        self, ledger: DataFrame, readings: DataFrame, delivery: Delivery
    ) -> None:
        summary = (
            ledger.groupBy("status").agg(F.count("*"), F.max("training_rows")).collect()
        )
        status_counts = {status: n_files for status, n_files, _ in summary}
        level = logging.WARNING if "failed" in status_counts else logging.INFO
        _LOG.log(
            level, "Files of delivery %d by status: %s", delivery.number, status_counts
        )
        if set_sizes := [size for status, _, size in summary if status in _LEARNT]:
            trained_files = ledger.filter(F.col("status").isin(*_LEARNT))
            delivery.write(TRAINING_ROWS, _build_training_rows(trained_files, readings))
            with use_small_scans(self.store.spark):
                self._refit(trained_files, max(set_sizes), delivery)

    def _route(
        self, files: DataFrame, readings: DataFrame, prior_totals: DataFrame
    ) -> DataFrame:
        """Build ledger rows for new files, continuing each site's counts from ``prior_totals``."""
        order_by = self.file_order
        bad_pos = F.min(F.when(~has_finite_measures(), F.col(self.reading_order)))
        counts = readings.groupBy(*FILE_KEY).agg(
            F.count("*").alias("n_rows"), bad_pos.alias("bad_pos")
        )
        with_counts = files.join(counts, list(FILE_KEY), "left").fillna({"n_rows": 0})
        with_site_totals = add_running_total(
            with_counts,
            prior_totals,
            ["site_id"],
            order_by,
            F.col("n_rows"),
            "total_rows",
        )

        generation = F.when(
            F.col("n_rows") > 0, generation_for(F.col("total_rows"), self.limits)
        )
        status = (
            F.when(F.col("n_rows") == 0, "empty")
            .when(generation.isNull(), "past_limit")
            .when(F.isnotnull("bad_pos"), "failed")
            .otherwise("trained")
        )
        error = F.format_string("Reading %d has an infinite measure", "bad_pos")
        routed = with_site_totals.withColumns(
            {
                "status": status,
                "generation": generation,
                "error": F.when(status == "failed", error),
            }
        )
        n_trained_rows = F.when(F.col("status") == "trained", F.col("n_rows"))
        assigned = routed.filter(F.isnotnull("generation"))
        assigned = add_running_total(
            assigned, prior_totals, SET_KEY, order_by, n_trained_rows, "training_rows"
        )
        return assigned.unionByName(
            routed.filter(F.isnull("generation")), allowMissingColumns=True
        )

    def _refit(
        self, trained_files: DataFrame, max_set_rows: int, delivery: Delivery
    ) -> None:
        """Refit and save the model of each affected training set, then rescore the full set.

        The readings of ``trained_files`` must already be written to ``TRAINING_ROWS``.
        """
        versions = lookup(
            trained_files.groupBy(*SET_KEY).agg(
                F.max_by("file_id", "training_rows").alias("model_id"),
                F.max("modified_at").alias("saved_at"),
            )
        )
        stored_points = read_stored_matches(
            self.store, TRAINING_ROWS, trained_files, SET_KEY, "generation"
        )
        points = delivery.written(TRAINING_ROWS).unionByName(stored_points)
        fitted = fit_groups(
            points.select(*SET_KEY, *_ROW_ORDER, *MEASURES),
            SET_KEY,
            self.params,
            silhouette=True,
            max_group_rows=max_set_rows,
        )
        models = checkpoint(fitted.join(versions, list(SET_KEY)))
        models = models.withColumns(
            {"metadata_json": metadata_json(self.params), "n_points": total_size()}
        )
        centers = apply_join_hint(models.select(*SET_KEY, "model_id", "centers"))
        scored = with_nearest_center(points.join(centers, list(SET_KEY)), self.params.k)
        preview_candidates = scored.filter(F.col("rows_before") < PREVIEW_ROWS)
        previews = top_n_per_group(preview_candidates, SET_KEY, _ROW_ORDER, "row_no")
        run_concurrently(
            scored.sparkSession,
            lambda: replace_results(delivery, scored),
            lambda: delivery.write(MODELS, models),
            lambda: delivery.write(REFITS, models),
            lambda: delivery.write(PREVIEWS, previews),
        )


class LandedTraining(Training):
    """Trains on rows with the ``sensor_readings`` schema, treating each batch as a file.

    Within a delivery, batches are routed in batch number order. A batch must not be split across
    micro-batches, because a batch that is already in the ledger is skipped as a duplicate.
    """

    file_order = ("file_id",)
    reading_order = "reading_id"

    def _files(self, batch_df: DataFrame) -> DataFrame:
        grouped = batch_df.groupBy("site_id", F.col("batch_no").alias("file_id"))
        files = grouped.agg(F.max("landed_at").alias("modified_at"))
        return files.withColumn("file_name", F.format_string("batch_%d", "file_id"))

    def _readings(self, batch_df: DataFrame, files: DataFrame) -> DataFrame:
        file_id = F.col("batch_no").alias("file_id")
        return filter_by_files(
            repartition_for_parallelism(
                batch_df.select("site_id", file_id, "reading_id", *WIRE_FIELDS)
            ),
            files,
        )


def read_refit_reports(store: DeliveryStore) -> DataFrame:
    """Return the preview rows of every refit in order, with its silhouette and other metrics."""
    version_key = [*SET_KEY, "model_id"]
    reports = store.read_history(REFITS).join(store.read_history(PREVIEWS), version_key)
    return reports.orderBy(*SET_KEY, "n_points", "row_no")


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``df`` to rows from ``files``, without a shuffle if the file keys can be broadcast."""
    file_key = list(FILE_KEY)
    return df.join(apply_join_hint(files.select(file_key)), file_key, "left_semi")


def add_running_total(
    files: DataFrame,
    prior_totals: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``, a running sum of ``value`` that continues from ``prior_totals``."""
    seed_rows = prior_totals.groupBy(*keys).agg(F.max(name).alias("step"))
    # Seed rows have a null timestamp and file ID, so they sort before all files.
    increments = files.withColumn("step", value).unionByName(
        seed_rows, allowMissingColumns=True
    )
    running_totals = with_running_sum(increments, keys, order_by, F.col("step"), name)
    return running_totals.filter(F.isnotnull("file_id")).drop("step")


def _build_training_rows(trained_files: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings of trained files with their generation and training set position."""
    rows_before = (F.col("training_rows") - F.col("n_rows")).alias("rows_before")
    assignments = apply_join_hint(
        trained_files.select(*FILE_KEY, "generation", rows_before)
    )
    training_rows = readings.join(assignments, list(FILE_KEY))
    if "pos" in training_rows.columns:
        return training_rows
    max_file_rows, n_rows = trained_files.agg(F.max("n_rows"), F.sum("n_rows")).first()
    if max_file_rows > TASK_ROWS:
        return with_row_number(training_rows, FILE_KEY, ["reading_id"], "pos")
    return number_small_groups(training_rows, FILE_KEY, ["reading_id"], "pos", n_rows)
