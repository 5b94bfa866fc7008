"""Rebuild a training job's state from the result files of a previous run."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.prepare import has_finite_measures
from sitepulse.schema import GENERATIONS, MEASURES, SET_KEY, WIRE_FIELDS
from sitepulse.sources.batch_files import FILE_KEY
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.model_store import MODELS
from sitepulse.sources.result_files import ResultFiles
from sitepulse.streaming.merging import read_stored_matches, exclude_existing_keys
from sitepulse.streaming.training import (
    LEDGER,
    TOTALS,
    Training,
    add_running_total,
    filter_by_files,
)
from sitepulse.workspace import checkpoint

_LOG = logging.getLogger(__name__)

# Lines in otherwise valid files with a missing or non-finite measure. Not counted or imported.
INCOMPLETE_LINES = Table(
    "incomplete_lines",
    "site_id bigint, generation string, file_name string, line_no bigint",
)

_NAME_BITS = 60


def take_over(job: Training, result_files: ResultFiles) -> None:
    """Import the points in ``result_files`` into a stopped job's counts, training sets and models.

    Points keep their original generation regardless of the limits, and each affected generation is
    refitted and rescored. The job's next batch continues from its site's updated count. The import
    is committed as one delivery and does not modify the source files. Files are identified by site,
    generation and name, so a rerun imports only new or repaired files.
    """
    store, file_key = job.store, list(FILE_KEY)
    measure_casts = {name: F.col(name).cast("float") for name in MEASURES}
    lines = result_files.load(fields=WIRE_FIELDS).withColumns(
        measure_casts | {"file_id": _file_id()}
    )
    file_counts = lines.groupBy(*file_key, "generation", "file_name").agg(
        F.count_if(has_finite_measures()).alias("n_rows")
    )
    new_files = checkpoint(
        exclude_existing_keys(store, LEDGER, file_counts, file_key, "file_id")
    )
    if new_files.isEmpty():
        return

    lines = filter_by_files(lines, new_files)
    readings = lines.filter(has_finite_measures()).withColumnRenamed(
        "line_no", "reading_id"
    )
    prior_totals = read_stored_matches(store, TOTALS, new_files, ["site_id"])
    ledger = checkpoint(
        _build_ledger_rows(_assign_file_timestamps(store, new_files), prior_totals)
    )
    with store.extra_delivery() as delivery:
        _report_incomplete_lines(
            lines.filter(~F.coalesce(has_finite_measures(), F.lit(False))), delivery
        )
        job.record(ledger, prior_totals, readings.drop("generation"), delivery)


def _file_id() -> Column:
    """Build a negative file ID so that imported files sort before batches, in generation order."""
    rank = (
        F.array_position(F.lit(list(GENERATIONS)), F.col("generation"))
        - len(GENERATIONS)
        - 1
    )
    name_hash = F.shiftrightunsigned(F.xxhash64("file_name"), 64 - _NAME_BITS)
    return F.shiftleft(rank, _NAME_BITS) + name_hash


def _assign_file_timestamps(store: DeliveryStore, files: DataFrame) -> DataFrame:
    """Set ``modified_at`` to the ``saved_at`` of the training set's model, or the epoch if none.

    This prevents importing old readings from advancing a model's timestamp.
    """
    models = read_stored_matches(store, MODELS, files, SET_KEY).select(
        *SET_KEY, "saved_at"
    )
    modified_at = F.coalesce("saved_at", F.expr("TIMESTAMP_NTZ'1970-01-01'"))
    return files.join(models, list(SET_KEY), "left").withColumn(
        "modified_at", modified_at
    )


def _build_ledger_rows(files: DataFrame, prior_totals: DataFrame) -> DataFrame:
    n_rows = F.col("n_rows")
    with_site_totals = add_running_total(
        files, prior_totals, ["site_id"], ["file_id"], n_rows, "total_rows"
    )
    with_set_totals = add_running_total(
        with_site_totals, prior_totals, SET_KEY, ["file_id"], n_rows, "training_rows"
    )
    return with_set_totals.withColumns(
        {
            "status": F.when(n_rows > 0, "adopted").otherwise("empty"),
            "error": F.lit(None),
        }
    )


def _report_incomplete_lines(incomplete_lines: DataFrame, delivery: Delivery) -> None:
    delivery.write(INCOMPLETE_LINES, incomplete_lines)
    if count := delivery.written(INCOMPLETE_LINES).count():
        output_path = delivery.store.folders(INCOMPLETE_LINES.name)
        _LOG.warning(
            "Left out %d incomplete result lines, listed in %s", count, output_path
        )
