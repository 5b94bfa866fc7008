"""Reconcile source messages against the output of the consumer and training jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.prepare import cast_measures, is_valid
from sitepulse.sources.batch_files import FILE_KEY
from sitepulse.sources.deliveries import DeliveryStore
from sitepulse.sources.result_store import read_results
from sitepulse.streaming.consumer import OPEN_BATCHES, QUARANTINE, Consumer
from sitepulse.streaming.offsets import MESSAGE_KEY
from sitepulse.streaming.training import LEDGER
from sitepulse.workspace import checkpoint

_LOG = logging.getLogger(__name__)


def trace_messages(
    messages: DataFrame, consumer: Consumer, training: DeliveryStore
) -> DataFrame:
    """Return the ``batch_no``, ``fate`` and ``generation`` of each message on the consumer's topic.

    ``fate`` is the processing outcome: ``undecodable``, ``invalid``, ``past_limit``,
    ``failed_batch``, ``stored``, or ``waiting`` if the batch is not yet closed or trained. Messages
    dropped or duplicated between stages are marked ``lost`` or ``repeated``, and their count is
    logged.
    """
    message_key = list(MESSAGE_KEY)
    file_key = list(FILE_KEY)
    batched_readings = cast_measures(consumer.written_readings()).select(
        *message_key, "batch_no", "file_id", "pos", is_valid().alias("valid")
    )
    # Force a sort-merge join: one row per reading is too much to broadcast, however small on disk.
    results = (
        read_results(training).select(*file_key, "pos", "generation").hint("merge")
    )
    outcome = (
        F.when(~F.col("valid"), "invalid")
        .when(F.isnull("status"), "waiting")
        .when(F.col("status") == "past_limit", "past_limit")
        .when(F.col("status") == "failed", "failed_batch")
        .when(F.isnotnull("generation"), "stored")
    )
    outcomes = (
        batched_readings.join(
            training.read(LEDGER).select(*file_key, "status"), file_key, "left"
        )
        .join(results, [*file_key, "pos"], "left")
        .select(*message_key, "batch_no", outcome.alias("fate"), "generation")
    )
    for label, df in {
        "undecodable": consumer.store.read(QUARANTINE),
        "waiting": consumer.store.read(OPEN_BATCHES).select(
            "site_id", F.inline("messages")
        ),
        None: consumer.prepare(messages),
    }.items():
        labeled = df.select(*message_key, F.lit(label).cast("string").alias("fate"))
        outcomes = outcomes.unionByName(labeled, allowMissingColumns=True)

    n_outcomes = F.count("fate")
    traced = checkpoint(
        outcomes.groupBy(message_key).agg(
            F.min("batch_no").alias("batch_no"),
            F.when(n_outcomes == 1, F.min("fate"))
            .otherwise(F.when(n_outcomes == 0, "lost").otherwise("repeated"))
            .alias("fate"),
            F.min("generation").alias("generation"),
        )
    )
    if n_unreconciled := traced.filter("fate IN ('lost', 'repeated')").count():
        _LOG.warning(
            "%d messages were lost or repeated between the stages", n_unreconciled
        )
    return traced
