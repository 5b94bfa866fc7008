"""Compaction of small batch files into a single typed table partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.times import from_epoch_seconds
from sitepulse.operators.prepare import is_valid, cast_readings, with_event_time
from sitepulse.schema import TYPED_SCHEMA
from sitepulse.sources.batch_files import FILE_KEY, file_readings
from sitepulse.sources.deliveries import DeliveryStore, Table
from sitepulse.workspace import checkpoint, apply_join_hint, repartition_for_parallelism

_SOURCE_KEY_SCHEMA = "site_id bigint, file_id bigint"
LOADED_FILES = Table(
    "files", f"{_SOURCE_KEY_SCHEMA}, file_name string, modified_at timestamp_ntz"
)
READINGS = Table(
    "readings",
    f"{_SOURCE_KEY_SCHEMA}, pos int, {TYPED_SCHEMA}, reading_date date",
    partition_by=("reading_date",),
)
QUARANTINE = Table(
    "quarantine", f"{_SOURCE_KEY_SCHEMA}, pos int, reason string, {TYPED_SCHEMA}"
)


def load_files(store: DeliveryStore, files: DataFrame) -> None:
    """Load new files into the store, skipping those already loaded so that reruns are idempotent.

    Readings are partitioned by event date. Corrupt files and readings without a valid event time
    are quarantined.
    """
    keys = list(FILE_KEY)
    new_files = checkpoint(
        files.select(keys).join(store.read(LOADED_FILES), keys, "left_anti")
    )
    if new_files.isEmpty():
        return
    new_files = apply_join_hint(new_files)
    file_contents = repartition_for_parallelism(files.select(*keys, "file_text")).join(
        new_files, keys, "left_semi"
    )
    readings = checkpoint(
        cast_readings(with_event_time(file_readings(file_contents)))
    ).withColumn("reading_date", from_epoch_seconds(F.col("second")).cast("date"))
    has_date = F.isnotnull("reading_date")
    reason = F.when(F.col("corrupt"), "corrupt_file").otherwise("no_time")
    with store.delivery() as delivery:
        delivery.write(
            READINGS, readings.filter(has_date).hint("rebalance", "reading_date")
        )
        delivery.write(
            QUARANTINE, readings.filter(~has_date).withColumn("reason", reason)
        )
        delivery.write(LOADED_FILES, files.join(new_files, keys, "left_semi"))


def daily_totals(store: DeliveryStore) -> DataFrame:
    """Count stored readings, distinct source files and valid readings per day and site."""
    return (
        store.read(READINGS)
        .groupBy("reading_date", "site_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_id").alias("n_files"),
            F.count_if(is_valid()).alias("n_valid"),
        )
    )
