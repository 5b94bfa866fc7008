"""Queries that cast, clean and route ingested readings."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import generations, prepare, quality
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.plans.common import read_sensor_readings
from sitepulse.schema import BATCH_KEY, FLAGS, MEASURES, WIRE_FIELDS
from sitepulse.sources.tables import write_table
from sitepulse.workspace import checkpoint, new_temp_path


def type_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast measures to 32-bit floats and flags to 0/1; unparseable measures become null."""
    typed = prepare.cast_readings(read_sensor_readings(spark, data_dir))
    return typed.select("reading_id", *WIRE_FIELDS)


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clustering input: valid readings with their flags and one column per feature."""
    prepared = prepare.assemble_features(
        prepare.valid_readings(read_sensor_readings(spark, data_dir))
    )
    return with_materialized_columns(
        prepared, {"entries": vector_to_array("features")}
    ).select(
        "reading_id",
        *BATCH_KEY,
        "ts",
        "device",
        *FLAGS,
        *(F.col("entries")[i].alias(f"feature_{i}") for i in range(len(MEASURES))),
    )


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing measures with zero and count the filled values per reading."""
    filled = prepare.fill_missing(
        prepare.cast_measures(read_sensor_readings(spark, data_dir))
    )
    return filled.select("reading_id", *MEASURES, "n_filled")


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings to clean and quarantine partitions and return a reason per invalid measure."""
    validated = quality.with_validation_errors(read_sensor_readings(spark, data_dir))
    destination = F.when(F.isnull("problems"), "clean").otherwise("quarantine")
    stored = write_table(
        validated.withColumn("table", destination),
        new_temp_path(spark, "checked-readings"),
        ["table"],
    )
    return (
        stored.filter(F.col("table") == "quarantine")
        .select("*", F.inline("problems"))
        .select("reading_id", "measure", *BATCH_KEY, "device", "raw_text", "reason")
    )


def drop_replayed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retries and replays; store each reading with its copy count."""
    deduplicated = quality.deduplicate_readings(read_sensor_readings(spark, data_dir))
    return write_table(deduplicated, new_temp_path(spark, "distinct-readings")).select(
        "reading_id", *BATCH_KEY, "ts", "device", "n_copies", "n_batches"
    )


def device_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality per device, including dropped readings and flags silently coerced to zero."""
    return quality.quality_by_device(read_sensor_readings(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of late-arriving readings per site and day."""
    return quality.lag_by_day(read_sensor_readings(spark, data_dir))


def device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 300 seconds between a device's valid readings."""
    return quality.find_reading_gaps(read_sensor_readings(spark, data_dir))


def route_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site's batches to generations, write the training table and list the batches."""
    readings = read_sensor_readings(spark, data_dir)
    routes = checkpoint(
        generations.route_site_batches(prepare.valid_readings(readings))
    )
    routed = prepare.valid_readings(generations.assign_generations(readings, routes))
    write_table(routed, new_temp_path(spark, "training-table"), ["generation"])
    return routes.select(*BATCH_KEY, "n_rows", "total_rows", "generation")


def route_generations_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all sites' batches, in ingestion order, to three generations of roughly equal size."""
    valid_readings = prepare.valid_readings(read_sensor_readings(spark, data_dir))
    return generations.route_fleet_batches(valid_readings)


def cumulative_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-site training sets in which each generation also includes the earlier batches."""
    valid_readings = prepare.valid_readings(read_sensor_readings(spark, data_dir))
    training_sets = generations.build_training_sets(valid_readings, cumulative=True)
    return training_sets.select("generation", "reading_id", *BATCH_KEY, "inherited")


def site_training_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's valid readings used for training and those excluded from query results."""
    valid_readings = prepare.valid_readings(read_sensor_readings(spark, data_dir))
    return generations.summarize_training_coverage(
        generations.route_site_batches(valid_readings)
    )
