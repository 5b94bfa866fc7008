"""Queries that read and maintain stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import requests, weather_grid
from sitepulse.operators.cluster_reports import top_n_per_group, summarize_sets
from sitepulse.operators.conditions import rank_places, filter_weather_readings
from sitepulse.operators.result_queries import match_specs
from sitepulse.plans.common import (
    TARGET_RANGES,
    TARGET_WEATHER,
    create_store,
    read_scored_readings,
)
from sitepulse.schema import MEASURES, SET_KEY, WIRE_FIELDS
from sitepulse.sources.archive import archive_results, read_archive, withdraw_devices
from sitepulse.sources.listings import write_listing
from sitepulse.sources.result_files import ResultFiles, audit_files
from sitepulse.sources.result_store import RESULTS, replace_results
from sitepulse.sources.tables import read_table, write_table
from sitepulse.workspace import new_temp_path

# Default device ID that every board reports until it is assigned its own.
UNCONFIGURED_DEVICE = "02:00:00:00:00:00"

MILD = {"temp": {"min": 20, "max": 25}, "co": {"max": 0.005}}

# Sample requests that together cover every rule of the range filter.
RANGE_SPECS = {
    "band": {"temp": {"min": 22.0, "max": 22.1}},
    "mild": MILD,
    "humid": {"humidity": {"min": 76}},
    "lit": {"light": {"min": 1}, "prediction": {"max": 1}},
    "unknown_min": {"pressure": {"min": 990}, "motion": {"min": 1}},
    "unknown_max": {"pressure": {"max": 1030}},
    "inverted": {"temp": {"min": 25, "max": 20}},
}


def _read_result_files(spark: SparkSession, data_dir: str) -> ResultFiles:
    lines = read_table(spark, data_dir, "result_lines")
    return ResultFiles(lines, new_temp_path(spark, "damaged-files"))


def predictions_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored first-generation predictions for readings with mild temperature and low CO."""
    return _read_result_files(spark, data_dir).predictions_in_range("model_1", MILD)


def results_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first generation's per-file listing and return it with one row per record."""
    listing = _read_result_files(spark, data_dir).listing("model_1")
    stored = write_listing(listing, new_temp_path(spark, "listing"), compressed=True)
    return stored.select(
        "site_id", "file_stem", "line_no", "file_rows", *WIRE_FIELDS, "prediction"
    )


def weather_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices whose stored readings match the target weather in any generation."""
    return _read_result_files(spark, data_dir).weather(**TARGET_WEATHER)


def load_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid result files into one typed table partitioned by generation."""
    results = _read_result_files(spark, data_dir).load()
    feature_cols = {f"feature_{i}": F.get("features", i) for i in range(len(MEASURES))}
    flattened = results.withColumns(feature_cols).drop("features")
    return write_table(flattened, new_temp_path(spark, "results-table"), ["generation"])


def audit_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which result files are used, ignored or rejected because of a malformed line."""
    return audit_files(read_table(spark, data_dir, "result_lines"))


def replace_generation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archived results, upsert result sets from newer files and summarize each set."""
    archived_results = read_scored_readings(spark, data_dir)
    new_results = _read_result_files(spark, data_dir).load(
        fields=[*WIRE_FIELDS, "prediction"]
    )
    store = create_store(spark, "results")
    for results in (archived_results, new_results):
        with store.delivery() as delivery:
            replace_results(delivery, results)

    existing_keys = archived_results.select(
        *SET_KEY, F.lit(True).alias("existed")
    ).distinct()
    outcome = (
        F.when(F.col("delivery") < delivery.number, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("added")
    )
    return (
        summarize_sets(store.read_with_origin(RESULTS), [*SET_KEY, "delivery"])
        .join(existing_keys, list(SET_KEY), "left")
        .withColumn("outcome", outcome)
        .select(*SET_KEY, "outcome", "n_rows", "n_devices", "n_clusters", "mean_temp")
    )


def withdraw_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unconfigured devices from the archive; return old and new predictions for the rest."""
    before = read_scored_readings(spark, data_dir)
    store = create_store(spark, "archive")
    archive_results(store, before)
    withdraw_devices(store, [UNCONFIGURED_DEVICE])
    old_predictions = before.select(
        "result_id", F.col("prediction").alias("old_prediction")
    )
    after = (
        read_archive(store)
        .join(old_predictions, "result_id")
        .withColumn("affected", F.col("delivery") > 0)
    )
    new_prediction_col = F.col("prediction").alias("new_prediction")
    return after.select(
        "result_id",
        *SET_KEY,
        "device",
        "affected",
        "old_prediction",
        new_prediction_col,
    )


def range_filter_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived results that match each named range filter in RANGE_SPECS."""
    matches = match_specs(read_scored_readings(spark, data_dir), RANGE_SPECS)
    return matches.select("spec_name", "result_id", *SET_KEY, "prediction")


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 scored rows of each result set for manual inspection."""
    preview = top_n_per_group(
        read_scored_readings(spark, data_dir), SET_KEY, ["result_id"], "pos"
    )
    return preview.select(*SET_KEY, "pos", "result_id", *WIRE_FIELDS, "prediction")


def answer_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged range request and count its matches per cluster."""
    request_log = read_table(spark, data_dir, "api_requests")
    return requests.answer_ranges(request_log, read_scored_readings(spark, data_dir))


def answer_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged weather request and count its matches per device."""
    request_log = read_table(spark, data_dir, "api_requests")
    return requests.answer_weather(request_log, read_scored_readings(spark, data_dir))


def answer_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged listing request and count the stored rows that it returns."""
    request_log = read_table(spark, data_dir, "api_requests")
    return requests.answer_listings(request_log, read_scored_readings(spark, data_dir))


def approx_weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact fleet-wide weather summary and use it to estimate matches per request."""
    summary = weather_grid.summarize_weather(
        filter_weather_readings(read_scored_readings(spark, data_dir))
    )
    summary = write_table(summary, new_temp_path(spark, "weather-summary"))
    parsed_requests = requests.parse_weather_requests(
        read_table(spark, data_dir, "api_requests")
    )
    estimates = weather_grid.estimate_matches(
        parsed_requests.filter(F.isnull("verdict")), summary
    )
    return estimates.select("request_id", "n_total", "est_matches")


def rank_places_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (site, device) pairs by how often their stored readings match the target weather."""
    return rank_places(read_scored_readings(spark, data_dir), TARGET_RANGES)
