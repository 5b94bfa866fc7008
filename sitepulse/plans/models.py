"""Queries that store, apply and evaluate saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.geometry import center_to_columns
from sitepulse.operators import model_reports, scoring
from sitepulse.operators.cluster_reports import top_n_per_group
from sitepulse.operators.models import compute_center_drift, describe_models
from sitepulse.operators.prepare import cast_measures, device_points, points
from sitepulse.plans.common import read_sensor_readings, create_store, saved_models
from sitepulse.schema import MEASURES, PLACE_KEY, SET_KEY
from sitepulse.sources.model_folders import export_models, read_spark_ml_models
from sitepulse.sources.model_store import MODELS, upsert_models
from sitepulse.sources.tables import write_table
from sitepulse.workspace import new_temp_path

OUTLIERS_PER_SITE = 20


def store_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all model versions in two loads and return the centers of the current models."""
    versions = saved_models(spark, data_dir)
    in_first_load = (
        F.col("model_id")
        <= versions.agg(F.percentile_approx("model_id", 0.5)).first()[0]
    )
    store = create_store(spark, "models")
    for predicate in (in_first_load, ~in_first_load):
        upsert_models(store, versions.filter(predicate))
    return (
        store.read(MODELS)
        .select("*", F.posexplode("centers").alias("cluster_no", "center"))
        .select(
            *SET_KEY,
            "cluster_no",
            "model_id",
            "saved_at",
            *center_to_columns(F.col("center"))
        )
    )


def exchange_model_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all usable models in Spark ML format, reimport them and return their centers."""
    export_dir = new_temp_path(spark, "model-folders")
    export_models(saved_models(spark, data_dir), export_dir)
    imported = write_table(
        read_spark_ml_models(spark, export_dir), new_temp_path(spark, "imported")
    )
    exploded_centers = F.posexplode("centers").alias("cluster_no", "center")
    param_cols = "k", "seed", "max_iter", "tol"
    return (
        describe_models(imported, kept=["centers"])
        .select("*", exploded_centers)
        .select(
            "model_id",
            "cluster_no",
            *SET_KEY,
            *center_to_columns(F.col("center")),
            *param_cols
        )
    )


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every saved model with its effective training parameters."""
    return describe_models(saved_models(spark, data_dir))


def center_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each site's cluster centers between consecutive model versions."""
    return compute_center_drift(saved_models(spark, data_dir))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full reading history with the single latest model across all sites."""
    scored = scoring.score_with_latest_model(
        points(read_sensor_readings(spark, data_dir)), saved_models(spark, data_dir)
    )
    return scored.select(
        "reading_id", *PLACE_KEY, "model_id", "prediction", "sq_distance"
    )


def fill_from_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incomplete readings on available measures; impute the rest from the nearest center."""
    imputed = scoring.impute_from_centers(
        cast_measures(read_sensor_readings(spark, data_dir)),
        saved_models(spark, data_dir),
    )
    return imputed.select("reading_id", "model_id", "prediction", *MEASURES, "n_filled")


def farthest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 20 outliers by distance to the nearest center of its latest model."""
    scored = scoring.score_with_site_models(
        points(read_sensor_readings(spark, data_dir)), saved_models(spark, data_dir)
    ).withColumn("distance", F.sqrt("sq_distance"))
    order_cols = [F.desc("distance"), "reading_id"]
    outliers = top_n_per_group(
        scored, ["site_id"], order_cols, "rank_no", OUTLIERS_PER_SITE
    )
    reading_cols = "reading_id", "ts", "device", "humidity", "temp"
    return outliers.select(
        "site_id", "rank_no", *reading_cols, "prediction", "distance"
    )


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between consecutive readings per device, using the latest model."""
    scored = scoring.score_with_latest_model(
        device_points(read_sensor_readings(spark, data_dir)),
        saved_models(spark, data_dir),
    )
    return model_reports.count_transitions(scored)


def generation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clustering agreement on each site's readings for every pair of its generations."""
    return model_reports.compare_generations(
        points(read_sensor_readings(spark, data_dir)), saved_models(spark, data_dir)
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error on readings ingested since it was saved, by model age in days."""
    return model_reports.errors_by_model_age(
        read_sensor_readings(spark, data_dir), saved_models(spark, data_dir)
    )
