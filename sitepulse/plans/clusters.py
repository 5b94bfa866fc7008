"""Cluster profiling and evaluation queries over archived results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import cluster_reports, silhouette
from sitepulse.operators.prepare import has_finite_measures
from sitepulse.plans.common import read_scored_readings
from sitepulse.schema import SET_KEY

BORDERLINE_SILHOUETTE = 0.5


def _read_scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scored_readings(spark, data_dir).filter(has_finite_measures())


def renumber_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace arbitrary cluster labels with labels ordered by cluster center."""
    return cluster_reports.renumber_by_center(
        read_scored_readings(spark, data_dir)
    ).select(
        "result_id",
        *SET_KEY,
        F.col("prediction").alias("old_prediction"),
        "new_prediction"
    )


def silhouette_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score per result set using squared Euclidean distance."""
    return silhouette.mean_silhouette(_read_scored_points(spark, data_dir), SET_KEY)


def approx_euclidean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each result set's Euclidean silhouette, which is less sensitive to outliers."""
    scored = _read_scored_points(spark, data_dir)
    return silhouette.estimate_euclidean_silhouette(scored, SET_KEY, "result_id")


def borderline_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a low silhouette score, along with their nearest other cluster."""
    return (
        silhouette.with_silhouette(_read_scored_points(spark, data_dir), SET_KEY)
        .filter(F.col("silhouette") < BORDERLINE_SILHOUETTE)
        .select("result_id", *SET_KEY, "prediction", "neighbor", "silhouette")
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored cluster, recovering its center without the original model."""
    return cluster_reports.profile_clusters(read_scored_readings(spark, data_dir))


def device_cluster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's dominant cluster, to show whether clusters merely separate devices."""
    return cluster_reports.get_dominant_clusters(read_scored_readings(spark, data_dir))


def feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unscaled measure's share of total variance and the fraction clusters explain."""
    return cluster_reports.variance_by_measure(read_scored_readings(spark, data_dir))
