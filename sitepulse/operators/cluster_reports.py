"""Cluster reports computed from stored results, without requiring the fitted models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.numbers import variance
from sitepulse.operators.prepare import drop_null_devices, has_finite_measures
from sitepulse.schema import FLAGS, MEASURES, SET_KEY
from sitepulse.workspace import checkpoint, lookup

PREVIEW_ROWS = 20

_CLUSTER_KEY = [*SET_KEY, "prediction"]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    n: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle too, so a task sends at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def renumber_by_center(results: DataFrame) -> DataFrame:
    """Add ``new_prediction``, the zero-based rank of the cluster's mean within its result set."""
    centers = (
        results.filter(has_finite_measures())
        .groupBy(*_CLUSTER_KEY)
        .agg(*(F.avg(name).alias(name) for name in MEASURES))
    )
    rank = F.row_number().over(
        Window.partitionBy(*SET_KEY).orderBy(*MEASURES, "prediction")
    )
    label_mapping = centers.select(*_CLUSTER_KEY, (rank - 1).alias("new_prediction"))
    return results.join(lookup(label_mapping), _CLUSTER_KEY, "left")


def profile_clusters(results: DataFrame) -> DataFrame:
    """Compute each cluster's size, device count, means, temp/humidity ranges and flag shares."""
    profiles = (
        results.filter(has_finite_measures())
        .groupBy(*_CLUSTER_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.count("*").alias("point_share"),
            F.count_distinct("device").alias("n_devices"),
            *(F.avg(name).alias(name) for name in MEASURES),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.min("humidity").alias("min_humidity"),
            F.max("humidity").alias("max_humidity"),
            *(
                F.avg((F.col(flag) == 1).cast("int")).alias(f"{flag}_share")
                for flag in FLAGS
            ),
        )
    )
    set_size = F.sum("n_points").over(Window.partitionBy(*SET_KEY))
    return profiles.withColumn("point_share", F.col("n_points") / set_size)


def get_dominant_clusters(results: DataFrame) -> DataFrame:
    """Return each device's most frequent cluster, with their overlap as a share of each."""
    counts = checkpoint(
        drop_null_devices(results).groupBy(*_CLUSTER_KEY, "device").count()
    )
    cluster_sizes = counts.groupBy(*_CLUSTER_KEY).agg(
        F.sum("count").alias("cluster_size")
    )
    device_stats = counts.groupBy(*SET_KEY, "device").agg(
        F.sum("count").alias("n_readings"),
        F.count("*").alias("n_clusters"),
        F.min_by("prediction", F.struct(-F.col("count"), "prediction")).alias(
            "prediction"
        ),
        F.max("count").alias("in_main"),
    )
    return device_stats.join(lookup(cluster_sizes), _CLUSTER_KEY).select(
        *SET_KEY,
        "device",
        "n_readings",
        "n_clusters",
        F.col("prediction").alias("main_cluster"),
        (F.col("in_main") / F.col("n_readings")).alias("main_share"),
        (F.col("in_main") / F.col("cluster_size")).alias("share_of_cluster"),
    )


def variance_by_measure(results: DataFrame) -> DataFrame:
    """Compute each measure's variance, share of the total and between-cluster share per set."""
    moments = (
        F.struct(
            F.lit(name).alias("measure"),
            F.avg(name).alias("mean"),
            variance(name).alias("var"),
        )
        for name in MEASURES
    )
    cluster_stats = (
        results.filter(has_finite_measures())
        .groupBy(*_CLUSTER_KEY)
        .agg(F.count("*").alias("size"), F.array(*moments).alias("moments"))
        .repartition(*SET_KEY)
        .select(*SET_KEY, "size", F.inline("moments"))
    )
    window = Window.partitionBy(*SET_KEY, "measure")
    size = F.col("size")
    # Subtract the minimum mean so that equal means give exactly zero between-cluster variance.
    shifted = cluster_stats.withColumn(
        "mean", F.col("mean") - F.min("mean").over(window)
    )
    grand_mean = F.sum(size * F.col("mean")).over(window) / F.sum(size).over(window)
    between_var = F.sum(size * F.pow("gap", 2)) / F.sum(size)
    within_var = F.sum(size * F.col("var")) / F.sum(size)
    variances = (
        shifted.withColumn("gap", F.col("mean") - grand_mean)
        .groupBy(*SET_KEY, "measure")
        .agg(
            (between_var + within_var).alias("measure_variance"),
            between_var.alias("between"),
        )
    )
    total_var = F.sum("measure_variance").over(Window.partitionBy(*SET_KEY))
    return variances.select(
        *SET_KEY,
        "measure",
        "measure_variance",
        F.try_divide("measure_variance", total_var).alias("variance_share"),
        F.try_divide("between", "measure_variance").alias("explained_share"),
    )


def summarize_sets(results: DataFrame, keys: Sequence[str] = SET_KEY) -> DataFrame:
    """Compute each result set's row, device and cluster counts and its mean finite temperature."""
    finite_temp = F.when(has_finite_measures(["temp"]), F.col("temp"))
    partial_aggs = results.groupBy(*keys, "device", "prediction").agg(
        F.count("*").alias("n_rows"),
        F.sum(finite_temp).alias("temp_sum"),
        F.count(finite_temp).alias("n_temps"),
    )
    return partial_aggs.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("device").alias("n_devices"),
        F.count_distinct("prediction").alias("n_clusters"),
        F.try_divide(F.sum("temp_sum"), F.sum("n_temps")).alias("mean_temp"),
    )
