"""Reports that evaluate saved models against readings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.geometry import distances_to_centers, array_argmin
from sitepulse.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from sitepulse.operators import prepare
from sitepulse.operators.blocks import block_udf, pack_groups
from sitepulse.operators.lloyd import to_point_matrix, squared_distances
from sitepulse.operators.models import (
    get_max_cluster_count,
    get_latest_models,
    usable_models,
)
from sitepulse.operators.ordered import with_previous_value
from sitepulse.schema import MEASURES, SET_KEY
from sitepulse.workspace import checkpoint, lookup

# Backtest block sizes: each UDF call scores this many points against this many of a site's models.
_BLOCK_POINTS = 8192
_BLOCK_MODELS = 512


def compare_generations(points: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the Rand index (Rand, 1971) for each pair of a site's generations on its points.

    The index is derived from a contingency table to avoid enumerating pairs of points.
    """
    latest_models = get_latest_models(models.drop("metadata_json"), SET_KEY)
    models_a, models_b = (
        latest_models.select("site_id", "generation", "centers").toDF(
            "site_id", f"generation_{side}", f"centers_{side}"
        )
        for side in "ab"
    )
    model_pairs = models_a.join(models_b, "site_id").filter(
        F.col("generation_a") < F.col("generation_b")
    )
    pair_key = ["site_id", "generation_a", "generation_b"]
    n_centers = get_max_cluster_count(models)
    contingency_df = (
        points.join(lookup(model_pairs), "site_id")
        .withColumns(
            {side: distances_to_centers(f"centers_{side}", n_centers) for side in "ab"}
        )
        .withColumns({side: array_argmin(F.col(side)) for side in "ab"})
        .groupBy(*pair_key, "a", "b")
        .count()
        .repartition(*pair_key)
    )
    # Two points are a disagreement if they share a cluster in exactly one of the two models.
    count = F.col("count")
    size_a, size_b = (
        F.sum(count).over(Window.partitionBy(*pair_key, side)) for side in "ab"
    )
    pair_stats = (
        contingency_df.withColumn(
            "disagreeing", (size_a + size_b - 2 * count).cast("double")
        )
        .groupBy(*pair_key)
        .agg(
            F.sum(count).alias("n_points"),
            F.sum(count * F.col("disagreeing")).alias("disagreements"),
            F.sum(F.when(F.col("a") == F.col("b"), count).otherwise(0)).alias(
                "same_number"
            ),
        )
    )
    n_points = F.col("n_points")
    return pair_stats.filter(n_points > 1).select(
        *pair_key,
        n_points,
        (1 - F.col("disagreements") / n_points / (n_points - 1)).alias("rand_index"),
        (F.col("same_number") / n_points).alias("same_number_share"),
    )


def errors_by_model_age(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's squared error on its site's later raw readings, by age in whole days.

    Point blocks are joined to model blocks and pre-aggregated per model and day. This distributes
    a large site across many tasks and avoids materializing a row per point-model pair.
    """
    landed = epoch_micros("landed_at").alias("landed")
    points = prepare.points(readings.select("reading_id", "site_id", landed, *MEASURES))
    versions = usable_models(models).select(
        "model_id", *SET_KEY, "centers", epoch_micros("saved_at").alias("saved")
    )
    point_blocks = pack_groups(
        points,
        ["site_id"],
        ["landed", *MEASURES],
        _BLOCK_POINTS,
        "points",
        census=readings,
    )
    model_blocks = pack_groups(
        versions, ["site_id"], versions.columns, _BLOCK_MODELS, "models"
    )
    sum_errors_udf = block_udf(
        _sum_squared_errors,
        "array<struct<model_id bigint, generation string, age_days int, n bigint, total double, "
        "worst double>>",
    )
    return (
        point_blocks.join(lookup(model_blocks), "site_id")
        .select("site_id", F.inline(sum_errors_udf("points", "models")))
        .groupBy("model_id", "age_days", *SET_KEY)
        .agg(
            F.sum("n").alias("n_points"),
            (F.sum("total") / F.sum("n")).alias("mean_error"),
            F.max("worst").alias("max_error"),
        )
    )


def _sum_squared_errors(block: pa.RecordBatch, models: pa.RecordBatch) -> list[tuple]:
    block = block.sort_by("landed")
    points = to_point_matrix(block)
    landed = block["landed"].to_numpy()
    rows = []
    for model in models.to_pylist():
        start = landed.searchsorted(model["saved"])
        errors = squared_distances(points[:, start:], np.array(model["centers"])).min(
            axis=0
        )
        ages = (landed[start:] - model["saved"]) // (
            SECONDS_PER_DAY * MICROS_PER_SECOND
        )
        day_starts = np.flatnonzero(np.diff(ages, prepend=-1))
        model_key = model["model_id"], model["generation"]
        for age, day_errors in zip(ages[day_starts], np.split(errors, day_starts[1:])):
            rows.append(
                (*model_key, age, len(day_errors), day_errors.sum(), day_errors.max())
            )
    return rows


def count_transitions(scored_df: DataFrame) -> DataFrame:
    """Count each device's cluster transitions between consecutive points in event-time order."""
    order = ["second", "reading_id"]
    assignments = checkpoint(
        scored_df.select("device", *order, F.col("prediction").alias("to_cluster"))
    )
    transitions = (
        with_previous_value(
            assignments, ["device"], order, F.col("to_cluster"), "from_cluster"
        )
        .filter(F.col("from_cluster").isNotNull())
        .groupBy("device", "from_cluster", "to_cluster")
        .agg(F.count("*").alias("n_steps"))
    )
    n_outgoing = F.sum("n_steps").over(Window.partitionBy("device", "from_cluster"))
    return transitions.withColumn("step_share", F.col("n_steps") / n_outgoing)
