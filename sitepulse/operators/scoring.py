"""Assign readings to their nearest cluster center."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.geometry import (
    SQUARED_DISTANCE,
    SQUARED_DISTANCE_IGNORE_NULLS,
    distances_to_centers,
    array_argmin,
)
from sitepulse.functions.numbers import count_true, is_finite
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.operators.models import (
    get_max_cluster_count,
    get_latest_models,
    usable_models,
)
from sitepulse.operators.ordered import with_previous_value
from sitepulse.operators.prepare import has_finite_measures
from sitepulse.schema import MEASURES
from sitepulse.workspace import checkpoint, apply_join_hint


def with_nearest_center(
    df: DataFrame, max_centers: int | None = None, distance: str = SQUARED_DISTANCE
) -> DataFrame:
    """Add the nearest center's index as ``prediction`` and its distance as ``sq_distance``.

    Expects the measure columns and a ``centers`` array with at most ``max_centers`` elements.
    """
    distances = F.col("_distances")
    return (
        df.withColumn(
            "_distances", distances_to_centers("centers", max_centers, distance)
        )
        .withColumns(
            {
                "prediction": array_argmin(distances),
                "sq_distance": F.array_min(distances),
            }
        )
        .drop("_distances")
    )


def score_with_model(points: DataFrame, model: DataFrame) -> DataFrame:
    """Score all points with the single model in ``model`` and add its columns.

    Returns an empty DataFrame if ``model`` is empty.
    """
    model_row = model.first()
    model_literals = {
        field.name: F.lit(model_row and model_row[field.name]).cast(
            field.dataType.simpleString()
        )
        for field in model.schema
    }
    points_with_model = points.withColumns(model_literals).filter(
        F.lit(model_row is not None)
    )
    return with_nearest_center(points_with_model, model_row and len(model_row.centers))


def score_with_models(
    points: DataFrame,
    models: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    distance: str = SQUARED_DISTANCE,
) -> DataFrame:
    """Join points to models on ``join_keys`` and score them, keeping the model columns."""
    models = checkpoint(models)
    joined = points.join(apply_join_hint(models), list(join_keys), how)
    return with_nearest_center(joined, get_max_cluster_count(models), distance)


def score_with_latest_model(points: DataFrame, versions: DataFrame) -> DataFrame:
    """Score all points with the latest usable model across all sites."""
    return score_with_model(
        points, get_latest_models(versions, []).select("model_id", "centers")
    )


def score_with_site_models(
    points: DataFrame, versions: DataFrame, distance: str = SQUARED_DISTANCE
) -> DataFrame:
    """Score each site's points with its latest usable model, dropping sites that have none."""
    latest_models = get_latest_models(versions, ["site_id"]).select(
        "site_id", "model_id", "centers"
    )
    return score_with_models(points, latest_models, ["site_id"], distance=distance)


def get_models_as_of_landing(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest usable model per ``site_id`` as of each ``landed_at``, or nulls if none.

    The as-of join unions landing and model save events into one timeline per site, so its cost is
    not multiplied by the number of model versions.
    """
    save_events = usable_models(versions).select(
        "site_id",
        F.col("saved_at").alias("landed_at"),
        F.lit(False).alias("is_landing"),
        "model_id",
        F.struct("model_id", "generation", "centers").alias("saved"),
    )
    landing_events = readings.select(
        "site_id", "landed_at", F.lit(True).alias("is_landing")
    ).distinct()
    timeline = with_previous_value(
        save_events.unionByName(landing_events, allowMissingColumns=True),
        ["site_id"],
        ["landed_at", "is_landing", "model_id"],
        F.col("saved"),
        "in_force",
    )
    return timeline.filter("is_landing").select("site_id", "landed_at", "in_force.*")


def impute_from_centers(typed_readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Score incomplete readings on finite measures and impute the rest from the nearest center."""
    finite_measures = {
        name: F.when(is_finite(name), F.col(name).cast("double")) for name in MEASURES
    }
    n_filled = count_true(~is_finite(name) for name in MEASURES)
    masked = with_materialized_columns(
        typed_readings.filter(~has_finite_measures()),
        {**finite_measures, "n_filled": n_filled},
    )
    imputable = masked.filter(F.col("n_filled") < len(MEASURES))
    scored = score_with_site_models(imputable, versions, SQUARED_DISTANCE_IGNORE_NULLS)
    center = F.col("centers")[F.col("prediction")]
    return scored.withColumns(
        {name: F.coalesce(name, center[axis]) for axis, name in enumerate(MEASURES)}
    )
