"""Validate, select and compare saved model versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.geometry import (
    center_to_columns,
    distances_to_centers,
    array_argmin,
)
from sitepulse.functions.json_text import parse_object
from sitepulse.functions.numbers import is_finite
from sitepulse.functions.times import from_epoch_millis
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.operators.ordered import with_previous_value
from sitepulse.schema import MEASURES

VERSION_ORDER = ("saved_at", "model_id")

# Maps each catalog column to its Spark ML metadata key and data type.
PARAMETERS = {
    "k": ("k", "int"),
    "seed": ("seed", "bigint"),
    "max_iter": ("maxIter", "int"),
    "tol": ("tol", "double"),
    "init_mode": ("initMode", "string"),
    "distance_measure": ("distanceMeasure", "string"),
}


def is_usable() -> Column:
    """Check that a model has centers and that each consists of five finite numbers."""
    centers_valid = F.forall(
        "centers",
        lambda center: (F.size(center) == len(MEASURES)) & F.forall(center, is_finite),
    )
    return F.coalesce((F.size("centers") > 0) & centers_valid, F.lit(False))


def usable_models(models: DataFrame) -> DataFrame:
    return models.filter(is_usable())


def get_latest_models(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest usable model per key, or at most one model if ``keys`` is empty."""
    if not keys:
        return usable_models(models).orderBy(*map(F.desc, VERSION_ORDER)).limit(1)
    version = F.struct(*(name for name in models.columns if name not in keys))
    latest = F.max_by(version, F.struct(*VERSION_ORDER)).alias("newest")
    return usable_models(models).groupBy(*keys).agg(latest).select(*keys, "newest.*")


def get_max_cluster_count(models: DataFrame, column: str = "centers") -> int:
    """Return the maximum number of clusters in any model."""
    return models.agg(F.max(F.size(column))).first()[0] or 0


def describe_models(models: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Return each model with its effective parameters, using defaults for any that are unset."""
    params_schema = (
        f"struct<{', '.join(f'{key}: string' for key, _ in PARAMETERS.values())}>"
    )
    schema = f"struct<uid: string, timestamp: string, paramMap: {params_schema}, defaultParamMap: {params_schema}>"
    metadata = F.col("metadata")
    parsed_df = with_materialized_columns(
        models, {"metadata": parse_object(F.col("metadata_json"), schema)}
    )
    return parsed_df.select(
        "model_id",
        "site_id",
        "generation",
        metadata.isNotNull().alias("readable"),
        metadata.uid.alias("uid"),
        from_epoch_millis(metadata.timestamp.try_cast("bigint")).alias("written_at"),
        *(
            F.coalesce(metadata.paramMap[key], metadata.defaultParamMap[key])
            .try_cast(data_type)
            .alias(name)
            for name, (key, data_type) in PARAMETERS.items()
        ),
        F.coalesce(F.array_size("centers"), F.lit(0)).alias("n_centers"),
        is_usable().alias("usable"),
        *kept,
    )


def compute_center_drift(models: DataFrame) -> DataFrame:
    """Match each center to the nearest one in its site's previous model and report the distance."""
    versions = usable_models(models).drop("metadata_json")
    model_struct = F.struct("model_id", "centers")
    centers = (
        with_previous_value(
            versions, ["site_id"], VERSION_ORDER, model_struct, "previous"
        )
        .filter(F.col("previous").isNotNull())
        .select("*", F.posexplode("centers").alias("cluster_no", "center"))
        .select("*", *center_to_columns(F.col("center")))
        .withColumn("distances", distances_to_centers("previous.centers"))
    )
    return centers.select(
        "model_id",
        "cluster_no",
        "site_id",
        "generation",
        F.col("previous.model_id").alias("previous_model_id"),
        array_argmin(F.col("distances")).alias("previous_cluster_no"),
        F.sqrt(F.array_min("distances")).alias("distance"),
    )
