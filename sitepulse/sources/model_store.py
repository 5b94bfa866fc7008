"""Store models as table rows, so that millions can be saved, loaded and joined in bulk."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.lloyd import KMeansParams
from sitepulse.operators.models import VERSION_ORDER, get_latest_models
from sitepulse.schema import SET_KEY, TABLE_SCHEMAS
from sitepulse.sources.deliveries import DeliveryStore, Table
from sitepulse.sources.tables import write_table

# One current model per site and generation, using the ``saved_models`` schema.
MODELS = Table("models", TABLE_SCHEMAS["saved_models"], keys=SET_KEY)


def metadata_json(params: KMeansParams, init_mode: str = "k-means||") -> Column:
    """Return the training parameters as a JSON literal with Spark ML's metadata keys."""
    param_map = {
        "k": params.k,
        "seed": params.seed,
        "maxIter": params.max_iterations,
        "tol": params.tolerance,
        "initMode": init_mode,
        "distanceMeasure": "euclidean",
    }
    return F.lit(json.dumps({"class": "sitepulse.KMeans", "paramMap": param_map}))


def save_fitted_models(
    models: DataFrame,
    path: str,
    params: KMeansParams = KMeansParams(),
    init_mode: str = "k-means||",
) -> DataFrame:
    """Write fitted models with their parameters to a new table and read them back."""
    return write_table(
        models.withColumn("metadata_json", metadata_json(params, init_mode)), path
    )


def upsert_models(store: DeliveryStore, versions: DataFrame) -> None:
    """Upsert the latest usable model per site and generation, replacing only older versions."""
    version = F.struct(*VERSION_ORDER)
    current_df = store.read(MODELS).select(*SET_KEY, version.alias("current"))
    updates_df = (
        get_latest_models(versions, SET_KEY)
        .join(current_df, list(SET_KEY), "left")
        .filter(F.isnull("current") | (version > F.col("current")))
    )
    with store.delivery() as delivery:
        delivery.write(MODELS, updates_df)
