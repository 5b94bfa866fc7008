"""Archive of typed results whose original models are unavailable. Supports deletes by device."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.kmeans import fit_groups
from sitepulse.operators.lloyd import MODEL_SCHEMA, KMeansParams
from sitepulse.operators.prepare import has_finite_measures
from sitepulse.operators.scoring import score_with_models
from sitepulse.schema import MEASURES, SET_KEY, TABLE_SCHEMAS
from sitepulse.sources.deliveries import DeliveryStore, Table
from sitepulse.workspace import checkpoint, apply_join_hint

# A row with a null result_id only marks its result set as overwritten, possibly with no rows.
ARCHIVE = Table("archive", TABLE_SCHEMAS["scored_readings"], keys=SET_KEY)
# numbers[i] is the cluster number of centers[i].
REFITTED = Table(
    "refitted",
    f"site_id bigint, generation string, numbers array<int>, {MODEL_SCHEMA}",
    SET_KEY,
)


def archive_results(store: DeliveryStore, results: DataFrame) -> None:
    """Write the results to the archive, overwriting the result sets they belong to."""
    with store.delivery() as delivery:
        delivery.write(ARCHIVE, results)


def read_archive(store: DeliveryStore) -> DataFrame:
    """Return the current rows, each with the ``delivery`` that last wrote its result set."""
    return (
        store.read_with_origin(ARCHIVE)
        .filter(F.isnotnull("result_id"))
        .drop("stored_in")
    )


def withdraw_devices(
    store: DeliveryStore, devices: Sequence[str], params: KMeansParams = KMeansParams()
) -> None:
    """Delete the devices' rows, then refit and rescore only the affected result sets.

    Each fit is initialized from the stored cluster means and preserves cluster numbers. Rows with
    missing or non-finite measures get a null prediction. The operation is idempotent.
    """
    keys = list(SET_KEY)
    results = read_archive(store).drop("delivery")
    should_delete = F.coalesce(F.col("device").isin(*devices), F.lit(False))
    affected_sets = checkpoint(results.filter(should_delete).select(keys).distinct())
    if affected_sets.isEmpty():
        return
    remaining_rows = checkpoint(
        results.filter(~should_delete).join(
            apply_join_hint(affected_sets), keys, "left_semi"
        )
    )
    points = remaining_rows.filter(has_finite_measures())

    sorted_clusters = F.sort_array(F.collect_list(F.struct("prediction", "center")))
    initial_models = checkpoint(
        points.groupBy(*keys, "prediction")
        .agg(F.array(*map(F.avg, MEASURES)).alias("center"))
        .groupBy(keys)
        .agg(
            sorted_clusters.prediction.alias("numbers"),
            sorted_clusters.center.alias("centers"),
        )
    )
    fitted = fit_groups(
        points.select(*keys, "result_id", *MEASURES), keys, params, initial_models
    )
    models = checkpoint(fitted.join(initial_models.drop("centers"), keys))
    scored = score_with_models(points, models.select(*keys, "numbers", "centers"), keys)
    updated_results = scored.withColumn("prediction", F.get("numbers", "prediction"))
    for unscored in (
        remaining_rows.filter(~has_finite_measures()).drop("prediction"),
        affected_sets,
    ):
        updated_results = updated_results.unionByName(
            unscored, allowMissingColumns=True
        )
    with store.delivery() as delivery:
        delivery.write(ARCHIVE, updated_results)
        delivery.write(REFITTED, models)
