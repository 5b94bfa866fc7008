"""Tests for scoring and imputation when site models have different numbers of clusters."""

import numpy as np
import pytest

from sitepulse.operators.scoring import impute_from_centers, score_with_site_models
from tests.brute_force import find_nearest_centers
from tests.made_up_tables import PROFILES, START, as_arrow

READINGS_SCHEMA = (
    "site_id bigint, co float, humidity float, lpg float, smoke float, temp float"
)


def make_saved_models_df(spark, *models: list):
    rows = [
        (site_id, site_id, "model_1", START, None, centers)
        for site_id, centers in enumerate(models)
    ]
    return spark.createDataFrame(as_arrow("saved_models", rows))


@pytest.mark.parametrize("largest", [3, 12, 40])
def test_each_site_is_scored_with_its_own_centers_only(spark, largest):
    rng = np.random.default_rng(largest)
    models = [rng.integers(0, 3, (k, 5)).astype(float) for k in (1, 2, largest)]
    points = rng.integers(0, 3, (50, 5)).astype(float)
    rows = [
        (site_id, *point) for site_id in range(len(models)) for point in points.tolist()
    ]
    models_df = make_saved_models_df(spark, *(model.tolist() for model in models))
    for row in score_with_site_models(
        spark.createDataFrame(rows, READINGS_SCHEMA), models_df
    ).collect():
        (label,), (sq_distance,) = find_nearest_centers(
            np.array([row[1:6]]), models[row.site_id]
        )
        assert (row.prediction, row.sq_distance) == (label, sq_distance)


def test_incomplete_readings_are_imputed_from_their_site_model_centers(spark):
    rows = [(site_id, None, 50.0, None, None, float("inf")) for site_id in (0, 1)]
    models_df = make_saved_models_df(spark, PROFILES[:1], PROFILES)
    imputed_df = impute_from_centers(
        spark.createDataFrame(rows, READINGS_SCHEMA), models_df
    ).orderBy("site_id")
    assert imputed_df.select(
        "prediction", "humidity", "temp", "n_filled"
    ).collect() == [
        (0, 50.0, 19.5, 4),
        (2, 50.0, 22.0, 4),
    ]
