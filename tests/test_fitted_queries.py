"""Check model-fitting queries against brute-force implementations on the same points."""

import numpy as np
import pandas as pd
import pytest

from sitepulse.plans import common_sql, live, training
from tests import brute_force
from tests.brute_force import (
    FEATURE_COLUMNS,
    check_model,
    to_feature_matrix,
    find_nearest_centers,
    select,
)
from tests.support import run_sql


@pytest.fixture
def points(data_dir):
    return select(data_dir, "SELECT * FROM points")


@pytest.fixture
def site_centers(data_dir):
    models = select(
        data_dir, "SELECT * FROM site_models SEMI JOIN points USING (site_id)"
    )
    return {model.site_id: np.vstack(model.centers) for model in models.itertuples()}


@pytest.fixture
def newest_centers(data_dir):
    return np.vstack(select(data_dir, "SELECT * FROM newest_model").centers[0])


def check_group_models(
    models: pd.DataFrame, points: pd.DataFrame, keys: list[str]
) -> list[float]:
    models_by_key = dict(list(models.groupby(keys)))
    groups = dict(list(points.groupby(keys)))
    assert models_by_key.keys() == groups.keys()
    return [
        check_model(models_by_key[key], to_feature_matrix(group))
        for key, group in groups.items()
    ]


def test_fleet_model(spark, data_dir, points):
    model = training.fit_fleet_clusters(spark, data_dir).toPandas()
    assert check_model(model, to_feature_matrix(points)) <= 0.01


def test_temperature_band_is_scored_with_fleet_model(spark, data_dir, points):
    band = training.clusters_for_temperature_band(spark, data_dir).toPandas()
    band = band.sort_values("reading_id")
    expected = points[points.temp.between(22, np.float32(22.1))].sort_values(
        "reading_id"
    )
    assert list(band.reading_id) == list(expected.reading_id)

    centers = to_feature_matrix(
        training.fit_fleet_clusters(spark, data_dir).orderBy("cluster_no").toPandas()
    )
    assert list(band.prediction) == list(
        find_nearest_centers(to_feature_matrix(expected), centers)[0]
    )
    assert band.filter(like="center_").to_numpy() == pytest.approx(
        centers[band.prediction]
    )


def test_fleet_generations(spark, data_dir, points):
    batches = (
        points.groupby(["site_id", "batch_no"])
        .landed_at.agg(["min", "size"])
        .reset_index()
    )
    running_totals = batches.sort_values(["min", "site_id", "batch_no"])[
        "size"
    ].cumsum()
    batches["generation"] = "model_" + (-(-3 * running_totals // len(points))).astype(
        str
    )
    models = training.fit_fleet_generations(spark, data_dir).toPandas()
    assert (
        max(check_group_models(models, points.merge(batches), ["generation"])) <= 0.01
    )


def test_model_per_batch_skips_batches_with_an_infinite_measure(spark, data_dir):
    fittable_points = select(
        data_dir, "SELECT * FROM points NATURAL JOIN routes WHERE fittable"
    )
    models = training.per_batch_models(spark, data_dir).toPandas()
    assert (
        max(check_group_models(models, fittable_points, ["site_id", "batch_no"]))
        <= 0.05
    )


def test_model_per_device(spark, data_dir, points):
    models = training.fit_device_clusters(spark, data_dir).toPandas()
    assert max(check_group_models(models, points, ["device"])) <= 0.05


def test_refit_history_has_cumulative_fit_per_routed_batch(spark, data_dir):
    routed = select(
        data_dir,
        "SELECT * FROM points NATURAL JOIN routes WHERE fittable AND generation NOTNULL",
    )
    refits = training.refit_quality_history(spark, data_dir).toPandas()
    keys = ["site_id", "generation", "batch_no"]
    assert refits.groupby(keys).groups.keys() == routed.groupby(keys).groups.keys()
    for (site, generation, batch_no), model in refits.groupby(keys):
        group = routed[(routed.site_id == site) & (routed.generation == generation)]
        cumulative = to_feature_matrix(group[group.batch_no <= batch_no])
        assert (
            check_model(model, cumulative, check_silhouette=len(cumulative) < 2000)
            <= 0.05
        )


def test_scaled_model_is_fitted_on_standardized_points(spark, data_dir, points):
    model = training.fit_scaled_clusters(spark, data_dir).toPandas()
    mean = to_feature_matrix(points).mean(axis=0)
    std = to_feature_matrix(points).std(axis=0)
    model[FEATURE_COLUMNS] = (to_feature_matrix(model) - mean) / std
    assert check_model(model, (to_feature_matrix(points) - mean) / std) <= 0.01


def test_cluster_count_with_the_best_silhouette_is_chosen(spark, data_dir, points):
    models = training.choose_cluster_count(spark, data_dir).toPandas()
    assert set(models.k) == {2, 3, 4, 5, 6}
    for k, model in models.groupby("k"):
        assert (
            check_model(
                model, to_feature_matrix(points), k, check_silhouette=len(points) < 2000
            )
            <= 0.05
        )
    assert list(models.chosen) == list(models.k == models.k[models.silhouette.idxmax()])


def test_model_fitted_on_sample_is_evaluated_on_all_points(spark, data_dir, points):
    model = training.fit_clusters_on_sample(spark, data_dir).toPandas()
    assert set(model.n_sampled) == {min(15000, len(points))}
    assert check_model(model, to_feature_matrix(points)) <= 0.05


def test_fleet_refit_matches_lloyd_from_saved_centers(
    spark, data_dir, points, newest_centers
):
    model = (
        training.refine_fleet_centers(spark, data_dir).orderBy("cluster_no").toPandas()
    )
    centers, iterations = brute_force.run_lloyd(
        to_feature_matrix(points), newest_centers
    )
    labels, costs = find_nearest_centers(to_feature_matrix(points), centers)
    assert to_feature_matrix(model) == pytest.approx(centers)
    assert set(model.n_rounds) == {iterations}
    assert list(model.n_points) == list(np.bincount(labels, minlength=len(centers)))
    assert list(model.cost) == pytest.approx(np.bincount(labels, costs, len(centers)))


def test_site_refits_converge_independently(spark, data_dir, points, site_centers):
    models = (
        training.refine_site_centers(spark, data_dir).orderBy("cluster_no").toPandas()
    )
    assert set(models.site_id) == site_centers.keys()
    for site, model in models.groupby("site_id"):
        features = to_feature_matrix(points[points.site_id == site])
        centers, iterations = brute_force.run_lloyd(features, site_centers[site])
        assert to_feature_matrix(model) == pytest.approx(centers)
        assert set(model.n_rounds) == {iterations}
        sizes = np.bincount(
            find_nearest_centers(features, centers)[0], minlength=len(centers)
        )
        assert list(model.n_points) == list(sizes)


def test_online_centers_are_updated_in_batch_order(
    spark, data_dir, points, site_centers
):
    states = (
        live.stream_online_centers(spark, data_dir).orderBy("cluster_no").toPandas()
    )
    assert set(states.site_id) == site_centers.keys()
    for site, state in states.groupby("site_id"):
        batches = [
            to_feature_matrix(batch)
            for _, batch in points[points.site_id == site].groupby("batch_no")
        ]
        centers, sizes = brute_force.run_online_kmeans(batches, site_centers[site])
        assert to_feature_matrix(state) == pytest.approx(centers)
        assert list(state.n_points) == list(sizes)


def test_boxes_partition_plane_and_predict_cluster_labels(
    spark, data_dir, points, newest_centers
):
    boxes = training.learn_cluster_ranges(spark, data_dir).toPandas()
    boxes = boxes.fillna({name: np.inf if "max" in name else -np.inf for name in boxes})
    labels = find_nearest_centers(to_feature_matrix(points), newest_centers)[0]

    def is_in_box(box, temp: np.ndarray, humidity: np.ndarray) -> np.ndarray:
        in_temp_range = (box.temp_above < temp) & (temp <= box.temp_max)
        return (
            in_temp_range
            & (box.humidity_above < humidity)
            & (humidity <= box.humidity_max)
        )

    random_points = np.random.default_rng(0).uniform(-20, 120, (2, 50_000))
    assert set(sum(is_in_box(box, *random_points) for box in boxes.itertuples())) == {1}
    for box in boxes.itertuples():
        counts = np.bincount(
            labels[is_in_box(box, *points[["temp", "humidity"]].to_numpy(float).T)]
        )
        assert box.n_points == counts.sum()
        assert (box.prediction, box.n_correct) == (counts.argmax(), counts.max())
    assert sorted(boxes.box_no) == list(range(1, len(boxes) + 1)) and len(boxes) <= 16
    assert set(boxes.n_total) == {len(points)}
    assert boxes.n_correct.sum() >= 0.95 * len(points)


def test_trained_generations_contain_routed_readings_with_valid_clusters(
    spark, data_dir
):
    routed_sql = common_sql.build_query(
        common_sql.FILE_READINGS,
        """in_order AS (
            SELECT file_readings.*, dense_rank() OVER (ORDER BY modified_at, file_id) AS batch_no
            FROM file_readings JOIN batch_files USING (file_id))""",
        common_sql.typed("in_order"),
        common_sql.ROUTES,
        f"""SELECT file_id, pos, site_id, generation, device, {common_sql.MEASURE_COLUMNS_SQL}
            FROM points NATURAL JOIN routes WHERE fittable AND generation NOTNULL ORDER BY 1, 2""",
    )
    trained = training.train_generations_stream(spark, data_dir)
    results = trained.orderBy("file_id", "pos").toPandas()
    pd.testing.assert_frame_equal(
        results.iloc[:, :-2], run_sql(routed_sql, data_dir).to_pandas()
    )

    for _, result_set in results.groupby(["site_id", "generation"]):
        features, labels = (
            to_feature_matrix(result_set),
            result_set.prediction.to_numpy(),
        )
        assert set(labels) == set(range(min(3, len(np.unique(features, axis=0)))))
        centers = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        assert (
            find_nearest_centers(features, centers)[1].sum()
            >= 0.95 * ((features - centers[labels]) ** 2).sum()
        )
        assert centers.tolist() == sorted(centers.tolist())
        expected = np.float64(brute_force.silhouette(features, labels))
        assert result_set.silhouette.to_numpy() == pytest.approx(expected, nan_ok=True)


def test_backlog_scores_and_listing_match_trained_generations(spark, odd_tables):
    trained = training.train_generations_stream(spark, odd_tables).toPandas()
    value_cols = ["site_id", "generation", *FEATURE_COLUMNS, "prediction"]
    listing = training.list_trained_results(spark, odd_tables).toPandas()
    assert sorted(listing[value_cols].values.tolist()) == sorted(
        trained[value_cols].values.tolist()
    )
    assert (
        listing.filter(like="feature_").to_numpy().tolist()
        == to_feature_matrix(listing).tolist()
    )

    scores = training.train_and_score_backlog(spark, odd_tables).toPandas()
    all_points_sql = common_sql.build_query(
        common_sql.FILE_READINGS,
        common_sql.typed("file_readings"),
        "SELECT * FROM points",
    )
    assert len(scores) == run_sql(all_points_sql, odd_tables).num_rows
    latest = trained[
        trained.generation == trained.groupby("site_id").generation.transform("max")
    ]
    columns = ["file_id", "pos", "generation", "prediction"]
    train_scores = scores[scores.trained_on]
    assert sorted(train_scores[columns].values.tolist()) == sorted(
        latest[columns].values.tolist()
    )
    assert list(scores.prediction.notna()) == list(scores.site_id.isin(trained.site_id))
