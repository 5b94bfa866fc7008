"""Check that approximate results stay within their stated error bounds."""

import json

import numpy as np
import pandas as pd
import pytest

from sitepulse.operators.cluster_boxes import learn_boxes
from sitepulse.operators.silhouette import estimate_euclidean_silhouette
from sitepulse.operators.sketches import QUANTILES
from sitepulse.operators.weather_grid import estimate_matches, summarize_weather
from sitepulse.plans import clusters, results, results_sql, statistics
from tests import brute_force
from tests.brute_force import FEATURE_COLUMNS, to_feature_matrix, select
from tests.support import run_sql


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    readings = select(data_dir, "SELECT * FROM typed WHERE device IS NOT NULL")
    values = readings.melt("device", FEATURE_COLUMNS, "measure")
    groups = values[np.isfinite(values.value)].groupby(["device", "measure"]).value
    rows = statistics.approx_measure_quantiles(spark, data_dir).collect()
    assert sorted((row.device, row.measure) for row in rows) == sorted(groups.groups)
    for row in rows:
        group = np.sort(groups.get_group((row.device, row.measure)).to_numpy(float))
        assert (row.n_values, row.min_value, row.max_value) == (
            len(group),
            group[0],
            group[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(group == row[name]) + 1
            assert np.abs(ranks - quantile * len(group)).min() <= 0.005 * len(group) + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    readings = select(
        data_dir,
        "SELECT landed_at::DATE AS day, site_id, device, ts FROM sensor_readings",
    ).dropna()
    rows = statistics.approx_distinct_readings(spark, data_dir).collect()
    assert sorted(row.landed_date for row in rows) == sorted(set(readings.day))
    for row in rows:
        daily = readings[readings.day == row.landed_date]
        to_date = readings[readings.day <= row.landed_date].drop(columns="day")
        exact = (
            daily.device.nunique(),
            len(daily.drop_duplicates()),
            len(to_date.drop_duplicates()),
        )
        assert row.n_rows == len(daily)
        assert row[2:] == pytest.approx(exact, rel=0.05, abs=2)


def test_euclidean_silhouette_of_small_sets_is_exact(spark, data_dir):
    result_sets = select(data_dir, "SELECT * FROM stored_points").groupby(
        ["site_id", "generation"]
    )
    rows = clusters.approx_euclidean_silhouette(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(result_sets.groups)
    for row in rows:
        points = result_sets.get_group(row[:2])
        assert (row.n_points, row.n_clusters) == (
            len(points),
            points.prediction.nunique(),
        )
        exact = brute_force.silhouette(
            to_feature_matrix(points), points.prediction, power=1
        )
        assert row.est_silhouette == pytest.approx(exact)


@pytest.mark.parametrize("outlier", [0, 1e5])
def test_sampled_euclidean_silhouette_accounts_for_outliers(spark, outlier):
    rng = np.random.default_rng(3)
    labels = rng.choice(3, 20_000, p=[0.7, 0.2995, 0.0005])
    points = rng.normal(size=(len(labels), 5)) + labels[:, None]
    points[np.flatnonzero(labels == 0)[:2], 4] += outlier
    pdf = (
        pd.DataFrame(points, columns=FEATURE_COLUMNS)
        .assign(prediction=labels, site=1)
        .reset_index()
    )
    actual = estimate_euclidean_silhouette(
        spark.createDataFrame(pdf), ["site"], "index"
    ).first()
    exact = brute_force.silhouette(points, labels, power=1)
    assert actual.est_silhouette == pytest.approx(exact, abs=0.02)


def test_weather_count_error_is_within_one_percent_of_total(spark, data_dir):
    readings = select(
        data_dir,
        """SELECT temp, humidity FROM scored_readings
           WHERE generation SIMILAR TO 'model_[123]' AND isfinite(temp) AND isfinite(humidity)""",
    )
    valid_requests = run_sql(
        f"""SELECT DISTINCT request_id, request_body FROM api_requests
            JOIN ({results_sql.ANSWER_WEATHER_REQUESTS}) USING (request_id)
            WHERE status <> 'bad_request'""",
        data_dir,
    )
    bodies = {
        row["request_id"]: json.loads(row["request_body"])
        for row in valid_requests.to_pylist()
    }
    rows = results.approx_weather_counts(spark, data_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(bodies)
    for row in rows:
        body, in_range = bodies[row.request_id], True
        for key, values in (
            ("temperature", readings.temp),
            ("humidity", readings.humidity),
        ):
            bounds = np.float32(
                [body.get(f"{key}_min", -np.inf), body.get(f"{key}_max", np.inf)]
            )
            in_range &= values.between(*bounds)
            assert bounds[0] <= bounds[1] or row.est_matches == 0
        assert row.n_total == len(readings)
        assert abs(row.est_matches - in_range.sum()) <= 0.01 * len(readings)


def test_weather_summary_handles_continuous_values_with_heavy_hitter(spark):
    rng = np.random.default_rng(5)
    readings = pd.DataFrame(
        rng.lognormal(size=(60_000, 2)), columns=["temp", "humidity"]
    )
    readings[:20_000] = 1.0
    bounds = np.sort(rng.choice(readings.temp, (300, 2, 2)), axis=2).reshape(-1, 4)
    boxes = pd.DataFrame(
        bounds, columns=["min_temp", "max_temp", "min_humidity", "max_humidity"]
    )
    summary = summarize_weather(spark.createDataFrame(readings))
    for box in estimate_matches(spark.createDataFrame(boxes), summary).collect():
        exact = (
            readings.temp.between(*box[:2]) & readings.humidity.between(*box[2:4])
        ).sum()
        assert abs(box.est_matches - exact) <= 0.009 * len(readings)


def test_boxes_approximate_diagonal_boundary_on_held_out_points(spark):
    values = np.random.default_rng(1).normal(size=(40_000, 2))
    pdf = pd.DataFrame(values, columns=["temp", "humidity"])
    pdf["prediction"] = (pdf.temp + pdf.humidity > 0).astype("int32")
    held_out, n_correct = pdf[20_000:], 0
    boxes = learn_boxes(spark.createDataFrame(pdf[:20_000])).toPandas()
    for box in boxes.itertuples():
        temp, humidity = held_out.temp, held_out.humidity
        outside = (temp <= box.temp_above) | (temp > box.temp_max)
        outside |= (humidity <= box.humidity_above) | (humidity > box.humidity_max)
        n_correct += (held_out.prediction[~outside] == box.prediction).sum()
    assert len(boxes) <= 16
    assert n_correct >= 0.96 * len(held_out)
