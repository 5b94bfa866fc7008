"""Tests for distributed k-means fitting, which the sample tables are too small to trigger."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from sitepulse.operators import kmeans, online
from sitepulse.operators.kmeans import (
    fit_clusters,
    fit_each_k,
    fit_groups,
    model_clusters,
)
from sitepulse.operators.model_variants import fit_standardized
from sitepulse.operators.models import describe_models
from sitepulse.operators.online import update_states, get_current_centers, init_states
from sitepulse.operators.prepare import assemble_features
from sitepulse.operators.sampling import sample_exactly
from sitepulse.operators.scoring import score_with_model, score_with_site_models
from sitepulse.sources.model_folders import read_spark_ml_models
from sitepulse.sources.model_store import save_fitted_models
from tests import brute_force
from tests.brute_force import FEATURE_COLUMNS, check_model, to_feature_matrix
from tests.made_up_tables import PROFILES
from tests.support import assert_same_rows


def generate_noisy_points(size: int, seed: int = 0, **columns) -> pd.DataFrame:
    """Generate points around the profiles, with enough noise for the clusters to overlap."""
    rng = np.random.default_rng(seed)
    values = rng.choice(PROFILES, size) * rng.normal(1, 0.06, (size, 5))
    return pd.DataFrame(values.astype("float32"), columns=FEATURE_COLUMNS).assign(
        **columns
    )


def copies(*counts: int, **columns) -> pd.DataFrame:
    values = np.repeat(np.float32(PROFILES[: len(counts)]), counts, axis=0)
    return pd.DataFrame(values, columns=FEATURE_COLUMNS).assign(**columns)


def concat_with_ids(*pdfs: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(pdfs, ignore_index=True).reset_index(names="reading_id")


def test_fit_matches_spark_ml_quality_and_silhouette(spark):
    points = spark.createDataFrame(concat_with_ids(generate_noisy_points(30_000)))
    model = fit_clusters(points, silhouette=True)
    scored = assemble_features(score_with_model(points, model.select("centers")))
    spark_ml_model = KMeans(k=3, seed=1).fit(scored.select("features"))
    assert sum(model.first().costs) <= 1.001 * spark_ml_model.summary.trainingCost
    assert model.first().silhouette == pytest.approx(
        ClusteringEvaluator().evaluate(scored)
    )


def test_fit_ignores_row_order_and_partitioning(spark):
    points = spark.createDataFrame(
        concat_with_ids(
            generate_noisy_points(30_000, site_id=1),
            generate_noisy_points(50, site_id=2),
        )
    )
    first, second = (
        model_clusters(fit_groups(df, ["site_id"], task_rows=1000))
        for df in (points.coalesce(1), points.repartition(5, "temp"))
    )
    assert_same_rows(first, second)


def generate_points_with_outliers(size: int, seed: int, **columns) -> pd.DataFrame:
    pdf = generate_noisy_points(size, seed, **columns)
    pdf.loc[::170, "temp"] *= np.float32(3 + seed)
    return pdf


def test_single_task_and_distributed_fits_match(spark):
    groups = [
        generate_points_with_outliers(900, n, device=str(n)) for n in range(8)
    ] + [copies(30, 1, device="two")]
    points = spark.createDataFrame(concat_with_ids(*groups))
    invalid_df = spark.range(100_000).selectExpr("'3' AS device")
    single_task, distributed, with_inflated_counts = (
        model_clusters(
            fit_groups(points, ["device"], silhouette=True, **fit_kwargs)
        ).toArrow()
        for fit_kwargs in (
            {"task_rows": 10**9},
            {"task_rows": 10},
            {"census": points.select("device").union(invalid_df)},
        )
    )
    assert_same_rows(distributed, single_task)
    assert_same_rows(with_inflated_counts, single_task)


def test_small_outlier_cluster_gets_its_own_center(spark):
    pdf = concat_with_ids(
        generate_noisy_points(60_000), generate_noisy_points(2, temp=np.float32(1e5))
    )
    assert 2 in fit_clusters(spark.createDataFrame(pdf)).first().sizes


def test_single_task_and_distributed_cumulative_refits_match(spark):
    batches = (
        generate_points_with_outliers(200, n, site_id=1, batch_no=2 * n)
        for n in range(3)
    )
    points = spark.createDataFrame(concat_with_ids(*batches))
    refits = (
        kmeans.fit_cumulative_batches(points, ["site_id"], 600, task_rows=size)
        for size in (300, 600)
    )
    assert_same_rows(*map(model_clusters, refits))


def test_large_and_small_groups_are_fitted_in_multiple_waves(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "FITS_PER_WAVE", 3)
    pdf = concat_with_ids(
        generate_noisy_points(3000, device="hot"),
        generate_noisy_points(900, device="warm"),
        copies(700, device="stuck"),
        copies(900, 600, device="two values"),
        copies(2000, 1, 1, device="rare values"),
        generate_noisy_points(60, device="small"),
        generate_noisy_points(2, device="tiny"),
    )
    models = fit_groups(
        spark.createDataFrame(pdf), ["device"], silhouette=True, task_rows=500
    )
    clusters = model_clusters(models).toPandas()
    assert set(clusters.device) == set(pdf.device)
    for device, model in clusters.groupby("device"):
        assert check_model(model, to_feature_matrix(pdf[pdf.device == device])) <= 0.01
    assert list(clusters.cost[clusters.device == "stuck"]) == [0]


def test_infinite_measure_fails_only_affected_group(spark):
    invalid_pdfs = [
        generate_noisy_points(1, device=name, temp=np.float32("inf"))
        for name in ("large", "small")
    ]
    pdf = concat_with_ids(
        generate_noisy_points(200, device="large"),
        generate_noisy_points(200, device="sound"),
        *invalid_pdfs,
    )
    points = spark.createDataFrame(pdf)
    group_sizing_df = points.union(points.withColumn("device", F.lit("no points")))
    models = fit_groups(
        points, ["device"], census=group_sizing_df, task_rows=100
    ).collect()
    failed = {model.device: model.centers is None for model in models}
    assert failed == {"large": True, "small": True, "sound": False}


@pytest.mark.parametrize("task_rows", [10, 1000])
def test_distributed_refit_matches_reference_lloyd(spark, task_rows):
    pdf = concat_with_ids(
        generate_noisy_points(4000, site_id=1),
        generate_noisy_points(1500, 1, site_id=2),
        generate_noisy_points(9, site_id=3),
    )
    initial_centers = {
        1: [*PROFILES, [1e3] * 5],
        2: [PROFILES[0], PROFILES[0], [0.0] * 5],
        4: PROFILES,
    }
    centers_df = spark.createDataFrame(
        initial_centers.items(), "site_id bigint, centers array<array<double>>"
    )
    models = fit_groups(
        spark.createDataFrame(pdf), ["site_id"], starts=centers_df, task_rows=task_rows
    )
    models_by_site = {model.site_id: model for model in models.collect()}
    assert models_by_site.keys() == {1, 2}
    for site, model in models_by_site.items():
        features = to_feature_matrix(pdf[pdf.site_id == site])
        centers, iterations = brute_force.run_lloyd(
            features, np.array(initial_centers[site])
        )
        assert np.array(model.centers) == pytest.approx(centers, rel=1e-10)
        assert model.n_rounds == iterations


def test_skips_k_greater_than_distinct_point_count(spark):
    models = fit_each_k(spark.createDataFrame(copies(5, 4, 1)), range(2, 7))
    assert sorted(model.k for model in models.collect()) == [2, 3]


def test_standardization_preserves_constant_feature_and_duplicate_points(spark):
    pdf = copies(7, 11, co=np.float32(0.1))
    clusters = model_clusters(fit_standardized(spark.createDataFrame(pdf))).toPandas()
    assert to_feature_matrix(clusters) == pytest.approx(
        to_feature_matrix(pdf.drop_duplicates())
    )
    assert list(clusters.n_points) == [7, 11]


def test_saved_model_scores_identically_and_cannot_be_overwritten(spark, tmp_path):
    points = spark.createDataFrame(concat_with_ids(generate_noisy_points(500)))
    fitted = fit_clusters(points)
    loaded = save_fitted_models(fitted, str(tmp_path / "model"))
    assert_same_rows(
        *(score_with_model(points, m.select("centers")) for m in (fitted, loaded))
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_fitted_models(fitted, str(tmp_path / "model"))


def test_imported_model_matches_spark_ml_predictions(spark, tmp_path):
    points = spark.createDataFrame(
        concat_with_ids(generate_noisy_points(300, site_id=7))
    )
    spark_ml_model = KMeans(k=3, seed=1, maxIter=2).fit(assemble_features(points))
    spark_ml_model.save(str(tmp_path / "site_id=7" / "model_2"))
    versions = read_spark_ml_models(spark, f"{tmp_path}/site_id=*/*")
    metadata = describe_models(versions).select(
        "site_id", "generation", "k", "max_iter", "usable"
    )
    assert metadata.collect() == [(7, "model_2", 3, 2, True)]
    scored_dfs = score_with_site_models(points, versions), spark_ml_model.transform(
        assemble_features(points)
    )
    assert_same_rows(*(df.select("reading_id", "prediction") for df in scored_dfs))


@pytest.mark.parametrize("size", [1, 300, 5000])
def test_sample_has_exact_size_and_ignores_row_order(spark, size):
    ids = spark.range(3000)
    sample = sample_exactly(ids, "id", size)
    assert sample.distinct().count() == min(size, 3000)
    assert_same_rows(
        sample, sample_exactly(ids.orderBy(F.desc("id")).repartition(3), "id", size)
    )


def test_parallel_online_stages_match_sequential_run(spark, many_partitions):
    sizes = [40, 5, 90, 700, 60, 60, 1, 150, 260, *[70] * 20]
    batches = [
        generate_noisy_points(size, n, site_id=1, batch_no=3 * n)
        for n, size in enumerate(sizes)
    ]
    pdf = concat_with_ids(*batches, generate_noisy_points(5, site_id=2, batch_no=1))
    initial_centers = [*PROFILES, [1e3] * 5]
    models = spark.createDataFrame(
        [(1, initial_centers), (3, initial_centers)], ["site_id", "centers"]
    )
    state = update_states(
        spark.createDataFrame(pdf), init_states(models), task_rows=250
    )
    actual = get_current_centers(state).orderBy("cluster_no").toPandas()

    centers, counts = brute_force.run_online_kmeans(
        [to_feature_matrix(batch) for batch in batches], np.array(initial_centers)
    )
    assert to_feature_matrix(actual) == pytest.approx(centers, rel=1e-10)
    assert list(actual.n_points) == list(counts)


def test_hot_site_with_overlapping_clusters_needs_at_most_two_scans(spark, monkeypatch):
    batches = [generate_noisy_points(200, n, site_id=1, batch_no=n) for n in range(120)]
    models = spark.createDataFrame([(1, PROFILES)], ["site_id", "centers"])
    stage_counts = []
    original_run_stages = online._run_stages

    def spy_run_stages(chunks, pending_stages):
        stage_counts.append(pending_stages.count())
        return original_run_stages(chunks, pending_stages)

    monkeypatch.setattr(online, "_run_stages", spy_run_stages)
    points = spark.createDataFrame(concat_with_ids(*batches))
    state = update_states(points, init_states(models), task_rows=2000)
    actual = get_current_centers(state).orderBy("cluster_no").toPandas()

    centers, counts = brute_force.run_online_kmeans(
        [to_feature_matrix(batch) for batch in batches], np.array(PROFILES)
    )
    assert to_feature_matrix(actual) == pytest.approx(centers, rel=1e-10)
    assert list(actual.n_points) == list(counts)
    assert stage_counts[0] == 12 and sum(stage_counts) <= 24
