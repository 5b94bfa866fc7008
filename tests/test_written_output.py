"""Test the tables and files that queries write as side effects."""

import gzip
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.linalg import Vectors

from sitepulse.operators.models import usable_models
from sitepulse.plans import common_sql, ingestion, preparation, training
from sitepulse.plans.common import saved_models
from sitepulse.sources.deliveries import DeliveryStore
from sitepulse.sources.model_folders import export_models, read_spark_ml_models
from sitepulse.workspace import get_shared_folder
from tests.brute_force import to_feature_matrix, find_nearest_centers, select
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture
def written(spark):
    """Return a function that finds the test's single new output directory with a given prefix."""
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())

    def find_output_dir(prefix: str) -> str:
        (output_dir,) = set(shared_dir.glob(f"{prefix}-*")) - existing_paths
        return str(output_dir)

    return find_output_dir


def query_expected_rows(data_dir: str, sql: str) -> list[tuple]:
    return sorted(select(data_dir, sql).itertuples(index=False, name=None))


def test_training_table_contains_all_routed_readings(spark, odd_tables, written):
    preparation.route_generations(spark, odd_tables)
    training_df = spark.read.parquet(written("training-table"))
    assert to_sorted_tuples(
        training_df.select("reading_id", "generation", "temp")
    ) == query_expected_rows(
        odd_tables,
        """SELECT reading_id, generation, temp::DOUBLE FROM typed NATURAL JOIN routes
           WHERE valid AND generation NOTNULL""",
    )


def test_clean_table_contains_all_points(spark, odd_tables, written):
    preparation.quarantine_readings(spark, odd_tables)
    clean_df = spark.read.parquet(f"{written('checked-readings')}/table=clean").select(
        "reading_id"
    )
    assert to_sorted_tuples(clean_df) == query_expected_rows(
        odd_tables, "SELECT reading_id FROM points"
    )


def test_quarantine_contains_raw_payloads_of_invalid_messages(
    spark, odd_tables, written
):
    ingestion.decode_messages(spark, odd_tables)
    quarantined_df = spark.read.parquet(f"{written('messages')}/quarantined=true")
    expected_sql = common_sql.build_query(
        common_sql.MESSAGES,
        """SELECT site_id, msg_offset, payload
           FROM messages NATURAL JOIN payloads WHERE status <> 'ok'""",
    )
    assert_same_rows(
        quarantined_df.select("site_id", "msg_offset", "payload"),
        run_sql(expected_sql, odd_tables),
    )


def test_fleet_results_assign_all_points_to_nearest_center_per_generation(
    spark, odd_tables, written
):
    models = (
        training.fit_fleet_generations(spark, odd_tables)
        .orderBy("cluster_no")
        .toPandas()
    )
    results_df = DeliveryStore(spark, written("fleet-results")).read(
        training.FLEET_RESULTS
    )
    point_ids = query_expected_rows(odd_tables, "SELECT reading_id FROM points")
    assert to_sorted_tuples(results_df.select("reading_id")) == point_ids
    for generation, rows in results_df.toPandas().groupby("generation"):
        model = models[models.generation == generation]
        assert list(rows.prediction) == list(
            find_nearest_centers(to_feature_matrix(rows), to_feature_matrix(model))[0]
        )
        assert list(np.bincount(rows.prediction)) == list(model.n_points)


def read_gzipped_records(directory: str, pattern: str) -> list[dict]:
    """Read the matching gzipped JSON Lines files, asserting a compression ratio above 3:1."""
    compressed = [path.read_bytes() for path in Path(directory).glob(pattern)]
    decompressed = b"".join(map(gzip.decompress, compressed))
    assert 3 * sum(map(len, compressed)) < len(decompressed)
    return [json.loads(line) for line in decompressed.splitlines()]


def test_results_and_listing_are_complete_and_compressed(spark, odd_tables, written):
    n_listed = training.list_trained_results(spark, odd_tables).count()
    for prefix, pattern in ("training", "*/table=results/*/*/part-*"), (
        "listing",
        "**/part-*",
    ):
        records = read_gzipped_records(written(prefix), pattern)
        assert len(records) == n_listed
        assert all(
            len(record["features"]) and record["prediction"] >= 0 for record in records
        )


def test_run_takeover_writes_all_scored_readings_compressed(spark, odd_tables, written):
    clusters_df = training.take_over_earlier_run(spark, odd_tables)
    counts = (
        clusters_df.select("site_id", "generation", "n_adopted", "n_new")
        .distinct()
        .collect()
    )
    records = read_gzipped_records(written("training"), "*/table=results/*/*/part-*")
    n_rescored = sum(row.n_adopted + row.n_new for row in counts if row.n_new)
    assert len(records) == sum(row.n_adopted for row in counts) + n_rescored


def test_selected_model_is_saved_with_its_cluster_count(spark, odd_tables, written):
    selected_df = training.choose_cluster_count(spark, odd_tables).where("chosen")
    centers = to_feature_matrix(selected_df.orderBy("cluster_no").toPandas())
    (saved_model,) = spark.read.parquet(written("models")).collect()
    assert saved_model.centers == centers.tolist()
    assert json.loads(saved_model.metadata_json)["paramMap"]["k"] == len(centers)


def test_sampled_ids_are_saved(spark, odd_tables, written):
    sample_size = training.fit_clusters_on_sample(spark, odd_tables).first().n_sampled
    ids = to_sorted_tuples(
        spark.read.parquet(f"{written('sampled-model')}/reading_ids")
    )
    assert len(ids) == len(set(ids)) == sample_size
    assert set(ids) <= set(
        query_expected_rows(odd_tables, "SELECT reading_id FROM points")
    )


def test_spark_ml_loads_latest_exported_model(spark, odd_tables, tmp_path, caplog):
    model_df = (
        usable_models(saved_models(spark, odd_tables)).orderBy("model_id").limit(1)
    )
    expected = model_df.first()
    truncated_df = model_df.withColumn(
        "centers", model_df.centers.cast("array<array<int>>")
    )
    export_models(truncated_df, str(tmp_path))
    export_models(model_df, str(tmp_path))
    loaded = KMeansModel.load(
        f"{tmp_path}/site_id={expected.site_id}/model_id={expected.model_id}"
    )
    assert [list(center) for center in loaded.clusterCenters()] == expected.centers
    last_center = expected.centers[-1]
    assert loaded.predict(Vectors.dense(last_center)) == expected.centers.index(
        last_center
    )

    (tmp_path / "half" / "metadata").mkdir(parents=True)
    (tmp_path / "half" / "metadata" / "part-00000").write_text("{}")
    imported_df = read_spark_ml_models(spark, str(tmp_path))
    assert imported_df.select("model_id", "centers").collect() == [
        (expected.model_id, expected.centers)
    ]
    assert "1 model folders lack metadata or centers" in caplog.text
