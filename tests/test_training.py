"""Tests for routing batch files to model generations and refitting their models."""

import json
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sitepulse.operators.generations import generation_for
from sitepulse.operators.lloyd import KMeansParams
from sitepulse.operators.models import describe_models
from sitepulse.schema import MEASURES, WIRE_FIELDS
from sitepulse.sources.model_store import MODELS
from sitepulse.sources.result_store import list_result_files, read_results
from sitepulse.sources.tables import stream_table
from sitepulse.streaming.backlog import BacklogScoring
from sitepulse.streaming.training import (
    LEDGER,
    PREVIEWS,
    REFITS,
    TRAINING_ROWS,
    Training,
    read_refit_reports,
)
from tests.brute_force import to_feature_matrix, find_nearest_centers
from tests.feeds import append_to_feed, run_with_failures, split_into_batches
from tests.made_up_tables import as_arrow, at, reading
from tests.support import assert_same_rows, to_sorted_tuples


def train(job: Training, files: dict[int, list[dict]]) -> None:
    rows = [
        (file_id, 1, f"{file_id}.json", at(file_id), json.dumps(records))
        for file_id, records in files.items()
    ]
    job.catch_up(append_to_feed(job, "batch_files", as_arrow("batch_files", rows)))


def readings(count: int, **overrides) -> list[dict]:
    rng = random.Random(count)
    return [reading(rng, **overrides) for _ in range(count)]


def test_generation_limits_are_inclusive(spark):
    totals_df = spark.createDataFrame(
        [(n,) for n in (5000, 5001, 10000, 15000, 15001)], ["n"]
    )
    generations = [
        row[0] for row in totals_df.select(generation_for(totals_df.n)).collect()
    ]
    assert generations == ["model_1", "model_2", "model_2", "model_3", None]


def test_generation_limits_must_be_ascending(store):
    with pytest.raises(ValueError):
        Training(store, limits=(10, 5, 20))


def test_failed_file_counts_toward_total_rows_but_is_excluded_from_later_fits(store):
    job = Training(store, limits=(10, 30, 40))
    train(job, {1: readings(12), 2: readings(3) + readings(1, temp="Infinity")})
    train(job, {3: readings(5, co="ERR"), 4: readings(14), 5: readings(11)})
    assert to_sorted_tuples(
        store.read(LEDGER).drop("site_id", "file_name", "modified_at")
    ) == [
        (1, 12, 12, "trained", "model_2", 12, None),
        (2, 4, 16, "failed", "model_2", 12, "Reading 4 has an infinite measure"),
        (3, 0, 16, "empty", None, None, None),
        (4, 14, 30, "trained", "model_2", 26, None),
        (5, 11, 41, "past_limit", None, None, None),
    ]
    assert to_sorted_tuples(read_results(store).groupBy("file_id").count()) == [
        (1, 12),
        (4, 14),
    ]
    assert to_sorted_tuples(
        store.read_history(REFITS).select("model_id", "n_points")
    ) == [(1, 12), (4, 26)]
    assert to_sorted_tuples(store.read(PREVIEWS).select("row_no")) == [
        (n,) for n in range(1, 21)
    ]


def test_refit_replaces_model_and_results_atomically_with_snapshot_isolation(store):
    job = Training(store, params=KMeansParams(k=2, seed=5))
    train(job, {1: readings(30)})
    snapshot_df = read_results(store)
    train(job, {2: readings(40, humidity="10")})
    assert snapshot_df.count() == read_results(store, as_of=0).count() == 30

    (model,) = store.read(MODELS).collect()
    results_pdf = read_results(store).toPandas()
    assert len(results_pdf) == 70
    assert list(results_pdf.prediction) == list(
        find_nearest_centers(to_feature_matrix(results_pdf), np.array(model.centers))[0]
    )
    summary_df = describe_models(store.read(MODELS))
    assert to_sorted_tuples(summary_df.select("k", "seed", "usable")) == [(2, 5, True)]


def test_entire_training_backlog_is_scored_with_current_model(spark, store, tmp_path):
    files = {60 * n: readings(10) for n in range(10)}
    train(Training(store, limits=(30, 60, 80)), files)
    job = BacklogScoring(replace(store, root=str(tmp_path / "scores")), store)
    untrained_site_batch = as_arrow(
        "batch_files", [(1, 2, "1.json", at(0), json.dumps(readings(1)))]
    )
    scores_df = job.catch_up(
        append_to_feed(job, "batch_files", untrained_site_batch)
    ).scores()

    site_scores_pdf = (
        scores_df.where("site_id = 1").orderBy("file_id", "pos").toPandas()
    )
    centers = np.array(
        store.read(MODELS).where("generation = 'model_3'").first().centers
    )
    points = np.float32(
        [[fields[name] for name in MEASURES] for fields in readings(10) * 10]
    )
    assert list(site_scores_pdf.prediction) == list(
        find_nearest_centers(points, centers)[0]
    )
    assert set(site_scores_pdf.file_id[site_scores_pdf.trained_on]) == {360, 420}
    assert to_sorted_tuples(scores_df.where("site_id = 2")) == [
        (1, 1, 2, "a", False, None, None, None, None)
    ]


def test_listing_excludes_superseded_files_and_reports_include_every_refit(store):
    job = Training(store)
    train(job, {1: readings(5)})
    train(job, {2: readings(30)})
    listing_rows = list_result_files(store, ["model_1"]).collect()
    paths = sorted(Path(store.root).glob("delivery=1/table=results/*/*/*.json"))
    files = {path.stem: path.read_text().splitlines() for path in paths}
    assert len(listing_rows) == 35
    assert [
        (row.file_stem, row.line_no, row.file_rows, row.temp) for row in listing_rows
    ] == [
        (stem, line_no, len(lines), np.float32(json.loads(line)["temp"]))
        for stem, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert list_result_files(store, ["model_2"]).isEmpty()
    assert to_sorted_tuples(read_refit_reports(store).groupBy("n_points").count()) == [
        (5, 5),
        (35, 20),
    ]


def test_results_are_json_lines_with_a_feature_vector(store):
    train(Training(store), {1: readings(1) * 3})
    (path,) = Path(store.root).glob("delivery=0/table=results/*/folder=model_1/*.json")
    record = json.loads(path.read_text().splitlines()[0])
    assert record.keys() >= {*WIRE_FIELDS, "features", "prediction"}
    assert record["features"]["type"] == 1
    assert record["features"]["values"][4] == pytest.approx(record["temp"])
    assert len(store.read(MODELS).first().centers) == 1
    assert store.read(REFITS).first().silhouette is None


def test_store_matches_uninterrupted_run_after_failures_and_duplicate_files(
    spark, store, odd_tables, tmp_path
):
    job = Training(store, limits=(50, 100, 140))
    first, second, third = split_into_batches(odd_tables, "batch_files", "modified_at")
    run_with_failures(
        job, "batch_files", [first, second, pa.concat_tables([third, third]), second]
    )

    baseline_store = replace(store, root=str(tmp_path / "unbroken"))
    replace(job, store=baseline_store).catch_up(
        stream_table(spark, odd_tables, "batch_files")
    )
    assert store.read(LEDGER).select("status").distinct().count() == 4
    for table in (LEDGER, TRAINING_ROWS, MODELS, REFITS, PREVIEWS):
        assert_same_rows(store.read(table), baseline_store.read(table))
    assert_same_rows(
        *(read_results(s).drop("features") for s in (store, baseline_store))
    )
