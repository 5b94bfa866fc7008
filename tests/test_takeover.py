"""Tests for importing a previous run. All result files, including corrupt ones, are synthetic."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sitepulse.cli import main
from sitepulse.plans import training
from sitepulse.schema import GENERATION_LIMITS, GENERATIONS, MEASURES, SET_KEY
from sitepulse.sources.model_store import MODELS
from sitepulse.sources.result_files import ResultFiles, read_result_lines
from sitepulse.sources.result_store import read_results
from sitepulse.streaming.takeover import INCOMPLETE_LINES, take_over
from sitepulse.streaming.training import LEDGER, Training
from tests.brute_force import (
    FEATURE_COLUMNS,
    to_feature_matrix,
    find_nearest_centers,
    select,
)
from tests.made_up_tables import as_arrow, at
from tests.support import to_sorted_tuples
from tests.test_fitted_queries import check_group_models
from tests.test_training import readings, train


def result_lines(count: int, **overrides) -> list[str]:
    records = (
        {name: float(fields[name]) for name in MEASURES} for fields in readings(count)
    )
    return [json.dumps(record | {"prediction": 7} | overrides) for record in records]


def write_files(base_dir: Path, files: dict[str, list[str]]) -> None:
    for relative_path, lines in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_text("\n".join(lines))


def snapshot(base_dir: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in base_dir.rglob("*") if path.is_file()}


def test_training_resumes_from_imported_readings(spark, store, tmp_path):
    source_dir = tmp_path / "earlier"
    report_path = str(tmp_path / "damaged")
    incomplete_lines = (
        result_lines(1, co=None) + result_lines(1, temp=1e50) + result_lines(1, lpg="1")
    )
    files = {
        "site_id=1/model_1/a.json": result_lines(12) + incomplete_lines,
        "site_id=1/model_2/a.json": result_lines(5),
        "site_id=1/model_2/b.json": [*result_lines(4), '{"co": '],
        "site_id=1/model_2/c.JSON": result_lines(4),
        "site_id=2/model_3/a.json": result_lines(2),
    }
    write_files(source_dir, files)
    initial_snapshot = snapshot(source_dir)
    job = Training(store, limits=(10, 30, 40))
    previous_results = ResultFiles(
        read_result_lines(spark, str(source_dir)), report_path
    )

    take_over(job, previous_results)
    assert to_sorted_tuples(spark.read.parquet(report_path)) == [
        (1, "model_2", "b.json", 1, 5)
    ]
    train(job, {1: readings(13), 2: readings(1), 3: readings(10)})
    take_over(job, previous_results)

    assert store.last_number() == 1 and snapshot(source_dir) == initial_snapshot
    expected_incomplete = [
        (1, "model_1", "a.json", line_no) for line_no in (13, 14, 15)
    ]
    assert to_sorted_tuples(store.read(INCOMPLETE_LINES)) == expected_incomplete
    assert to_sorted_tuples(
        store.read(LEDGER).select("site_id", "total_rows", "status", "generation")
    ) == [
        (1, 12, "adopted", "model_1"),
        (1, 17, "adopted", "model_2"),
        (1, 30, "trained", "model_2"),
        (1, 31, "trained", "model_3"),
        (1, 41, "past_limit", None),
        (2, 2, "adopted", "model_3"),
    ]
    grouped_results = read_results(store).toPandas().groupby(list(SET_KEY))
    assert list(grouped_results.size()) == [12, 18, 1, 2]
    centers_by_key = {
        (row.site_id, row.generation): row.centers
        for row in store.read(MODELS).collect()
    }
    for key, group_pdf in grouped_results:
        assert list(group_pdf.prediction) == list(
            find_nearest_centers(
                to_feature_matrix(group_pdf), np.array(centers_by_key[key])
            )[0]
        )


def test_import_between_micro_batches_does_not_skip_or_reprocess_batches(
    spark, store, tmp_path
):
    def process_batch(batch_id: int, count: int) -> None:
        file_row = (count, 1, "a.json", at(count), json.dumps(readings(count)))
        Training(store).deliver(
            spark.createDataFrame(as_arrow("batch_files", [file_row])), batch_id
        )

    write_files(tmp_path / "earlier", {"site_id=1/model_1/a.json": result_lines(20)})
    process_batch(0, 3)
    main(
        ["take-over", "--result-files", str(tmp_path / "earlier"), "--out", store.root]
    )
    assert to_sorted_tuples(store.read(MODELS).select("saved_at")) == [(at(3),)]
    process_batch(0, 4)
    process_batch(1, 5)

    counts_df = store.read(LEDGER).select("total_rows", "training_rows", "status")
    assert to_sorted_tuples(counts_df) == [
        (3, 3, "trained"),
        (23, 23, "adopted"),
        (28, 28, "trained"),
    ]
    assert read_results(store).count() == 28


def expected_imported_points(lines_pdf: pd.DataFrame) -> pd.DataFrame:
    records = []
    for (site_id, folder, file_name), file_pdf in lines_pdf.groupby(
        ["site_id", "folder", "file_name"]
    ):
        if (
            folder not in GENERATIONS
            or not file_name.endswith(".json")
            or file_name.startswith(".")
        ):
            continue
        try:
            values = [
                [json.loads(line).get(m) for m in MEASURES]
                for line in file_pdf.line_text
            ]
        except (ValueError, AttributeError):
            continue
        records += [
            (site_id, folder, *row)
            for row in values
            if {*map(type, row)} <= {int, float}
        ]
    points_pdf = pd.DataFrame(records, columns=[*SET_KEY, *FEATURE_COLUMNS]).astype(
        dict.fromkeys(FEATURE_COLUMNS, "float32")
    )
    return points_pdf[np.isfinite(to_feature_matrix(points_pdf)).all(axis=1)]


@pytest.mark.filterwarnings("ignore:overflow encountered in cast")
def test_query_matches_brute_force(spark, data_dir):
    imported_pdf = expected_imported_points(
        select(data_dir, "SELECT * FROM result_lines")
    )
    new_pdf = select(
        data_dir, "SELECT * FROM points NATURAL JOIN routes WHERE fittable"
    )
    totals = new_pdf.total_rows + new_pdf.site_id.map(
        imported_pdf.site_id.value_counts()
    ).fillna(0)
    new_pdf["generation"] = np.array([*GENERATIONS, None])[
        np.searchsorted(GENERATION_LIMITS, totals)
    ]

    models_pdf = training.take_over_earlier_run(spark, data_dir).toPandas()
    models_pdf["n_total"], key_cols = models_pdf.n_adopted + models_pdf.n_new, list(
        SET_KEY
    )
    assert (
        max(
            check_group_models(models_pdf, pd.concat([imported_pdf, new_pdf]), key_cols)
        )
        <= 0.05
    )
    imported_counts = (
        models_pdf[models_pdf.n_adopted > 0].groupby(key_cols).n_adopted.max()
    )
    assert imported_counts.to_dict() == imported_pdf.groupby(key_cols).size().to_dict()
