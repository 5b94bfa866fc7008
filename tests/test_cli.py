"""End-to-end CLI tests that run each pipeline stage on real files."""

import csv
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from sitepulse.cli import main
from sitepulse.schema import WIRE_FIELDS
from sitepulse.sources.deliveries import DeliveryStore
from sitepulse.streaming.backlog import FILE_SCORES
from sitepulse.streaming.scoring import SCORES
from tests.made_up_tables import reading

pytestmark = pytest.mark.usefixtures("spark")

LIMIT_ARGS = "--limits", 20, 40, 50


def run(*args) -> None:
    main([str(arg) for arg in args])


def answer(output_dir: Path, *args) -> list[dict]:
    run(*args, "--save", output_dir)
    lines = (
        line
        for path in output_dir.rglob("*.json")
        for line in path.read_text().splitlines()
    )
    return [json.loads(line) for line in lines]


@pytest.fixture
def temps(tmp_path):
    rng = random.Random(0)
    readings = [reading(rng, second) for second in range(55)]
    with open(tmp_path / "readings.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, WIRE_FIELDS)
        writer.writeheader()
        writer.writerows(readings)
    return [float(fields["temp"]) for fields in readings]


def test_each_stage_reads_upstream_output(spark, tmp_path, temps):
    topic_args = "--topic-folder", tmp_path / "topics", "--topic", "air"
    batch_dir = tmp_path / "batches"
    training_dir = tmp_path / "trained"
    run("publish", "--csv", tmp_path / "readings.csv", *topic_args)
    run("consume", *topic_args, "--out", batch_dir, "--batch-size", 10, "--flush")
    run("train", "--consumer", batch_dir, "--out", training_dir, *LIMIT_ARGS)
    score_args = "score", "--consumer", batch_dir, "--training"
    run(*score_args, training_dir, "--out", tmp_path / "scores", "--as-of-landing")
    run("export-models", tmp_path / "exported", "--training", training_dir)
    run("import-models", tmp_path / "exported", "--out", tmp_path / "imported")
    run(*score_args, tmp_path / "imported", "--out", tmp_path / "current")

    list_rows = answer(tmp_path / "list", "list", "model_2", "--training", training_dir)
    assert sorted(row["temp"] for row in list_rows) == sorted(temps[20:40])
    request = json.dumps({"temp": {"max": temps[0]}})
    range_rows = answer(
        tmp_path / "range", "range", "model_1", request, "--training", training_dir
    )
    assert len(range_rows) == sum(temp <= temps[0] for temp in temps[:20])
    weather_rows = answer(
        tmp_path / "weather",
        "weather",
        "--temperature-max",
        22.1,
        "--training",
        training_dir,
    )
    assert sorted(row["temp"] for row in weather_rows) == sorted(
        t for t in temps[:50] if t <= 22.1
    )
    for name, table in ("scores", SCORES), ("current", FILE_SCORES):
        scores_df = DeliveryStore(spark, str(tmp_path / name)).read(table)
        assert scores_df.filter("prediction IS NOT NULL").count() == len(temps)
    refit_rows = answer(tmp_path / "refits", "refits", "--training", training_dir)
    assert [row["temp"] for row in refit_rows] == temps[:50]
    assert all(-1 <= row["silhouette"] <= 1 for row in refit_rows)
    stage_args = "--consumer", batch_dir, "--training", training_dir
    trace_rows = answer(tmp_path / "fates", "trace", *topic_args, *stage_args)
    assert Counter(row["fate"] for row in trace_rows) == {"stored": 50, "past_limit": 5}


def test_run_command_executes_all_stages_idempotently(tmp_path, temps):
    run_args = (
        "run",
        "--csv",
        tmp_path / "readings.csv",
        "--out",
        tmp_path / "stages",
        *LIMIT_ARGS,
    )
    for attempt in ("first", "second"):
        rows = answer(
            tmp_path / attempt, *run_args, "--batch-size", 10, "--temperature-min", 22
        )
        assert sorted(row["temp"] for row in rows) == sorted(
            t for t in temps[:50] if t >= 22
        )


def test_predefined_query_prints_results(odd_tables, capsys):
    run("query", "validate_csv_files", "--data", odd_tables)
    assert "n_repeated_headers" in capsys.readouterr().out


def test_weather_request_without_bounds_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("weather", "--training", tmp_path)
    assert "needs one of: temperature_min" in capsys.readouterr().err
