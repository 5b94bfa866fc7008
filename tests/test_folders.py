"""Tests for reading files from disk. All content, including corrupt records, is synthetic."""

import gzip
import json
import os
from dataclasses import replace
from pathlib import Path

import pytest

from sitepulse.session import temporary_settings
from sitepulse.sources.csv_files import csv_readings, read_csv_lines
from sitepulse.sources.listings import write_listing
from sitepulse.sources.result_files import ResultFiles, audit_files, read_result_lines
from tests.support import to_sorted_tuples


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "files and more"


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_each_csv_file_is_parsed_with_its_own_header(spark, folder):
    files = {
        "site_id=1/a.csv": "temp,device\r\n21,\r\n\r\n22\r\n",
        "site_id=2/b.csv": "device\nx",
    }
    readings = csv_readings(read_csv_lines(spark, write_files(folder, files)))
    assert to_sorted_tuples(
        readings.select("site_id", "line_no", "device", "temp")
    ) == [
        (1, 2, "", "21"),
        (1, 4, None, "22"),
        (2, 2, "x", None),
    ]
    reloaded = csv_readings(
        read_csv_lines(spark, write_files(folder, {"site_id=2/c.csv": "temp\n5"}))
    )
    assert to_sorted_tuples(
        reloaded.filter("site_id = 2").select("file_name", "device", "temp")
    ) == [
        ("b.csv", "x", None),
        ("c.csv", None, "5"),
    ]


def test_csv_with_leading_underscore_is_read_like_regular_file(spark, folder):
    write_files(
        folder,
        {"site_id=1/.a.csv": "x", "site_id=1/_a.txt": "x", "_temporary/_a.csv": "x"},
    )
    content = b"\xef\xbb\xbftemp\r\n21\r\xff\n\n\xc3\xa9\x0c2"
    for name in "a.csv", "_a.csv":
        (folder / "site_id=1" / name).write_bytes(content)
    lines = list(enumerate([b"temp", b"21", b"\xff", b"", b"\xc3\xa9\x0c2"], 1))

    for path, names in (folder, ["_a.csv", "a.csv"]), (
        folder / "site_id=1/_a.csv",
        ["_a.csv"],
    ):
        lines_df = read_csv_lines(spark, str(path))
        actual = lines_df.selectExpr(
            "site_id", "file_name", "line_no", "cast(line_text AS binary)"
        )
        assert to_sorted_tuples(actual) == [
            (1, name, *line) for name in names for line in lines
        ]
    assert read_csv_lines(spark, str(folder / "site_id=1/a.csv")).count() == len(lines)


def test_result_files_with_leading_underscore_are_read(spark, folder, tmp_path):
    files = {"_a.json": '{"prediction": 2}\n', "_cut.json": '{"predic', "_SUCCESS": ""}
    write_files(folder / "site_id=4/model_2", files)
    results = ResultFiles(
        read_result_lines(spark, str(folder)), str(tmp_path / "report")
    )
    assert to_sorted_tuples(
        results.predictions_in_range("model_2", {"prediction": {"max": 5}})
    ) == [(4, 2)]
    statuses = audit_files(results.lines).select("file_name", "status")
    assert to_sorted_tuples(statuses) == [("_a.json", "used"), ("_cut.json", "damaged")]


def test_filesystem_listable_only_by_spark_is_read_with_warning(spark, folder, caplog):
    write_files(folder, {"a.csv": "temp\n21"})
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.sites.link./csv", folder.parent.as_uri())
    assert read_csv_lines(spark, "viewfs://sites/csv").count() == 2
    assert "underscore" in caplog.text


@pytest.fixture
def result_files(spark, folder, tmp_path):
    lines = "".join(json.dumps({"temp": n, "prediction": n}) + "\n" for n in range(5))
    files = {
        "site_id=1/model_1/good.json": lines,
        "site_id=1/model_1/blank.json": lines + "\n" + lines,
        "site_id=1/model_1/old/good.json": lines,
        "model_2/good.json": lines,
    }
    return ResultFiles(
        read_result_lines(spark, write_files(folder, files)), str(tmp_path / "report")
    )


def test_corrupt_result_file_is_skipped_and_reported(spark, result_files):
    actual = result_files.predictions_in_range(
        "model_1", {"temp": {"min": 3}, "wind": {"min": 1}}
    )
    assert to_sorted_tuples(actual) == [(1, 3), (1, 4)]
    report = spark.read.parquet(result_files.report_folder)
    assert to_sorted_tuples(report) == [(1, "model_1", "blank.json", 1, 6)]
    assert to_sorted_tuples(
        audit_files(result_files.lines).select("site_id", "folder", "status")
    ) == [
        (0, "model_2", "used"),
        (1, "model_1", "damaged"),
        (1, "model_1", "used"),
        (1, "model_1/old", "unknown_folder"),
    ]


def test_listing_preserves_order_for_large_files_and_line_gaps(
    spark, tmp_path, many_partitions
):
    line_nos = {"long": list(range(1, 50_001)), "gaps": [1, 30_000]}
    lines = spark.range(1, 50_001).selectExpr(
        "1L AS site_id",
        "'model_1' AS folder",
        "explode(array('long.json', if(id IN (1, 30000), 'gaps.json', 'other.txt'))) AS file_name",
        "id AS line_no",
        "to_json(named_struct('prediction', id)) AS line_text",
    )
    listing = ResultFiles(lines, str(tmp_path / "report")).listing("model_1")
    write_listing(listing, str(tmp_path / "listing"))
    for stem, expected in line_nos.items():
        parts = sorted(tmp_path.glob(f"listing/*/*/stem={stem}/*.json"))
        records = [
            json.loads(line) for part in parts for line in part.read_text().splitlines()
        ]
        assert [record["prediction"] for record in records] == expected
        assert {record["file_rows"] for record in records} == {len(expected)}
        assert (len(parts) > 1) == (stem == "long")


def test_rejects_unknown_generations_and_empty_requests(result_files):
    for invalid_request in (
        lambda: result_files.listing("model_9"),
        lambda: result_files.predictions_in_range("Model_1", {"temp": {}}),
        lambda: result_files.predictions_in_range("model_1", {}),
        result_files.weather,
    ):
        with pytest.raises(ValueError):
            invalid_request()
