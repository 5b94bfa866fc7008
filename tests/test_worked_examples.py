"""Test queries on small synthetic datasets against hand-calculated expected results."""

import json
import random
from math import inf

import pytest

from sitepulse.plans import (
    clusters,
    ingestion,
    live,
    models,
    preparation,
    results,
    statistics,
)
from sitepulse.schema import GENERATIONS, MEASURES
from tests import made_up_tables
from tests.made_up_tables import at, reading
from tests.support import to_sorted_tuples

SECONDS_PER_DAY = 86_400
# (batch number, ingestion time, event time, temperature). All other measures are zero.
READINGS = [
    (1, 1000, 0, "0"),
    (1, 1000, 300, "2"),
    (1, 1000, 900, "10"),
    (2, SECONDS_PER_DAY + 1000, 500, "ERR"),
    (2, SECONDS_PER_DAY + 1000, 950, "12"),
    (3, SECONDS_PER_DAY + 1000, 960, "inf"),
]
# (generation, save time, temperature of each cluster center)
MODELS = [("model_1", 0, [1.0, 11.0]), ("model_2", 2000, [3.0, 0.0])]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    other_measures = ("co", "humidity", "lpg", "smoke")
    tables = {
        "sensor_readings": [
            reading(
                random.Random(0),
                second,
                temp=temp,
                **dict.fromkeys(other_measures, "0"),
            )
            | {
                "reading_id": n,
                "site_id": 1,
                "batch_no": batch_no,
                "landed_at": at(landed_at),
            }
            for n, (batch_no, landed_at, second, temp) in enumerate(READINGS)
        ],
        "saved_models": [
            (
                n,
                1,
                generation,
                at(saved_at),
                None,
                [[0.0] * 4 + [temp] for temp in temps],
            )
            for n, (generation, saved_at, temps) in enumerate(MODELS)
        ],
        "scored_readings": [
            dict.fromkeys(other_measures, 0.0)
            | {
                "result_id": n,
                "site_id": 1,
                "generation": "model_1",
                "prediction": n // 2,
            }
            | {"temp": temp, "humidity": 4.0 * (n % 2)}
            for n, temp in enumerate([0.0, 2.0, 10.0, 12.0])
        ],
    }

    def run_query(query, *columns, **table_overrides):
        data_dir = made_up_tables.write(
            tmp_path_factory.mktemp("worked"), tables | table_overrides
        )
        return to_sorted_tuples(query(spark, data_dir).select(*columns))

    return run_query


def make_wire_reading(second: float = 0, **fields) -> dict:
    return reading(random.Random(0), second, **dict.fromkeys(MEASURES, "0") | fields)


def landed(*readings: dict) -> list[dict]:
    """Build sensor_readings rows with one batch per reading."""
    return [
        fields | {"reading_id": n, "site_id": 1, "batch_no": n, "landed_at": at(n)}
        for n, fields in enumerate(readings)
    ]


def stored(**columns: list) -> list[dict]:
    """Build scored_readings rows for one generation. Unspecified measures default to zero."""
    defaults = dict.fromkeys([*MEASURES, "prediction"], 0) | {
        "site_id": 1,
        "generation": "model_1",
    }
    rows = enumerate(zip(*columns.values(), strict=True))
    return [
        defaults | {"result_id": n} | dict(zip(columns, values)) for n, values in rows
    ]


def message(site_id: int, offset: int, second: float, **fields) -> tuple:
    return (
        site_id,
        "telemetry",
        offset,
        at(second),
        json.dumps(make_wire_reading(**fields)).encode(),
    )


def requests(endpoint: str, *calls: tuple[str | None, object]) -> list[tuple]:
    return [
        (n, 1, at(n), endpoint, name, json.dumps(body))
        for n, (name, body) in enumerate(calls)
    ]


def test_ingest_lag(answer):
    """Lags are 1000, 700 and 100s, then a day plus 500, 50 and 40s. t=500 arrives after t=900."""
    actual = answer(
        preparation.ingest_lag, "n_readings", "median_lag", "max_lag", "n_late"
    )
    assert actual == [
        (3, 700, 1000, 0),
        (3, SECONDS_PER_DAY + 50, SECONDS_PER_DAY + 500, 1),
    ]


def test_device_silences(answer):
    """A gap of exactly 300 seconds is not reported, and an invalid reading does not end a gap."""
    columns = "silent_from", "silent_to", "silent_seconds", "n_invalid"
    assert answer(preparation.device_silences, *columns) == [(at(300), at(900), 600, 1)]


def test_site_training_coverage(answer):
    columns = (
        "n_valid",
        "n_trained",
        "n_failed",
        "n_past_limit",
        "n_generations",
        "n_room_left",
    )
    assert answer(preparation.site_training_coverage, *columns) == [
        (5, 4, 1, 0, 1, 14_995)
    ]


def test_generation_agreement(answer):
    """The labels are 0011 and 1000: three of six pairs agree, and one point keeps its label."""
    actual = answer(
        models.generation_agreement, "n_points", "rand_index", "same_number_share"
    )
    assert actual == [(4, 0.5, 0.25)]


def test_backtest_saved_models(answer):
    """The first model scores all points at distance 1; the second only temp=12, at distance 9."""
    actual = answer(
        models.backtest_saved_models, "model_id", "age_days", "n_points", "mean_error"
    )
    assert actual == [(0, 0, 3, 1.0), (0, 1, 1, 1.0), (1, 0, 1, 81.0)]


def test_feature_influence(answer):
    """Temperature has variance 26, of which the cluster means 1 and 11 explain 25."""
    columns = "measure", "measure_variance", "variance_share", "explained_share"
    actual = {
        name: metrics for name, *metrics in answer(clusters.feature_influence, *columns)
    }
    assert actual["temp"] == pytest.approx([26, 26 / 30, 25 / 26])
    assert actual["humidity"] == pytest.approx([4, 4 / 30, 0])
    assert actual["co"] == [0, 0, None]


def test_invalid_readings_are_kept_by_casting_dropped_by_preparation_and_nulls_imputed(
    answer,
):
    typed = [(0, 0), (1, 2), (2, 10), (3, None), (4, 12), (5, inf)]
    assert answer(preparation.type_readings, "reading_id", "temp") == typed
    assert (
        answer(preparation.prepare_readings, "reading_id", "feature_4")
        == typed[:3] + typed[4:]
    )
    imputed = answer(
        preparation.fill_missing_measures, "reading_id", "temp", "n_filled"
    )
    assert imputed == [
        (0, 0, 0),
        (1, 2, 0),
        (2, 10, 0),
        (3, 0, 1),
        (4, 12, 0),
        (5, inf, 0),
    ]


def test_quarantine_readings(answer):
    actual = answer(
        preparation.quarantine_readings, "reading_id", "measure", "raw_text", "reason"
    )
    assert actual == [(3, "temp", "ERR", "not_number"), (5, "temp", "inf", "infinite")]


def test_device_data_quality(answer):
    rows = landed(
        make_wire_reading(co="n/a", light="True"),
        make_wire_reading(temp="1e50"),
        make_wire_reading(ts="12"),
        make_wire_reading(motion=None),
    )
    columns = "n_dropped", "n_infinite", "n_odd_flags", "n_bad_times", "dropped_share"
    actual = answer(preparation.device_data_quality, *columns, sensor_readings=rows)
    assert actual == [(1, 1, 2, 1, 0.25)]


def test_drop_replayed_readings(answer):
    """Equal numbers with different string representations are not duplicates."""
    rows = landed(
        make_wire_reading(temp="22.1"),
        make_wire_reading(temp="22.10"),
        make_wire_reading(temp="22.1"),
    )
    columns = "reading_id", "n_copies", "n_batches"
    actual = answer(preparation.drop_replayed_readings, *columns, sensor_readings=rows)
    assert actual == [(0, 2, 2), (1, 1, 1)]


def test_route_generations_by_site_and_by_fleet(answer):
    """The first batch alone is more than a third of the fleet's five valid readings."""
    columns = "batch_no", "total_rows", "generation"
    by_site = [(1, 3, "model_1"), (2, 4, "model_1"), (3, 5, "model_1")]
    by_fleet = [(1, 3, "model_2"), (2, 4, "model_3"), (3, 5, "model_3")]
    assert answer(preparation.route_generations, *columns) == by_site
    assert answer(preparation.route_generations_fleet, *columns) == by_fleet


def test_cumulative_training_sets(answer):
    actual = answer(
        preparation.cumulative_training_sets, "generation", "reading_id", "inherited"
    )
    assert actual == [
        (name, n, name != "model_1") for name in GENERATIONS for n in (0, 1, 2, 4)
    ]


def test_validate_csv_files(answer):
    header = "ts,device,co,humidity,light,lpg,Temp"
    lines = [header, '1,"a,b",3,4,5,6,7', "", "1,2", ",,,,,,,", header]
    rows = [(1, n, line) for n, line in enumerate(lines)]
    columns = (
        "missing_fields",
        "n_empty",
        "n_rows",
        "n_short",
        "n_long",
        "n_repeated_headers",
    )
    actual = answer(ingestion.validate_csv_files, *columns, csv_lines=rows)
    assert actual == [("motion,smoke,temp", 1, 4, 1, 1, 1)]


def test_batch_readings_by_device(answer):
    """t=300 closes the first batch. t=500 is too early to close the second, so t=900 does."""
    columns = "reading_id", "device_batch_no", "close_reason"
    _, batch_numbers, reasons = zip(
        *answer(ingestion.batch_readings_by_device, *columns)
    )
    assert batch_numbers == (1, 1, 2, 2, 3, 3)
    assert reasons == (None, "time", "time", None, None, "final")


def test_batch_messages_globally(answer):
    rows = [
        message(1, 0, 0),
        *[message(2, 0, 299)] * 2,
        message(1, 1, 300),
        message(2, 1, 599),
    ]
    columns = "batch_no", "n_rows", "n_sites", "closed_at", "close_reason"
    actual = answer(ingestion.batch_messages_globally, *columns, topic_messages=rows)
    assert actual == [(1, 3, 2, at(300), "time"), (2, 1, 1, at(599), "final")]


def test_audit_batch_sequence(answer):
    names = [
        f"batch_{number}_20250309_00000{n}.json"
        for n, number in enumerate([1, 2, 5, 5, 1])
    ]
    rows = [
        (n, 1, name, at(0), "[]") for n, name in enumerate([*names, "batch_2.json"])
    ]
    actual = answer(
        ingestion.audit_batch_sequence,
        "file_id",
        "finding",
        "n_missing",
        batch_files=rows,
    )
    _, findings, n_missing = zip(*actual)
    assert findings == ("first", "next", "gap", "repeat", "restart", "bad_name")
    assert n_missing == (0, 0, 2, 0, 0, 0)


def test_compact_batch_files(answer):
    """The second file has a late reading for the first day and one with an invalid timestamp."""
    files = [make_wire_reading(0), make_wire_reading(1, co="ERR")], [
        make_wire_reading(SECONDS_PER_DAY),
        make_wire_reading(2),
        make_wire_reading(ts="junk"),
    ]
    rows = [
        (n, 1, f"{n}.json", at(n * SECONDS_PER_DAY), json.dumps(file))
        for n, file in enumerate(files)
    ]
    columns = "reading_date", "n_rows", "n_files", "n_valid"
    actual = answer(ingestion.compact_batch_files, *columns, batch_files=rows)
    assert actual == [(at(0).date(), 3, 2, 2), (at(SECONDS_PER_DAY).date(), 1, 1, 1)]


def test_points_are_assigned_and_ranked_with_latest_model(answer):
    """The latest centers are 3 and 0, so only the first point belongs to the second cluster."""
    assigned = answer(models.assign_clusters, "reading_id", "prediction", "sq_distance")
    assert assigned == [(0, 1, 0), (1, 0, 1), (2, 0, 49), (4, 0, 81)]
    farthest = answer(models.farthest_readings, "rank_no", "reading_id", "distance")
    assert farthest == [(1, 4, 9), (2, 2, 7), (3, 1, 1), (4, 0, 0)]
    transitions = answer(
        models.cluster_transitions, "from_cluster", "to_cluster", "n_steps"
    )
    assert transitions == [(0, 0, 2), (1, 0, 1)]


def test_fill_from_nearest_center(answer):
    """With temperature missing, both centers are equidistant and the tie goes to the first."""
    actual = answer(
        models.fill_from_nearest_center, "reading_id", "prediction", "temp", "n_filled"
    )
    assert actual == [(3, 0, 3, 1), (5, 0, 3, 1)]


def test_center_drift(answer):
    """The new centers at 3 and 0 are both nearest to the previous center at 1."""
    actual = answer(
        models.center_drift, "model_id", "cluster_no", "previous_cluster_no", "distance"
    )
    assert actual == [(1, 0, 0, 2), (1, 1, 0, 1)]


def test_unusable_model_is_cataloged_but_does_not_replace_current_model(answer):
    metadata = json.dumps(
        {"paramMap": {"k": 1}, "defaultParamMap": {"k": 2, "maxIter": 20}}
    )
    versions = [
        (5, metadata, [[7.0] * 5]),
        (1, None, [[8.0] * 5]),
        (9, metadata[:-1], [[9.0]]),
    ]
    rows = [
        (n, 1, "model_1", at(saved_at), *rest)
        for n, (saved_at, *rest) in enumerate(versions)
    ]
    catalog = answer(
        models.model_catalog, "model_id", "k", "max_iter", "usable", saved_models=rows
    )
    assert catalog == [(0, 1, 20, True), (1, None, None, True), (2, None, None, False)]
    assert answer(
        models.store_current_models, "model_id", "temp", saved_models=rows
    ) == [(0, 7)]


def test_score_live_readings(answer):
    """The first batch lands before the second model is saved."""
    actual = answer(live.score_live_readings, "reading_id", "model_id", "prediction")
    assert actual == [(0, 0, 0), (1, 0, 0), (2, 0, 1), (4, 1, 0)]


def test_stream_cluster_stays(answer):
    actual = answer(
        live.stream_cluster_stays, "prediction", "first_at", "last_at", "n_points"
    )
    assert actual == [
        (0, at(300), at(300), 1),
        (0, at(900), at(950), 2),
        (1, at(0), at(0), 1),
    ]


def test_stream_device_windows(answer):
    actual = answer(live.stream_device_windows, "window_start", "n_points", "temp")
    assert actual == [(at(0), 1, 0), (at(300), 1, 2), (at(900), 2, 11)]


def test_stream_latest_conditions(answer):
    actual = answer(
        live.stream_latest_conditions, "reading_id", "read_at", "temp", "n_points"
    )
    assert actual == [(4, at(950), 12, 4)]


def test_stream_weather_watch(answer):
    """The bound is inclusive, and an invalid reading does not change the state."""
    rows = landed(
        *(
            make_wire_reading(humidity="50", temp=temp)
            for temp in ["23", "22.3", "ERR", "9", "22.4"]
        )
    )
    actual = answer(
        live.stream_weather_watch, "reading_id", "crossing", sensor_readings=rows
    )
    assert actual == [(1, "enter"), (4, "leave")]


def test_stream_distinct_readings(answer):
    """Retries are deduplicated per site, even if the temperature differs."""
    rows = [
        message(1, 7, 0, temp="2"),
        message(1, 3, 9, temp="1"),
        message(2, 8, 0, temp="3"),
    ]
    actual = answer(
        live.stream_distinct_readings, "msg_offset", "temp", topic_messages=rows
    )
    assert actual == [(3, "1"), (8, "3")]


def test_stream_cluster_occupancy(answer):
    """The points are at distances 1 and 3 from the center at 3 and share one sliding window."""
    rows = [message(1, 0, 299, temp="4"), *[message(1, 1, 300, temp="6")] * 2]
    columns = "window_start", "n_points", "mean_sq_distance"
    actual = answer(live.stream_cluster_occupancy, *columns, topic_messages=rows)
    assert actual == [(at(-300), 1, 1), (at(0), 2, 5), (at(300), 1, 9)]


def test_daily_conditions_rollup(answer):
    columns = "grain", "site_id", "device", "n_points", "mean_temp"
    actual = answer(statistics.daily_conditions_rollup, *columns)
    assert actual == [
        ("device", 1, "a", 4, 6),
        ("fleet", None, None, 4, 6),
        ("site", 1, None, 4, 6),
    ]


def test_measure_correlations(answer):
    """Deviations from the mean are -1, 0, 1 and -1, 1, 0. All other measures are constant."""
    rows = landed(
        *(
            make_wire_reading(temp=temp, humidity=humidity)
            for temp, humidity in ["11", "23", "32"]
        )
    )
    columns = "measure_a", "measure_b", "correlation"
    actual = answer(statistics.measure_correlations, *columns, sensor_readings=rows)
    non_null = [row for row in actual if row[2] is not None]
    assert len(actual) == 10 and non_null == [("humidity", "temp", pytest.approx(0.5))]


def test_silhouette_by_generation(answer):
    """Each point's mean squared distance is 20 within its cluster and 130 or 90 to the other."""
    actual = answer(
        clusters.silhouette_by_generation, "n_points", "n_clusters", "silhouette"
    )
    assert actual == [(4, 2, pytest.approx(1 - (20 / 130 + 20 / 90) / 2))]


def test_borderline_readings(answer):
    """Squared distances are 64 between points 0 and 1, and 100 and 4 to the singleton at 10."""
    rows = stored(temp=[0, 8, 10, 99, 99], prediction=[0, 0, 1, 2, 2])
    columns = "result_id", "neighbor", "silhouette"
    actual = answer(clusters.borderline_readings, *columns, scored_readings=rows)
    assert actual == [
        (0, 1, pytest.approx(36 / 100)),
        (1, 1, pytest.approx(-60 / 64)),
        (2, 0, 0),
    ]


def test_renumber_clusters(answer):
    rows = stored(temp=[1, None, 7, None], prediction=[5, 5, 2, 9])
    actual = answer(
        clusters.renumber_clusters, "result_id", "new_prediction", scored_readings=rows
    )
    assert actual == [(0, 0), (1, 0), (2, 1), (3, None)]


def test_cluster_profiles(answer):
    actual = answer(
        clusters.cluster_profiles, "prediction", "point_share", "temp", "min_temp"
    )
    assert actual == [(0, 0.5, 1, 0), (1, 0.5, 11, 10)]


def test_device_cluster_membership(answer):
    rows = stored(device=["a", "a", "b", None], prediction=[2, 1, 1, 1])
    columns = "device", "n_clusters", "main_cluster", "main_share", "share_of_cluster"
    actual = answer(clusters.device_cluster_membership, *columns, scored_readings=rows)
    assert actual == [("a", 2, 1, 0.5, 0.5), ("b", 1, 1, 1.0, 0.5)]


def test_preview_results(answer):
    rows = stored(result_id=list(range(50, 25, -1)))
    actual = answer(results.preview_results, "pos", "result_id", scored_readings=rows)
    assert actual == list(enumerate(range(26, 46), 1))


def test_rank_places_by_weather(answer):
    """Match rate takes precedence over match count, and places with no matches are excluded."""
    rows = stored(
        device=list("aaaabc"), temp=[10, 20, 30, 30, 22, 23], humidity=[76] * 6
    )
    columns = "rank_no", "device", "n_matches", "match_share", "mean_temp"
    actual = answer(results.rank_places_by_weather, *columns, scored_readings=rows)
    assert actual == [(1, "b", 1, 1.0, 22), (2, "a", 2, 0.5, 15)]


def test_answer_range_requests(answer):
    """An unknown column passes a min filter but fails any max filter."""
    bodies = {"temp": {"min": 2}}, {"wind": {"min": 1}}, {"wind": {"max": 1}}, {}
    request_log = requests(
        "filter", *(("model_1", body) for body in bodies), ("model_4", {})
    )
    columns = "request_id", "status", "n_0", "n_1"
    assert answer(
        results.answer_range_requests, *columns, api_requests=request_log
    ) == [
        (0, "ok", 1, 2),
        (1, "ok", 2, 2),
        (2, "no_match", 0, 0),
        (3, "bad_request", 0, 0),
        (4, "unknown_model", 0, 0),
    ]


def test_answer_weather_and_listing_requests(answer):
    bodies = (
        {"temperature_max": 10, "humidity_max": 0},
        {"wind": 1},
        {"humidity_min": None},
    )
    request_log = requests("weather", *((None, body) for body in bodies))
    columns = "request_id", "status", "n_matches"
    actual = answer(results.answer_weather_requests, *columns, api_requests=request_log)
    assert actual == [(0, "ok", 2), (1, "ok", 4), (2, "bad_request", 0)]

    request_log = requests(
        "listing", ("model_1", None), ("model_2", None), (None, None)
    )
    actual = answer(results.answer_listing_requests, *columns, api_requests=request_log)
    assert actual == [(0, "ok", 4), (1, "no_match", 0), (2, "unknown_model", 0)]


def test_only_valid_result_files_are_loaded_and_replace_generation_results(answer):
    line = '{"temp": 5.5, "features": {"type": 0, "size": 5, "indices": [4], "values": [5.5]}}'
    lines = [
        (1, "model_1", "a.json", 1, line),
        (1, "model_1", "a.json", 2, ""),
        (1, "model_2", ".a.json", 1, line),
        (1, "model_2", "b.json", 1, line),
        (1, "old", "a.json", 1, line),
    ]
    audit = answer(
        results.audit_result_files, "status", "first_bad_line", result_lines=lines
    )
    assert dict(audit) == {
        "damaged": 2,
        "ignored_name": None,
        "unknown_folder": None,
        "used": None,
    }
    columns = "file_name", "co", "feature_0", "feature_4"
    loaded = answer(results.load_result_files, *columns, result_lines=lines)
    assert loaded == [("b.json", None, 0, 5.5)]
    columns = "generation", "outcome", "n_rows", "mean_temp"
    replaced = answer(results.replace_generation_results, *columns, result_lines=lines)
    assert replaced == [("model_1", "kept", 4, 6), ("model_2", "added", 1, 5.5)]
