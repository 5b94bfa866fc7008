"""Tests for range and weather filters, on single requests and on full request logs."""

import json
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.operators.requests import (
    answer_all_requests,
    answer_ranges,
    answer_weather,
)
from sitepulse.operators.result_queries import (
    predictions_within,
    range_filter,
    filter_by_weather,
)
from sitepulse.plans import results_sql
from sitepulse.sources.tables import read_table
from tests import made_up_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    get_sample_data_dir,
)

VALUES = [None, math.nan, math.inf, -math.inf, 0.0, 22.0, 22.1, 22.2]
BOUNDS = st.dictionaries(st.sampled_from(["min", "max"]), st.sampled_from(VALUES[2:]))


@pytest.fixture(scope="module")
def values(spark):
    rows = [(index, value, value) for index, value in enumerate(VALUES)]
    return spark.createDataFrame(
        spark.createDataFrame(rows, "id int, narrow float, wide double").toArrow()
    )


@pytest.fixture
def stored(spark, odd_tables):
    return read_table(spark, odd_tables, "scored_readings")


@settings(max_examples=150, deadline=None, database=None)
@given(st.dictionaries(st.sampled_from(["narrow", "wide", "Wide"]), BOUNDS, min_size=1))
def test_range_filter_treats_missing_values_as_positive_infinity(values, ranges):
    def is_in_range(value: float | None, name: str) -> bool:
        value = math.inf if value is None or name == "Wide" else value
        return value >= ranges[name].get("min", value) and value <= ranges[name].get(
            "max", value
        )

    expected = [
        i
        for i, value in enumerate(VALUES)
        if all(is_in_range(value, name) for name in ranges)
    ]
    assert [row.id for row in range_filter(values, ranges).collect()] == expected


@pytest.mark.parametrize(
    ("generation", "ranges"),
    [
        ("model_4", {"temp": {}}),
        ("model_1", {}),
        ("model_1", {"temp": 20}),
        ("model_1", {"temp": {"min": "20"}}),
        ("model_1", {"temp": {"max": None}}),
        ("model_1", {"device": {"min": 1}}),
    ],
)
def test_rejects_invalid_range_requests(stored, generation, ranges):
    with pytest.raises(ValueError):
        predictions_within(stored, generation, ranges)


def test_weather_filter_requires_a_key_but_ignores_unknown_keys(stored):
    with pytest.raises(ValueError):
        filter_by_weather(stored)
    valid_df = stored.where(
        "generation LIKE 'model%' AND NOT isnan(temp) AND NOT isnan(humidity)"
    )
    assert filter_by_weather(stored, wind_max=3).count() == valid_df.count()


def test_range_predicates_are_pushed_down_to_parquet_scan(stored):
    filtered_df = range_filter(stored, {"temp": {"min": 22.0, "max": 22.1}})
    plan = get_executed_plan(filtered_df.select("prediction"))
    assert "GreaterThanOrEqual(temp,22.0), LessThanOrEqual(temp,22.1)" in plan
    assert "ReadSchema: struct<temp:float,prediction:int>" in plan


def make_requests_df(spark, requests: list[tuple]):
    rows = [
        (i, site_id, made_up_tables.START, *rest)
        for i, (site_id, *rest) in enumerate(requests)
    ]
    return spark.createDataFrame(made_up_tables.as_arrow("api_requests", rows))


def test_duplicate_json_keys_use_last_value(spark, stored):
    bodies = [
        '{"temp": {"max": "x"}, "temp": {"max": 1, "max": 22}}',
        '{"temp": {"max": 22}}',
    ]
    requests_df = make_requests_df(
        spark, [(1, "filter", "model_1", body) for body in bodies]
    )
    actual, expected = answer_ranges(requests_df, stored).drop("request_id").collect()
    assert actual == expected and expected.n_matches > 0


def test_each_logged_request_gets_exactly_one_response(spark, odd_tables, stored):
    requests_df = read_table(spark, odd_tables, "api_requests")
    responses = sorted(answer_all_requests(requests_df, stored).collect())
    assert [row.request_id for row in responses] == sorted(
        {row.request_id for row in requests_df.collect()}
    )
    expected_count = stored.where("site_id = 1 AND generation = 'model_1'").count()
    listings = [row[2:] for row in responses if row.endpoint == "listing"]
    assert listings == [
        ("ok", expected_count),
        ("no_match", 0),
        ("unknown_model", 0),
        ("unknown_model", 0),
    ]


@pytest.mark.parametrize("direct_boxes", [0, 2])
def test_grid_lookup_for_high_volume_sites_matches_reference_sql(
    spark, data_dir, direct_boxes
):
    requests_df = read_table(spark, data_dir, "api_requests")
    results_df = read_table(spark, data_dir, "scored_readings")
    for handler, sql in (
        (answer_ranges, results_sql.ANSWER_RANGE_REQUESTS),
        (answer_weather, results_sql.ANSWER_WEATHER_REQUESTS),
    ):
        assert_same_rows(
            handler(requests_df, results_df, direct_boxes=direct_boxes),
            run_sql(sql, data_dir),
        )


def test_counts_matches_for_many_requests_on_same_site_and_columns(spark):
    results_df = read_table(spark, get_sample_data_dir("sf0.01"), "scored_readings")
    site_pdf = results_df.where("site_id = 1 AND generation = 'model_1'").toPandas()
    rng = random.Random(4)
    finite_values = {
        name: list(site_pdf[name][np.isfinite(site_pdf[name])])
        for name in ("co", "temp")
    }
    requests = [
        {
            name: dict(zip(("min", "max"), sorted(rng.sample(finite_values[name], 2))))
            for name in finite_values
        }
        for _ in range(600)
    ]
    requests_df = make_requests_df(
        spark, [(1, "filter", "model_1", json.dumps(body)) for body in requests]
    )
    expected = [
        (
            site_pdf.co.between(*body["co"].values())
            & site_pdf.temp.between(*body["temp"].values())
        ).sum()
        for body in requests
    ]
    assert [
        row.n_matches
        for row in sorted(answer_ranges(requests_df, results_df).collect())
    ] == expected
