"""Bulk validation and evaluation of range and weather request logs.

Each request is converted to a bounding box with inclusive bounds. To allow this, null values are
mapped to positive infinity, which only matches when no maximum is set, and actual positive infinity
in values and bounds is clamped to the largest finite double. NaN needs no special handling because
Spark orders it above every maximum.
"""

import math
import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.json_text import parse_strict, variant_number, variant_text
from sitepulse.functions.numbers import all_of
from sitepulse.functions.ranges import WEATHER_BOUNDS
from sitepulse.operators.box_counts import DIRECT_BOXES, count_in_boxes
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.schema import GENERATIONS, MEASURES, SET_KEY, WIRE_FIELDS
from sitepulse.session import use_balanced_scans
from sitepulse.workspace import checkpoint, lookup

RANGE_COLUMNS = (*WIRE_FIELDS, "prediction")
TEXT_COLUMNS = ("ts", "device")
WEATHER_COLUMNS = ("temp", "humidity")

_UNBOUNDED = {"min": -math.inf, "max": math.inf}


def parse_range_requests(requests: DataFrame) -> DataFrame:
    """Parse distinct range requests into bounds, setting ``verdict`` if no readings are needed."""
    body = parse_strict(
        F.col("request_body"), "map<string, struct<min: variant, max: variant>>"
    )
    range_requests = _deduplicate_requests(requests, "filter").withColumnRenamed(
        "model_name", "generation"
    )
    ranges = F.col("ranges")
    parsed = with_materialized_columns(range_requests, {"ranges": F.map_entries(body)})
    parsed = with_materialized_columns(
        parsed, {"ranges": F.transform(_deduplicate_entries(ranges), _parse_range)}
    )

    well_formed = (F.size(ranges) > 0) & F.array_min(ranges.well_formed)
    validation_status = (
        F.when(
            ~F.col("generation").isin(*GENERATIONS).eqNullSafe(True), "unknown_model"
        )
        .when(~well_formed.eqNullSafe(True), "bad_request")
        .when(F.array_max(ranges.caps_unknown_column), "no_match")
    )

    def extract_bound(name: str, side: str) -> Column:
        bound_values = ranges[f"{side}_text" if name in TEXT_COLUMNS else side]
        return F.map_from_arrays(ranges.key, bound_values)[name].alias(f"{side}_{name}")

    bounds = (
        extract_bound(name, side) for name in RANGE_COLUMNS for side in _UNBOUNDED
    )
    return parsed.select(
        "request_id", *SET_KEY, validation_status.alias("verdict"), *bounds
    )


def parse_weather_requests(requests: DataFrame) -> DataFrame:
    """Parse distinct weather requests into bounds, setting ``verdict`` for malformed requests."""
    raw_body = F.col("request_body")
    body = F.col("body")
    body_schema = f"struct<{', '.join(f'{key}: variant' for key in WEATHER_BOUNDS)}>"
    weather_requests = _deduplicate_requests(requests, "weather")
    parsed = with_materialized_columns(
        weather_requests, {"body": parse_strict(raw_body, body_schema)}
    )
    has_key = raw_body.contains('"')
    has_numeric_bounds = all_of(
        _is_absent_or_number(body[key]) for key in WEATHER_BOUNDS
    )
    return parsed.select(
        "request_id",
        "site_id",
        F.when(~(body.isNotNull() & has_key & has_numeric_bounds), "bad_request").alias(
            "verdict"
        ),
        *(
            _numeric_bound(body[key], F.lit(True), side).alias(f"{side}_{name}")
            for key, (name, side) in WEATHER_BOUNDS.items()
        ),
    )


def answer_ranges(
    requests: DataFrame,
    results: DataFrame,
    k: int = 3,
    direct_boxes: int = DIRECT_BOXES,
) -> DataFrame:
    """Return each range request's ``status``, total matches and matches per cluster below ``k``."""
    numeric_cols = {
        name: _comparable_value(name)
        for name in RANGE_COLUMNS
        if name not in TEXT_COLUMNS
    }
    labeled = results.withColumns({"label": F.col("prediction"), **numeric_cols})
    matches = _match_requests(
        parse_range_requests(requests), labeled, SET_KEY, RANGE_COLUMNS, direct_boxes
    )
    cluster_counts = (
        F.when(F.col("label") == i, F.col("n_matches")).otherwise(0) for i in range(k)
    )
    return matches.groupBy("request_id", "status").agg(
        F.sum("n_matches").alias("n_matches"),
        *(F.sum(count).alias(f"n_{i}") for i, count in enumerate(cluster_counts)),
    )


def answer_weather(
    requests: DataFrame, results: DataFrame, direct_boxes: int = DIRECT_BOXES
) -> DataFrame:
    """Count matches per weather request and device. Unmatched requests get a single status row."""
    labeled = results.filter(F.col("generation").isin(*GENERATIONS)).withColumns(
        {
            "label": F.col("device"),
            **{name: _comparable_value(name) for name in WEATHER_COLUMNS},
        }
    )
    matches = _match_requests(
        parse_weather_requests(requests),
        labeled,
        ["site_id"],
        WEATHER_COLUMNS,
        direct_boxes,
    )
    return matches.select(
        "request_id", F.col("label").alias("device"), "status", "n_matches"
    )


def answer_listings(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return each listing request's ``status`` and result row count, ``n_matches``."""
    row_counts = results.groupBy(*SET_KEY).count()
    listing_requests = _deduplicate_requests(requests, "listing").withColumnRenamed(
        "model_name", "generation"
    )
    is_known = F.col("generation").isin(*GENERATIONS).eqNullSafe(True)
    status = (
        F.when(~is_known, "unknown_model")
        .when(F.isnull("count"), "no_match")
        .otherwise("ok")
    )
    return listing_requests.join(lookup(row_counts), list(SET_KEY), "left").select(
        "request_id",
        status.alias("status"),
        F.when(status == "ok", F.col("count")).otherwise(0).alias("n_matches"),
    )


def answer_all_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``endpoint``, ``status`` and ``n_matches`` per request, scanning results once."""
    with use_balanced_scans(results.sparkSession):
        results = checkpoint(results.drop("features"))
    responses = {
        "filter": answer_ranges(requests, results),
        "weather": answer_weather(requests, results),
        "listing": answer_listings(requests, results),
    }
    tagged = (
        response.select(
            "request_id", F.lit(endpoint).alias("endpoint"), "status", "n_matches"
        )
        for endpoint, response in responses.items()
    )
    per_request = reduce(DataFrame.union, tagged).groupBy(
        "request_id", "endpoint", "status"
    )
    return per_request.agg(F.sum("n_matches").alias("n_matches"))


def _deduplicate_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    filtered = requests.filter(F.col("endpoint") == endpoint)
    # Requests are small but expensive to parse, so fix the partition count to stop AQE coalescing.
    repartitioned = filtered.repartition(
        requests.sparkSession.sparkContext.defaultParallelism, "request_id"
    )
    return repartitioned.select(
        "request_id", "site_id", "model_name", "request_body"
    ).distinct()


def _match_requests(
    requests: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    direct_boxes: int,
) -> DataFrame:
    """Count matches per request and label, evaluating identical requests only once.

    A request with no matches gets a single row with a null label.
    """
    query_cols = [
        name for name in requests.columns if name not in ("request_id", "verdict")
    ]
    box_id = F.when(
        F.isnull("verdict"), F.unhex(F.sha2(F.to_json(F.struct(*query_cols)), 224))
    )
    requests = checkpoint(requests.withColumn("box_id", box_id))
    boxes = (
        requests.filter(F.isnull("verdict")).select("box_id", *query_cols).distinct()
    )
    counts = count_in_boxes(readings, boxes, keys, columns, direct_boxes)
    match_status = F.when(F.isnull("n_matches"), "no_match").otherwise("ok")
    return requests.join(lookup(counts), "box_id", "left").select(
        "request_id",
        "label",
        F.coalesce("verdict", match_status).alias("status"),
        F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
    )


def _deduplicate_entries(entries: Column) -> Column:
    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(entries.key, index + 2, F.size(entries)), entry.key
        )

    return F.filter(entries, is_last)


def _is_absent_or_number(bound: Column) -> Column:
    return bound.isNull() | variant_number(bound).isNotNull()


def _parse_range(entry: Column) -> Column:
    """Validate a request body entry and extract its bounds as both numbers and strings."""
    name = entry.key
    bounds = entry.value
    is_measure = entry.key.isin(*MEASURES)
    text_bounds = {side: variant_text(bounds[side]) for side in _UNBOUNDED}
    is_text = all_of(text.isNotNull() for text in text_bounds.values())
    is_numeric = bounds.isNotNull() & all_of(
        _is_absent_or_number(bounds[side]) for side in _UNBOUNDED
    )
    return F.struct(
        name.alias("key"),
        F.when(name.isin(*TEXT_COLUMNS), is_text)
        .otherwise(is_numeric)
        .alias("well_formed"),
        (~name.isin(*RANGE_COLUMNS) & bounds["max"].isNotNull()).alias(
            "caps_unknown_column"
        ),
        *(
            _numeric_bound(bounds[side], is_measure, side).alias(side)
            for side in _UNBOUNDED
        ),
        *(text.alias(f"{side}_text") for side, text in text_bounds.items()),
    )


def _clamp_infinity(number: Column) -> Column:
    return F.when(number == math.inf, sys.float_info.max).otherwise(
        number.cast("double")
    )


def _comparable_value(name: str) -> Column:
    return F.coalesce(_clamp_infinity(F.col(name)), F.lit(math.inf))


def _numeric_bound(bound: Column, is_measure: Column, side: str) -> Column:
    number = variant_number(bound)
    rounded = F.when(is_measure, number.cast("float")).otherwise(number)
    return F.coalesce(_clamp_infinity(rounded), F.lit(_UNBOUNDED[side]))
