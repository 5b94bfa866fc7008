"""Inclusive range filters on result columns, built from user requests."""

import math
from collections.abc import Mapping
from numbers import Real

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from sitepulse.functions.numbers import all_of

# {"temp": {"min": 20, "max": 25}, "co": {"max": 0.005}}; every bound is optional.
Ranges = Mapping[str, Mapping[str, float | str]]

# Maps each weather request key to its column and bound (min or max).
WEATHER_BOUNDS = {
    "temperature_min": ("temp", "min"),
    "temperature_max": ("temp", "max"),
    "humidity_min": ("humidity", "min"),
    "humidity_max": ("humidity", "max"),
}


def parse_weather_ranges(request: Mapping[str, float]) -> Ranges:
    """Convert a weather request to ranges, ignoring unknown keys. Raise if the request is empty."""
    if not request:
        raise ValueError(f"A weather request needs one of: {', '.join(WEATHER_BOUNDS)}")
    ranges = {"temp": {}, "humidity": {}}
    for key, (column, side) in WEATHER_BOUNDS.items():
        if key in request:
            ranges[column][side] = request[key]
    return ranges


def within_ranges(schema: StructType, ranges: Ranges) -> Column:
    """Build a predicate that checks whether a row with this schema is within all the ranges.

    Nulls count as positive infinity, so they only match ranges without a maximum. A column missing
    from the schema is treated as all null. NaN never matches. Bounds on a float column are cast to
    32 bits, so a stored 22.1 satisfies a maximum of 22.1.
    """
    if not ranges:
        raise ValueError("A range request needs at least one column")
    column_types = {field.name: field.dataType for field in schema}
    return all_of(
        _within_range(name, column_types.get(name), bounds)
        for name, bounds in ranges.items()
    )


def _within_range(
    name: str, data_type: DataType | None, bounds: Mapping[str, float | str]
) -> Column:
    _check_bounds(name, str if isinstance(data_type, StringType) else Real, bounds)
    has_max = bounds.get("max", math.inf) != math.inf
    if data_type is None:
        return F.lit(not has_max)

    value = F.col(name)
    conditions = []
    if "min" in bounds:
        conditions.append(value >= _bound_literal(bounds["min"], data_type))
    if has_max:
        return all_of([*conditions, value <= _bound_literal(bounds["max"], data_type)])
    if isinstance(data_type, (FloatType, DoubleType)):
        conditions.append(~F.isnan(value))
    return value.isNull() | all_of(conditions)


def _check_bounds(
    name: str, expected_type: type, bounds: Mapping[str, float | str]
) -> None:
    if not isinstance(bounds, Mapping):
        raise ValueError(f"The range of {name} must be a mapping with min or max")
    for side in ("min", "max"):
        if side in bounds and not isinstance(bounds[side], expected_type):
            raise ValueError(f"{bounds[side]!r} cannot be the {side} of {name}")


def _bound_literal(value: float | str, data_type: DataType) -> Column:
    if isinstance(value, str):
        return F.lit(value)
    return F.lit(float(value)).cast(
        "float" if isinstance(data_type, FloatType) else "double"
    )
